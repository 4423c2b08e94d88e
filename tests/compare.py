"""Compare a query's rows with those of DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from racelake.sources.tables import SCHEMAS

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Exchange SinglePartition",
    "BatchEvalPython",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Floating columns are compared last, so that rounding cannot pair up the wrong rows."""
    order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [repr(row[i]) for i in order])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    found = actual.toArrow()
    assert found.schema.names == expected.schema.names
    assert found.schema.types == expected.schema.types
    found_rows = _sorted_rows(found)
    expected_rows = _sorted_rows(expected)
    differing = [
        pair
        for pair in zip(found_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert (
        not differing
    ), f"{len(differing)} rows differ; the first as found and as expected: {differing[0]}"
    assert len(found_rows) == len(expected_rows)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
