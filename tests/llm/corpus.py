"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "hash",
    "size",
    "found",
    "score",
    "fingerprint",
    "copies",
    "slot",
    "count",
    "words",
    "a.b",
)

_SYLLABLES = ("ka", "Lo", "mi", "né", "ru", "ST", "to", "ße", "un", "vi")


def generate_text(rng: random.Random, num_words: int, max_syllables: int = 4) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(num_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls, empty and very long texts, duplicate ids and duplicate rows."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "one"),
        (9004, "ÉCOLE école İ \x00 nul no-break 🏁\x1fend"),
        (9005, generate_text(rng, 40_000)),
        (9006, "ab " * 3000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, generate_text(rng, 50)),
        (9008, generate_text(rng, 50)),
        (-(2**63), generate_text(rng, 30)),
        (None, generate_text(rng, 40)),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession,
    docs: list[Doc],
    id_col: str = "doc_id",
    **extra_columns: list[str | None],
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with a column for each of CONFLICTING_COLUMN_NAMES."""
    columns = {
        id_col: pa.array([i for i, _ in docs], pa.int64()),
        "text": pa.array([t for _, t in docs], pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def find_true_runs(flags: list[bool]) -> tuple[tuple[int, int], ...]:
    """Return the half-open (start, stop) index range of each run of True values."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return tuple(zip(boundaries[::2], boundaries[1::2]))
