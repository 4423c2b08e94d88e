from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from racelake import Lake
from racelake.cli import main
from racelake.plans.catalog import all_queries
from racelake.sources.tables import SCHEMAS
from tests.builders import (
    make_arrow_table,
    make_calendar_page,
    lap,
    make_laps_page,
    result,
    make_results_page,
    collect_sorted_rows,
    units,
    write_tables,
)

WATCHLIST = [{"series_id": 1, "circuit_id": "vale"}]


def test_list_prints_all_queries_without_starting_spark(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_ingest_publish_and_migrate_round_trip(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        watchlist=WATCHLIST,
        calendar_pages=[make_calendar_page("vale")],
        result_pages=[make_results_page(result("ana", laps=1))],
        lap_pages=[make_laps_page(lap(1, "ana"))],
    )
    lake_root, bucket_root, migrated_root = (
        str(tmp_path / name) for name in ("lake", "buckets", "copy")
    )
    main(
        [
            "ingest",
            "--data",
            data_dir,
            "--lake",
            lake_root,
            "--datasets",
            "laps",
            "--first-season",
            "2024",
        ],
        spark,
    )
    main(["publish", "--lake", lake_root, "--buckets", bucket_root], spark)
    main(["migrate", "--buckets", bucket_root, "--lake", migrated_root], spark)
    published = (tmp_path / "buckets/1/bronze/laps/2024/vale/laps.json").read_text()
    assert json.loads(published)["Laps"] == [lap("1", "ana")]
    assert collect_sorted_rows(
        Lake(spark, migrated_root)["laps"].read(), "circuit_id", "document"
    ) == [("vale", published)]


def test_compact_prints_obsolete_directories_without_deleting_them(
    spark, tmp_path, capsys
):
    store = Lake(spark, str(tmp_path))["results"]
    for circuit in ("vale", "dune"):
        store.put_pages(units(spark, circuit).withColumn("bodies", lit(["{}", "[]"])))
    before = sorted(map(str, tmp_path.glob("results/documents/*")))
    main(["compact", "--lake", str(tmp_path), "--datasets", "results", "laps"], spark)
    assert capsys.readouterr().out.splitlines() == before
    assert len(list(tmp_path.glob("results/documents/*"))) == 3
    assert collect_sorted_rows(store.read(), "circuit_id", "part") == [
        ("dune", 0),
        ("dune", 1),
        ("vale", 0),
        ("vale", 1),
    ]


def test_query_saves_results_as_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", watchlist=WATCHLIST)
    main(
        [
            "query",
            "season_worklist",
            "--data",
            data_dir,
            "--save",
            str(tmp_path / "rows"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 11


def test_ingest_exits_with_an_error_if_a_dataset_fails(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMAS["watchlist"], WATCHLIST),
        tmp_path / "watchlist.parquet",
    )
    with pytest.raises(SystemExit, match="could not be ingested"):
        main(
            [
                "ingest",
                "--data",
                str(tmp_path),
                "--lake",
                str(tmp_path / "lake"),
                "--datasets",
                "weather",
            ],
            spark,
        )
