"""Tests for jobs that read and write object storage buckets. All data, including malformed files, is synthetic."""

from __future__ import annotations

import json

import pytest

from racelake import Lake, cli, load_table
from racelake.jobs import backfill
from racelake.plans import ingestion
from racelake.sources.buckets import list_buckets
from racelake.sources.objects import KeyLayout
from racelake.sources.stores import StorageLocation
from tests.builders import (
    SESSION,
    body,
    make_calendar_page,
    read_all_files,
    lap,
    make_lap_row,
    make_laps_page,
    result,
    make_results_page,
    collect_sorted_rows,
    session,
    make_tables,
    units,
    write_tables,
)

CIRCUITS = ("done", "resumed", "waiting", "invalid", "stalled", "unreadable")


def write_bucket_objects(bucket, objects):
    for key, content in objects.items():
        (bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket / key).write_bytes(
            (content if isinstance(content, str) else json.dumps(content)).encode()
        )


def checkpoint(*drivers):
    return {
        "season": 2024,
        "next_offset": len(drivers),
        "voltas": {"1": lap("1", *drivers)} if drivers else {},
    }


def make_race_logs():
    return {
        "watchlist": [
            {"series_id": 1, "circuit_id": name, "first_season": 2024}
            for name in CIRCUITS
        ],
        "calendar_pages": [make_calendar_page(*CIRCUITS)],
        "result_pages": [
            make_results_page(result("a", laps=1), round=round_id)
            for round_id in "123456"
        ],
        "lap_pages": [
            make_laps_page(lap(1, "new"), offset=1, limit=1, total=2, round="2"),
            make_laps_page(
                lap("01", "new"), lap("L2", "x"), offset=1, limit=1, total=9, round="3"
            ),
            make_laps_page(lap(2, "new"), offset=1, limit=1, total=2, round="4"),
            make_laps_page(lap(1, "new"), limit=0, round="5"),
            make_laps_page(lap(1, "new"), round="6"),
        ],
    }


def test_backfill_resumes_from_checkpoints_and_saves_progress(spark, tmp_path):
    folder = "raw/{season}/{circuit_id}"
    layout = KeyLayout(
        f"{folder}/l.json", f"{folder}/t.json", "wip/{circuit_id}.{season}"
    )
    untouched = {
        "raw/2024/done/l.json": "{cut",
        "raw/2024/done/t.json": "",
        "raw/2024/resumed/l.json.tmp": "x",
    }
    checkpoints = {
        f"wip/{name}.2024": checkpoint("saved")
        for name in ("resumed", "waiting", "invalid")
    }
    write_bucket_objects(
        tmp_path / "1", {**untouched, **checkpoints, "wip/unreadable.2024": "{"}
    )
    sessions = [session(circuit_id=name) for name in CIRCUITS[:2]]
    source = make_tables(
        spark,
        **make_race_logs(),
        session_meta=sessions,
        session_laps=[make_lap_row(1, circuit_id="resumed")],
    )

    report = backfill.backfill_bucket(
        units(spark, *CIRCUITS), source, str(tmp_path), layout
    )
    metrics_df = backfill.with_bucket_metrics(report, str(tmp_path), layout)
    assert collect_sorted_rows(metrics_df, *metrics_df.columns[2:]) == [
        ("done", "already_landed", "already_landed", None, None, None, None),
        ("invalid", "invalid", "no_session", None, None, 0, 0),
        ("resumed", "written", "written", 2, 1, 1, 1),
        ("stalled", "interrupted", "no_session", None, None, 0, 0),
        ("unreadable", "written", "no_session", 1, None, None, None),
        ("waiting", "interrupted", "no_session", None, None, 2, 2),
    ]
    assert json.loads((tmp_path / "1/raw/2024/resumed/l.json").read_text())["Laps"] == [
        lap("1", "saved", "new")
    ]
    assert json.loads((tmp_path / "1/wip/waiting.2024").read_text()) == checkpoint(
        "saved", "new"
    )
    assert {key: (tmp_path / "1" / key).read_text() for key in untouched} == untouched
    obsolete_df = backfill.find_obsolete_checkpoints(
        list_buckets(spark, str(tmp_path)), layout
    )
    assert collect_sorted_rows(obsolete_df, "object_key") == [
        ("wip/resumed.2024",),
        ("wip/unreadable.2024",),
    ]

    before = read_all_files(tmp_path)
    rerun_report = backfill.backfill_bucket(
        units(spark, *CIRCUITS), source, str(tmp_path), layout
    )
    assert rerun_report.filter("'written' IN (laps_status, tyres_status)").isEmpty()
    assert read_all_files(tmp_path) == before


def test_ingestion_skips_landed_objects_and_resumes_from_bucket_checkpoints(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **make_race_logs())
    buckets = tmp_path / "buckets"
    checkpoints = {
        "bronze/laps/checkpoints/resumed/2024_checkpoint.json": checkpoint("saved")
    }
    write_bucket_objects(
        buckets / "1", {"bronze/acme/runden/2024/done/runden.json": "", **checkpoints}
    )

    options = f"--data {data_dir} --lake {tmp_path}/lake --buckets {buckets} --aliases runden=laps --datasets laps"
    cli.main(["ingest", *options.split()], spark)
    report = load_table(spark, f"{tmp_path}/lake", "ingest_report")
    assert collect_sorted_rows(
        report.filter("status = 'already_landed'"), "circuit_id"
    ) == [("done",)]

    resumed = ingestion.ingest_laps_from_checkpoints(
        spark, data_dir, bucket_root=str(buckets)
    )
    assert collect_sorted_rows(
        resumed, "circuit_id", "adopted", "status", "timings"
    ) == [("resumed", True, "written", 2)]


def test_provider_file_ingestion_preserves_source_columns(spark, tmp_path):
    exports = {
        (
            "vale",
            "laps",
        ): "Team,LapNumber,Compound,DriverNumber\r\nx,01,nan,007\r\nx,NaN,WET,8\r\nx,2.50,,True\r\n",
        (
            "vale",
            "weather",
        ): 'Time,Date,Wet,"a\\\n1 days 00:01:02.500000,2024-03-10 02:30:00,True,1e3\n',
        ("dune", "laps"): "lapnumber\n1\n",
        ("dune", "weather"): "Time\n",
        ("moor", "laps"): "Driver,Stint\nANA\n",
        ("moor", "weather"): "Time\n0 days 00:00",
    }
    circuit_ids = ("vale", "dune", "moor")
    data_dir = write_tables(
        tmp_path / "data",
        watchlist=[{"series_id": 1, "circuit_id": name} for name in circuit_ids],
        session_meta=[session(circuit_id=name) for name in circuit_ids],
        session_files=[
            {**SESSION, "kind": kind, "content": "Driver\nNEW\n"}
            for kind in ("laps", "weather")
        ]
        * 2,
    )
    write_bucket_objects(
        tmp_path / "files/1",
        {f"2024/{name}/R/{kind}.csv": text for (name, kind), text in exports.items()},
    )
    lake = Lake(spark, str(tmp_path / "lake"))

    def read_records(dataset, field):
        return json.loads(lake[dataset].read().first().document)[field]

    report = ingestion.ingest_provider_files(
        spark, data_dir, lake.root, str(tmp_path / "files")
    )
    assert collect_sorted_rows(report, "dataset", *report.columns[3:]) == [
        ("tyres", "dune", "no_tyre_columns", None, None, None, None, None),
        ("tyres", "moor", "unreadable", None, None, None, None, None),
        (
            "tyres",
            "vale",
            "written",
            "DriverNumber,LapNumber,Compound",
            2,
            1,
            "nan",
            None,
        ),
        ("weather", "dune", "no_weather", None, None, None, None, None),
        ("weather", "moor", "unreadable", None, None, None, None, None),
        ("weather", "vale", "written", 'Time,Date,Wet,"a\\', 1, 0, None, 86462.5),
    ]
    tyres = [
        {"DriverNumber": "007", "LapNumber": 1, "Compound": "nan"},
        {"DriverNumber": "True", "LapNumber": 2.5, "Compound": None},
    ]
    assert read_records("tyres", "laps") == tyres
    reading = {
        "Time": 86462.5,
        "Date": "2024-03-10T02:30:00",
        "Wet": True,
        '"a\\': "1e3",
    }
    assert read_records("weather", "weather") == [reading]
    assert collect_sorted_rows(
        load_table(spark, lake.root, "quarantined_files"),
        "circuit_id",
        "kind",
        "content",
    ) == [(*key, text) for key, text in exports.items() if key[0] == "moor"]

    rerun_report = ingestion.ingest_provider_files(spark, data_dir, lake.root)
    assert collect_sorted_rows(rerun_report, "dataset", "status") == [
        ("tyres", "already_landed"),
        ("weather", "written"),
    ]
    assert (read_records("tyres", "laps"), read_records("weather", "weather")) == (
        tyres,
        [{"Driver": "NEW"}],
    )


@pytest.fixture
def own_endpoint(spark):
    # The endpoint and credentials are dummy values.
    settings = {
        "fs.s3a.endpoint": "store.invalid:9000",
        "fs.s3a.endpoint.region": "nowhere-1",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "anyone",
        "fs.s3a.bucket.lake.access.key": "someone",
        "fs.s3a.secret.key": "made-up",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def test_storage_location_uses_session_endpoint_and_credentials(own_endpoint):
    location = StorageLocation.at(own_endpoint, "s3a://lake/raw data/")
    assert location.options == {
        "endpoint_override": "store.invalid:9000",
        "region": "nowhere-1",
        "scheme": "http",
        "force_virtual_addressing": False,
        "access_key": "someone",
        "secret_key": "made-up",
    }
    assert "made-up" not in repr(location)
    filesystem, path = location.open()
    assert (filesystem.type_name, path) == ("s3", "lake/raw data")
