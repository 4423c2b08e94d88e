from __future__ import annotations

import json

import pytest
from pyarrow import fs

from racelake import Lake
from racelake.jobs import ingest, maintenance, publish
from racelake.sources import buckets, objects
from tests.builders import (
    body,
    make_calendar_page,
    read_all_files,
    make_df,
    make_landed_object,
    make_lap_row,
    make_response,
    result,
    make_results_page,
    collect_sorted_rows,
    session,
    make_tables,
    units,
)

# Synthetic, deliberately malformed JSON.
TRUNCATED_JSON = '{\n  "name": "São \\"Vale\\u00e9'


def read_document_texts(spark, root, dataset):
    return dict(
        collect_sorted_rows(
            Lake(spark, str(root))[dataset].read(), "circuit_id", "document"
        )
    )


def test_refresh_upserts_fetched_units_keeps_others_and_is_idempotent(spark, tmp_path):
    old_document = body([{"Results": [result("old")]}])
    sources = make_tables(
        spark,
        lake_objects=[
            make_landed_object("results", "vale", old_document),
            make_landed_object("results", "dune", TRUNCATED_JSON),
            make_landed_object("results", "moor", old_document),
        ],
        calendar_pages=[make_calendar_page("vale", "dune", "fjord")],
        result_pages=[
            make_results_page(result("a"), result("b"), round=race_round)
            for race_round in "13"
        ],
    )
    units_df = units(spark, "vale", "dune", "fjord")
    report_df = maintenance.refresh_race_pages(units_df, sources, str(tmp_path))
    assert collect_sorted_rows(
        report_df, "circuit_id", "action", "records_before", "records_after"
    ) == [
        ("dune", "kept", None, None),
        ("fjord", "inserted", None, 2),
        ("moor", "kept", 1, 1),
        ("vale", "replaced", 1, 2),
    ]
    stored_documents = read_document_texts(spark, tmp_path, "results")
    assert (stored_documents["dune"], json.loads(stored_documents["moor"])) == (
        TRUNCATED_JSON,
        old_document,
    )

    files_before = read_all_files(tmp_path)
    maintenance.refresh_race_pages(units_df, sources, str(tmp_path))
    assert read_all_files(tmp_path) == files_before


def test_repair_rebuilds_only_corrupt_documents_with_source_data(spark, tmp_path):
    valid_document = {"laps": [{"Driver": "OLD"}]}
    sources = make_tables(
        spark,
        lake_objects=[
            make_landed_object("tyres", "vale", {"laps": []}),
            make_landed_object("tyres", "dune", valid_document),
            make_landed_object("tyres", "moor", ""),
        ],
        session_meta=[
            session(circuit_id=circuit_id) for circuit_id in ("vale", "dune", "moor")
        ],
        session_laps=[
            make_lap_row(2, compound="SOFT"),
            make_lap_row(1, compound="HARD"),
            make_lap_row(1, circuit_id="dune"),
        ],
    )
    report_df = maintenance.repair_tyre_documents(sources, str(tmp_path))
    assert collect_sorted_rows(report_df, "circuit_id", "action") == [
        ("dune", "kept"),
        ("moor", "unrepairable"),
        ("vale", "repaired"),
    ]
    stored_documents = read_document_texts(spark, tmp_path, "tyres")
    repaired = json.loads(stored_documents["vale"])
    assert (repaired["grand_prix"], repaired["compounds"]) == ("Vale", ["HARD", "SOFT"])
    assert [record["LapNumber"] for record in repaired["laps"]] == [2, 1]
    assert (json.loads(stored_documents["dune"]), stored_documents["moor"]) == (
        valid_document,
        "",
    )


def test_migration_is_lossless_and_idempotent(spark, tmp_path):
    document = {
        "weather": [{"note": "two  spaces,\na break and 🌧", "big": 10**30}, None],
        "unknown": None,
    }
    rows = [
        make_landed_object("weather", "vale", document),
        make_landed_object("weather", "dune", TRUNCATED_JSON),
        make_landed_object("notes", "vale", {}),
    ]
    for _ in range(2):
        report_df = maintenance.migrate_objects(
            make_df(spark, "lake_objects", rows), str(tmp_path)
        )
        assert collect_sorted_rows(
            report_df, "dataset", "moved", "quarantined", "records"
        ) == [("weather", 1, 1, 2)]
    [part_file] = tmp_path.glob("*/documents/*/*/part-*")
    assert json.loads(part_file.read_text(encoding="utf-8"))["document"] == document
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantined_objects"))
    assert collect_sorted_rows(quarantine_df, "object_key", "content") == [
        (rows[1]["object_key"], TRUNCATED_JSON)
    ]


def test_published_objects_round_trip_and_only_changes_are_uploaded(spark, tmp_path):
    def run_publish(*rows):
        published_df = buckets.publish_objects(
            make_df(spark, "lake_objects", rows), str(tmp_path / "my buckets")
        )
        return [
            action
            for _, action in collect_sorted_rows(published_df, "object_key", "action")
        ]

    first_object = make_landed_object("laps", "dune", TRUNCATED_JSON)
    second_object = make_landed_object("laps", "são vale", {"v": 1})
    assert run_publish(
        first_object, second_object, make_landed_object("laps", "..", {})
    ) == ["refused", "created", "created"]
    updated_object = make_landed_object("laps", "são vale", {"v": 2})
    assert run_publish(first_object, updated_object) == ["unchanged", "replaced"]
    actual = collect_sorted_rows(
        buckets.read_buckets(spark, str(tmp_path / "my buckets")),
        "object_key",
        "content",
    )
    assert actual == [
        (row["object_key"], row["content"]) for row in (first_object, updated_object)
    ]


def test_interrupted_upload_preserves_existing_object(tmp_path, monkeypatch):
    def fail_after_partial_write(filesystem, path, content):
        with filesystem.open_output_stream(path) as stream:
            stream.write(content[:3])
        raise OSError("lost the connection")

    buckets.put_object(fs.LocalFileSystem(), str(tmp_path), "laps.json", b'{"v":1}')
    monkeypatch.setattr(buckets, "_write", fail_after_partial_write)
    with pytest.raises(OSError):
        buckets.put_object(fs.LocalFileSystem(), str(tmp_path), "laps.json", b'{"v":2}')
    assert (tmp_path / "laps.json").read_bytes() == b'{"v":1}'


def test_multi_page_downloads_preserve_all_records_through_publish_and_migration(
    spark, tmp_path
):
    def make_paginated_responses(*pages):
        return [
            make_response(body(races, 3, offset, limit=2, notice="Olá"), offset)
            for offset, races in zip((0, 2), pages)
        ]

    races = [
        {"round": str(n), "Circuit": {"circuitId": circuit_id}}
        for n, circuit_id in enumerate(("vale", "dune", "moor"), 1)
    ]
    results = [result(driver_id) for driver_id in "abc"]
    stops = [{"stop": n, "duration": 23.41} for n in range(3)]
    stop_pages = make_paginated_responses(
        [{"raceName": "Vale", "PitStops": stops[:2]}], [{"PitStops": stops[2:]}]
    )
    sources = make_tables(
        spark,
        calendar_pages=make_paginated_responses(races[:2], races[2:]),
        result_pages=make_paginated_responses(
            [{"Results": results[:2]}], [{"Results": results[2:]}]
        ),
        pit_stop_pages=[
            {**page, "body": page["body"].replace("23.41", "23.410")}
            for page in stop_pages
        ],
    )
    dataset_names = ["calendar", "pit_stops", "results"]
    ingest.ingest_datasets(
        dataset_names, units(spark, "vale"), sources, f"{tmp_path}/lake"
    )
    publish.publish_lake(Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/buckets")

    published_df = buckets.read_buckets(spark, f"{tmp_path}/buckets")
    scanned_df = objects.scan_bronze_documents(
        objects.filter_document_objects(published_df)
    )
    assert collect_sorted_rows(scanned_df, "dataset", "records", "verdict") == [
        (name, 3, "ok") for name in dataset_names
    ]
    migration_report_df = maintenance.migrate_objects(published_df, f"{tmp_path}/copy")
    assert collect_sorted_rows(migration_report_df, "dataset", "records") == [
        (name, 3) for name in dataset_names
    ]
    pit_stops_json = (
        tmp_path / "buckets/1/bronze/pit_stops/2024/vale/pit_stops.json"
    ).read_text(encoding="utf-8")
    assert json.loads(pit_stops_json) == body(
        [{"raceName": "Vale", "PitStops": stops}], total=3, limit=3, notice="Olá"
    )
    assert pit_stops_json.count("23.410") == 3
