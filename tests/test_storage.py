from __future__ import annotations

import json
import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from racelake import Lake, Tables
from racelake.runtime import materialize, resolve_output_dir, get_scratch_root
from racelake.sources import commits, files
from racelake.sources.buckets import read_buckets
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.lake import DocumentStore, DocumentMetrics
from racelake.sources.objects import (
    scan_bronze_documents,
    filter_document_objects,
    normalize_object_keys,
)
from racelake.sources.scratch import ScratchDirectory
from racelake.sources.tables import UNIT_SCHEMA
from racelake.sources.warehouse import load_table, save_table
from tests.builders import UNIT, read_all_files, make_df, collect_sorted_rows, units

KEY_VALUE_SCHEMA = "k STRING, v INT"


def make_key_value_df(spark, *rows):
    return make_df(spark, KEY_VALUE_SCHEMA, [{"k": k, "v": v} for k, v in rows])


def documents(spark, **documents_by_circuit):
    rows = [
        {**UNIT, "circuit_id": circuit_id, "document": text}
        for circuit_id, text in documents_by_circuit.items()
    ]
    return make_df(spark, f"{UNIT_SCHEMA}, document STRING", rows)


def crash(*_):
    raise OSError("lost the connection")


def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_others(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    assert table.read().isEmpty()
    table.upsert(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    first_version_df = table.read()
    table.upsert(
        make_key_value_df(spark, ("a", 5), ("d", 6)),
        withdrawn=make_key_value_df(spark, ("a", None), ("b", None)),
    )
    assert collect_sorted_rows(table.read(), "k", "v") == [("a", 5), ("c", 4), ("d", 6)]
    table.upsert(
        make_key_value_df(spark, ("b", 7)),
        withdrawn=make_key_value_df(spark, ("d", None)),
    )
    assert collect_sorted_rows(table.read(), "k", "v") == [("a", 5), ("b", 7), ("c", 4)]
    assert collect_sorted_rows(
        table.lookup(make_key_value_df(spark, ("a", 0), ("c", 0)).select("k")), "k", "v"
    ) == [("a", 5), ("c", 4)]
    assert table.lookup(make_key_value_df(spark).select("k")).isEmpty()
    assert first_version_df.count() == 4


def test_commits_are_compacted_into_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_commits=2)
    for n in range(4):
        table.upsert(make_key_value_df(spark, ("same", n), (f"own {n}", n)))
    assert collect_sorted_rows(table.read(), "k", "v") == [
        *((f"own {n}", n) for n in range(4)),
        ("same", 3),
    ]
    superseded_dirs = table.superseded_folders()
    assert len(superseded_dirs) == 3
    assert not any(
        directory in path
        for directory in superseded_dirs
        for path in table.read().inputFiles()
    )


def test_commit_log_append_does_not_list_full_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_MARKERS_PER_GROUP", 10)
    log = commits.CommitLog(spark, str(tmp_path))
    commit_dirs = [f"{tmp_path}/commit=0000000000-ungrouped"]
    files.create_marker(spark, f"{tmp_path}/_commits/0000000000-ungrouped")
    for _ in range(99):
        log.add(commit_dirs.append)
    # Simulate a writer that crashed after creating the next marker group's directory.
    (tmp_path / "_commits/0000000109").mkdir()
    assert (log.folders(), log.latest(), log.count()) == (
        commit_dirs,
        commit_dirs[-1],
        100,
    )

    listed_names = []
    original_child_names = files.child_names

    def spy_child_names(*args):
        names = original_child_names(*args)
        listed_names.extend(names)
        return names

    monkeypatch.setattr(files, "child_names", spy_child_names)
    log.add(commit_dirs.append)
    assert len(listed_names) < 25
    assert log.folders() == commit_dirs


def test_lake_writes_json_lines_partitioned_by_season(spark, tmp_path):
    document = {"name": 'São "Vale" 🏁', "unknown": [1.0, None]}
    special_chars_id = 'a/b,"document":'
    store = Lake(spark, str(tmp_path))["laps"]
    store.put_documents(
        documents(spark, **{special_chars_id: json.dumps(document, indent=2)})
    )
    [file] = tmp_path.glob("laps/documents/batch=*/season=2024/part-*")
    [line] = file.read_text(encoding="utf-8").splitlines()
    assert json.loads(line)["document"] == document and "🏁" in line
    assert collect_sorted_rows(store.units(), "circuit_id") == [(special_chars_id,)]


def test_put_documents_writes_only_changed_documents(spark, tmp_path):
    store = Lake(spark, str(tmp_path))["weather"]
    store.put_documents(
        documents(spark, vale='{"v":1}', dune='{"v":1}', fjord='{"v":1}')
    )
    files_before = read_all_files(tmp_path)
    store.put_documents(
        documents(spark, vale='{"v":1}'), withdrawn=units(spark, "never landed")
    )
    assert read_all_files(tmp_path) == files_before

    store.put_documents(
        documents(spark, vale='{"v":2}', dune='{"v":1}'),
        withdrawn=units(spark, "fjord"),
    )
    assert collect_sorted_rows(store.read("v INT"), "circuit_id", "document.v") == [
        ("dune", 1),
        ("vale", 2),
    ]
    vale_df = store.read("v INT", units(spark, "vale"))
    assert collect_sorted_rows(vale_df, "document.v") == [(2,)]
    assert len([path for path in vale_df.inputFiles() if "/documents/" in path]) == 1
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("weather/documents/*/*/part-*")
        )
        == 4
    )


def test_compaction_preserves_documents_and_supersedes_old_batches(spark, tmp_path):
    store = Lake(spark, str(tmp_path))["tyres"]
    store.put_documents(
        documents(spark, vale='{"v":1}', dune='"{cut"', moor='{"v":1.10,"flag":"🏁"}')
    )
    store.put_documents(documents(spark, vale='{"v":2}'))
    rows_before = collect_sorted_rows(store.read(), "circuit_id", "document")
    assert store.superseded_folders() == []
    store.compact()
    assert collect_sorted_rows(store.read(), "circuit_id", "document") == rows_before
    store.put_documents(documents(spark, vale='{"v":2}'))
    assert (
        len(store.superseded_folders())
        == len(list(tmp_path.glob("tyres/documents/*"))) - 1
        == 2
    )


def test_small_batches_are_compacted_verbatim_without_rewriting_large_batch(
    spark, tmp_path
):
    def get_active_files():
        return {path for path in store.read().inputFiles() if "/documents/" in path}

    store = DocumentStore(spark, str(tmp_path), max_batches=3)
    store.put_documents(documents(spark, **{f"bulk {n}": "{}" for n in range(9)}))
    large_batch_files = get_active_files()
    store.put_documents(documents(spark, quoted='"{}"', amended='{"v":0}'))
    store.put_documents(documents(spark, amended='{"v":1.10}'))
    latest_df = documents(spark, last='{"v":2}', amended='{"v":1.10}')
    metrics_df = store.put_documents(
        latest_df, figures=DocumentMetrics(None, ["document"])
    )

    assert collect_sorted_rows(metrics_df, "circuit_id", "document") == [
        ("amended", '{"v":1.10}'),
        ("last", '{"v":2}'),
    ]
    assert (
        store.read().count() == 12
        and len(store.superseded_folders()) == 3
        and large_batch_files < get_active_files()
    )
    compacted = [
        row.value.partition(',"document":')[2]
        for row in spark.read.text([*get_active_files() - large_batch_files]).collect()
    ]
    assert sorted(compacted) == ['"{}"}', '{"v":1.10}}', '{"v":2}}']


def test_put_documents_computes_metrics_in_indexing_pass(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    input_df = documents(
        spark,
        vale='{"laps":[{"n":1}]}',
        dune='{"laps":[{"n":1},"junk",{"n":3}]}',
        moor='"{cut"',
    )
    metrics = DocumentMetrics("laps ARRAY<STRUCT<n INT>>", ["document.laps.n"])
    metrics_df = store.put_documents(input_df, figures=metrics)

    assert metrics_df.inputFiles() == []
    expected = [("dune", [1, None, 3]), ("moor", None), ("vale", [1])]
    for result_df in (
        metrics_df,
        store.measure(input_df, metrics),
        store.put_documents(input_df, figures=metrics),
    ):
        assert (
            sorted(map(tuple, result_df.select("circuit_id", "n").collect()))
            == expected
        )


def test_write_that_fails_before_commit_is_not_visible(spark, tmp_path, monkeypatch):
    store = Lake(spark, str(tmp_path))["weather"]
    store.put_documents(documents(spark, vale='{"v":1}'))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_marker", crash)
        store.put_documents(documents(spark, vale='{"v":2}', dune='{"v":2}'))
    assert collect_sorted_rows(store.read(), "circuit_id", "document") == [
        ("vale", '{"v":1}')
    ]
    store.put_documents(documents(spark, vale='{"v":2}'))
    assert collect_sorted_rows(store.read(), "circuit_id", "document") == [
        ("vale", '{"v":2}')
    ]


def test_uncommitted_batch_is_not_visible_after_empty_batch_expires(
    spark, tmp_path, monkeypatch
):
    store = Lake(spark, str(tmp_path))["weather"]
    store.put_documents(documents(spark))
    [expired_dir] = store.superseded_folders()
    shutil.rmtree(expired_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_marker", crash)
        store.put_documents(documents(spark, vale='{"v":1}'))
    assert store.read().isEmpty()


def test_save_table_overwrites_only_covered_partitions(spark, tmp_path):
    def save(*rows, covering=None):
        saved_rows = collect_sorted_rows(
            save_table(
                make_key_value_df(spark, *rows), str(tmp_path), "table", "v", covering
            ),
            "k",
            "v",
        )
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table"), "k", "v")
            == saved_rows
        )
        return saved_rows

    save(("a", 2023), ("b", 2024))
    assert save(("c", 2024), covering=[2024]) == [("a", 2023), ("c", 2024)]

    files_before = read_all_files(tmp_path)
    partition_2023_files = read_all_files(tmp_path / "table/v=2023")
    save(("c", 2024), ("a", 2023))
    assert read_all_files(tmp_path) == files_before
    assert save(("d", 2024), ("a", 2023)) == [("a", 2023), ("d", 2024)]
    assert save(covering=make_key_value_df(spark, ("input", 2024))) == [("a", 2023)]
    assert read_all_files(tmp_path / "table/v=2023") == partition_2023_files
    assert save(("e", 2025)) == [("e", 2025)]


def test_unpartitioned_table_is_fully_overwritten_even_by_empty_input(spark, tmp_path):
    for rows in ([("a", 1), ("b", 2)], [("a", 1)], [("a", 1)], []):
        assert (
            collect_sorted_rows(
                save_table(make_key_value_df(spark, *rows), str(tmp_path), "table"),
                "k",
                "v",
            )
            == rows
        )
        assert (
            collect_sorted_rows(load_table(spark, str(tmp_path), "table"), "k", "v")
            == rows
        )
    assert len(list(tmp_path.glob("_replaced/table-*"))) == 2


def test_failed_overwrite_preserves_existing_table(spark, tmp_path, monkeypatch):
    save_table(make_key_value_df(spark, ("a", 1)), str(tmp_path), "table", "v")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", crash)
        save_table(make_key_value_df(spark, ("b", 1)), str(tmp_path), "table", "v")
    assert collect_sorted_rows(load_table(spark, str(tmp_path), "table"), "k") == [
        ("a",)
    ]
    assert collect_sorted_rows(
        save_table(make_key_value_df(spark, ("b", 1)), str(tmp_path), "table", "v"), "k"
    ) == [("b",)]


def test_scratch_drop_removes_only_given_table_and_rejects_untracked_dataframes(spark):
    scratch = ScratchDirectory(spark, "test")
    first_df = scratch.table(spark.range(3))
    second_df = scratch.table(spark.range(4))
    [*_, file] = first_df.inputFiles()
    scratch.drop(first_df)
    assert not files.exists(spark, file) and second_df.count() == 4
    with pytest.raises(KeyError):
        scratch.drop(spark.read.parquet(*second_df.inputFiles()))


def test_scans_directory_of_multiline_json_objects(spark, tmp_path):
    # The truncated document is synthetic.
    objects = {
        "3/bronze/tyres/2024/são vale/tyres.json": json.dumps(
            {"lap_records": 3, "laps": [{}, {}]}, indent=2
        ),
        "3/bronze/laps/2024/a=b%20/laps.json": '{"Laps": [',
        "3/bronze/laps/checkpoints/2024_checkpoint.json": "{}",
        "4/bronze/calendar/2024/calendar.json": "{}",
        "4/bronze/calendar/2023/calendar.json": "",
        "notes/readme.txt": "not a bucket",
    }
    root = tmp_path / "old lake"
    for key, content in objects.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(content, encoding="utf-8")
    scanned_df = scan_bronze_documents(
        filter_document_objects(read_buckets(spark, str(root)))
    )
    assert collect_sorted_rows(
        scanned_df, "series_id", "circuit_id", "season", "verdict"
    ) == [
        (3, "a=b%20", 2024, "unreadable"),
        (3, "são vale", 2024, "short"),
        (4, None, 2023, "unreadable"),
        (4, None, 2024, "empty"),
    ]


def test_normalize_object_keys_maps_custom_dataset_names(spark):
    keys = [
        "bronze/acme/runden/2024/vale/runden.json",
        "bronze/kal/2023/kal.json",
        "bronze/acme/runden/saved/2024.json",
    ]
    objects_df = make_df(spark, "lake_objects", [{"object_key": key} for key in keys])
    documents_df = filter_document_objects(
        normalize_object_keys(objects_df, {"runden": "laps", "kal": "calendar"})
    )
    assert collect_sorted_rows(documents_df, "dataset", "season", "circuit_id") == [
        ("calendar", 2023, None),
        ("laps", 2024, "vale"),
    ]


def test_missing_path_reads_as_empty_and_other_errors_propagate(spark, tmp_path):
    assert read_buckets(spark, str(tmp_path / "absent")).isEmpty()
    assert Tables(spark, str(tmp_path)).or_empty("lake_objects").isEmpty()
    with pytest.raises(Py4JJavaError):
        read_buckets(spark, "unreachable://bucket")
    with pytest.raises(Py4JJavaError):
        Lake(spark, "unreachable://bucket")["laps"].units()


def test_checkpoints_and_default_outputs_use_scratch_root(spark):
    scratch_root = get_scratch_root(spark)
    assert spark.conf.get("spark.checkpoint.dir", "racelake-") in scratch_root
    assert resolve_output_dir(spark, None, "job").startswith(scratch_root)
    names_before = set(files.child_names(spark, scratch_root))
    materialized_df = materialize(spark.range(3))
    assert any(
        name.startswith("rdd-")
        for name in set(files.child_names(spark, scratch_root)) - names_before
    )
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, folder=None)
        context.getCheckpointDir = lambda: context.folder
        context.setCheckpointDir = partial(setattr, context, "folder")
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    assert Path(get_scratch_root(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn", {}))
