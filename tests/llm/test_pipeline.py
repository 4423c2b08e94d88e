from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)
LEAKS = range(150, 155)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with low-quality, duplicate and contaminated documents, and return its path."""
    rng = random.Random(12)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30)
    docs = [(i, generate_text(rng, rng.randint(900, 1500))) for i in CLEAN]
    docs += [(i, generate_text(rng, 200).replace(" ", "### ")) for i in JUNK]
    docs += [(i, docs[i % 3][1] + " coda" * (i % 2)) for i in COPIES]
    docs += [
        (i, f"{generate_text(rng, 500)} {benchmark_text} {generate_text(rng, 500)}")
        for i in LEAKS
    ] + make_edge_case_docs()
    sources = [("a", "b", None)[(i or 0) % 3] for i, _ in docs]
    make_docs_df(spark, docs, source=sources).write.parquet(f"{path}/documents.parquet")
    make_docs_df(spark, [(1, benchmark_text)], "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = [(i, int(i in CLEAN)) for i in range(0, 140, 2)]
    spark.createDataFrame(labels, "doc_id LONG, quality INT").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_docs_and_run_chains_stages(
    spark, folder, tmp_path
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.filter("doc_id BETWEEN 0 AND 999").collect()
        )

    assert ids_by_stage["quality"] == Counter([*CLEAN, *COPIES, *LEAKS])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN, *LEAKS])
    assert ids_by_stage["decontamination"] == Counter(CLEAN)
    count_a, count_b, count_null = (
        sum(ids_by_stage["mixing"][i] for i in CLEAN[offset::3]) for offset in range(3)
    )
    assert count_a > count_b > count_null
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert collect_row_counts(
        corpus_pipeline.run(spark, folder), "*"
    ) == collect_row_counts(docs_df, "*")


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def run_pipeline(first_filter, second_filter):
        stages = [
            ("first", lambda _, df, __: df.filter(first_filter)),
            ("second", lambda _, df, __: df.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
        )

    failing_filter = "raise_error('lost') IS NULL"
    with pytest.raises(SparkRuntimeException, match="lost"):
        run_pipeline("doc_id BETWEEN 0 AND 5", failing_filter)
    assert (
        run_pipeline(failing_filter, "doc_id % 2 = 0")
        == run_pipeline(failing_filter, failing_filter)
        == [0, 2, 4]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, folder, name, stage):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id = 123456"
    )
    assert stage(spark, empty_df, folder).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_joining_results_to_documents_avoids_second_shuffle(spark, folder, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        stage(session, session.read.parquet(f"{folder}/documents.parquet"), folder)
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
