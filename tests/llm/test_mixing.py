from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from racelake.llm import queries
from racelake.llm.mixing import fit_budget, mix, plan_mix
from tests.llm.corpus import collect_row_counts, make_docs_df, make_edge_case_docs


def collect_source_totals(plan_df):
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals_df.collect()
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(0, 40) | st.integers(0, 9000),
        st.integers(1, 3),
        min_size=1,
        max_size=5,
    ),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(counts_by_size, data):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected_counts = fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )
    assert abs(sizes @ selected_counts - budget) == min_error


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(50, 20_000, 7)
    counts = 10**11 // sizes
    budget = int(sizes @ counts) * 3 // 10 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    np.testing.assert_allclose(selected_counts / counts, 0.3, atol=1e-3)


def test_cycles_weights_and_redistributes_excess_budget(spark):
    word_counts = {"B": 10, "a": 90, "é": 600, None: 100}
    sources = [source for source, count in word_counts.items() for _ in range(count)]
    docs_df = make_docs_df(
        spark, [(i, "w") for i in range(len(sources))], source=sources
    )
    # Sources "B" and null hit the 3x upsampling cap first; redistributing their excess then caps "a" too.
    expected = {"B": (30, 30), "a": (270, 270), "é": (200, 200), None: (300, 300)}
    assert collect_source_totals(plan_mix(docs_df, (5, 2, 1))) == expected
    named_weights_plan_df = plan_mix(
        docs_df, {"a": 1, None: 3, "absent": 9}, share=0.25
    )
    assert collect_source_totals(named_weights_plan_df) == {
        "B": (0, 0),
        "a": (50, 50),
        "é": (0, 0),
        None: (150, 150),
    }


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_docs_df(
        spark, [(i, "w " * (5 + i % 3)) for i in range(9000)], source=["hot"] * 9000
    )
    baseline, repartitioned, reseeded = (
        collect_row_counts(
            plan_mix(df, [1], share=0.5, seed=seed).filter("copies > 0"),
            "doc_id",
            "size",
        )
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert (
        sum(size for _, size in baseline) == sum(size for _, size in reseeded) == 27_000
    )


def test_mix_matches_plan_for_edge_case_docs(spark):
    rng = random.Random(11)
    docs = [(i, "w " * rng.randint(1, 900)) for i in range(40)] + make_edge_case_docs()
    docs_df = make_docs_df(
        spark, docs, source=[("a", "", None)[(i or 0) % 3] for i, _ in docs]
    )
    plan_rows = plan_mix(docs_df, (5, 2, 1)).collect()
    mixed_df = mix(docs_df, (5, 2, 1))
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (i, len((text or "").encode().split())) for i, text in set(docs)
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )


def test_empty_and_blank_corpora(spark):
    assert mix(make_docs_df(spark, [], source=[]), [1]).collect() == []
    assert collect_source_totals(
        plan_mix(make_docs_df(spark, [(1, None), (2, " ")], source=["a", "a"]), [1])
    ) == {"a": (0, 0)}


def test_source_mix_query_meets_every_target(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    source_totals = collect_source_totals(plan_df).values()
    assert sum(target for target, _ in source_totals) == pytest.approx(
        plan_df.agg(F.sum("size")).first()[0]
    )
    assert all(
        abs(target - sampled_size) <= 0.001 * target
        for target, sampled_size in source_totals
    )
    assert plan_df.filter("taken > 3 * size").isEmpty()
