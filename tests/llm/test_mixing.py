"""Test source mixing for exact targets, unbiased rounding, and sampled totals within tolerance."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.mixing import (
    apply_mix,
    fixed_weights,
    pivotal_rounding,
    plan_mix,
    round_robin_weights,
)
from airtally.llm.support.arrays import mix64
from tests.llm.corpora import make_corpus_df, make_edge_case_rows


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, sampling_rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3 for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_mixes_skewed_sources_and_edge_cases_with_low_fan_in(spark):
    sources = ["hot"] * 6 + ["Z", "é", "b", None]
    rows = [
        *(
            (doc_id, "w " * (1 + doc_id % 37), sources[doc_id % 10])
            for doc_id in range(2000)
        ),
        *((*row, "odd") for row in make_edge_case_rows(5000)),
        (6000, "a b", "tiny"),
        (6001, None, "wordless"),
    ]
    docs = make_corpus_df(spark, rows, "source")
    plan_df = plan_mix(docs, round_robin_weights((1, 2, 3)), fan_in=16)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows)
    assert_meets_targets(plan_rows)

    reordered_df = make_corpus_df(spark, rows[::-1], "source").repartition(5)
    assert Counter(
        plan_mix(reordered_df, round_robin_weights((1, 2, 3)), fan_in=16).collect()
    ) == Counter(plan_rows)

    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.dtypes == docs.dtypes
    expected = Counter(
        (row.doc_id, row.size) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, len((row.text or "").split())) for row in mixed_df.collect()
        )
        == expected
    )


def test_fixed_weights_with_reduced_budget(spark):
    docs = make_corpus_df(
        spark, [(doc_id, "w", "abc"[doc_id % 3]) for doc_id in range(300)], "source"
    )
    plan_df = plan_mix(docs, fixed_weights({"a": 1, "b": 4}), budget_share=0.5)
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "a": 30,
        "b": 120,
        "c": 0,
    }


def test_pivotal_rounding_preserves_sum_and_inclusion_probabilities():
    sizes = np.array([1, 5, 20, 3, 8, 2, 9])
    probabilities = np.array([0.2, 0.5, 0.1, 0.9, 0.35, 1.0, 0.0])
    keys = mix64(np.arange(7 * 4000, dtype=np.uint64)).reshape(-1, 7)
    outcomes = np.array(
        [pivotal_rounding(sizes, sizes * probabilities, row) for row in keys]
    )
    np.testing.assert_allclose(outcomes.sum(axis=1), sizes @ probabilities)
    assert ((outcomes > 0) & (outcomes < sizes)).sum(axis=1).max() == 1
    np.testing.assert_allclose(outcomes.mean(axis=0) / sizes, probabilities, atol=0.03)


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [], "source")
    assert (
        apply_mix(docs, plan_mix(docs, round_robin_weights((1, 2, 3)))).collect() == []
    )


def test_source_mix_query_meets_targets(spark, sample_dir):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    assert_meets_targets(plan_rows)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
