"""Test the pruned top-k inner-product search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.definitions import definition
from airtally.llm import queries, top_k
from airtally.llm.top_k import quantize_vector, top_inner_products
from tests.comparison import assert_matches_sql
from tests.llm.corpora import CONFLICTING_COLUMNS

LONG_MAX = 2**63 - 1


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors_df.withColumns(
        {
            name: F.lit("clash")
            for name in (*CONFLICTING_COLUMNS, "norm", "floor", "lane")
        }
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    def get_valid_vectors(rows):
        non_null = [
            (vector, vec_id)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or ()))
        ]
        return {vec_id: vector for vector, vec_id in sorted(non_null, reverse=True)}

    def score(left, right):
        return max(-LONG_MAX, min(LONG_MAX, sum(a * b for a, b in zip(left, right))))

    results = []
    candidates = get_valid_vectors(candidate_rows)
    for query_id, query in get_valid_vectors(query_rows).items():
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def generate_skewed_vectors(count):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(count, 8)) * np.arange(1, 9) * rng.lognormal(size=(count, 1))
    ).astype(int)


def test_matches_brute_force_across_partitions_with_ties_and_edge_cases(spark):
    rows = [
        *enumerate(generate_skewed_vectors(700).tolist()),
        *((vec_id, [9] * 8) for vec_id in range(700, 1050)),
        *[
            (2000, [0] * 8),
            (2007, []),
            (2014, [5, -5]),
            (2021, None),
            (2028, [1, None]),
            (None, [99] * 8),
        ],
        *[
            (2035, [3] * 8),
            (2035, [3] * 8),
            (2035, [70] * 8),
            (2042, [0] * 8 + [2**40]),
            (2049, [0] * 8 + [2**41]),
        ],
    ]
    query_rows = [row for row in rows if (row[0] or 0) % 7 == 0]
    result_df = top_inner_products(
        table(spark, query_rows), table(spark, rows), k=4, block_rows=300, lane_rows=60
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, rows, 4
    )


def test_fewer_than_k_candidates_with_all_negative_scores(spark):
    rows = [(1, [5, 5]), (2, [-9, -9]), (3, [-1, 0])]
    result_df = top_inner_products(
        table(spark, rows[:1]), table(spark, rows), k=5, block_rows=1
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 3, -5), (1, 2, 2, -90)]


@pytest.mark.parametrize("asking", [[], [(1, [1])]])
def test_empty_input_returns_no_rows(spark, asking):
    assert (
        top_inner_products(table(spark, asking), table(spark, []), k=3).collect() == []
    )


def test_bounds_prune_most_exact_score_computations(spark, monkeypatch):
    df = top_k._with_norm(
        table(spark, list(enumerate(generate_skewed_vectors(5000).tolist())))
    )
    query_df = df.where("vec_id < 50").withColumn("floor", F.lit(-np.inf))
    counts = []
    original = top_k._exact_scores
    basis = top_k._compute_svd_basis(df, 8)
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: counts.append(len(args[0])) or original(*args),
    )
    top_k._search_block(query_df.toArrow(), df.toArrow(), basis, k=5)
    assert sum(counts) < 0.1 * 50 * 5000


def test_low_norm_blocks_are_sent_only_to_query_partition_that_needs_them(
    spark, monkeypatch
):
    rows = [
        (vec_id, [1000 + vec_id if vec_id < 20 else 1 + vec_id % 9, 0])
        for vec_id in range(500)
    ]
    query_rows = [*rows[:79], (900, [0, 1])]
    rows_searched = spark.sparkContext.accumulator(0)
    original_search = top_k._search_block

    def count_and_search(query_partition, block, basis, k):
        rows_searched.add(len(block))
        return original_search(query_partition, block, basis, k)

    monkeypatch.setattr(top_k, "_search_block", count_and_search)
    result_df = top_inner_products(
        table(spark, query_rows), table(spark, rows), k=3, block_rows=50, lane_rows=10
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, rows, 3
    )
    assert len(rows) < rows_searched.value < 2 * len(rows)


def test_searches_every_block_regardless_of_partition_count(spark, monkeypatch):
    rows = [(vec_id, [1 + vec_id, 0]) for vec_id in range(60)]
    query_rows = [(100, [-1, 0])]
    df_class = type(table(spark, rows))
    original = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, count, *cols: original(df, count + 5, *cols),
    )
    result_df = top_inner_products(table(spark, query_rows), table(spark, rows), k=3)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, rows, 3
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [None], [1e30], None, []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [
        row[0] for row in df.select(quantize_vector(F.col("v"), 256)).collect()
    ] == [[128, -1], *[None] * 5, []]


def test_nearest_embeddings_query_matches_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert (
        assert_matches_sql(result_df, definition("nearest_embeddings"), sample_dir) > 0
    )
