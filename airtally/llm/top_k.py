"""Exact maximum inner product search with norm-based pruning and SVD partial-sum bounds.

Follows LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017). Candidates are range-partitioned
into blocks by descending norm. Searching the first block gives each query a score threshold, and the
query then probes only the blocks where |q| * |c| can reach it. Queries are bucketed into lanes by the
last block they need, and each block is replicated only to the lanes that probe it. Within a block,
vectors are rotated into the SVD basis; a partial inner product over the leading components, plus the
Cauchy-Schwarz bound on the residual, prunes most pairs. The rest are scored with integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import repartition_for_explode
from airtally.llm.support.arrays import (
    lengths_to_parent_indices,
    ragged_range,
    find_run_starts,
)
from airtally.llm.support.steps import get_partition_count, stored
from airtally.sources.workspace import create_workspace

# Bounds are relaxed by this fraction of |q| * |c|, well above any floating-point rounding error.
_FLOAT_TOLERANCE = 1e-9
_SVD_ENERGY_THRESHOLD = 0.85
_TILE_ROWS = 256
_PAIR_BATCH_SIZE = 16_384
_NORM_STEPS = 256
_LONG_MAX = 2**63 - 1


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null if any is null, non-finite or overflows int64."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**63))
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    lane_rows: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. Self-matches are excluded, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped. Duplicate ids keep
    their smallest vector. Shorter vectors are zero-padded, and scores that overflow int64 are
    clamped. The result is empty if either input is empty. Each task compares about ``lane_rows``
    queries with about ``block_rows`` candidates at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with create_workspace(queries.sparkSession) as workspace:
        queries, candidates = (
            stored(_with_norm(df), workspace) for df in (queries, candidates)
        )
        (n_queries, query_width), (n_candidates, width) = (
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, candidates)
        )
        n_blocks = get_partition_count(n_candidates, block_rows)
        n_lanes = get_partition_count(n_queries, lane_rows)
        basis = _compute_svd_basis(candidates, max(query_width or 1, width or 1))
        partitioned_by_norm = candidates.repartitionByRange(
            n_blocks, F.desc("norm"), "vec_id"
        )
        blocks = stored(
            partitioned_by_norm.withColumn("block", F.spark_partition_id()), workspace
        )

        hash_lane = F.pmod(F.hash("vec_id"), F.lit(n_lanes))
        initial_probes = queries.withColumns(
            {"block": F.lit(0), "lane": hash_lane, "floor": F.lit(float("-inf"))}
        )
        initial_top_k = stored(
            _select_top_k(
                _search_blocks(initial_probes, blocks.where("block = 0"), basis, k), k
            ),
            workspace,
        )
        thresholds = initial_top_k.where(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        pending_queries = (
            queries.join(thresholds, "vec_id", "left")
            .withColumn(
                "floor", F.coalesce(F.col("score").cast("double"), F.lit(float("-inf")))
            )
            .withColumn("last_block", _last_candidate_block(blocks))
            .where("last_block > 0")
        )
        bucketed_queries = repartition_for_explode(
            _assign_query_buckets(stored(pending_queries, workspace), lane_rows),
            "vec_id",
        )
        probes = bucketed_queries.withColumn(
            "block", F.explode(F.sequence(F.lit(1), "last_block"))
        )
        remaining_matches = _search_blocks(probes, blocks, basis, k)
        return stored(
            _select_top_k(initial_top_k.drop("rank").unionByName(remaining_matches), k)
        )


@dataclass(frozen=True)
class _SvdBasis:
    """The candidates' right singular vectors by descending singular value, and the leading component count."""

    rotation: np.ndarray
    leading: int

    def bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading components and residual norm, whose inner products upper-bound the exact ones."""
        rotated = vectors.astype(float) @ self.rotation
        return np.column_stack(
            [
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            ]
        )


def _with_norm(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.where(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _compute_svd_basis(candidates: DataFrame, width: int) -> _SvdBasis:
    """Aggregate the candidates' Gram matrix across partitions and eigendecompose it on the driver."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width).astype(float)
            gram += vectors.T @ vectors
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    gram_entries = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    lower_triangle = np.zeros(width * width)
    lower_triangle[gram_entries["cell"].to_numpy()] = gram_entries["value"].to_numpy()
    eigenvalues, rotation = np.linalg.eigh(lower_triangle.reshape(width, width))
    cum_energy = np.cumsum(np.abs(eigenvalues[::-1]))
    return _SvdBasis(
        rotation[:, ::-1].copy(),
        int(np.searchsorted(cum_energy, _SVD_ENERGY_THRESHOLD * cum_energy[-1])) + 1,
    )


def _last_candidate_block(blocks: DataFrame) -> Column:
    """Return the last block whose norms can reach a query's threshold, using a bounded list of max norms."""
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    stride = get_partition_count(n_blocks, _NORM_STEPS)
    step_norms = dict(
        blocks.groupBy(F.floor(F.col("block") / stride)).agg(F.max("norm")).collect()
    )
    max_norms = np.maximum.accumulate(
        [
            step_norms.get(step, 0.0)
            for step in range(get_partition_count(n_blocks, stride))
        ][::-1]
    )
    eligible_norms = F.filter(
        F.lit(max_norms.tolist()),
        lambda norm: norm * F.col("norm") * (1 + _FLOAT_TOLERANCE) >= F.col("floor"),
    )
    return F.least(F.size(eligible_norms) * stride, F.lit(n_blocks)) - 1


def _assign_query_buckets(queries: DataFrame, lane_rows: int) -> DataFrame:
    """Add a ``lane`` bucket id ordered by ``last_block``, which has at most ``_NORM_STEPS`` distinct values."""
    histogram = queries.groupBy("last_block").count().toArrow().sort_by("last_block")
    histogram = queries.sparkSession.createDataFrame(
        histogram.append_column("end", pc.cumulative_sum(histogram["count"]))
    )
    position = F.col("end") - 1 - F.pmod(F.xxhash64("vec_id"), F.col("count"))
    return queries.join(F.broadcast(histogram), "last_block").withColumn(
        "lane", F.floor(position / lane_rows)
    )


def _search_blocks(
    probes: DataFrame, blocks: DataFrame, basis: _SvdBasis, k: int
) -> DataFrame:
    """Cogroup queries and candidates by block and lane, and find each query's top ``k`` within each group."""
    group_keys = ("block", "lane")
    queries = probes.select("vec_id", "vector", "norm", "floor", *group_keys)
    block_lanes = probes.select("block", F.col("lane").alias("visitor")).distinct()
    candidates = blocks.join(block_lanes, "block").withColumnRenamed("visitor", "lane")
    cogrouped = (
        repartition_for_explode(queries, *group_keys)
        .groupBy(*group_keys)
        .cogroup(repartition_for_explode(candidates, *group_keys).groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(
        lambda lane, block: _search_block(lane, block, basis, k),
        "query_id long, vec_id long, score long",
    )


def _search_block(
    lane: pa.Table, block: pa.Table, basis: _SvdBasis, k: int
) -> pa.Table:
    block = block.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    query_ids, query_norms, thresholds = (
        lane[name].to_numpy().copy() for name in ("vec_id", "norm", "floor")
    )
    candidate_ids = block["vec_id"].to_numpy()
    candidate_norms = block["norm"].to_numpy()
    queries, candidates = (
        _to_matrix(table["vector"], len(basis.rotation)) for table in (lane, block)
    )
    query_bounds = basis.bounding(queries)

    top_k = np.empty((3, 0), np.int64)
    for tile_start in range(0, len(candidate_ids), _TILE_ROWS):
        norm_bounds = query_norms * candidate_norms[tile_start]
        relaxed_thresholds = thresholds - _FLOAT_TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= relaxed_thresholds)
        if not len(active):
            break
        pair_bounds = (
            query_bounds[active]
            @ basis.bounding(candidates[tile_start : tile_start + _TILE_ROWS]).T
        )
        rows, columns = np.nonzero(pair_bounds >= relaxed_thresholds[active, None])
        for offset in range(0, len(rows), _PAIR_BATCH_SIZE):
            query_idx = active[rows[offset : offset + _PAIR_BATCH_SIZE]]
            candidate_idx = tile_start + columns[offset : offset + _PAIR_BATCH_SIZE]
            scores = _exact_scores(
                queries[query_idx], candidates[candidate_idx], norm_bounds[query_idx]
            )
            is_match = (scores >= thresholds[query_idx]) & (
                query_ids[query_idx] != candidate_ids[candidate_idx]
            )
            top_k = np.hstack(
                [
                    top_k,
                    np.stack([query_idx, candidate_ids[candidate_idx], scores])[
                        :, is_match
                    ],
                ]
            )
        top_k, ranks = _sort_and_rank_matches(top_k)
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_scores(
    left: np.ndarray, right: np.ndarray, norm_bounds: np.ndarray
) -> np.ndarray:
    scores = np.einsum("ij,ij->i", left, right)
    for pair in np.flatnonzero(norm_bounds > 2.0**62):
        scores[pair] = max(
            -_LONG_MAX,
            min(_LONG_MAX, left[pair].astype(object) @ right[pair].astype(object)),
        )
    return scores


def _sort_and_rank_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort (query, id, score) columns by query and descending score; also return 0-based per-query ranks."""
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    return matches, ragged_range(
        0, np.diff(find_run_starts(matches[0]), append=matches.shape[1])
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    if len(vectors):
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix[lengths_to_parent_indices(lengths), ragged_range(0, lengths)] = (
            pc.list_flatten(vectors).to_numpy()
        )
    return matrix
