"""Mix sources to target weights using pivotal sampling (dependent rounding).

For a source with sampling rate ``r``, each document is included ``floor(r)`` times, plus once more
with probability equal to the fractional part. Independent draws would deviate from the target.
Instead, documents are paired and their expected word counts are redistributed, randomly and without bias,
until one of the two is fully included or excluded (Deville and Tillé, 1998; Srinivasan, 2001). Each node of a
reduction tree passes at most one undecided document to its parent, so no task processes more than about
``fan_in`` rows of a source, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.support.arrays import combine_hashes
from airtally.llm.support.steps import (
    ID_KEY_COLUMNS,
    non_null_id_key,
    get_partition_count,
    stored,
)
from airtally.llm.support.texts import WORD_PATTERN, sanitize_text

Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that uses ``weights`` for the listed sources and ``default`` for all others."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        position_columns = {
            "part": F.spark_partition_id(),
            "serial": F.monotonically_increasing_id(),
        }
        sorted_df = stored(
            sources_df.orderBy(F.asc_nulls_last("source")).withColumns(position_columns)
        )
        partition_stats = sorted(
            sorted_df.groupBy("part").agg(F.count("*"), F.min("serial")).collect()
        )
        offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
        for (partition_id, _, min_serial), rows_before in zip(
            partition_stats,
            accumulate((rows for _, rows, _ in partition_stats), initial=0),
        ):
            offsets[partition_id] = (rows_before - min_serial) % len(cycle)
        cycle_index = (F.col("serial") + F.get(F.lit(offsets), "part")) % len(cycle)
        weight = F.get(
            F.lit([float(weight) for weight in cycle]), cycle_index.cast("int")
        )
        return sorted_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix. Requires a ``source`` column.

    The budget, ``budget_share`` times the total word count, is split across sources by weight. Each target
    is capped at ``max_copies`` times the source's word count, and the excess is redistributed. The last
    undecided document of a source is rounded to the nearest whole copy, so the source deviates from its
    target by at most half that document's size.

    Returns per row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies``, and the ``fingerprint`` that ``apply_mix`` uses as a join key.
    Results depend only on the rows and ``seed``, not on row order or partitioning. Null sources and
    ids are treated as ordinary values. Null and empty texts have size 0 and are sampled independently.
    Duplicate rows are sampled individually, and empty input returns an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes_df = stored(
        docs.select(
            "doc_id",
            _source(),
            word_count.alias("size"),
            _fingerprint().alias("fingerprint"),
        )
    )
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources_df = stored(weighting(stored(totals_df)))
    targets_df = _with_source_targets(
        sources_df, budget_share, max_copies
    ).withColumnRenamed("source", "of_source")

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    hash_key = F.xxhash64("fingerprint", F.lit(seed))
    is_sampled_empty = (F.col("size") == 0) & (
        F.shiftrightunsigned(hash_key, 11) / 2.0**53 < rate % 1
    )
    n_leaves = F.ceil(F.col("n_docs") / fan_in)
    candidates_df = doc_sizes_df.join(
        targets_df, F.col("source").eqNullSafe(F.col("of_source"))
    ).select(
        *doc_sizes_df.columns,
        "source_size",
        "target",
        (F.floor(rate) + is_sampled_empty.cast("long")).alias("certain"),
        (F.col("size") * (rate % 1)).alias("mass"),
        hash_key.alias("key"),
        F.pmod(hash_key, n_leaves).alias("node"),
    )
    max_source_docs = sources_df.agg(F.max("n_docs")).first()[0]
    rounded_df = _reduce_tree(
        candidates_df, get_partition_count(max_source_docs, fan_in), fan_in
    )
    copies = F.col("certain") + (2 * F.col("mass") > F.col("size")).cast("long")
    return rounded_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "fingerprint",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to the copy counts in ``plan``. Copies keep their ``doc_id``.

    Rows with the same id, source and text are deduplicated to one arbitrary row and their counts are summed.
    """
    join_keys = [*ID_KEY_COLUMNS, "fingerprint"]
    keyed_df = docs.select(
        *non_null_id_key(),
        _fingerprint().alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    copies_df = (
        plan.where("copies > 0")
        .groupBy(*non_null_id_key(), "fingerprint")
        .agg(F.sum("copies").alias("copies"))
    )
    selected_df = keyed_df.dropDuplicates(join_keys).join(copies_df, join_keys)
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _fingerprint() -> Column:
    return F.xxhash64(
        "doc_id", _source(), F.col("text").isNull(), F.col("text").cast("string")
    )


def _with_source_targets(
    sources_df: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    max_words = F.col("source_size").cast("double") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_estimate


def _reduce_tree(candidates_df: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Apply pivotal rounding per node and pass undecided rows to the parent, up to one root per source."""
    is_undecided = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    decided_dfs = []
    while True:
        level_df = stored(
            candidates_df.groupBy("source", "node").applyInArrow(
                _round_node, candidates_df.schema
            )
        )
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, decided_dfs, level_df)
        decided_dfs.append(level_df.where(~is_undecided))
        candidates_df = level_df.where(is_undecided).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        n_nodes = get_partition_count(n_nodes, fan_in)


def _round_node(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("key", "ascending"), ("mass", "ascending")])
    masses = pivotal_rounding(
        rows["size"].to_numpy(),
        rows["mass"].to_numpy(),
        rows["key"].to_numpy().view(np.uint64),
    )
    return rows.set_column(rows.column_names.index("mass"), "mass", pa.array(masses))


def pivotal_rounding(
    sizes: np.ndarray, masses: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Round all but at most one mass to 0 or its size, preserving the total and each expected value.

    ``keys`` are hashes of the items and are the only source of randomness.
    """
    masses = masses.astype(float)
    while len(undecided := np.flatnonzero((masses > 0) & (masses < sizes))) > 1:
        first, second = undecided[:-1:2], undecided[1::2]
        pair_mass = masses[first] + masses[second]
        first_max = np.minimum(pair_mass, sizes[first])
        second_max = np.minimum(pair_mass, sizes[second])
        first_min = pair_mass - second_max
        draws = (
            combine_hashes(keys[first] + first.view(np.uint64), keys[second]) >> 11
        ) / 2.0**53
        increase_first = draws * (first_max - first_min) < masses[first] - first_min
        masses[first] = np.where(increase_first, first_max, first_min)
        masses[second] = np.where(increase_first, pair_mass - first_max, second_max)
    return masses
