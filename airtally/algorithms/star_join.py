"""Star join: join a large fact table to several lookups, keeping its shuffles few and its rows narrow."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Lookup = tuple[DataFrame, Sequence[str]]

# Split at most the N largest groups; any group beyond this limit holds no more than 1/N of the rows.
_MAX_SKEWED_GROUPS = 1000

# A hash table cannot spill, so limit the stored lookup bytes from which each task builds one.
_MAX_HASH_JOIN_BYTES = 16 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def prefilter_by_lookup_keys(
    df: DataFrame, lookup: DataFrame, keys: DataFrame
) -> DataFrame:
    """Semi-join to ``keys`` to drop rows that cannot match ``lookup`` before any shuffle.

    Applies only when the keys are small enough to broadcast and the lookup itself is not.
    """
    if fits_broadcast(lookup) or not fits_broadcast(keys):
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Inner-join ``df`` to each lookup on its join key.

    Small lookups are broadcast. Each large lookup would require a shuffle of ``df``, so multiple large
    lookups are first joined to the distinct key combinations, and ``df`` is joined once to the result.
    This helps when the keys are correlated, as they are across all viewers of one airing.
    """
    large_lookups = []
    for lookup, key in lookups:
        if fits_broadcast(lookup):
            df = df.join(F.broadcast(lookup), list(key))
        else:
            large_lookups.append((lookup, list(key)))
    if len(large_lookups) < 2:
        return df.join(*large_lookups[0]) if large_lookups else df

    return df.join(*_combine_lookups(df, large_lookups))


def distinct_join(
    df: DataFrame,
    members: Lookup,
    details: Sequence[Lookup],
    columns: Sequence[Column | str],
    group: str,
    member: str,
    split_above: int = 100_000,
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Inner-join ``df`` to ``members`` and all ``details``, then select ``columns`` and deduplicate.

    ``group`` is a column of ``df`` correlated with the detail join keys, and ``member`` is a column
    of ``members``. ``columns`` must include both, optionally aliased.

    Unless every lookup is broadcast, rows are joined to ``members`` first and then repartitioned by
    group. Detail joins and deduplication run within those partitions, so details are shuffled once per
    group rather than with each row. Groups with more than ``split_above`` rows are salted by member.
    Rows are widest at this stage, so the partition count is raised above the session's setting if
    partitions would otherwise average more than ``rows_per_task`` rows.
    """
    small_lookups = [detail for detail in details if fits_broadcast(detail[0])]
    large_lookups = [detail for detail in details if not fits_broadcast(detail[0])]
    if not large_lookups and fits_broadcast(members[0]):
        return join_lookups(df, *details, members).select(*columns).distinct()

    for lookup, key in small_lookups:
        df = df.join(F.broadcast(lookup), list(key), "left_semi")
    group_hash = F.hash(group)
    row_count, skewed_hashes = _count_with_frequent_values(df, group_hash, split_above)
    num_partitions = max(
        _get_shuffle_partitions(df), math.ceil(row_count / rows_per_task)
    )
    partition_hash = F.when(
        group_hash.isin(skewed_hashes), F.hash(group, member)
    ).otherwise(group_hash)
    joined = _hash_join_if_fits(df, *members).withColumn(
        "_home", F.pmod(partition_hash, num_partitions)
    )
    joined = joined.repartitionById(num_partitions, "_home")
    if large_lookups:
        combined, keys = _combine_lookups(
            df.withColumn("_group", group_hash), large_lookups, "_group"
        )
        all_partition_ids = F.sequence(F.lit(0), F.lit(num_partitions - 1))
        partition_ids = F.when(
            F.col("_group").isin(skewed_hashes), all_partition_ids
        ).otherwise(F.array(F.pmod("_group", num_partitions)))
        combined = combined.withColumn(
            "_home", F.explode(partition_ids)
        ).repartitionById(num_partitions, "_home")
        joined = joined.withColumn("_group", group_hash).join(
            combined.hint("merge"), ["_home", *keys]
        )
    # Including the partition ID in the join and deduplication keys avoids another shuffle.
    return (
        join_lookups(joined, *small_lookups)
        .select("_home", *columns)
        .distinct()
        .drop("_home")
    )


def _combine_lookups(
    df: DataFrame, lookups: Sequence[Lookup], *extra_keys: str
) -> tuple[DataFrame, list[str]]:
    """Join the lookups to the distinct key combinations in ``df``; return the result and its join keys."""
    all_keys = list(
        dict.fromkeys([*extra_keys, *(name for _, key in lookups for name in key)])
    )
    combined = df.select(*all_keys).distinct()
    for lookup, key in lookups:
        combined = combined.join(lookup, list(key))
    return combined, all_keys


def _hash_join_if_fits(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join, using a hash join to avoid sorting or buffering ``df`` if lookup partitions fit in memory."""
    if not fits_broadcast(lookup) and _estimate_size_bytes(
        lookup
    ) <= _MAX_HASH_JOIN_BYTES * _get_shuffle_partitions(df):
        return df.join(lookup.hint("shuffle_hash"), list(key))
    return join_lookups(df, (lookup, key))


def _count_with_frequent_values(
    df: DataFrame, value: Column, threshold: int
) -> tuple[int, list[int]]:
    """Return the row count and the most frequent values that occur more than ``threshold`` times."""
    value_counts = df.groupBy(value.alias("value")).count()
    frequent = value_counts.withColumn(
        "value", F.when(F.col("count") > threshold, F.col("value"))
    )
    # Two rollup rows have a null value: the grand total, which is the largest, and the rare-value subtotal.
    totals = frequent.rollup("value").agg(F.sum("count").alias("size"))
    top_rows = totals.orderBy(F.desc("size")).take(_MAX_SKEWED_GROUPS + 2)
    values = [row.value for row in top_rows if row.value is not None]
    return (top_rows[0].size if top_rows else 0), values[:_MAX_SKEWED_GROUPS]


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
