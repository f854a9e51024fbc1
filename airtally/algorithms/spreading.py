"""Skew mitigation: distribute hot keys and small but expensive inputs across the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a ``summary`` aggregated by that key."""
    return rows.join(enable_skew_join(summary, key), list(key), how)


def enable_skew_join(summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows with a plan that lets Spark split skewed partitions in a join on ``key``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
    side just aggregated by the join key is not shuffled again, so the hot key would stay in one task.
    Wrapping the key in a no-op expression forces another shuffle of that small side.
    """
    return summary.withColumns({name: F.greatest(name, name) for name in key})


def repartition_for_explode(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions before a step with high fan-out.

    Spark sizes tasks by input bytes, so it would otherwise run that step with too little parallelism.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def except_all(
    rows: DataFrame, other: DataFrame, copies_per_chunk: int = 10_000
) -> DataFrame:
    """Compute ``DataFrame.exceptAll`` without generating all duplicates of a row in a single task."""
    columns = rows.columns
    signed = rows.withColumn("_sign", F.lit(1)).union(other.select(*columns, F.lit(-1)))
    chunks = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_copies"))
        .where(F.col("_copies") > 0)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), "_copies", F.lit(copies_per_chunk))),
        )
    )
    chunk_end = F.least(F.col("_first") + copies_per_chunk - 1, "_copies")
    replicated = repartition_for_explode(chunks, *columns, "_first").withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    )
    return replicated.select(*columns)
