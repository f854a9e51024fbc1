"""Reusable Spark steps for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.sources.folders import StagingFolder
from airtally.sources.workspace import materialize

ID_KEY_COLUMNS = ["has_id", "id"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_IDS = 2_000_000
_MIN_SPLIT_BYTES = 4 << 20


def stored(df: DataFrame, workspace: StagingFolder | None = None) -> DataFrame:
    """Materialize ``df`` in the shared staging folder, and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, workspace)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of ids and flags if it is small, to avoid shuffling text. Triggers a count."""
    return F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids


def non_null_id_key() -> list[Column]:
    """Encode ``doc_id`` as the non-null composite join key ``ID_KEY_COLUMNS``.

    Null ids match in a join on this key and, unlike with a null-safe join, the next step can reuse the shuffle.
    """
    key_columns = (
        F.col("doc_id").isNotNull(),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
    )
    return [column.alias(name) for column, name in zip(key_columns, ID_KEY_COLUMNS)]


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input so small that Spark would read it with fewer tasks than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if _MIN_SPLIT_BYTES // 4 < size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def get_partition_count(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size``, at least one."""
    return max(1, -(-(total_size or 0) // partition_size))
