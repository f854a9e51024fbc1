"""Assign row numbers within each group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 256


def with_group_row_number(
    df: DataFrame, group_columns: Sequence[str], sort_key: Column, id_column: str
) -> DataFrame:
    """Add ``place``, a zero-based row number within each group, ascending by a low-cardinality ``sort_key``.

    Ties are broken by a deterministic pseudo-random ordering of the unique ``id_column``. Rows are
    numbered within small salted buckets, then offset by the total size of the preceding buckets.
    """
    bucket_keys = [*group_columns, "_order", "_salt"]
    salted = df.withColumns(
        {"_order": sort_key, "_salt": F.pmod(F.xxhash64(id_column), F.lit(_NUM_SALTS))}
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_columns).orderBy("_order", "_salt")
    )
    offsets = (
        salted.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("_start"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(id_column)) - 1
    )
    return salted.join(offsets, bucket_keys).select(
        *df.columns, (F.col("_start") + index_in_bucket).alias("place")
    )
