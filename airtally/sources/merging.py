"""Merge a batch of rows into a table, touching only the affected partitions.

The table's partition columns must be determined by its key, so that a row and its update land in
the same partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import except_all
from airtally.algorithms.star_join import fits_broadcast
from airtally.sources.table import Part, Snapshot, Table
from airtally.sources.workspace import cached, measured

# Compact a partition once this many writes have appended to it.
COMPACT_AT = 16


def get_affected_parts(table: Table, base: Snapshot, df: DataFrame) -> list[Part]:
    """Return the parts of ``base`` whose partition values appear in ``df``."""
    if not base.parts or not table.partition_by:
        return list(base.parts)
    affected_partitions = {
        tuple(row) for row in df.select(*table.partition_by).distinct().collect()
    }
    return base.where(lambda part: tuple(part.values.values()) in affected_partitions)


def filter_to_key_range(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``existing_df`` to the batch's min/max range of ``key``.

    When keys increase over time, file statistics let the scan skip older files.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return existing_df.where(F.col(key).between(min_key, max_key))


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``, treating nulls as equal."""
    other_keys_df = other_df.select(
        *(F.col(name).alias(f"other_{name}") for name in key)
    )
    join_conditions = [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in key]
    return df.join(other_keys_df, join_conditions, "left_anti")


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys_df`` and unmatched rows, which a merge only needs to copy."""
    return df.join(keys_df, keys_df.columns, "left_semi"), df.join(
        keys_df, keys_df.columns, "left_anti"
    )


def append_new_rows(table: Table, df: DataFrame, compact_at: int = 64) -> None:
    """Idempotently append the rows of ``df`` that are not in the table. ``df`` must be deduplicated.

    A small batch is rebalanced into a few files; a large one keeps its partitioning. Every append adds
    parts, so the affected parts are compacted once a batch touches at least ``compact_at`` of them.
    """
    base = table.snapshot()
    with cached(df):
        affected_parts = get_affected_parts(table, base, df)
        existing_df = table.read(affected_parts)
        with _find_new_rows(df, existing_df) as new_df:
            if len(affected_parts) < compact_at:
                is_small = fits_broadcast(df.select(_row_hash(existing_df)))
                table.commit(base, add=table.stage(new_df, regroup=is_small))
            else:
                table.commit(
                    base,
                    add=table.stage(new_df.unionByName(existing_df)),
                    drop=affected_parts,
                )


@contextmanager
def _find_new_rows(df: DataFrame, existing_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of ``df`` that are not in ``existing_df``, for use within the ``with`` block.

    Row hashes are compared first. Full rows are shuffled and compared only when their hash appears
    on both sides, unless there are too many common hashes to broadcast.
    """
    if fits_broadcast(existing_df):
        yield null_safe_anti_join(df, existing_df, existing_df.columns)
        return
    row_hash = _row_hash(existing_df)
    existing_hashes, batch_hashes = (
        side_df.select(row_hash.alias("row_hash")) for side_df in (existing_df, df)
    )
    with measured(
        existing_hashes.join(batch_hashes, "row_hash", "left_semi")
    ) as common_hashes:

        def join_on_hash(side_df: DataFrame, how: str) -> DataFrame:
            return side_df.join(
                F.broadcast(common_hashes), row_hash == F.col("row_hash"), how
            )

        if fits_broadcast(common_hashes):
            collisions_df = null_safe_anti_join(
                join_on_hash(df, "left_semi"),
                join_on_hash(existing_df, "left_semi"),
                existing_df.columns,
            )
            yield join_on_hash(df, "left_anti").unionByName(collisions_df)
        else:
            yield null_safe_anti_join(df, existing_df, existing_df.columns)


def _row_hash(df: DataFrame) -> Column:
    """Build a hash expression over all columns of ``df``, casting each to its type in ``df``."""
    return F.xxhash64(*(F.col(name).cast(dtype) for name, dtype in df.dtypes))


def merge(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    progress: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(their rows, updates_df)``."""
    base = table.snapshot()
    with cached(updates_df):
        affected_parts = get_affected_parts(table, base, updates_df)
        merged_parts = table.stage(merge_fn(table.read(affected_parts), updates_df))
    table.commit(base, add=merged_parts, drop=affected_parts, progress=progress)


def upsert(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Insert the rows of ``df``, replacing existing rows with the same key."""
    merge(
        table,
        df,
        lambda existing_df, new_df: null_safe_anti_join(
            existing_df, new_df, key
        ).unionByName(new_df),
    )


def append_missing_occurrences(table: Table, df: DataFrame) -> None:
    """Idempotently append rows so that each occurs in the table at least as many times as in ``df``."""
    merge(
        table,
        df,
        lambda existing_df, new_df: existing_df.unionByName(
            except_all(new_df, existing_df)
        ),
    )


def compact(
    table: Table, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Rewrite each partition with at least ``COMPACT_AT`` parts as one part, applying ``reduce_fn`` to its rows."""
    base = table.snapshot()
    part_counts = Counter(tuple(part.values.values()) for part in base.parts)
    if parts_to_compact := base.where(
        lambda part: part_counts[tuple(part.values.values())] >= COMPACT_AT
    ):
        table.commit(
            base,
            add=table.stage(reduce_fn(table.read(parts_to_compact))),
            drop=parts_to_compact,
        )
