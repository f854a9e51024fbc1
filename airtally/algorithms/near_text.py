"""Fuzzy join on texts within an edit distance of one or two, without comparing all pairs.

Each reference text is split into a fixed number of segments. ``k`` edits affect at most ``k`` of them,
so the text is indexed by one deletion signature for each way of removing ``k`` segments. A query text
generates the corresponding signatures for every length and offset that ``k`` edits allow. Texts that
share a signature agree in most characters, so few candidate pairs reach the exact comparison, and a
common prefix or suffix, such as an industry term in a company name, does not create a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import repartition_for_explode

_NUM_SEGMENTS = 7


def join_on_edit_distance(
    query_df: DataFrame,
    reference_df: DataFrame,
    query_column: str,
    reference_column: str,
    max_distance: int,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on ``group_columns`` and whose texts are within ``max_distance`` edits.

    Both inputs should be deduplicated. The result has their columns plus ``distance``.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    probes = _with_deletion_signatures(
        query_df, query_column, _enumerate_segment_deletions(max_distance, edited=True)
    )
    index = _with_deletion_signatures(
        reference_df,
        reference_column,
        _enumerate_segment_deletions(max_distance, edited=False),
    )
    # Spark's size estimate ignores the exploded rows, so force a sort-merge join to prevent a broadcast.
    return (
        probes.join(index.hint("merge"), [*group_columns, "_remainder"])
        .drop("_remainder")
        .withColumn(
            "distance", F.levenshtein(query_column, reference_column, max_distance)
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _enumerate_segment_deletions(
    max_distance: int, edited: bool
) -> list[tuple[int, int, int, int]]:
    """List the possible deletions: first and last segment, and the cumulative length change after each."""
    length_deltas = (-1, 0, 1) if edited else (0,)
    if max_distance == 1:
        return [
            (segment, segment, 0, delta)
            for segment in range(_NUM_SEGMENTS)
            for delta in length_deltas
        ]
    # Adjacent segments have no text between them, so only their total length change matters.
    return sorted(
        {
            (
                first,
                last,
                first_delta if last > first + 1 else 0,
                first_delta + last_delta,
            )
            for first, last in combinations(range(_NUM_SEGMENTS), 2)
            for first_delta in length_deltas
            for last_delta in length_deltas
        }
    )


def _with_deletion_signatures(
    df: DataFrame, text_column: str, deletions: list[tuple[int, int, int, int]]
) -> DataFrame:
    deletion_columns = ("_first", "_last", "_shift", "_gain")
    first, last, shift, length_delta = map(F.col, deletion_columns)
    text = F.col(text_column)
    reference_length = F.length(text) - length_delta

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * reference_length / _NUM_SEGMENTS).cast("int")

    signature = F.xxhash64(
        reference_length,
        first,
        last,
        F.substr(text, F.lit(1), get_offset(first)),
        F.substr(
            text,
            get_offset(first + 1) + shift + 1,
            get_offset(last) - get_offset(first + 1),
        ),
        F.substr(text, get_offset(last + 1) + length_delta + 1),
    )
    exploded_deletions = F.inline(
        F.expr(f"array({', '.join(f'struct{deletion}' for deletion in deletions)})")
    )
    return (
        repartition_for_explode(df, text_column)
        .select("*", exploded_deletions.alias(*deletion_columns))
        .where(reference_length >= 0)
        .select(*df.columns, signature.alias("_remainder"))
    )
