"""Distributed prefix doubling (Manber and Myers, 1993) on run-length encoded ranks.

The rank of a position is the earliest position with the same prefix. Within both duplicated and
first-seen text, the rank increments with the position, so ranks are stored as runs: from ``position``
to the next run of the same ``stretch``, the rank is the position minus ``shift``. First occurrences
have shift 0.

Each iteration pairs a position's rank with the rank ``offset`` bytes ahead, sorts equal pairs by
position, and assigns the earliest position as their new rank. Every position is ranked in every
iteration, but each run takes only one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.llm.support.steps import stored
from airtally.sources.folders import StagingFolder

# Ranks are sorted in cells of this size, so any subset of a cell fits in a positive 64-bit mask.
_BITS_PER_CELL = 62


def find_repeated_positions(
    runs: DataFrame, depth: int, target_depth: int, workspace: StagingFolder
) -> DataFrame:
    """Run prefix doubling from ``depth`` to ``target_depth`` bytes, stopping early if every prefix is unique.

    Returns ``stretch``, ``position`` and ``stop`` for the runs whose prefixes also occur earlier.
    """
    while depth < target_depth:
        offset = min(depth, target_depth - depth)
        depth += offset
        pairs = stored(_build_rank_pairs(runs, offset, depth), workspace)
        runs = _rerank_pairs(pairs)
        if pairs.isEmpty():
            break
    return (
        runs.withColumn("stop", _run_end(target_depth))
        .where("shift > 0")
        .select("stretch", "position", "stop")
    )


def _segment_window():
    return Window.partitionBy("stretch").orderBy("position")


def _run_end(depth: int) -> Column:
    """Return a run's exclusive end: the next run's start, or where fewer than ``depth`` bytes of the segment remain."""
    return F.least(
        F.lead("position").over(_segment_window()), F.col("stretch_end") - depth + 1
    )


def _build_rank_pairs(runs: DataFrame, offset: int, depth: int) -> DataFrame:
    """Build runs over which both the ``head`` shift and the ``tail`` shift ``offset`` bytes ahead are constant.

    Segments in which every prefix is a first occurrence are fully resolved and are dropped.
    """
    merged_runs = runs.withColumn(
        "before", F.lag("shift").over(_segment_window())
    ).where("NOT shift <=> before")
    head_tail_rows = F.stack(
        F.lit(2),
        "position",
        "shift",
        F.lit(None),
        F.col("position") - offset,
        F.lit(None),
        "shift",
    ).alias("position", "head", "tail")
    fill_window = _segment_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_no_repeats = F.expr(
        f"head = 0 AND tail = 0 AND position = stretch AND stop = stretch_end - {depth} + 1"
    )
    return (
        merged_runs.select("stretch", "stretch_end", head_tail_rows)
        .withColumns(
            {
                "stop": _run_end(depth),
                **{
                    name: F.last(name, True).over(fill_window)
                    for name in ("head", "tail")
                },
            }
        )
        .where(F.expr("stretch <= position AND position < stop") & ~has_no_repeats)
    )


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Set each position's rank to the earliest position with the same rank pair.

    If both shifts are equal, the head rank is unchanged. Any other pair is keyed by its head rank and
    the ``gap`` between the shifts; among equal pairs, the one with the smallest head shift is earliest.
    """
    unchanged_runs = pairs.where("head = tail").selectExpr(
        "stretch", "stretch_end", "position", "head AS shift"
    )
    cells = (
        pairs.where("head <> tail")
        .selectExpr(
            "*",
            f"explode(sequence((position - head) DIV {_BITS_PER_CELL}, (stop - 1 - head) DIV {_BITS_PER_CELL})) AS cell",
        )
        .selectExpr(
            "*", "head - tail AS gap", f"cell * {_BITS_PER_CELL} + head AS base"
        )
        .withColumn(
            "mask",
            _low_bits_mask(F.col("stop") - F.col("base"))
            - _low_bits_mask(F.col("position") - F.col("base")),
        )
    )
    preceding_window = (
        Window.partitionBy("cell", "gap")
        .orderBy("earliest", "mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_mask = F.coalesce(F.bit_or("mask").over(preceding_window), F.lit(0))
    first_occurrences = (
        cells.groupBy("cell", "gap", "mask")
        .agg(F.min("head").alias("earliest"))
        .select(
            "cell",
            "gap",
            "earliest",
            F.col("mask").bitwiseAND(F.bitwise_not(seen_mask)).alias("fresh"),
        )
        .where("fresh <> 0")
    )
    reranked_runs = (
        join_summary(cells, first_occurrences, ["cell", "gap"])
        .where("mask & fresh <> 0")
        .withColumn(
            "bit",
            F.explode(
                _set_bit_positions(F.expr("mask & fresh & ~shiftleft(mask & fresh, 1)"))
            ),
        )
        .selectExpr(
            "stretch",
            "stretch_end",
            "base + bit AS position",
            "head - earliest AS shift",
        )
    )
    return unchanged_runs.unionByName(reranked_runs)


def _low_bits_mask(n_bits: Column) -> Column:
    clamped_bits = F.least(F.greatest(n_bits, F.lit(0)), F.lit(_BITS_PER_CELL)).cast(
        "int"
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), clamped_bits) - 1


def _set_bit_positions(mask: Column) -> Column:
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(_BITS_PER_CELL - 1)),
        lambda bit: F.getbit(mask, bit) == 1,
    )
    return F.when(F.bit_count(mask) == 1, F.array(F.bit_count(mask - 1))).otherwise(
        positions
    )
