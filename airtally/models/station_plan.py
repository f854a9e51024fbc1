"""Rank the stations to buy in each market using greedy maximum coverage of subscribers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.members import is_known_key
from airtally.sources.workspace import materialize, create_workspace

_MARKET_KEY = "dma_cd_key"


def plan_stations(tuning_events: DataFrame, picks: int = 8) -> DataFrame:
    """Greedily select up to ``picks`` stations per market by incremental subscriber reach.

    Events are aggregated once to subscriber counts per market and station set; set size is bounded
    by the station line-up. Each iteration then selects the next station for all markets at once.
    """
    workspace = create_workspace(tuning_events.sparkSession)
    audiences = materialize(
        tuning_events.where(
            is_known_key(_MARKET_KEY)
            & is_known_key("stn_key")
            & is_known_key("sbsc_guid_key")
        )
        .groupBy(_MARKET_KEY, "sbsc_guid_key")
        .agg(F.sort_array(F.collect_set("stn_key")).alias("stations"))
        .groupBy(_MARKET_KEY, "stations")
        .count(),
        workspace,
    )
    initial_state = {"chosen": F.array().cast("array<bigint>"), "reached": F.lit(0)}
    unreached = audiences.withColumns(initial_state)
    selections = []
    for rank in range(1, picks + 1):
        selections.append(
            materialize(
                _select_next_station(unreached).withColumn("pick", F.lit(rank)),
                workspace,
            )
        )
        current_state = selections[-1].select(_MARKET_KEY, "chosen", "reached")
        unreached = audiences.join(current_state, _MARKET_KEY).where(
            ~F.arrays_overlap("stations", "chosen")
        )
    return reduce(DataFrame.union, selections).select(
        _MARKET_KEY, "pick", "stn_key", "added", "reached"
    )


def _select_next_station(unreached: DataFrame) -> DataFrame:
    group_columns = (_MARKET_KEY, "chosen", "reached")
    return (
        unreached.withColumn("stn_key", F.explode("stations"))
        .groupBy(*group_columns, "stn_key")
        .agg(F.sum("count").alias("added"))
        .groupBy(*group_columns)
        .agg(F.min(F.struct(-F.col("added"), "stn_key", "added")).alias("best"))
        .select(
            _MARKET_KEY,
            "best.stn_key",
            "best.added",
            (F.col("reached") + F.col("best.added")).alias("reached"),
            F.array_append("chosen", F.col("best.stn_key")).alias("chosen"),
        )
    )
