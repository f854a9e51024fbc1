"""Lookalike modelling: find unreached households whose viewing resembles a client's audience.

A household's *viewer segment* is the market, station and local daypart in which it sees most ads. A
client's score for a segment is a naive Bayes lift: how much more common each of the three feature
values is in the client's audience than in the population. Scores are computed per segment, as the
channel line-up bounds their number, and then joined to households. Full scoring joins every household
for the requested clients. Top-N scoring covers all clients but reads only enough of the best segments
to fill each list, after pruning markets and segments with a lower bound on the N-th best score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.algorithms.numbering import with_group_row_number
from airtally.algorithms.spreading import repartition_for_explode
from airtally.functions.members import has_household
from airtally.operators.history import (
    EXPOSURE_KEY,
    filter_attributable_rows,
    local_daypart,
)
from airtally.sources.workspace import materialize

SEGMENT_COLUMNS = ["geography", "station", "daypart"]

# Smoothing prior: the audience size at which a client's distribution has the same weight as the population's.
PRIOR_HOUSEHOLDS = 10

_PAGE_SIZE = 32


def score_unreached(
    extract: DataFrame, clients: DataFrame, all_markets: bool = True
) -> DataFrame:
    """Score every unreached household for each ``client_id`` in ``clients``.

    ``score`` is a log lift, positive when a household resembles the client's audience more than the
    population. If ``all_markets`` is false, only markets the client reaches are scored. Ids are matched
    exactly, duplicates count once, and clients with no reached households produce no rows.
    """
    households, reached = _build_audiences(
        extract, extract.join(clients, "client_id", "left_semi")
    )
    return (
        _open_types(households, reached, all_markets)
        .join(repartition_for_explode(households, "bgid"), SEGMENT_COLUMNS)
        .join(reached, ["client_id", "bgid"], "left_anti")
        .select("client_id", "bgid", "score", *SEGMENT_COLUMNS, "views")
    )


def find_lookalike_households(
    extract: DataFrame, top: int = 50, all_markets: bool = False
) -> DataFrame:
    """Return each client's ``top`` rows of ``score_unreached`` without scoring every household.

    Within a segment, households are ranked by descending ad views.
    """
    households, reached = _build_audiences(extract, extract)
    ranked_households = with_group_row_number(
        households, SEGMENT_COLUMNS, -F.col("views"), "bgid"
    )

    n_unreached = F.col("size") - F.col("reached")
    n_needed = top - (F.sum(n_unreached).over(_score_ranking_window()) - n_unreached)
    last_position = F.least(F.col("needed") + F.col("reached"), F.col("size")) - 1
    pages = (
        _open_types(households, reached, all_markets, top)
        .withColumn("type_rank", F.row_number().over(_score_ranking_window()))
        .where(F.col("type_rank") <= top)
        .join(
            _count_reached_by_segment(reached), ["client_id", *SEGMENT_COLUMNS], "left"
        )
        .fillna(0, ["reached"])
        .withColumn("needed", n_needed)
        .where(F.col("needed") > 0)
        .withColumn(
            "page", F.explode(F.sequence(F.lit(0), F.floor(last_position / _PAGE_SIZE)))
        )
    )
    return (
        pages.join(
            ranked_households.withColumn("page", F.floor(F.col("place") / _PAGE_SIZE)),
            [*SEGMENT_COLUMNS, "page"],
        )
        .join(reached, ["client_id", "bgid"], "left_anti")
        .withColumn(
            "prospect_rank", F.row_number().over(_score_ranking_window("place"))
        )
        .where(F.col("prospect_rank") <= top)
        .select(
            "client_id", "prospect_rank", "bgid", "score", *SEGMENT_COLUMNS, "views"
        )
    )


def assign_viewer_segments(extract: DataFrame) -> DataFrame:
    """Return each household's most frequent value of every segment feature, and its ad view count."""

    def most_frequent_value(feature: str) -> Column:
        sort_key = F.struct(-F.col("count"), "value")
        return F.min(F.when(F.col("trait") == feature, sort_key))["value"].alias(
            feature
        )

    return (
        extract.where(has_household())
        .withColumn("daypart", local_daypart())
        .select(*EXPOSURE_KEY, *SEGMENT_COLUMNS)
        .distinct()
        .unpivot("bgid", SEGMENT_COLUMNS, "trait", "value")
        .groupBy("bgid", "trait", "value")
        .count()
        .groupBy("bgid")
        .agg(
            *map(most_frequent_value, SEGMENT_COLUMNS),
            (F.sum("count") / len(SEGMENT_COLUMNS)).cast("bigint").alias("views"),
        )
    )


def _build_audiences(
    extract: DataFrame, client_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all households with their segments, and those reached by each client in ``client_rows``."""
    households = materialize(assign_viewer_segments(extract))
    audiences = (
        filter_attributable_rows(client_rows).select("client_id", "bgid").distinct()
    )
    return households, materialize(
        audiences.join(households.select("bgid", *SEGMENT_COLUMNS), "bgid")
    )


def _count_reached_by_segment(reached: DataFrame) -> DataFrame:
    return reached.groupBy("client_id", *SEGMENT_COLUMNS).agg(
        F.count("*").alias("reached")
    )


def _open_types(
    households: DataFrame, reached: DataFrame, all_markets: bool, top: int | None = None
) -> DataFrame:
    """Return, per client, the ``score`` and ``size`` of each segment that has unreached households.

    If ``top`` is set, prune markets and segments that score too low to contain a top-ranked household.
    """
    segments = materialize(
        households.groupBy(*SEGMENT_COLUMNS).agg(F.count("*").alias("size"))
    )
    client_segments = _count_reached_by_segment(reached)
    profiles = _build_client_profiles(segments, client_segments, households.count())
    fully_reached_segment = F.when(
        F.col("reached") == F.col("size"), F.struct(*SEGMENT_COLUMNS)
    )
    eligible_markets = (
        segments.agg(F.collect_set("geography")).scalar()
        if all_markets
        else F.map_keys("for_geography")
    )
    reach_by_market = client_segments.join(segments, SEGMENT_COLUMNS).groupBy(
        "client_id", "geography"
    )
    client_markets = (
        _with_score_lower_bound(profiles, segments, top)
        .withColumn("geography", eligible_markets)
        .withColumn("geography", F.explode("geography"))
        .where(_score_upper_bound("geography") >= F.col("floor"))
        .join(
            reach_by_market.agg(F.collect_list(fully_reached_segment).alias("used_up")),
            ["client_id", "geography"],
            "left",
        )
    )
    return (
        repartition_for_explode(client_markets, "client_id")
        .join(segments, "geography")
        .withColumn("score", _score_upper_bound(*SEGMENT_COLUMNS))
        .where(
            (F.col("score") >= F.col("floor"))
            & ~F.array_contains("used_up", F.struct(*SEGMENT_COLUMNS)).eqNullSafe(True)
        )
        .select("client_id", *SEGMENT_COLUMNS, "size", "score")
    )


def _with_score_lower_bound(
    profiles: DataFrame, segments: DataFrame, top: int | None
) -> DataFrame:
    """Add ``floor``, a score met by at least ``top`` unreached households, or -inf if none is found.

    Only segments in the client's own markets and stations are considered. In descending score order,
    the bound is the first score where the cumulative size reaches the client's audience plus ``top``.
    """
    if top is None:
        return profiles.withColumn("floor", F.lit(-math.inf))
    profiles = repartition_for_explode(materialize(profiles), "client_id")
    cumulative_window = Window.partitionBy("client_id").orderBy(F.desc("score"))
    lower_bounds = (
        profiles.withColumn("geography", F.explode(F.map_keys("for_geography")))
        .withColumn("station", F.explode(F.map_keys("for_station")))
        .join(segments, ["geography", "station"])
        .select(
            "client_id",
            "audience",
            "size",
            _score_upper_bound(*SEGMENT_COLUMNS).alias("score"),
        )
        .withColumn("held", F.sum("size").over(cumulative_window))
        .where(F.col("held") >= F.col("audience") + top)
        .groupBy("client_id")
        .agg(F.max("score").alias("floor"))
    )
    return profiles.join(lower_bounds, "client_id", "left").fillna(-math.inf, ["floor"])


def _score_upper_bound(*known_features: str) -> Column:
    """Return an upper bound on the segment score given the row's ``known_features``; exact if all are known."""

    def feature_score(feature: str) -> Column:
        map_col = f"for_{feature}"
        return (
            F.try_element_at(map_col, feature)
            if feature in known_features
            else F.array_max(F.map_values(map_col))
        )

    log_normaliser = F.log1p(F.col("audience") / PRIOR_HOUSEHOLDS)
    return sum(
        F.zeroifnull(feature_score(feature)) - log_normaliser
        for feature in SEGMENT_COLUMNS
    )


def _build_client_profiles(
    segments: DataFrame, client_segments: DataFrame, n_households: int
) -> DataFrame:
    """Return each client's ``audience`` size and, per feature, a map from value to unnormalised log lift."""

    def sum_by_feature_value(
        counts: DataFrame, *group_cols: str, count: str
    ) -> DataFrame:
        unpivoted = counts.unpivot(
            [*group_cols, count], SEGMENT_COLUMNS, "trait", "value"
        )
        return unpivoted.groupBy(*group_cols, "trait", "value").agg(
            F.sum(count).alias(count)
        )

    prior_count = PRIOR_HOUSEHOLDS * F.col("size") / n_households
    score_entry = F.struct("value", F.log1p(F.col("reached") / prior_count))
    return (
        sum_by_feature_value(client_segments, "client_id", count="reached")
        .join(sum_by_feature_value(segments, count="size"), ["trait", "value"])
        .groupBy("client_id")
        .agg(
            (F.sum("reached") / len(SEGMENT_COLUMNS)).alias("audience"),
            *(
                F.map_from_entries(
                    F.collect_list(F.when(F.col("trait") == feature, score_entry))
                ).alias(f"for_{feature}")
                for feature in SEGMENT_COLUMNS
            ),
        )
    )


def _score_ranking_window(*tiebreak_cols: str) -> WindowSpec:
    return Window.partitionBy("client_id").orderBy(
        F.desc("score"), *SEGMENT_COLUMNS, *tiebreak_cols
    )
