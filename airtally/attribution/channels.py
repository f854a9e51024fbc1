"""Markov chain removal effects: the share of a client's conversions lost when each channel is removed.

Spark aggregates all journeys into channel transition counts. This leaves one transition matrix per
client, with one row per channel, which is solved exactly in a single task (Anderl et al., 2016).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.times import HOUR, time_bucket_index
from airtally.operators.history import VIEW_TIME, filter_attributable_rows
from airtally.sources.workspace import materialize

_JOURNEY_KEYS = ["client_id", "bgid"]


def compute_removal_effects(
    raw_conversions: DataFrame, extract: DataFrame
) -> DataFrame:
    """Compute ``journeys``, ``converted`` journeys and ``removal_effect`` per client and channel.

    The removal effect is the probability that a converting random walk has visited the channel. It is
    null for clients with no converted journeys.
    """
    touches = materialize(_get_journey_touches(raw_conversions, extract))
    journey_counts = (
        touches.select(*_JOURNEY_KEYS, "channel", "converts")
        .distinct()
        .groupBy("client_id", "channel")
        .agg(F.count("*").alias("journeys"), F.count_if("converts").alias("converted"))
    )
    return journey_counts.join(
        _solve_removal_effects(_count_transitions(touches)), ["client_id", "channel"]
    )


def _get_journey_touches(raw_conversions: DataFrame, extract: DataFrame) -> DataFrame:
    """Return each journey's touches up to its first conversion, if any, with a ``converts`` flag."""
    touches = (
        filter_attributable_rows(extract)
        .select(*_JOURNEY_KEYS, "channel", VIEW_TIME)
        .dropna()
        .distinct()
    )
    first_touches = touches.groupBy(*_JOURNEY_KEYS).agg(
        F.min(VIEW_TIME).alias("first_ts")
    )
    first_conversions = (
        join_summary(raw_conversions, first_touches, _JOURNEY_KEYS)
        .where("conv_ts >= first_ts")
        .groupBy(*_JOURNEY_KEYS)
        .agg(F.min("conv_ts").alias("conv_ts"))
    )
    has_conversion = F.col("conv_ts").isNotNull()
    return (
        join_summary(touches, first_conversions, _JOURNEY_KEYS, "left")
        .where(~has_conversion | (F.col(VIEW_TIME) <= F.col("conv_ts")))
        .select(*touches.columns, has_conversion.alias("converts"))
    )


def _count_transitions(touches: DataFrame) -> DataFrame:
    """Count transitions from ``origin`` to ``target`` per client.

    A null origin is the start state; a null target is the absorbing state given by ``outcome``.
    Touches are sorted within hourly buckets, and only each hour's first and last are shuffled by household.
    """
    bucketed = touches.withColumn("hour", time_bucket_index(VIEW_TIME, HOUR))
    previous_channel = F.lag("channel").over(
        Window.partitionBy(*_JOURNEY_KEYS, "hour").orderBy(VIEW_TIME, "channel")
    )
    intra_hour_transitions = bucketed.select(
        "client_id", previous_channel.alias("origin"), F.col("channel").alias("target")
    ).dropna()

    touch = F.struct(VIEW_TIME, "channel")
    journey_window = Window.partitionBy(*_JOURNEY_KEYS).orderBy("hour")
    hourly_bounds = (
        bucketed.groupBy(*_JOURNEY_KEYS, "hour", "converts")
        .agg(
            F.min(touch)["channel"].alias("opening"),
            F.max(touch)["channel"].alias("closing"),
        )
        .withColumns(
            {
                "before": F.lag("closing").over(journey_window),
                "is_last": F.lead("hour").over(journey_window).isNull(),
            }
        )
    )
    entry_transitions = hourly_bounds.selectExpr(
        "client_id", "before AS origin", "opening AS target"
    )
    exit_transitions = hourly_bounds.where("is_last").selectExpr(
        "client_id", "closing AS origin", "converts AS outcome"
    )
    transitions = intra_hour_transitions.union(entry_transitions).unionByName(
        exit_transitions, allowMissingColumns=True
    )
    return transitions.groupBy(*transitions.columns).count()


def _solve_removal_effects(transition_counts: DataFrame) -> DataFrame:
    def solve_markov_chain(transitions: pa.Table) -> pa.Table:
        channels = sorted(set(transitions["origin"].drop_null().to_pylist()))
        state_index = {
            channel: index for index, channel in enumerate([None, *channels])
        }
        count_matrix = np.zeros((len(state_index), len(state_index)))
        conversion_counts = np.zeros(len(state_index))
        outgoing_counts = np.zeros(len(state_index))
        for transition in transitions.to_pylist():
            origin = state_index[transition["origin"]]
            outgoing_counts[origin] += transition["count"]
            if transition["target"] is not None:
                count_matrix[origin, state_index[transition["target"]]] = transition[
                    "count"
                ]
            elif transition["outcome"]:
                conversion_counts[origin] = transition["count"]

        fundamental_matrix = np.linalg.inv(
            np.eye(len(state_index)) - count_matrix / outgoing_counts[:, None]
        )
        can_convert = conversion_counts > 0
        for _ in channels:
            can_convert |= count_matrix @ can_convert > 0
        conversion_prob = np.where(
            can_convert, fundamental_matrix @ (conversion_counts / outgoing_counts), 0
        )
        visit_and_convert_prob = (
            fundamental_matrix[0] / np.diag(fundamental_matrix) * conversion_prob
        )[1:]
        effects = (
            np.minimum(visit_and_convert_prob / conversion_prob[0], 1)
            if can_convert[0]
            else pa.nulls(len(channels), pa.float64())
        )
        return pa.table(
            {
                "client_id": transitions["client_id"][: len(channels)],
                "channel": channels,
                "effect": effects,
            }
        )

    removal_effects = transition_counts.groupBy("client_id").applyInArrow(
        solve_markov_chain, "client_id string, channel string, effect double"
    )
    return removal_effects.withColumnRenamed("effect", "removal_effect")
