"""Sessionization of OTT viewing per subscriber, for monitoring ad load and repetition."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.sessions import with_session_start
from airtally.algorithms.spreading import join_summary, enable_skew_join
from airtally.functions.times import shift_timestamp, utc_week
from airtally.operators.ott import filter_valid_impressions
from airtally.sources.folders import Folder
from airtally.sources.merging import append_new_rows
from airtally.sources.table import Part, Table
from airtally.sources.workspace import cached
from airtally.streaming.job import MergingJob

SESSION_GAP = timedelta(minutes=30)

_SUBSCRIBER_KEY = "sbsc_guid_key"
_AD_SCHEMA = {
    _SUBSCRIBER_KEY: "bigint",
    "evnt_utc_ts": "timestamp",
    "crtv_key": "bigint",
}
_SESSION_SCHEMA = {
    _SUBSCRIBER_KEY: "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "ads": "bigint",
    "creatives": "bigint",
}


class ViewingSessions(MergingJob):
    """Stores the ads seen so far and recomputes each subscriber's sessions around a batch's new ads.

    A late ad can therefore extend a stored session or merge two sessions. Sessions are partitioned by
    the week in which they end, so weeks before a batch's earliest ad are never rewritten.
    """

    feeds = ("ott_events",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.ads = Table(folder / "ads", {**_AD_SCHEMA, "week": "date"}, ["week"])
        self.sessions = Table(
            folder / "sessions", {**_SESSION_SCHEMA, "week": "date"}, ["week"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ads_df = (
            filter_valid_impressions(batch_df)
            .dropna(subset=["evnt_utc_ts"])
            .select(*_AD_SCHEMA)
            .distinct()
        )
        with cached(ads_df.withColumn("week", utc_week("evnt_utc_ts"))) as incoming_df:
            first_week = incoming_df.agg(
                utc_week(shift_timestamp(F.min("evnt_utc_ts"), -SESSION_GAP))
            ).first()[0]
            if first_week is None:
                return
            append_new_rows(self.ads, incoming_df)
            with cached(self._affected_spans(incoming_df, first_week)) as spans_df:
                self._regroup(spans_df)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("week")

    def _affected_spans(self, incoming_df: DataFrame, first_week: date) -> DataFrame:
        """Return each subscriber's time span covering the new ads and any stored sessions they may extend."""
        spans_df = _get_subscriber_spans(
            incoming_df.select(_SUBSCRIBER_KEY, "evnt_utc_ts", "evnt_utc_ts")
        )
        recent_parts = self.sessions.snapshot().where(
            lambda part: part["week"] >= first_week
        )
        within_session_gap = (
            F.col("session_end") >= shift_timestamp("span_start", -SESSION_GAP)
        ) & (F.col("session_start") <= shift_timestamp("span_end", SESSION_GAP))
        nearby_sessions_df = join_summary(
            self.sessions.read(recent_parts), spans_df, [_SUBSCRIBER_KEY]
        ).where(within_session_gap)
        return _get_subscriber_spans(
            spans_df.union(
                nearby_sessions_df.select(
                    _SUBSCRIBER_KEY, "session_start", "session_end"
                )
            )
        )

    def _regroup(self, spans_df: DataFrame) -> None:
        """Replace the sessions within ``spans_df`` with sessions recomputed from the stored ads."""
        first_week, last_week = spans_df.agg(
            utc_week(F.min("span_start")), utc_week(F.max("span_end"))
        ).first()

        def is_affected(part: Part) -> bool:
            return first_week <= part["week"] <= last_week

        def join_spans(df: DataFrame, time_col: str, how: str) -> DataFrame:
            within_span = F.col(time_col).between(
                F.col("span_start"), F.col("span_end")
            )
            subscriber_spans_df = enable_skew_join(
                spans_df, [_SUBSCRIBER_KEY]
            ).withColumnRenamed(_SUBSCRIBER_KEY, "owner")
            return df.join(
                subscriber_spans_df,
                (F.col(_SUBSCRIBER_KEY) == F.col("owner")) & within_span,
                how,
            )

        snapshot = self.sessions.snapshot()
        unchanged_df = join_spans(
            self.sessions.read(snapshot.where(is_affected)), "session_end", "left_anti"
        )
        ads_df = join_spans(
            self.ads.read(self.ads.snapshot().where(is_affected)),
            "evnt_utc_ts",
            "left_semi",
        )
        recomputed_df = viewing_sessions(ads_df).withColumn(
            "week", utc_week("session_end")
        )
        new_parts = self.sessions.stage(unchanged_df.unionByName(recomputed_df))
        self.sessions.commit(snapshot, add=new_parts, drop=snapshot.where(is_affected))


def viewing_sessions(ads_df: DataFrame) -> DataFrame:
    """Return one row per session with ad and distinct creative counts. ``ads_df`` must be deduplicated."""
    return (
        with_session_start(ads_df, _SUBSCRIBER_KEY, "evnt_utc_ts", SESSION_GAP)
        .groupBy(_SUBSCRIBER_KEY, "session_start")
        .agg(
            F.max("evnt_utc_ts").alias("session_end"),
            F.count("*").alias("ads"),
            F.count_distinct("crtv_key").alias("creatives"),
        )
    )


def _get_subscriber_spans(intervals_df: DataFrame) -> DataFrame:
    return (
        intervals_df.toDF(_SUBSCRIBER_KEY, "span_start", "span_end")
        .groupBy(_SUBSCRIBER_KEY)
        .agg(
            F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
        )
    )
