"""Late-arriving event metrics, used to check whether a two-week reload window captures all events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.config import RunStamp
from airtally.functions.times import DAY, to_micros, utc_date
from airtally.operators.calendar import build_reporting_windows
from airtally.sources.warehouse import Warehouse

EVENT_DATE_COLUMNS = {
    "tuning_events": "ad_evnt_start_dt",
    "ad_airings": "ad_evnt_start_dt",
    "ott_events": "evnt_utc_dt",
}


def compute_arrival_lags(warehouse: Warehouse) -> DataFrame:
    """Return the row count and cumulative share of rows by arrival lag in days, per event table.

    Duplicate rows are counted once, at their earliest arrival.
    """
    source_window = Window.partitionBy("source")
    cumulative_count = F.sum("row_cnt").over(source_window.orderBy("lag_days"))
    return (
        _get_first_arrivals(warehouse)
        .groupBy(
            "source", F.date_diff(utc_date("rcvd_ts"), "event_dt").alias("lag_days")
        )
        .agg(F.count("*").alias("row_cnt"))
        .withColumn(
            "arrived_share", cumulative_count / F.sum("row_cnt").over(source_window)
        )
    )


def compute_schedule_coverage(
    warehouse: Warehouse, reference_run: RunStamp
) -> DataFrame:
    """Per event table and date, count rows in time for the first weekly load, a later one, or none.

    Loads are assumed to run every seven days before and after ``reference_run``. Dates with
    ``missed`` rows are candidates for an on-demand load.
    """
    offset_days = F.date_diff("run_dt", F.lit(reference_run.run_date))
    load_time = F.timestamp_micros(
        F.unix_micros(F.lit(reference_run.load_time)) + offset_days * to_micros(DAY)
    )
    load_times = (
        build_reporting_windows(warehouse.calendar)
        .where(F.dayofweek("run_dt") == F.dayofweek(F.lit(reference_run.run_date)))
        .where(F.col("window_start") <= F.col("window_end"))
        .withColumn("event_dt", F.explode(F.sequence("window_start", "window_end")))
        .groupBy("event_dt")
        .agg(
            F.min(load_time).alias("first_load_ts"),
            F.max(load_time).alias("last_load_ts"),
        )
    )
    arrived_by_first, arrived_by_last = (
        F.count_if(F.col("rcvd_ts") <= F.col(cutoff))
        for cutoff in ("first_load_ts", "last_load_ts")
    )
    return (
        join_summary(_get_first_arrivals(warehouse), load_times, ["event_dt"], "left")
        .groupBy("source", "event_dt")
        .agg(
            arrived_by_first.alias("first_load"),
            (arrived_by_last - arrived_by_first).alias("later_load"),
            (F.count("*") - arrived_by_last).alias("missed"),
        )
    )


def _get_first_arrivals(warehouse: Warehouse) -> DataFrame:
    def get_table_arrivals(table_name: str) -> DataFrame:
        events = warehouse.table(table_name).withColumnRenamed(
            EVENT_DATE_COLUMNS[table_name], "event_dt"
        )
        return (
            events.where(F.col("event_dt").isNotNull())
            .groupBy(*(name for name in events.columns if name != "rcvd_ts"))
            .agg(F.min("rcvd_ts").alias("rcvd_ts"))
            .select(F.lit(table_name).alias("source"), "event_dt", "rcvd_ts")
        )

    return reduce(DataFrame.union, map(get_table_arrivals, EVENT_DATE_COLUMNS))
