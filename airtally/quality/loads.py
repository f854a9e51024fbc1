"""Load checks: pre-load audits, column profiling and comparisons of the two latest loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.config import DateRange
from airtally.functions.labels import first_matching_label
from airtally.functions.members import UNKNOWN_TEXT
from airtally.functions.text import parse_digits, truncate_to_width
from airtally.functions.times import utc_date
from airtally.operators.calendar import build_reporting_windows
from airtally.operators.clients import (
    count_client_rows,
    distinct_clients,
    get_requested_customer_numbers,
    weekly_clients,
)
from airtally.operators.extract import TEXT_WIDTHS, Load
from airtally.operators.history import (
    EXPOSURE_KEY,
    VIEW_TIME,
    history_cutoff,
    get_latest_sequences,
)
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import run_concurrently

PROFILED_COLUMNS = (
    "campaign",
    "channel",
    "client_name",
    "client_id",
    "geography",
    "bgid",
    "station",
    "spot_id",
    "spot_name",
    "spot_length",
)


def audit_weekly_load(
    warehouse: Warehouse, extract: DataFrame, run_date: date, history_limit: int
) -> DataFrame:
    """Report what a weekly load would cover and expire, as rows of ``item`` and ``value``."""
    windows = build_reporting_windows(warehouse.calendar).where(
        F.col("run_dt") == F.lit(run_date)
    )
    return _build_audit_report(weekly_clients(warehouse), extract, history_limit).union(
        _unpivot_metrics(windows.drop("run_dt")).distinct()
    )


def audit_on_demand_load(
    warehouse: Warehouse,
    extract: DataFrame,
    entries: DataFrame,
    dates: DateRange,
    sequence: int,
    history_limit: int,
) -> DataFrame:
    """Report an on-demand load's scope and how many existing rows it would replace, expire and keep."""
    expiring_dates = history_cutoff(extract, history_limit)
    is_replaced = F.col("ld_seq_nbr").eqNullSafe(sequence)
    is_expired = F.col("date_rank").isNotNull()
    outcomes = {
        "replaced_rows": is_replaced,
        "expired_rows": ~is_replaced & is_expired,
        "kept_rows": ~is_replaced & ~is_expired,
    }
    metrics = (
        extract.groupBy("process_dt", "ld_seq_nbr")
        .count()
        .join(expiring_dates, "process_dt", "left")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
                for name, condition in outcomes.items()
            )
        )
        .withColumns(
            {"window_start": F.lit(dates.start), "window_end": F.lit(dates.end)}
        )
    )
    return _build_audit_report(
        distinct_clients(warehouse, get_requested_customer_numbers(entries)),
        extract,
        history_limit,
    ).union(_unpivot_metrics(metrics))


def find_conversion_losses(load: Load) -> DataFrame:
    """Find values that conversion to the extract schema would alter, with a row count for each.

    Long text is truncated. Creative ids lose their leading zeros, or become null if not all digits.
    """

    def find_altered_values(
        exposures: DataFrame, conversions: dict[str, Column]
    ) -> DataFrame:
        pairs = [
            F.struct(
                F.col(name).cast("string").alias("original"),
                value.cast("string").alias("stored"),
            ).alias(name)
            for name, value in conversions.items()
        ]
        unpivoted = exposures.unpivot("product", pairs, "column_name", "pair")
        return unpivoted.select("product", "column_name", "pair.*").where(
            "original IS DISTINCT FROM stored"
        )

    truncations = {
        name: truncate_to_width(name, width) for name, width in TEXT_WIDTHS.items()
    }
    linear, streaming = run_concurrently(
        load.warehouse.spark, load.linear_exposures, load.streaming_exposures
    )
    losses = find_altered_values(linear, truncations).union(
        find_altered_values(
            streaming, {**truncations, "spot_id": parse_digits("spot_id")}
        )
    )
    return losses.groupBy(*losses.columns).agg(F.count("*").alias("row_cnt"))


def profile_columns(extract: DataFrame) -> DataFrame:
    """Count nulls, placeholders, empty strings and distinct values per load, product and column."""
    group_cols = ["ld_seq_nbr", "product"]
    value = F.col("value")
    conditions = {
        "null_cnt": value.isNull(),
        "unknown_cnt": value == UNKNOWN_TEXT,
        "empty_cnt": value == "",
    }
    return (
        extract.select(
            *group_cols, *(F.col(name).cast("string") for name in PROFILED_COLUMNS)
        )
        .unpivot(group_cols, list(PROFILED_COLUMNS), "column_name", "value")
        .groupBy(*group_cols, "column_name", "value")
        .count()
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum("count").alias("row_cnt"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count(value).alias("distinct_cnt"),
        )
    )


def detect_volume_drift(extract: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Compare the two latest loads' row counts per client and product; flag changes beyond ``max_ratio``."""
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    ratio = F.col("ratio")
    rules = {
        "new": old_rows == 0,
        "gone": new_rows == 0,
        "fell": ratio < 1 / max_ratio,
        "rose": ratio > max_ratio,
    }
    return (
        _select_latest_two_loads(extract)
        .groupBy("client_id", "product")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .withColumn("ratio", F.try_divide(new_rows, old_rows))
        .withColumn("status", first_matching_label(rules, "steady"))
    )


def diff_overlapping_loads(extract: DataFrame) -> DataFrame:
    """Return exposures added, removed or changed between the two latest loads, on dates both cover."""
    is_new = F.col("is_new")
    share = F.col("impression_contribution")
    presence_flags = (
        F.bool_or(~is_new).alias("in_old"),
        F.bool_or(is_new).alias("in_new"),
    )
    exposures = _select_latest_two_loads(extract).withColumn(
        "view_dt", utc_date(VIEW_TIME)
    )
    overlapping_dates = (
        exposures.groupBy("view_dt").agg(*presence_flags).where("in_old AND in_new")
    )
    rules = {
        "added": ~F.col("in_old"),
        "removed": ~F.col("in_new"),
        "changed": ~F.col("old_contribution").eqNullSafe(F.col("new_contribution")),
    }
    return (
        exposures.groupBy(*EXPOSURE_KEY, "view_dt")
        .agg(
            *presence_flags,
            F.max(F.when(~is_new, share)).alias("old_contribution"),
            F.max(F.when(is_new, share)).alias("new_contribution"),
        )
        # Safe to broadcast: there is one row per calendar day, regardless of load size.
        .join(F.broadcast(overlapping_dates.select("view_dt")), "view_dt", "left_semi")
        .select(
            *EXPOSURE_KEY,
            first_matching_label(rules).alias("change"),
            "old_contribution",
            "new_contribution",
        )
        .where(F.col("change").isNotNull())
    )


def _select_latest_two_loads(extract: DataFrame) -> DataFrame:
    latest, previous = get_latest_sequences(extract, 2)
    sequence = F.col("ld_seq_nbr")
    return extract.where(sequence.isin(latest, previous)).withColumn(
        "is_new", sequence == F.lit(latest)
    )


def _build_audit_report(
    clients: DataFrame, extract: DataFrame, history_limit: int
) -> DataFrame:
    expiring_dates = history_cutoff(extract, history_limit).select(
        F.col("process_dt").alias("expiring_date")
    )
    return _unpivot_metrics(count_client_rows(clients)).union(
        _unpivot_metrics(expiring_dates)
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    string_metrics = metrics.select(
        *(F.col(name).cast("string") for name in metrics.columns)
    )
    return string_metrics.unpivot([], metrics.columns, "item", "value")
