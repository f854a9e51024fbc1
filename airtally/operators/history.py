"""Query the extract table by load, process date and exposure."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.members import has_household
from airtally.functions.times import DAYPARTS, to_local_time, quarter_of_day, format_utc
from airtally.sources.schemas import DELIVERY

VIEW_TIME = "viewership_start_ts_utc"

# Deduplication key that identifies an exposure across rows and loads.
EXPOSURE_KEY = ("product", "client_id", "campaign", "bgid", "spot_id", VIEW_TIME)


def history_cutoff(extract: DataFrame, history_limit: int) -> DataFrame:
    """Return process dates with rank ``history_limit`` or more, ranked descending with nulls first.

    Only distinct dates are ranked, and retention keeps that set small.
    """
    rank_window = Window.orderBy(F.col("process_dt").desc_nulls_first())
    return (
        extract.select("process_dt")
        .distinct()
        .withColumn("date_rank", F.row_number().over(rank_window))
        .where(F.col("date_rank") >= history_limit)
    )


def get_expiring_dates(
    process_dates: Iterable[date | None], history_limit: int
) -> list[date]:
    """Compute the ``history_cutoff`` dates from a stored table's partition values.

    The null date counts towards the ranking, but its rows never expire.
    """
    if history_limit < 1:
        raise ValueError("history_limit must be at least 1")
    ranked_dates = sorted(
        set(process_dates), key=lambda day: (day is None, day), reverse=True
    )
    return [day for day in ranked_dates[history_limit - 1 :] if day is not None]


def get_latest_sequences(extract: DataFrame, count: int) -> list[int | None]:
    """Return the ``count`` highest load sequence numbers in descending order, padded with ``None``."""
    sequences = extract.select("ld_seq_nbr").dropna().distinct()
    latest_sequences = [
        row.ld_seq_nbr for row in sequences.orderBy(F.desc("ld_seq_nbr")).take(count)
    ]
    return latest_sequences + [None] * (count - len(latest_sequences))


def select_load(extract: DataFrame, sequence: int | None = None) -> DataFrame:
    """Return one load's rows. ``sequence`` defaults to the highest, regardless of which job wrote it."""
    target_sequence = (
        extract.agg(F.max("ld_seq_nbr")).scalar()
        if sequence is None
        else F.lit(sequence)
    )
    return extract.where(F.col("ld_seq_nbr") == target_sequence)


def filter_attributable_rows(extract: DataFrame) -> DataFrame:
    """Keep rows that have both a client id and a known household."""
    return extract.where(has_household() & F.col("client_id").isNotNull())


def deduplicate_exposures(extract: DataFrame) -> DataFrame:
    """Return attributable exposures, deduplicated across overlapping loads."""
    return filter_attributable_rows(extract).select(*EXPOSURE_KEY).distinct()


def get_timestamped_exposures(extract: DataFrame) -> DataFrame:
    """Return distinct exposures with a non-null view time."""
    return deduplicate_exposures(extract.where(F.col(VIEW_TIME).isNotNull()))


def local_view_time() -> Column:
    """Shift the view time by the row's UTC offset, so that reading it as UTC gives local time."""
    return to_local_time(VIEW_TIME, "spot_local_utc_offset")


def local_daypart() -> Column:
    """Return the local six-hour daypart in which the ad was seen, or ``unknown``."""
    daypart = F.get(F.lit(list(DAYPARTS)), quarter_of_day(local_view_time()))
    return F.coalesce(daypart, F.lit("unknown"))


def format_for_delivery(extract: DataFrame, *extra_columns: str) -> DataFrame:
    """Format extract rows for the partner, dropping run metadata and writing times as UTC strings."""
    column_exprs = {
        "spot_start_ts": format_utc("spot_start_ts_utc"),
        "utc_offset": F.col("spot_local_utc_offset"),
        "timestamp": format_utc(VIEW_TIME),
    }
    return extract.withColumns(column_exprs).select(*DELIVERY, *extra_columns)
