"""Reporting windows for the weekly load: the two full weeks before the week of the run.

Consecutive windows overlap by one week so that the next run picks up late-arriving events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.config import DateRange


class AmbiguousCalendarError(ValueError):
    """Raised when the calendar maps a run date to more than one reporting window."""


def build_reporting_windows(calendar: DataFrame) -> DataFrame:
    """Return the reporting window for each date whose previous week is also in the calendar."""
    run_dates = calendar.select(
        F.col("clndr_dt").alias("run_dt"),
        F.date_sub("clndr_week_start_dt", 1).alias("window_end"),
    )
    windows = calendar.select(
        F.date_sub("clndr_week_start_dt", 7).alias("window_start"),
        F.col("clndr_week_end_dt").alias("window_end"),
    )
    return (
        run_dates.dropna()
        .distinct()
        .join(windows.distinct(), "window_end")
        .select("run_dt", "window_start", "window_end")
    )


def get_weekly_date_range(calendar: DataFrame, run_date: date) -> DateRange | None:
    """Return the window for ``run_date`` as literal dates, so event table scans can be pruned.

    Return ``None`` if the calendar has no complete window; the load then selects no events.
    """
    windows = (
        build_reporting_windows(calendar)
        .where(F.col("run_dt") == F.lit(run_date))
        .take(2)
    )
    if len(windows) > 1:
        raise AmbiguousCalendarError(
            f"the calendar has several reporting windows for {run_date}"
        )
    if not windows or windows[0].window_start is None:
        return None
    return DateRange(windows[0].window_start, windows[0].window_end)
