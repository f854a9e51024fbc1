"""Warehouse conventions for unknown members and current dimension rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values: the unknown member key, its string form, and the end date of an open-ended row.
UNKNOWN_KEY = -1
UNKNOWN_TEXT = "-1"
OPEN_END_DATE = date(2099, 12, 31)


def is_known_key(key: str) -> Column:
    """Return true if the key is neither null nor the unknown member. The result is never null."""
    return F.col(key).isNotNull() & (F.col(key) != UNKNOWN_KEY)


def has_household() -> Column:
    """Return true where ``bgid`` identifies a known household."""
    return F.col("bgid") != UNKNOWN_TEXT


def household_or_null() -> Column:
    """Return ``bgid`` with the sentinel replaced by null, so that counts exclude it."""
    return F.when(has_household(), F.col("bgid"))


def text_or_unknown(column: str) -> Column:
    """Replace nulls with ``UNKNOWN_TEXT``, leaving empty strings unchanged."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN_TEXT))


def number_or_unknown(column: str) -> Column:
    """Replace nulls with ``UNKNOWN_KEY`` and cast to bigint."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN_KEY)).cast("bigint")


def is_current_version() -> Column:
    """Return true for current rows of a dimension versioned by end date (SCD Type 2)."""
    return F.col("eff_end_dt") == F.lit(OPEN_END_DATE)


def is_current_xref() -> Column:
    """Return true for current rows of the household cross-reference table."""
    return F.col("curr_flg") == "Y"


def is_active_section() -> Column:
    """Return true for active rows of the app section dimension."""
    return F.col("active_ind") == 1
