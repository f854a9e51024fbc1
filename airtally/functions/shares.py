"""The watched share of a spot, as a fixed-point number with six decimal places.

Division uses 64-bit integers and yields millionths. Integers are much faster to shuffle, hash and
sum than wide decimals, so jobs work in millionths and convert to decimal at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARE_TYPE = "decimal(38,6)"
MILLIONTHS_PER_SPOT = 1_000_000


def tuned_seconds() -> Column:
    """Return a tuning event's duration as a difference of epoch seconds; negative if end precedes start."""
    return F.unix_seconds("ad_tuning_evnt_end_ts") - F.unix_seconds(
        "ad_tuning_evnt_start_ts"
    )


def share_millionths(
    seconds: Column, spot_length: Column, fail_on_zero: bool = False
) -> Column:
    """Return ``seconds / spot_length`` in millionths, rounding half away from zero.

    A zero length yields null, or raises an error if ``fail_on_zero`` is set.
    """
    divisor = F.abs(spot_length.cast("bigint"))
    magnitude = F.call_function(
        "div", F.abs(seconds) * (2 * MILLIONTHS_PER_SPOT) + divisor, divisor * 2
    )
    on_zero = (
        F.raise_error("a tuning event has a spot length of 0") if fail_on_zero else None
    )
    return (
        F.when(spot_length == 0, on_zero)
        .when((seconds < 0) == (spot_length < 0), magnitude)
        .otherwise(-magnitude)
    )


def tuned_millionths(fail_on_zero: bool = False) -> Column:
    """Return the share of the spot covered by a tuning event, in millionths."""
    return share_millionths(tuned_seconds(), F.col("spot_lgth"), fail_on_zero)


def millionths_to_share(millionths: Column) -> Column:
    """Convert millionths to the decimal type stored in the extract table."""
    return (millionths * F.lit(Decimal(1) / MILLIONTHS_PER_SPOT)).cast(SHARE_TYPE)


def total_share(share: Column | str = "impression_contribution") -> Column:
    """Sum the non-null shares, returning 0 if there are none."""
    return F.coalesce(F.sum(share), F.lit(0)).cast(SHARE_TYPE)
