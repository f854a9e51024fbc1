"""Conversion lift of exposed households relative to unexposed households in the same markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.config import DateRange
from airtally.functions.members import has_household
from airtally.functions.times import utc_date, in_date_range
from airtally.operators.history import VIEW_TIME
from airtally.operators.subscribers import get_subscriber_households, get_subscriber_geo
from airtally.sources.warehouse import Warehouse


def get_household_markets(warehouse: Warehouse) -> DataFrame:
    """Return the minimum subscriber ``geography`` for each household that has location data."""
    return (
        get_subscriber_households(warehouse)
        .where(has_household())
        .join(get_subscriber_geo(warehouse), "sbsc_guid_key")
        .groupBy("bgid")
        .agg(F.min("geography").alias("geography"))
    )


def compute_conversion_lift(
    raw_conversions: DataFrame,
    extract: DataFrame,
    households: DataFrame,
    ad_dates: DateRange,
    outcome_dates: DateRange,
) -> DataFrame:
    """Compute each client's ratio of exposed converters to those ``expected`` at each market's control rate.

    Only markets with both exposed and control households are included. Controls are never enumerated:
    their count is the market's total households minus its exposed households.
    """

    def select_client_households(
        df: DataFrame, time_column: str, dates: DateRange, is_exposure: bool
    ) -> DataFrame:
        filtered = df.withColumn("day", utc_date(time_column)).where(
            in_date_range("day", dates)
        )
        return filtered.select(
            "client_id", "bgid", F.lit(is_exposure).alias("is_exposure")
        ).dropna()

    has_exposure = F.col("saw")
    has_conversion = F.col("converts")
    market_counts = (
        select_client_households(extract, VIEW_TIME, ad_dates, True)
        .union(
            select_client_households(raw_conversions, "conv_ts", outcome_dates, False)
        )
        .groupBy("client_id", "bgid")
        .agg(
            F.bool_or("is_exposure").alias("saw"),
            F.bool_or(~F.col("is_exposure")).alias("converts"),
        )
        .transform(join_summary, households, ["bgid"])
        .groupBy("client_id", "geography")
        .agg(
            F.count_if(has_exposure).alias("exposed"),
            F.count_if(has_exposure & has_conversion).alias("exposed_converters"),
            F.count_if(~has_exposure & has_conversion).alias("control_converters"),
        )
    )
    count_columns = ("exposed", "exposed_converters", "controls", "control_converters")
    return (
        join_summary(
            market_counts, households.groupBy("geography").count(), ["geography"]
        )
        .withColumn("controls", F.col("count") - F.col("exposed"))
        .where("exposed > 0 AND controls > 0")
        .groupBy("client_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.sum(
                F.col("exposed") * F.col("control_converters") / F.col("controls")
            ).alias("expected"),
        )
        .withColumn("lift", F.try_divide("exposed_converters", "expected"))
    )
