"""Household reach and frequency reports per client.

Every report pre-aggregates by household before aggregating by client, so a skewed client's rows
stay distributed across the cluster until they have been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.members import has_household
from airtally.functions.times import utc_date
from airtally.operators.history import (
    VIEW_TIME,
    filter_attributable_rows,
    deduplicate_exposures,
)
from airtally.operators.products import LINEAR, STREAMING_TV

_TRAILING_DAYS = 7


def compute_campaign_reach(extract: DataFrame) -> DataFrame:
    """Compute exposures, household reach and average frequency per client, product and campaign."""
    campaign_key = ("client_id", "product", "campaign")
    return (
        deduplicate_exposures(extract)
        .groupBy(*campaign_key, "bgid")
        .agg(
            F.count("*").alias("frequency"),
            F.min(VIEW_TIME).alias("first_ts"),
            F.max(VIEW_TIME).alias("last_ts"),
        )
        .groupBy(*campaign_key)
        .agg(
            F.sum("frequency").alias("exposures"),
            F.count("*").alias("households"),
            F.count_if(F.col("frequency") >= 3).alias("households_3plus"),
            (F.sum("frequency") / F.count("*")).alias("avg_frequency"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def compute_frequency_distribution(extract: DataFrame) -> DataFrame:
    """Compute each client's household count and share of exposures at each frequency."""
    client_window = Window.partitionBy("client_id")
    exposures = F.col("frequency") * F.col("households")
    return (
        deduplicate_exposures(extract)
        .groupBy("client_id", "bgid")
        .agg(F.count("*").alias("frequency"))
        .groupBy("client_id", "frequency")
        .agg(F.count("*").alias("households"))
        .select(
            "*",
            F.sum("households")
            .over(client_window.orderBy(F.desc("frequency")))
            .alias("households_at_least"),
            (exposures / F.sum(exposures).over(client_window)).alias("exposure_share"),
        )
    )


def compute_product_overlap(extract: DataFrame) -> DataFrame:
    """Compute each client's reach by product combination and the incremental reach of streaming TV."""
    has_linear = F.col("linear")
    has_streaming = F.col("streaming")
    exposures = extract.where(F.col("product").isin(LINEAR, STREAMING_TV))
    return (
        _flag_household_products(exposures, "client_id")
        .groupBy("client_id")
        .agg(
            F.count_if(has_linear & ~has_streaming).alias("linear_only"),
            F.count_if(~has_linear).alias("streaming_only"),
            F.count_if(has_linear & has_streaming).alias("both_products"),
            F.try_divide(F.count_if(~has_linear), F.count_if(has_linear)).alias(
                "incremental_reach"
            ),
        )
    )


def compute_daily_reach(extract: DataFrame) -> DataFrame:
    """Compute exact daily, new, cumulative and trailing seven-day reach per client.

    Each view date adds a household to the seven-day count for that day and the next six, excluding
    days already covered by its previous view date. This turns the distinct count into a sum. The
    windows operate at daily grain, so each window partition has at most one row per date.
    """
    household_days = (
        filter_attributable_rows(extract)
        .select("client_id", "bgid", utc_date(VIEW_TIME).alias("view_dt"))
        .dropna()
        .distinct()
    )
    previous_view_date = F.lag("view_dt").over(
        Window.partitionBy("client_id", "bgid").orderBy("view_dt")
    )
    cohorts = (
        household_days.withColumn("pause", F.date_diff("view_dt", previous_view_date))
        .groupBy(
            "client_id",
            "view_dt",
            F.col("pause").isNull().alias("is_new"),
            F.greatest(_TRAILING_DAYS - F.col("pause"), F.lit(0)).alias("days_covered"),
        )
        .count()
    )
    day_offset = F.col("ahead")
    cumulative_window = Window.partitionBy("client_id").orderBy("view_dt")
    return (
        cohorts.withColumn("ahead", F.explode(F.lit(list(range(_TRAILING_DAYS)))))
        .groupBy("client_id", F.date_add("view_dt", day_offset).alias("view_dt"))
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in {
                    "households": day_offset == 0,
                    "new_households": (day_offset == 0) & F.col("is_new"),
                    "households_7d": day_offset >= F.col("days_covered"),
                }.items()
            )
        )
        .where(F.col("households") > 0)
        .select(
            "client_id",
            "view_dt",
            "households",
            "new_households",
            F.sum("new_households")
            .over(cumulative_window)
            .alias("cumulative_households"),
            "households_7d",
        )
    )


def compute_market_penetration(
    extract: DataFrame, households: DataFrame, subscriber_geo: DataFrame
) -> DataFrame:
    """Compute each client's reach per market as a share of all households in that market."""
    market_reach = (
        _flag_household_products(extract, "client_id", "geography")
        .groupBy("client_id", "geography")
        .agg(
            F.count("*").alias("households"),
            F.count_if("linear").alias("linear_households"),
            F.count_if("streaming").alias("streaming_households"),
        )
    )
    universe = (
        households.where(has_household())
        .join(subscriber_geo, "sbsc_guid_key")
        .groupBy("geography")
        .agg(F.count_distinct("bgid").alias("universe"))
    )
    return market_reach.join(universe, "geography", "left").select(
        *market_reach.columns,
        F.coalesce("universe", F.lit(0)).alias("universe"),
        (F.col("households") / F.col("universe")).alias("penetration"),
    )


def _flag_household_products(extract: DataFrame, *group_columns: str) -> DataFrame:
    return (
        filter_attributable_rows(extract)
        .groupBy(*group_columns, "bgid")
        .agg(
            F.bool_or(F.col("product") == LINEAR).alias("linear"),
            F.bool_or(F.col("product") == STREAMING_TV).alias("streaming"),
        )
    )
