"""Impression delivery reports by daypart, market and station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.members import UNKNOWN_TEXT, household_or_null
from airtally.functions.shares import total_share
from airtally.functions.times import utc_date
from airtally.operators.history import local_daypart, local_view_time


def compute_daypart_delivery(load: DataFrame) -> DataFrame:
    """Aggregate row counts and impressions by client, product, local date and local daypart."""
    time_columns = (
        utc_date(local_view_time()).alias("local_dt"),
        local_daypart().alias("daypart"),
    )
    return load.groupBy("client_id", "product", *time_columns).agg(
        F.count("*").alias("row_cnt"), total_share().alias("impressions")
    )


def compute_market_rollup(extract: DataFrame) -> DataFrame:
    """Roll up each load by product, market and channel, with subtotals at each level.

    Two distinct counts over four grouping sets would make Spark expand each row twelve times. To avoid
    this, rows are pre-aggregated by client and by household at the finest grain before the rollup.
    """
    levels = ["product", "geography", "channel"]
    member_key = ["ld_seq_nbr", "sort", "member"]
    is_client = F.col("sort") == "client_id"
    return (
        extract.where(F.col("ld_seq_nbr").isNotNull())
        .withColumn("bgid", household_or_null())
        .unpivot(
            ["ld_seq_nbr", *levels, "impression_contribution"],
            ["client_id", "bgid"],
            "sort",
            "member",
        )
        .groupBy(*member_key, *levels)
        .agg(
            F.count_if(is_client).alias("row_cnt"),
            F.sum(F.when(is_client, F.col("impression_contribution"))).alias(
                "impressions"
            ),
        )
        .groupingSets(
            [[*member_key, *levels[:depth]] for depth in range(len(levels) + 1)],
            *member_key,
            *levels,
        )
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("row_cnt").alias("row_cnt"),
            F.sum("impressions").alias("impressions"),
        )
        .groupBy("ld_seq_nbr", "depth", *levels)
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.count(F.when(is_client, F.col("member"))).alias("client_cnt"),
            F.count(F.when(~is_client, F.col("member"))).alias("households"),
            total_share("impressions").alias("impressions"),
        )
    )


def get_top_stations(load: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` stations or devices per client and product, ranked by impressions."""
    rank_window = Window.partitionBy("client_id", "product").orderBy(
        F.desc("impressions"), "station"
    )
    return (
        load.where(F.col("client_id").isNotNull() & (F.col("station") != UNKNOWN_TEXT))
        .groupBy("client_id", "product", "station")
        .agg(
            total_share().alias("impressions"),
            F.count_distinct(household_or_null()).alias("households"),
        )
        .withColumn("station_rank", F.row_number().over(rank_window))
        .where(F.col("station_rank") <= top)
        .select(
            "client_id",
            "product",
            "station_rank",
            "station",
            "impressions",
            "households",
        )
    )
