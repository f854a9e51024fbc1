"""Multi-touch attribution: credit each conversion to its household's preceding exposures.

Conversions are never joined to individual exposures, which would be quadratic in the size of a bulk
account. Instead, each conversion becomes one probe row per campaign and day in its lookback window.
The probes are sorted together with the exposures to look up their running totals.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.times import DAY, HOUR, to_micros, utc_week
from airtally.operators.history import VIEW_TIME, get_timestamped_exposures
from airtally.sources.folders import Folder
from airtally.sources.table import Table

_CONVERSION_KEYS = ("client_id", "bgid", "conv_ts")
_CAMPAIGN_KEYS = ("product", "campaign")
_CREDIT_COLUMN_TYPES = {
    "first_touch": "bigint",
    "last_touch": "bigint",
    "even_credit": "double",
    "decay_credit": "double",
    "decay_value_cents": "double",
}


class CreditTable(Table):
    """Attribution credits per conversion, product and campaign, partitioned by conversion week."""

    def __init__(self, folder: Folder):
        string_columns = dict.fromkeys(("client_id", "bgid", *_CAMPAIGN_KEYS), "string")
        super().__init__(
            folder,
            {
                **string_columns,
                "conv_ts": "timestamp",
                **_CREDIT_COLUMN_TYPES,
                "conv_week": "date",
            },
            ["conv_week"],
        )

    def replace_weeks(self, credits: DataFrame) -> None:
        """Overwrite the weekly partitions present in ``credits``, which must cover those weeks in full."""
        base_snapshot = self.snapshot()
        staged_parts = self.stage(credits.withColumn("conv_week", utc_week("conv_ts")))
        weeks = {part["conv_week"] for part in staged_parts}
        self.commit(
            base_snapshot,
            add=staged_parts,
            drop=base_snapshot.where(lambda part: part["conv_week"] in weeks),
        )

    def campaign_totals(self) -> DataFrame:
        """Sum each credit column by client, product and campaign."""
        return (
            self.read()
            .groupBy("client_id", *_CAMPAIGN_KEYS)
            .agg(*(F.sum(name).alias(name) for name in _CREDIT_COLUMN_TYPES))
        )


def deduplicate_conversions(raw_conversions: DataFrame) -> DataFrame:
    """Return one row per conversion with its highest reported value, or 0 if it has none."""
    max_value = F.coalesce(F.max("value_cents"), F.lit(0)).alias("value_cents")
    return (
        raw_conversions.dropna(subset=["client_id", "conv_ts"])
        .groupBy(*_CONVERSION_KEYS)
        .agg(max_value)
    )


def compute_conversion_credits(
    raw_conversions: DataFrame,
    extract: DataFrame,
    lookback: timedelta = 7 * DAY,
    half_life: timedelta = 48 * HOUR,
) -> DataFrame:
    """Allocate one credit per conversion across the campaigns with touches within ``lookback``.

    Applies first-touch, last-touch, linear and time-decay attribution; the decay weight halves every
    ``half_life``. A conversion with no touches is credited in full to a null product and campaign.
    """
    conversions = deduplicate_conversions(raw_conversions)
    touches = _aggregate_touches(
        conversions,
        get_timestamped_exposures(extract),
        to_micros(lookback),
        to_micros(half_life),
    )
    conversion_window = Window.partitionBy(*_CONVERSION_KEYS)

    def assign_single_touch_credit(agg_func, time_column: str) -> Column:
        sort_key = F.struct(time_column, *_CAMPAIGN_KEYS)
        return (sort_key == agg_func(sort_key).over(conversion_window)).cast("bigint")

    def compute_share(column: str) -> Column:
        return F.coalesce(
            F.col(column) / F.sum(column).over(conversion_window), F.lit(1.0)
        )

    credits = (
        assign_single_touch_credit(F.min, "earliest"),
        assign_single_touch_credit(F.max, "latest"),
        compute_share("touches"),
        compute_share("weight"),
        compute_share("weight") * F.col("value_cents"),
    )
    credit_columns = (
        credit.alias(name) for name, credit in zip(_CREDIT_COLUMN_TYPES, credits)
    )
    return conversions.join(touches, list(_CONVERSION_KEYS), "left").select(
        *_CONVERSION_KEYS, *_CAMPAIGN_KEYS, *credit_columns
    )


def _aggregate_touches(
    conversions: DataFrame,
    exposures: DataFrame,
    lookback_micros: int,
    half_life_micros: int,
) -> DataFrame:
    """Aggregate ``touches``, ``weight``, ``earliest`` and ``latest`` per conversion and campaign.

    The bucket containing the lookback start is scanned backward from its end; the others are scanned forward.
    """
    if not 0 < lookback_micros <= 500 * half_life_micros:
        raise ValueError("lookback must be positive and at most 500 half-lives")
    bucket_width = min(to_micros(DAY), lookback_micros)
    bucket_keys = ["client_id", "bgid", "slice"]

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(bucket_width))

    view_micros = F.unix_micros(VIEW_TIME)
    conversion_micros = F.unix_micros("conv_ts")
    touches = exposures.select(
        "client_id",
        "bgid",
        *_CAMPAIGN_KEYS,
        view_micros.alias("seen"),
        floor_to_bucket(view_micros).alias("slice"),
    )
    lookback_start = conversion_micros - lookback_micros
    probes = conversions.select(
        *_CONVERSION_KEYS,
        F.explode(
            F.sequence(
                floor_to_bucket(lookback_start), conversion_micros, F.lit(bucket_width)
            )
        ).alias("slice"),
    ).withColumn("backward", F.col("slice") <= lookback_start)
    probes = join_summary(probes, touches.drop("seen").distinct(), bucket_keys)

    sort_key = F.when(F.col("backward"), -F.coalesce("seen", lookback_start)).otherwise(
        F.coalesce("seen", conversion_micros)
    )
    running_window = Window.partitionBy(
        *bucket_keys, *_CAMPAIGN_KEYS, "backward"
    ).orderBy(sort_key)
    aggregates = {
        "touches": F.count("seen"),
        "weight": F.sum(F.pow(2, (F.col("seen") - F.col("slice")) / half_life_micros)),
        "earliest": F.min("seen"),
        "latest": F.max("seen"),
    }
    return (
        touches.withColumn("backward", F.explode(F.lit([False, True])))
        .unionByName(probes, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .where("conv_ts IS NOT NULL AND touches > 0")
        .groupBy(*_CONVERSION_KEYS, *_CAMPAIGN_KEYS)
        .agg(
            F.sum("touches").alias("touches"),
            F.sum(
                F.col("weight")
                * F.pow(2, (F.col("slice") - conversion_micros) / half_life_micros)
            ).alias("weight"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
