"""Ad attention models: tune-away for linear spots and completion for streaming TV."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.members import is_known_key
from airtally.functions.times import HOUR, time_bucket_index
from airtally.models.rates import predict_from_rates
from airtally.reports.streaming_viewing import PLAYBACK_KEY, plays

_VIEW_KEY = ("ad_evnt_key", "sbsc_guid_key")
_AIRING_COLUMNS = ("stn_key", "spot_key", "spot_lgth")
_PLAY_COLUMNS = ("site_key", "site_sctn_key", "evnt_dur")


def predict_tune_away(tuning_events: DataFrame, training_end: datetime) -> DataFrame:
    """Return the tune-away probability and observed outcome for each view from ``training_end`` onwards.

    Features are the subscriber, station, spot, spot length and hour, never the view's own tuning times.
    """
    spot_end = (
        F.unix_micros("ad_evnt_start_ts")
        + F.col("spot_lgth").cast("bigint") * 1_000_000
    )
    air_time = F.min("ad_evnt_start_ts")
    views = (
        tuning_events.where(is_known_key("sbsc_guid_key") & (F.col("spot_lgth") > 0))
        .dropna(subset=["ad_evnt_key", "ad_evnt_start_ts", "ad_tuning_evnt_end_ts"])
        .groupBy(*_VIEW_KEY)
        .agg(
            F.bool_and(F.unix_micros("ad_tuning_evnt_end_ts") < spot_end).alias(
                "left_early"
            ),
            (air_time < F.lit(training_end)).alias("training"),
            F.pmod(time_bucket_index(air_time, HOUR), F.lit(24)).alias("hour"),
            *(F.max(col_name).alias(col_name) for col_name in _AIRING_COLUMNS),
        )
    )
    predictions = predict_from_rates(
        views, "left_early", ["sbsc_guid_key", *_AIRING_COLUMNS, "hour"]
    )
    return predictions.select(*_VIEW_KEY, "left_early", "probability")


def predict_completion(beacons: DataFrame, training_end: datetime) -> DataFrame:
    """Return the completion probability and observed outcome for each play from ``training_end`` onwards.

    Features are the app, device, creative and creative length, all known at impression time.
    """
    examples = plays(beacons, _PLAY_COLUMNS).withColumn(
        "training", F.col("evnt_utc_ts") < F.lit(training_end)
    )
    predictions = predict_from_rates(
        examples, "completed", ["crtv_key", *_PLAY_COLUMNS]
    )
    return predictions.select(*PLAYBACK_KEY, "evnt_utc_ts", "completed", "probability")
