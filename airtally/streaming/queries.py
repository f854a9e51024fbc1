"""Named queries that replay the tables in ``data_dir`` through a streaming job.

Each runs the job in the session's shared folder and returns its stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import create_workspace
from airtally.streaming import exposures
from airtally.streaming.airing_join import TuningAiringJoin
from airtally.streaming.delivery import ContinuousDelivery
from airtally.streaming.feeds import replay
from airtally.streaming.frequency import HouseholdFrequency
from airtally.streaming.hourly import HourlyDelivery
from airtally.streaming.job import StreamJob
from airtally.streaming.sessions import ViewingSessions


def stream_ott_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid impressions from the beacon feed."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _replay_and_read(
        exposures.ott_impressions_job(create_workspace(spark)), warehouse
    )


def stream_linear_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct linear exposures from the tuning feed."""
    with Warehouse.from_folder(spark, data_dir).for_one_job() as warehouse:
        return _replay_and_read(
            exposures.linear_exposures_job(create_workspace(spark), warehouse),
            warehouse,
        )


def stream_ott_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct OTT exposures from the beacon feed."""
    with Warehouse.from_folder(spark, data_dir).for_one_job() as warehouse:
        return _replay_and_read(
            exposures.ott_exposures_job(create_workspace(spark), warehouse), warehouse
        )


def stream_tuning_airing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each tuning event to the matching as-run rows received within three days of it."""
    return _replay_and_read(
        TuningAiringJoin(create_workspace(spark)),
        Warehouse.from_folder(spark, data_dir),
    )


def stream_hourly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late impressions per advertiser and hour."""
    return _replay_and_read(
        HourlyDelivery(create_workspace(spark)), Warehouse.from_folder(spark, data_dir)
    )


def stream_household_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct airings viewed per customer and household."""
    with Warehouse.from_folder(spark, data_dir).for_one_job() as warehouse:
        return _replay_and_read(
            HouseholdFrequency(create_workspace(spark), warehouse), warehouse
        )


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's OTT sessions with ad and creative counts."""
    return _replay_and_read(
        ViewingSessions(create_workspace(spark)), Warehouse.from_folder(spark, data_dir)
    )


def stream_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally write the partner's delivery files for every load and return their rows."""
    return _replay_and_read(
        ContinuousDelivery(create_workspace(spark)),
        Warehouse.from_folder(spark, data_dir),
    )


def _replay_and_read(job: StreamJob, warehouse: Warehouse) -> DataFrame:
    replay(job, warehouse)
    return job.read()
