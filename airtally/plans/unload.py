"""Deliver loads to the attribution partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.labels import all_matching_labels
from airtally.functions.members import has_household, household_or_null
from airtally.functions.shares import SHARE_TYPE, total_share
from airtally.functions.times import utc_date
from airtally.operators.extract import Load
from airtally.operators.history import (
    VIEW_TIME,
    format_for_delivery,
    get_latest_sequences,
    select_load,
)
from airtally.plans.extract_table import ExtractTable, UnknownLoadError
from airtally.plans.load import run_load
from airtally.sources.csv_format import read_options, write_options
from airtally.sources.delivery_files import (
    DATA_FOLDER,
    MAX_FILE_BYTES,
    publish_delivery,
    read_data_files,
    write_data_files,
    write_header,
)
from airtally.sources.folders import StagingFolder, Folder
from airtally.sources.schemas import DELIVERY, to_ddl
from airtally.sources.table import Table

MANIFEST_FOLDER = "manifest"
MANIFEST_SCHEMA = {
    "product": "string",
    "view_dt": "date",
    "row_cnt": "bigint",
    "households": "bigint",
    "contribution": SHARE_TYPE,
}

# The product column must stay in the data files, so the partition column needs a different name.
_DAY_PARTITION_SCHEMA = {"for_product": "string", "view_dt": "date"}


def unload(
    extract: DataFrame,
    outbox: Folder,
    sequence: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    enclose_text: bool = False,
) -> Folder:
    """Deliver one load, by default the latest, and return the delivery folder.

    Reruns are idempotent. A ``sequence`` with no rows raises ``UnknownLoadError``.
    """
    sequence = _resolve_sequence(extract, sequence)
    return _write_delivery(
        format_for_delivery(select_load(extract, sequence)),
        sequence,
        outbox,
        max_file_bytes,
        enclose_text,
    )


def load_and_deliver(
    load: Load, table: ExtractTable, outbox: Folder, enclose_text: bool = False
) -> Folder:
    """Run a load and, only if it succeeds, deliver the highest sequence in the updated table."""
    run_load(load, table)
    latest_sequence = table.newest_sequence()
    return _write_delivery(
        format_for_delivery(table.read_load(latest_sequence)),
        latest_sequence,
        outbox,
        MAX_FILE_BYTES,
        enclose_text,
    )


def rejected_rows_table(folder: Folder) -> Table:
    """Return the quarantine table holding the rows rejected by the last ``unload_validated`` run."""
    return Table(folder, {**DELIVERY, "faults": "string"})


def unload_validated(
    extract: DataFrame,
    outbox: Folder,
    quarantine: Table,
    sequence: int | None = None,
    enclose_text: bool = False,
) -> Folder:
    """Deliver a load like ``unload``, but route rows that fail validation to ``quarantine``."""
    sequence = _resolve_sequence(extract, sequence)
    validated = format_for_delivery(
        select_load(extract, sequence).withColumn("faults", _validation_errors()),
        "faults",
    )
    snapshot = quarantine.snapshot()
    rejected_parts = quarantine.stage(validated.where(F.col("faults").isNotNull()))
    delivery = _write_delivery(
        validated.where(F.col("faults").isNull()),
        sequence,
        outbox,
        MAX_FILE_BYTES,
        enclose_text,
    )
    quarantine.commit(snapshot, add=rejected_parts, drop=snapshot.parts)
    return delivery


def redeliver_by_day(extract: DataFrame, sequence: int, outbox: Folder) -> Folder:
    """Deliver a load partitioned by product and view date, with a manifest of the partitions.

    The manifest is computed from the written files, so it describes what the partner receives.
    """
    partition_cols = {"for_product": F.col("product"), "view_dt": utc_date(VIEW_TIME)}
    rows = format_for_delivery(
        select_load(extract, sequence).withColumns(partition_cols), *partition_cols
    )
    with StagingFolder.inside(outbox) as staging:
        digest = write_data_files(
            rows.hint("rebalance", *partition_cols),
            staging / DATA_FOLDER,
            list(partition_cols),
        )
        write_header(staging)
        manifest = (
            read_data_files(staging / DATA_FOLDER, _DAY_PARTITION_SCHEMA)
            .groupBy("product", "view_dt")
            .agg(
                F.count("*").alias("row_cnt"),
                F.count_distinct(household_or_null()).alias("households"),
                total_share().alias("contribution"),
            )
        )
        # The manifest has only one row per partition, so write it as a single file.
        writer = (
            manifest.repartition(1).sortWithinPartitions("product", "view_dt").write
        )
        writer.options(**write_options()).csv(
            (staging / MANIFEST_FOLDER).path, header=True
        )
        return publish_delivery(staging, outbox, f"load {sequence} by day", digest)


def read_manifest(delivery: Folder) -> DataFrame:
    """Read the manifest of a delivery written by ``redeliver_by_day``."""
    reader = delivery.spark.read.schema(to_ddl(MANIFEST_SCHEMA)).options(
        **read_options()
    )
    return reader.csv((delivery / MANIFEST_FOLDER).path, header=True)


def _resolve_sequence(extract: DataFrame, sequence: int | None) -> int | None:
    if sequence is None:
        return get_latest_sequences(extract, 1)[0]
    if select_load(extract, sequence).isEmpty():
        raise UnknownLoadError(f"the extract table holds no load {sequence}")
    return sequence


def _write_delivery(
    df: DataFrame,
    sequence: int | None,
    outbox: Folder,
    max_file_bytes: int,
    enclose_text: bool,
) -> Folder:
    with StagingFolder.inside(outbox) as staging:
        digest = write_data_files(
            df,
            staging / DATA_FOLDER,
            max_file_bytes=max_file_bytes,
            enclose_text=enclose_text,
        )
        write_header(staging)
        return publish_delivery(staging, outbox, f"load {sequence}", digest)


def _validation_errors() -> Column:
    def is_blank(column: str) -> Column:
        return F.col(column).isNull() | (F.col(column) == "")

    share = F.col("impression_contribution")
    return all_matching_labels(
        {
            "no_campaign": is_blank("campaign"),
            "no_client": is_blank("client_id"),
            "no_household": ~has_household(),
            "no_spot": F.col("spot_id").isNull(),
            "no_time": F.col(VIEW_TIME).isNull(),
            "bad_share": share.isNull() | ~share.between(0, 1),
        }
    )
