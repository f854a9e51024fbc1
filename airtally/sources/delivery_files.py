"""Partner delivery files: headerless gzip CSV, with the header in a separate file.

A delivery is one self-contained folder::

    <outbox>/delivery-000001/header.csv
    <outbox>/delivery-000001/data/part-*.csv.gz
    <outbox>/delivery-000001/_contents.json

It is published atomically, with a manifest that identifies its load. Each load is published to an
outbox only once, so a consumer that reads all the files never receives a row twice.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtally.functions.digests import multiset_digest
from airtally.sources.csv_format import read_options, format_csv_record
from airtally.sources.folders import StagingFolder, Folder
from airtally.sources.schemas import DELIVERY, Schema, to_ddl

# Maximum file size the partner accepts.
MAX_FILE_BYTES = 4_900_000_000

HEADER = ",".join(name.upper() for name in DELIVERY)
HEADER_FILE = "header.csv"
DATA_FOLDER = "data"
BAD_RECORD_COLUMN = "bad_record"
_MANIFEST_FILE = "_contents.json"
_DELIVERY_GLOB = "delivery-" + "[0-9]" * 6

# For incompressible text, gzip adds a fixed overhead plus well under 1% of the input size.
_GZIP_OVERHEAD_BYTES = 64
_GZIP_WORST_RATIO = 1.01


class HeaderMismatchError(ValueError):
    """Raised when a delivery's header file is missing or does not list the expected columns."""


class DeliveryConflictError(RuntimeError):
    """Raised when the outbox already has this load with different content, so the partner would receive both."""


def write_data_files(
    df: DataFrame,
    folder: StagingFolder,
    split_by: Sequence[str] = (),
    max_file_bytes: int = MAX_FILE_BYTES,
    enclose_text: bool = False,
) -> str:
    """Write the delivery columns of ``df``, partitioned by ``split_by``, and return the records' digest.

    Each task writes its own files, which are usually well below the size limit. Spark can only cap
    the row count per file, so oversized files are split after the write.
    """
    record_col = format_csv_record(DELIVERY, enclose_text).alias("record")
    observation = Observation()
    records_df = df.select(record_col, *split_by).observe(
        observation, multiset_digest("record").alias("digest")
    )
    records_df.write.partitionBy(*split_by).text(folder.path, compression="gzip")
    for name, size in folder.sizes("*/" * len(split_by) + "*.txt.gz").items():
        stem = name.removesuffix(".txt.gz")
        if size <= max_file_bytes:
            (folder / name).publish_as(folder / f"{stem}.csv.gz")
            continue
        with folder / name as oversized_file, StagingFolder.inside(
            folder
        ) as split_folder:
            file_df = read_data_files(oversized_file).select(record_col)
            writer = file_df.write.option(
                "maxRecordsPerFile",
                _count_records_within_limit(file_df, max_file_bytes),
            )
            writer.text(split_folder.path, compression="gzip")
            for index, chunk_name in enumerate(split_folder.glob("*.txt.gz")):
                (split_folder / chunk_name).publish_as(
                    folder / f"{stem}-{index}.csv.gz"
                )
    return observation.get["digest"]


def _count_records_within_limit(records_df: DataFrame, max_file_bytes: int) -> int:
    max_record_bytes = (
        records_df.agg(F.max(F.octet_length("record"))).first()[0] or 0
    ) + 1
    max_records = int(
        (max_file_bytes - _GZIP_OVERHEAD_BYTES) / (max_record_bytes * _GZIP_WORST_RATIO)
    )
    if max_records < 1:
        raise ValueError(f"a single row may not fit in {max_file_bytes} bytes")
    return max_records


def write_header(folder: StagingFolder) -> None:
    """Write the header file of a delivery."""
    folder.write_text(HEADER_FILE, HEADER + "\n")


def validate_header(delivery: Folder) -> None:
    """Raise ``HeaderMismatchError`` unless the delivery's header lists the expected columns in order."""
    if not (delivery / HEADER_FILE).exists():
        raise HeaderMismatchError(f"{delivery} has no {HEADER_FILE}")
    actual_header = delivery.read_text(HEADER_FILE).rstrip("\r\n")
    if actual_header != HEADER:
        raise HeaderMismatchError(
            f"{delivery} has the header {actual_header!r}, not {HEADER!r}"
        )


def publish_delivery(
    staging: StagingFolder, outbox: Folder, load_id: str, digest: str
) -> Folder:
    """Publish a staged delivery under the next sequence number and return its folder.

    If the outbox already contains ``load_id`` with the same digest, return that delivery instead.
    Existing deliveries are never deleted, so different content requires another outbox.
    """
    staging.write_text(_MANIFEST_FILE, json.dumps({"load": load_id, "digest": digest}))
    while True:
        latest = get_latest_delivery(outbox)
        for name in outbox.glob(f"{_DELIVERY_GLOB}/{_MANIFEST_FILE}"):
            existing = outbox / name.partition("/")[0]
            manifest = json.loads(outbox.read_text(name))
            if manifest["load"] == load_id:
                if manifest["digest"] != digest:
                    raise DeliveryConflictError(
                        f"{existing} holds {load_id} with other rows; remove it or use an empty outbox"
                    )
                return existing
        next_number = int(latest.name.removeprefix("delivery-")) + 1 if latest else 1
        target = outbox / f"delivery-{next_number:06d}"
        if staging.publish_as(target):
            return target


def get_latest_delivery(outbox: Folder) -> Folder | None:
    """Return the latest delivery in ``outbox``, or None if there are no deliveries."""
    names = outbox.glob(_DELIVERY_GLOB)
    return outbox / names[-1] if names else None


def read_data_files(folder: Folder, split_by: Schema | None = None) -> DataFrame:
    """Read a folder of data files, including the ``split_by`` partition columns.

    A malformed record fails the read.
    """
    reader = folder.spark.read.schema(to_ddl({**DELIVERY, **(split_by or {})}))
    return reader.options(**read_options()).csv(folder.path, mode="FAILFAST")


def read_delivery(delivery: Folder) -> DataFrame:
    """Validate a delivery's header and read its rows."""
    validate_header(delivery)
    return read_data_files(delivery / DATA_FOLDER).select(*DELIVERY)


def read_delivery_permissive(delivery: Folder) -> DataFrame:
    """Like ``read_delivery``, but return malformed records as raw text in ``bad_record``."""
    validate_header(delivery)
    reader = delivery.spark.read.schema(
        to_ddl({**DELIVERY, BAD_RECORD_COLUMN: "string"})
    )
    return reader.options(**read_options()).csv(
        (delivery / DATA_FOLDER).path,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=BAD_RECORD_COLUMN,
        recursiveFileLookup=True,
    )
