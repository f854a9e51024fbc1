"""File stream sources. A feed is a landing folder for the Parquet files of one source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.sources.folders import StagingFolder, Folder
from airtally.sources.schemas import SOURCE_TABLES, conform_to_schema, to_ddl
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import create_workspace
from airtally.streaming.job import StreamJob


class Feed:
    """File stream source for one table. Files and folders must be added atomically, by rename."""

    def __init__(self, folder: Folder, table: str):
        self.folder = folder
        self.layout = SOURCE_TABLES[table]

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return the feed as a streaming DataFrame with the table's declared schema."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(to_ddl(self.layout))
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def send(self, df: DataFrame) -> None:
        """Atomically append ``df`` to the feed."""
        with StagingFolder.inside(self.folder) as staging:
            conform_to_schema(df, self.layout).write.parquet(staging.path)
            staging.publish_as(self.folder / staging.name.replace("_draft", "arrival"))


def replay(job: StreamJob, warehouse: Warehouse, num_batches: int = 3) -> None:
    """Replay the stored tables through ``job``, unchanged and in arrival order.

    This backfills a new job's output. The job is stopped after every batch and resumed from its
    checkpoint for the next, as it is when it runs on a schedule.
    """
    with create_workspace(warehouse.spark) as workspace:
        feeds = {table: Feed(workspace / "feeds" / table, table) for table in job.feeds}
        for table in feeds:
            _write_batches_by_arrival(
                warehouse.table(table), num_batches, workspace / table
            )
        streams = [feed.stream() for feed in feeds.values()]
        for batch_index in range(num_batches):
            for table, feed in feeds.items():
                batch_folder = workspace / table / f"batch={batch_index}"
                if batch_folder.exists():
                    batch_folder.publish_as(feed.folder / f"arrival-{batch_index}")
            job.catch_up(*streams)


def _write_batches_by_arrival(
    df: DataFrame, num_batches: int, folder: StagingFolder
) -> None:
    """Write ``df`` as roughly equal partitions ``batch=0``, ``batch=1``, ... in order of arrival time."""
    arrival_seconds = F.unix_seconds(
        "rcvd_ts" if "rcvd_ts" in df.columns else "load_ts"
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(arrival_seconds.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_index = sum(
        ((arrival_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    df.withColumn("batch", F.coalesce(batch_index, F.lit(0))).write.partitionBy(
        "batch"
    ).parquet(folder.path)
