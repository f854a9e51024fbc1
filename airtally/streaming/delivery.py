"""Streaming, exactly-once delivery of extract rows to the partner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.history import format_for_delivery
from airtally.sources.delivery_files import (
    DATA_FOLDER,
    read_delivery,
    write_data_files,
    write_header,
)
from airtally.sources.folders import StagingFolder, Folder
from airtally.sources.schemas import DELIVERY, create_empty_df
from airtally.streaming.job import MergingJob


class ContinuousDelivery(MergingJob):
    """Writes one delivery per load, ``load-<sequence>``, with a subfolder of files per batch.

    Each subfolder is named after its batch ID and published by an atomic rename. The partner never
    sees files from a failed task, and a replayed batch adds nothing because its folder already exists.
    """

    feeds = ("exposure_history",)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_df = format_for_delivery(
            batch_df.where(F.col("ld_seq_nbr").isNotNull()), "ld_seq_nbr"
        )
        with StagingFolder.inside(self.folder) as staging:
            write_data_files(delivery_df, staging, split_by=["ld_seq_nbr"])
            for name in staging.glob("ld_seq_nbr=*"):
                delivery_folder = self._opened_delivery(
                    int(name.removeprefix("ld_seq_nbr="))
                )
                (staging / name).publish_as(
                    delivery_folder / DATA_FOLDER / f"batch={batch_id}"
                )

    def deliveries(self) -> dict[int, Folder]:
        """Return the folder of each fully or partially delivered load, keyed by sequence number."""
        names = self.folder.glob("load-*")
        return {int(name.removeprefix("load-")): self.folder / name for name in names}

    def read(self) -> DataFrame:
        load_dfs = (
            read_delivery(folder).withColumn("ld_seq_nbr", F.lit(load_sequence))
            for load_sequence, folder in self.deliveries().items()
        )
        empty_df = create_empty_df(
            self.folder.spark, {"ld_seq_nbr": "bigint", **DELIVERY}
        )
        return reduce(DataFrame.unionByName, load_dfs, empty_df)

    def _opened_delivery(self, load_sequence: int) -> Folder:
        delivery_folder = self.folder / f"load-{load_sequence}"
        if not delivery_folder.exists():
            with StagingFolder.inside(self.folder) as staging:
                (staging / DATA_FOLDER).create()
                write_header(staging)
                staging.publish_as(delivery_folder)
        return delivery_folder
