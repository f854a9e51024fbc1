"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airtally.sources.folders import Folder


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in one folder.

    When restarted on that folder, it resumes from the checkpoint without losing or duplicating rows.
    """

    # The source tables whose feeds the job reads, in the order that ``writer`` takes them.
    feeds: tuple[str, ...]

    def __init__(self, folder: Folder):
        self.folder = folder

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return a checkpointed writer for ``streams``. The caller sets the trigger and starts it."""
        return self._writer(*streams).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter: ...


class MergingJob(StreamJob):
    """A streaming job that merges each micro-batch into its stored output."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, as Spark can replay the last batch after a restart."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)
