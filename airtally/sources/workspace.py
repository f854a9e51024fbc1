"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airtally.session import is_local_session
from airtally.sources.folders import StagingFolder, Folder

_active_workspaces: ContextVar[list[StagingFolder]] = ContextVar("workspaces")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None:
        if not is_local_session(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="airtally-")
        spark.sparkContext.setCheckpointDir(path)
    return Folder(spark, path)


def create_workspace(spark: SparkSession) -> StagingFolder:
    """Return a new, empty workspace for one job inside the shared folder."""
    workspace = StagingFolder.inside(get_shared_folder(spark), "airtally-")
    _active_workspaces.get([]).append(workspace)
    return workspace


@contextmanager
def own_workspaces() -> Iterator[None]:
    """On exit, delete the workspaces created in the block, including those from ``run_concurrently`` actions.

    DataFrames that read from them are unusable afterwards, so this should wrap an entire run.
    """
    workspaces: list[StagingFolder] = []
    token = _active_workspaces.set(workspaces)
    try:
        yield
    finally:
        _active_workspaces.reset(token)
        for workspace in workspaces:
            workspace.discard()


def materialize(df: DataFrame, workspace: StagingFolder | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates the lineage, avoids recomputing a reused result, and lets Spark choose between
    broadcast and shuffle joins using the actual size instead of an estimate.
    """
    spark = df.sparkSession
    folder = (
        StagingFolder.inside(workspace, "step-")
        if workspace
        else create_workspace(spark)
    )
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def measured(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` so that joins in the block are planned using its actual size."""
    with cached(df):
        df.count()
        yield df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
