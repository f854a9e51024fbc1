"""Group records that are transitively linked by shared values.

This finds connected components by randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). In each iteration, every node merges into its minimum
neighbour under a pseudo-random ordering. This removes a constant fraction of the nodes, so the number
of iterations is logarithmic in the size of the largest component and each is cheaper than the last.
Neighbours are only aggregated with ``min``, so a value shared by most records does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.sources.folders import StagingFolder
from airtally.sources.workspace import materialize, create_workspace


def with_linked_group_id(records: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Add ``group_id``, an arbitrary number that identifies each record's connected component.

    Two records are linked if they have the same non-null value in the same link column.
    """
    with create_workspace(records.sparkSession) as workspace:
        # Materialize the non-deterministic IDs so that later task retries cannot change them.
        nodes = materialize(
            records.withColumn("node", F.monotonically_increasing_id()), workspace
        )
        labelled = map_to_components(
            nodes, "node", _build_star_edges(nodes, link_columns), workspace
        )
        return materialize(labelled.withColumnRenamed("node", "group_id"))


def map_to_components(
    df: DataFrame, column: str, edges: DataFrame, workspace: StagingFolder
) -> DataFrame:
    """Map each node in ``column`` to its component's representative, given ``edges`` between ``a`` and ``b``.

    The result reads from ``workspace``.
    """
    edges, edge_count = _materialize_edges(edges.select("a", "b"), workspace)
    mappings = []
    while edge_count:
        # Use each seed twice: one iteration makes a star's minimum node its centre, the next collapses the star.
        min_neighbours = materialize(
            _select_min_neighbours(edges, seed=len(mappings) // 2), workspace
        )
        # Pointer jumping: following the neighbour's own mapping contracts a chain about twice as fast.
        mappings.append(_relabel_nodes(min_neighbours, "b", min_neighbours))
        edges, edge_count = _materialize_edges(
            _contract_edges(edges, mappings[-1]), workspace
        )
    if not mappings:
        return df
    # Later mappings are smaller, so compose them first and join to the input only once.
    return _relabel_nodes(
        df,
        column,
        reduce(
            lambda acc, mapping: _relabel_nodes(mapping, "b", acc), reversed(mappings)
        ),
    )


def _materialize_edges(
    edges: DataFrame, workspace: StagingFolder
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        edges.observe(observation, F.count("*").alias("edges")), workspace
    )
    return materialized, observation.get["edges"]


def _build_star_edges(nodes: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Link each record to the lowest node ID with the same value, forming a star rather than a clique."""
    values = F.array(*(F.col(column).cast("string") for column in link_columns))
    links = nodes.select("node", F.posexplode(values).alias("column", "value")).dropna()
    hubs = links.groupBy("column", "value").agg(
        F.min("node").alias("a"), F.max("node").alias("z")
    )
    return (
        join_summary(links, hubs.where("a < z"), ["column", "value"])
        .select("a", F.col("node").alias("b"))
        .where("a < b")
    )


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node ``a`` to the node ``b`` with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = F.expr(f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("a"), min_endpoint.alias("b"))
        .groupBy("a")
        .agg(F.min_by("b", F.xxhash64("b", F.lit(seed))).alias("b"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    return (
        df.join(mapping.toDF(column, "_target"), column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .select(*df.columns)
    )
