"""Exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Two sets can only be similar if their prefixes (their rarest shingles) overlap. Sets with the same size
and prefix form a group. Groups are joined on their prefixes and filtered by size and position; the
candidate pairs are expanded to their members, which are verified against their full sets.

Three optimizations avoid quadratic cost on large clusters of duplicates:

* Matching sets that differ at most in shingles no other set has (``twins``) are collapsed into one node.
* Each group is first compared with the hub (most central group) of each of its prefix shingles.
* The full join then considers only groups that those edges have not already connected.

A set holds the distinct n-grams of ``width`` words, with A-Z lowercased, as 64-bit hashes. A shorter
text yields one shingle; text that is null or has no words yields the empty set, which matches nothing.
The similarity threshold is inclusive. Every row is a document, even if its id is null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.components import map_to_components
from airtally.algorithms.spreading import join_summary, repartition_for_explode
from airtally.llm.shingles import content_hash, build_shingle_sets
from airtally.llm.support.exchange import BLOCK_BYTES
from airtally.llm.support.steps import ID_KEY_COLUMNS, non_null_id_key, stored
from airtally.sources.folders import StagingFolder
from airtally.sources.workspace import create_workspace


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Documents share an edge if their Jaccard similarity is at least ``percent``. Each connected component
    is identified by its smallest id, or null if all its ids are null. Empty input returns no rows.
    """
    with create_workspace(docs.sparkSession) as workspace:
        prefix_join = _GroupedJoin(docs, width, percent, block_bytes, workspace)
        assignments = stored(
            _assign_components(prefix_join, workspace).drop("content"), workspace
        )
        component_stats = assignments.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
        clusters = join_summary(assignments, component_stats, ["component"])
        return stored(
            clusters.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "component_id",
                "component_size",
            )
        )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (``set_a``, ``set_b``, ``similarity``) and set members (``doc_id``, ``set_id``).

    Documents with the same ``set_id`` match each other and are equally similar to any other document.
    Unlike the cluster output, the pair count grows quadratically with the size of a near-duplicate cluster.
    """
    with create_workspace(docs.sparkSession) as workspace:
        prefix_join = _GroupedJoin(docs, width, percent, block_bytes, workspace)
        members = prefix_join.documents().select(
            "doc_id", F.col("node").alias("set_id")
        )
        return stored(
            prefix_join.all_links().toDF("set_a", "set_b", "similarity")
        ), stored(members)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Null ids sort last, and ties are broken by content hash. Texts without words are never near-duplicates,
    but rows with the same id and text are always deduplicated. Empty input returns no rows.
    """
    dedup_keys = [*ID_KEY_COLUMNS, "content"]
    with create_workspace(docs.sparkSession) as workspace:
        assignments = _assign_components(
            _GroupedJoin(docs, width, percent, BLOCK_BYTES, workspace), workspace
        )
        first_key = F.min_by(
            F.struct(*non_null_id_key(), "content"),
            F.struct(F.col("doc_id").isNull(), "doc_id", "content"),
        )
        representatives = stored(
            assignments.groupBy("component")
            .agg(first_key.alias("first"))
            .select("first.*")
        )
    keyed_docs = docs.select(
        *non_null_id_key(), content_hash(), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(representatives, dedup_keys, "left_semi")
        .dropDuplicates(dedup_keys)
        .select("row.*")
    )


def _assign_components(
    prefix_join: _GroupedJoin, workspace: StagingFolder
) -> DataFrame:
    """Return ``doc_id``, ``content``, ``size`` and an arbitrary ``component`` label for each input row."""
    members = prefix_join.members.withColumn("component", F.col("node"))
    members = stored(
        map_to_components(members, "component", prefix_join.links_to_hubs(), workspace),
        workspace,
    )
    members = map_to_components(
        members, "component", prefix_join.links_across(members), workspace
    )
    assignments = prefix_join.documents().join(members, "node", "left")
    return assignments.select(
        "doc_id", "content", "size", F.coalesce("component", "node").alias("component")
    )


class _GroupedJoin:
    """Materialized sets, groups and members of one join. A ``node`` represents equivalent sets (``twins``)."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        percent: int,
        block_bytes: int,
        workspace: StagingFolder,
    ):
        if width < 1 or not 1 <= percent <= 100:
            raise ValueError("width must be at least 1, and percent between 1 and 100")
        self._percent = percent
        size = F.col("size")
        n_shared = F.size("shared").cast("long")
        prefix = F.slice(
            "shared",
            1,
            (n_shared - F.expr(f"(size * {percent} + 99) DIV 100") + 1).cast("int"),
        )
        is_collapsible = (n_shared > 0) & (
            100 * n_shared >= percent * (2 * size - n_shared)
        )
        row_id = F.monotonically_increasing_id()
        # Materialize the row ids so they stay stable across later task retries.
        self._rows = stored(
            build_shingle_sets(docs, width, percent, block_bytes)
            .withColumn("row", row_id)
            .withColumn(
                "twins",
                F.when(is_collapsible, _digest(F.col("shared"))).otherwise(
                    _digest(F.col("row"))
                ),
            ),
            workspace,
        )
        self._sets = stored(
            self._rows.where(n_shared > 0)
            .groupBy("twins", "size")
            .agg(F.min("row").alias("node"), F.first("shared").alias("shared"))
            .withColumn("signature", _digest(prefix)),
            workspace,
        )
        self._groups = stored(
            self._sets.groupBy("signature", "size").agg(
                F.min("node").alias("group"),
                F.first(n_shared).alias("n_shared"),
                F.first(prefix).alias("prefix"),
            ),
            workspace,
        )
        self.members = self._sets.join(self._groups, ["signature", "size"]).select(
            "node", "group"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``content``, ``size`` and ``node`` for each input row."""
        doc_nodes = self._rows.join(
            self._sets.select("twins", "size", "node"), ["twins", "size"], "left"
        )
        return doc_nodes.select(
            "doc_id", "content", "size", F.coalesce("node", "row").alias("node")
        )

    def links_to_hubs(self) -> DataFrame:
        """Return the edges between each group's members and the first member of each of its hubs.

        A shingle's hub is the group in which it appears earliest, which has the fewest group-specific shingles.
        """
        postings = self._postings()
        centrality = F.struct(F.col("reach") / F.col("size"), "group")
        hubs = postings.groupBy("shingle").agg(
            F.max_by(F.struct("group", "size", "reach"), centrality).alias("hub")
        )
        candidate_pairs = (
            join_summary(postings, hubs, ["shingle"])
            .where("size <= hub.reach AND hub.size <= reach")
            .selectExpr("group", "hub.group AS a")
            .distinct()
        )
        return self._verified(
            candidate_pairs.join(self.members, "group")
            .selectExpr("a", "node AS b")
            .where("a <> b")
        )

    def links_across(self, members: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` of different components in ``members`` that are connected by an edge."""
        edges = self._links(members, F.col("component") != F.col("component_b"))
        return edges.selectExpr("component AS a", "component_b AS b")

    def all_links(self) -> DataFrame:
        """Return every edge between nodes exactly once."""
        return self._links(
            self.members.withColumn("component", F.lit(0)), F.lit(True)
        ).select("a", "b", "similarity")

    def _links(self, members: DataFrame, component_filter: Column) -> DataFrame:
        """Run the prefix join, indexing the group with the smaller set size and probing with the larger.

        Each probe is first checked against a summary per shingle and component, so one comparison prunes
        an entire component that fails ``component_filter`` or cannot meet the threshold.
        """
        postings = self._postings(members.select("group", "component").distinct())
        indexed = postings.where("size <= reach")
        probes = postings.select(
            "shingle", *_alias_with_b_suffix("group", "component", "size", "reach")
        )
        summaries = indexed.groupBy("shingle", "component").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        size_filter = F.expr("size <= size_b AND size_b <= reach AND size <= reach_b")
        candidate_probes = (
            join_summary(probes, summaries, ["shingle"])
            .where(component_filter & size_filter)
            .drop("size", "reach")
        )
        group_pairs = (
            candidate_probes.join(indexed, ["shingle", "component"])
            .where(size_filter & F.expr("size < size_b OR group <= group_b"))
            .select("group", "component", "group_b", "component_b")
            .distinct()
        )
        candidate_pairs = (
            group_pairs.join(members, ["group", "component"])
            .join(
                members.select(*_alias_with_b_suffix("group", "component", "node")),
                ["group_b", "component_b"],
            )
            .where("group <> group_b OR node < node_b")
        )
        return self._verified(
            candidate_pairs.selectExpr(
                "node AS a", "node_b AS b", "component", "component_b"
            )
        )

    def _postings(self, group_components: DataFrame | None = None) -> DataFrame:
        """Return one row per prefix shingle of each group, or of each row in ``group_components`` if given.

        If this is a pair's first common shingle, the overlap is bounded by the number of shingles from this
        position onward. ``reach`` is the largest size the other set can have and still meet the threshold.
        """
        groups = (
            self._groups
            if group_components is None
            else self._groups.join(group_components, "group")
        )
        max_match_size = F.expr(
            f"(n_shared - place) * {100 + self._percent} DIV {self._percent} - size"
        )
        return groups.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).withColumn("reach", max_match_size)

    def _verified(self, candidate_pairs: DataFrame) -> DataFrame:
        """Return the pairs whose nodes ``a`` and ``b`` meet the Jaccard threshold, with their ``similarity``."""
        sets = self._sets.select("node", "size", "shared")
        overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        return (
            repartition_for_explode(candidate_pairs, "a", "b")
            .join(sets.toDF("a", "size_a", "shared_a"), "a")
            .join(sets.toDF("b", "size_b", "shared_b"), "b")
            .withColumn("overlap", F.explode(F.array(overlap)))
            .where(f"100 * overlap >= {self._percent} * (size_a + size_b - overlap)")
            .selectExpr(
                *candidate_pairs.columns,
                "overlap / (size_a + size_b - overlap) AS similarity",
            )
        )


def _digest(value: Column) -> Column:
    """Return a 128-bit hash of the value."""
    return F.struct(
        F.xxhash64(F.lit(0), value).alias("high"),
        F.xxhash64(F.lit(1), value).alias("low"),
    )


def _alias_with_b_suffix(*names: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_b") for name in names]
