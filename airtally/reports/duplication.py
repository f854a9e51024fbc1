"""Audience duplication report: pairwise household overlap between the largest clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.history import filter_attributable_rows

_MAX_CLIENTS = 64


def compute_audience_overlap(extract: DataFrame, top: int = 50) -> DataFrame:
    """Compute exact audience sizes and the Jaccard index for each pair of the ``top`` clients by reach.

    To avoid a self-join, each household's clients are encoded as a bitmask. Households are counted
    per bitmask, and each client then sums one overlap count per other client.
    """
    if not 1 <= top <= _MAX_CLIENTS:
        raise ValueError(f"top must be between 1 and {_MAX_CLIENTS}")
    audiences = filter_attributable_rows(extract).select("client_id", "bgid").distinct()
    top_clients = F.broadcast(
        audiences.groupBy("client_id")
        .agg(F.count("*").alias("households"))
        .orderBy(F.desc("households"), "client_id")
        .limit(top)
        .withColumn("bit", F.row_number().over(Window.orderBy("client_id")) - 1)
    )
    bitmask_counts = (
        audiences.join(top_clients, "client_id")
        .groupBy("bgid")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("clients"))
        .groupBy("clients")
        .count()
    )
    overlap_aggs = [
        F.sum(F.getbit("clients", F.lit(bit)) * F.col("count")) for bit in range(top)
    ]
    pair_overlaps = (
        bitmask_counts.withColumn(
            "bit_a", F.explode(F.sequence(F.lit(0), F.lit(top - 1)))
        )
        .where(F.getbit("clients", "bit_a") == 1)
        .groupBy("bit_a")
        .agg(F.array(*overlap_aggs).alias("counters"))
        .select("bit_a", F.posexplode("counters").alias("bit_b", "shared"))
        .where(F.col("bit_a") < F.col("bit_b"))
    )
    union_size = F.col("households_a") + F.col("households_b") - F.col("shared")
    return (
        pair_overlaps.join(
            top_clients.toDF("client_a", "households_a", "bit_a"), "bit_a"
        )
        .join(top_clients.toDF("client_b", "households_b", "bit_b"), "bit_b")
        .withColumn("jaccard", F.col("shared") / union_size)
        .select(
            "client_a", "client_b", "households_a", "households_b", "shared", "jaccard"
        )
    )
