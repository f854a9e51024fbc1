"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

The plan is built from the histogram of piece lengths, which has at most ``capacity`` rows regardless of
corpus size. Spark then ranks the pieces of each length, and the rank determines each piece's placement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.packing_plan import Placement, plan_packing
from airtally.llm.support.arrays import (
    to_binary_array,
    lengths_to_parent_indices,
    ragged_range,
)
from airtally.llm.support.steps import get_partition_count, stored
from airtally.llm.support.texts import split_batches, sanitize_text
from airtally.llm.tokens import Encoder, Vocabulary

_MAX_SALT_BUCKETS = 4096
_SALT_BUCKET_ROWS_RANGE = (64, 50_000)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens.

    Returns ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``, ``token_ids`` as
    little-endian unsigned 32-bit integers, and their checksum ``ids_crc32``. A null or empty text yields
    one piece containing only the end token. Rows with null or duplicate ids are processed normally.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or Encoder(vocabulary)
            token_ids, token_counts = encoder.encode(batch["text"])
            piece_counts = -(-token_counts // capacity)
            row_indices = lengths_to_parent_indices(piece_counts)
            piece_indices = ragged_range(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), lengths
                    ),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    pieces_df = texts_df.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    large_share: float = 1 / 3,
    max_groups: int = 512,
) -> DataFrame:
    """Return the rows of ``tokenize_and_split`` with a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces longer than
    ``large_share`` of the capacity are rounded to at most ``max_groups`` sizes and packed optimally; more
    groups pack tighter but take longer to plan. Pieces of equal length are assigned in a fixed
    pseudo-random order, so results are deterministic. Empty input returns no rows.
    """
    if min(capacity, max_groups) < 1 or not 0 < large_share <= 1:
        raise ValueError(
            "capacity and groups must be at least 1, and large_share above 0 and at most 1"
        )
    pieces_df = stored(tokenize_and_split(docs, vocabulary, capacity))
    histogram = dict(pieces_df.groupBy("length").count().collect())
    placements = np.array(
        plan_packing(histogram, capacity, large_share, max_groups), np.int64
    )
    plan = pa.table(
        list(placements.reshape(-1, len(Placement._fields)).T), names=Placement._fields
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _with_rank(pieces_df, histogram)
        .join(F.broadcast(docs.sparkSession.createDataFrame(plan)), "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            *pieces_df.columns,
            (
                F.col("first_sequence") + F.floor(relative_rank / F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("offset")
                + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _with_rank(pieces_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length. Frequent lengths are salted into bounded buckets to avoid skew."""
    rows_per_bucket = int(
        np.clip(sum(histogram.values()) // _MAX_SALT_BUCKETS, *_SALT_BUCKET_ROWS_RANGE)
    )
    bucket_counts = [
        get_partition_count(histogram.get(length), rows_per_bucket)
        for length in range(max(histogram, default=0) + 1)
    ]
    n_buckets = F.get(
        F.from_json(F.lit(str(bucket_counts)), "array<bigint>"),
        F.col("length").cast("int"),
    )
    salted_df = pieces_df.withColumn(
        "tier", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), n_buckets)
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("tier"))
    bucket_offset = (running_count - F.col("count")).alias("earlier")
    offsets_df = (
        salted_df.groupBy("length", "tier")
        .count()
        .select("length", "tier", bucket_offset)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "tier").orderBy("ids_crc32", "doc_id", "piece")
    )
    return salted_df.join(offsets_df, ["length", "tier"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )
