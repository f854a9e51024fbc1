"""Scatter-gather aggregation for keys too numerous to shuffle as rows, such as all shingles or anchors of a corpus.

This is equivalent to a group-by followed by a join back to the input. Documents are partitioned into
blocks. Each block reduces its keys to distinct records and sends them to the buckets that own them,
packed into one binary payload per bucket. Each bucket computes one reply per record, and the block
receives the replies in request order. A key adds only a few bytes to the shuffle, and because each
block sends it only once, hot keys do not skew their bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.support.arrays import to_binary_array, flatten_column, find_run_starts
from airtally.llm.support.steps import get_partition_count

BLOCK_BYTES = 2 << 20
_GROUPS_PER_TASK = 32
_LEVELS_PER_DOUBLING = 8
_SLOT_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "u1")])


class BlockRequest(NamedTuple):
    """A block's request. Records with equal routes go to the same bucket; ``finish`` builds the result from the replies."""

    records: np.ndarray
    routes: np.ndarray
    finish: Callable[[np.ndarray], pa.Table]


class BucketService(NamedTuple):
    """A bucket's request handler. ``answer`` returns one reply per record and must not depend on record order."""

    record_type: np.dtype
    reply_type: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]


def scatter_gather(
    blocks: DataFrame,
    n_blocks: int,
    build_request: Callable[[pa.Table], BlockRequest],
    service: BucketService,
    n_buckets: int,
    schema: str,
) -> DataFrame:
    """Send a request to ``service`` for each ``block`` of rows, and return the results built from the replies.

    ``build_request`` runs again when the replies arrive, so its records must not depend on row order.
    """

    def assign_buckets(request: BlockRequest) -> tuple[np.ndarray, np.ndarray]:
        buckets = (request.routes % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        return order, buckets[order]

    def scatter_request(block: pa.Table) -> pa.Table:
        request = build_request(block)
        order, buckets = assign_buckets(request)
        bucket_starts = find_run_starts(buckets)
        payload = to_binary_array(
            request.records[order], np.diff(bucket_starts, append=len(order))
        )
        sender = np.full(len(bucket_starts), block["block"][0].as_py())
        return pa.table(
            {
                "sender": sender,
                "bucket": buckets[bucket_starts].astype(np.int64),
                "payload": payload,
            }
        )

    def handle_requests(messages: pa.Table) -> pa.Table:
        records, offsets = flatten_column(messages["payload"], service.record_type)
        return messages.set_column(
            2, "payload", to_binary_array(service.answer(records), np.diff(offsets))
        )

    def gather_replies(block: pa.Table, messages: pa.Table) -> pa.Table:
        request = build_request(block)
        replies = np.empty(len(request.records), service.reply_type)
        replies[assign_buckets(request)[0]] = flatten_column(
            messages.sort_by("bucket")["payload"], service.reply_type
        )[0]
        return request.finish(replies)

    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def repartition_and_group(df: DataFrame, column: str, n_groups: int):
        return df.repartition(
            max(min(shuffle_partitions, n_groups), n_groups // _GROUPS_PER_TASK), column
        ).groupBy(column)

    message_schema = "sender long, bucket long, payload binary"
    by_block = repartition_and_group(blocks, "block", n_blocks)
    reply_messages = repartition_and_group(
        by_block.applyInArrow(scatter_request, message_schema), "bucket", n_buckets
    ).applyInArrow(handle_requests, message_schema)
    return by_block.cogroup(
        repartition_and_group(reply_messages, "sender", n_blocks)
    ).applyInArrow(gather_replies, schema)


def with_key_frequencies(
    texts: DataFrame,
    extract_keys: Callable[
        [pa.Table], tuple[np.ndarray, Callable[[np.ndarray], pa.Table]]
    ],
    bytes_per_key: int,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Estimate the table-wide frequency of the 64-bit keys in each block of ``texts``.

    ``extract_keys`` returns a block's keys and a callback that receives one frequency level per key.
    Equal keys have equal levels, which grow with the logarithm of the count. Level 0 guarantees that a
    key occurs once. Keys are truncated for the shuffle, so about one unique key in 4,000 is overcounted.
    """

    def build_request(block: pa.Table) -> BlockRequest:
        keys, build_result = extract_keys(block)
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        slot_counts = np.empty(len(unique_keys), _SLOT_COUNT_DTYPE)
        slot_counts["slot"], slot_counts["count"] = (
            unique_keys & 0xFFFFFFFF,
            np.minimum(counts, 255),
        )
        return BlockRequest(
            slot_counts, unique_keys >> 32, lambda levels: build_result(levels[inverse])
        )

    n_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0]
    n_blocks = get_partition_count(n_bytes, block_bytes)
    n_buckets = get_partition_count(n_bytes, block_bytes * bytes_per_key // 2)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    return scatter_gather(
        blocks,
        n_blocks,
        build_request,
        BucketService(_SLOT_COUNT_DTYPE, np.dtype("u1"), _compute_frequency_levels),
        n_buckets,
        schema,
    )


def level_to_count(levels: np.ndarray) -> np.ndarray:
    """Convert frequency levels to approximate counts. Each block contributes at most 255 to a key's count."""
    return 2 ** (levels / _LEVELS_PER_DOUBLING)


def _compute_frequency_levels(slot_counts: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(slot_counts["slot"], return_inverse=True)
    levels = _LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse, slot_counts["count"]))
    return np.minimum(levels, 255).astype(np.uint8)[inverse]
