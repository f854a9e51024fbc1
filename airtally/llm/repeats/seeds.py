"""Compute the initial ranks for prefix doubling from the first few bytes at each position.

Consecutive positions with the same anchor are shuffled to that anchor's bucket as one chunk. Equal
prefixes have equal anchors, so the bucket receives all their occurrences and can find the earliest.
Similar segments (a ``family``) are co-located in one block, which deduplicates chunks before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.repeats.windows import (
    find_anchor_runs,
    pack_spans_as_uint64,
    deduplicate_rows,
)
from airtally.llm.support.arrays import (
    lengths_to_offsets,
    flatten_column,
    lengths_to_parent_indices,
    ragged_range,
    find_run_starts,
)
from airtally.llm.support.exchange import BlockRequest, BucketService, scatter_gather

_BUCKETS_PER_BLOCK = 3


def compute_seed_ranks(segments: DataFrame, depth: int, n_blocks: int) -> DataFrame:
    """Rank each position in ``segments`` by its next ``depth`` bytes, run-length encoded for ``doubling``."""
    n_candidates = min(max(1, (depth - 7) // 2), 64)
    # Each chunk is zero-padded, and its last byte stores its number of positions.
    n_uint64s = (depth + n_candidates - 1) // 8 + 1
    chunk_dtype = np.dtype([("bytes", "<u8", (n_uint64s,)), ("position", "<i8")])
    reply_dtype = np.dtype([("shifts", "<i8", (n_candidates,))])

    def build_request(rows: pa.Table) -> BlockRequest:
        content, bounds = flatten_column(rows["content"])
        segment_starts = rows["stretch"].to_numpy()
        chunk_starts, counts, anchors = find_anchor_runs(
            content, bounds, depth, n_candidates
        )
        row_indices = np.searchsorted(bounds, chunk_starts, side="right") - 1
        positions = chunk_starts + (segment_starts - bounds[:-1])[row_indices]
        chunks = pack_spans_as_uint64(
            content, chunk_starts, counts + depth - 1, n_uint64s
        )
        chunks[:, -1] |= counts.astype(np.uint64) << 56
        unique_chunks, min_positions, inverse = deduplicate_rows(chunks, positions)
        records = np.empty(len(unique_chunks), chunk_dtype)
        routing_keys = np.empty(len(unique_chunks), np.uint64)
        records["bytes"], records["position"], routing_keys[inverse] = (
            unique_chunks,
            min_positions,
            anchors,
        )

        def build_rank_runs(replies: np.ndarray) -> pa.Table:
            shifts = replies["shifts"].ravel()[
                ragged_range(inverse * n_candidates, counts)
            ]
            shifts += np.repeat(positions - min_positions[inverse], counts)
            run_starts = find_run_starts(shifts, np.repeat(row_indices, counts))
            chunk_offsets = lengths_to_offsets(counts)
            chunk_indices = np.searchsorted(chunk_offsets, run_starts, side="right") - 1
            return pa.table(
                {
                    "stretch": segment_starts[row_indices[chunk_indices]],
                    "stretch_end": (segment_starts + np.diff(bounds))[
                        row_indices[chunk_indices]
                    ],
                    "position": positions[chunk_indices]
                    + run_starts
                    - chunk_offsets[chunk_indices],
                    "shift": shifts[run_starts],
                }
            )

        return BlockRequest(records, routing_keys, build_rank_runs)

    def compute_shifts(records: np.ndarray) -> np.ndarray:
        chunks, min_positions, inverse = deduplicate_rows(
            np.ascontiguousarray(records["bytes"]), records["position"]
        )
        counts = (chunks[:, -1] >> 56).astype(np.int64)
        chunk_indices = lengths_to_parent_indices(counts)
        offsets = ragged_range(0, counts)
        prefixes = pack_spans_as_uint64(
            chunks.view(np.uint8).ravel(),
            chunk_indices * 8 * n_uint64s + offsets,
            depth,
            -(-depth // 8),
        )
        _, ranks, prefix_inverse = deduplicate_rows(
            prefixes, min_positions[chunk_indices] + offsets
        )
        # Pad unused slots with the last shift so that replies compress well.
        padded_indices = lengths_to_offsets(counts)[:-1, None] + np.minimum(
            np.arange(n_candidates), counts[:, None] - 1
        )
        shifts = records["position"][:, None] - (ranks[prefix_inverse] - offsets)[
            padded_indices
        ].take(inverse, axis=0)
        return shifts.view(reply_dtype).ravel()

    blocks = segments.select(
        "stretch", "content", F.pmod("family", F.lit(n_blocks)).alias("block")
    )
    service = BucketService(chunk_dtype, reply_dtype, compute_shifts)
    schema = "stretch long, stretch_end long, position long, shift long"
    return scatter_gather(
        blocks, n_blocks, build_request, service, n_blocks * _BUCKETS_PER_BLOCK, schema
    )
