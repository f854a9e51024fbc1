"""Find the text segments that may be part of a repeat, and assign their positions in corpus order.

Equal windows have equal anchors, so a window whose anchor occurs only once in the corpus is neither
a repeat nor the source of one, and does not need a rank. This filters out most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.repeats.windows import find_anchor_runs
from airtally.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    combine_hashes,
    flatten_column,
    ragged_range,
)
from airtally.llm.support.exchange import level_to_count, with_key_frequencies

# Positions in each range partition start at a multiple of this, well past the previous partition's positions.
_RANGE_SPAN = 1 << 40
_FAMILIES_PER_BLOCK = 16


def find_shared_segments(
    texts: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Merge overlapping windows whose anchors occur more than once into segments.

    Returns ``doc_id``, ``fingerprint``, ``start``, ``family`` and ``content`` for each segment.
    Similar segments tend to get the same ``family``.
    """
    n_candidates = max(1, (window_bytes - 7) // 3)

    def extract_anchors(rows: pa.Table):
        rows = rows.take(
            np.unique(rows["fingerprint"].to_numpy(), return_index=True)[1]
        )
        content, bounds = flatten_column(rows["text"])
        run_starts, counts, anchors = find_anchor_runs(
            content, bounds, window_bytes, n_candidates
        )

        def build_segments(freq_levels: np.ndarray) -> pa.Table:
            starts = run_starts[freq_levels > 0]
            ends = (run_starts + counts + window_bytes - 1)[freq_levels > 0]
            is_boundary = np.ones(len(starts) + 1, bool)
            is_boundary[1:-1] = starts[1:] >= ends[:-1]
            starts, sizes = (
                starts[is_boundary[:-1]],
                ends[is_boundary[1:]] - starts[is_boundary[:-1]],
            )
            row_indices = np.searchsorted(bounds, starts, side="right") - 1
            segment_hashes = combine_hashes(
                rows["fingerprint"].to_numpy().view(np.uint64)[row_indices],
                sizes.view(np.uint64),
            )
            min_anchors = np.minimum.reduceat(
                (anchors >> 8 << 8 | freq_levels)[freq_levels > 0],
                np.flatnonzero(is_boundary[:-1]),
            )
            return pa.table(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "fingerprint": rows["fingerprint"].take(row_indices),
                    "start": starts - bounds[row_indices],
                    "family": _assign_families(
                        min_anchors,
                        sizes * _FAMILIES_PER_BLOCK / block_bytes,
                        segment_hashes,
                    ),
                    "content": to_binary_array(
                        content[ragged_range(starts, sizes)], sizes
                    ),
                }
            )

        return anchors, build_segments

    schema = "doc_id long, fingerprint long, start long, family long, content binary"
    return with_key_frequencies(
        texts, extract_anchors, n_candidates, schema, block_bytes
    )


def with_positions(segments: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``stretch``, each segment's global start position. Positions increase with id and start, and have gaps."""

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() * _RANGE_SPAN
        for batch in batches:
            bounds = position + lengths_to_offsets(
                pc.binary_length(batch["content"]).to_numpy()
            )
            position = bounds[-1]
            yield batch.append_column("stretch", pa.array(bounds[:-1]))

    sort_keys = (F.asc_nulls_last("doc_id"), "fingerprint", "start")
    sorted_segments = segments.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_segments.mapInArrow(
        assign_positions, f"{segments.schema.toDDL()}, stretch long"
    )


def _assign_families(
    min_anchors: np.ndarray, capacity_fractions: np.ndarray, segment_hashes: np.ndarray
) -> np.ndarray:
    """Derive each segment's family key from its minimum anchor, whose low byte holds its frequency level.

    ``capacity_fractions`` is each segment's size relative to a family's capacity. Frequent anchors are
    salted so that no family exceeds that capacity.
    """
    n_salts = np.ceil(capacity_fractions * level_to_count(min_anchors & 0xFF)).astype(
        np.uint64
    )
    return combine_hashes(min_anchors, segment_hashes % n_salts).view(np.int64)
