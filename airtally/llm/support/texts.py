"""Task-local text utilities: size-bounded batching, and vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.llm.support.arrays import (
    lengths_to_offsets,
    combine_hashes,
    ragged_range,
    find_run_starts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TARGET_BATCH_BYTES = 4 << 20


def sanitize_text() -> Column:
    """Return the ``text`` column, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``TARGET_BATCH_BYTES`` of ``text`` plus one document."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        starts = find_run_starts(offsets[:-1] // TARGET_BATCH_BYTES)
        for start, n_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, n_rows)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``batch_fn``, which maps a size-bounded batch of texts to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply, return_type)


def find_word_spans(
    is_word_byte: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets, and the word count per text. Words never cross ``text_offsets``."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=is_continuation[1:-1])
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, text_offsets))


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))


def keep_first_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each 64-bit value to its first (low-order) ``n_bytes`` bytes, with ``n_bytes`` clipped to [0, 8]."""
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    return values & masks.take(n_bytes, mode="clip")


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    windows = sliding_uint64(content)
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64), keep_first_bytes(windows[starts], lengths)
    )
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        span_indices = np.repeat(long_indices, n_tail_chunks)
        byte_offsets = 8 * ragged_range(1, n_tail_chunks)
        chunks = keep_first_bytes(
            windows[starts[span_indices] + byte_offsets],
            lengths[span_indices] - byte_offsets,
        )
        tail_hashes = np.add.reduceat(
            combine_hashes(byte_offsets.view(np.uint64), chunks),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        hashes[long_indices] = combine_hashes(hashes[long_indices], tail_hashes)
    return hashes
