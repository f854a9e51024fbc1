"""Task-local operations on fixed-length byte windows: anchor selection and exact deduplication."""

from __future__ import annotations

import numpy as np

from airtally.llm.support.arrays import combine_hashes, ragged_range, find_run_starts
from airtally.llm.support.texts import keep_first_bytes, sliding_uint64

MAX_WINDOW = 1 << 14
# Sized so that an offset within a chunk fits in 16 bits, even at the maximum window length.
_CHUNK_SIZE = 3 << 14
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(
    content: np.ndarray, text_offsets: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows into runs that share an anchor, skipping windows that cross a text boundary.

    A window's anchor is one of its ``choices`` substrings of ``length - choices + 1`` bytes. It depends
    only on the window's content, so equal windows have equal anchors. Anchors are selected with a
    mod-minimizer (Groot Koerkamp and Pibiri, 2024), so adjacent windows usually share one.
    Returns the start position, window count and anchor hash of each run.
    """
    windows = sliding_uint64(content)
    anchor_bytes = length - choices + 1
    probe_bytes = min(8, anchor_bytes)
    n_probes = length - probe_bytes + 1
    anchors = np.empty(len(content), np.int32)
    for chunk_start in range(0, len(content) - length + 1, _CHUNK_SIZE):
        n_windows = min(_CHUNK_SIZE, len(content) - length + 1 - chunk_start)
        offsets = np.arange(n_windows + n_probes - 1, dtype=np.uint32)
        probes = keep_first_bytes(
            windows[chunk_start : chunk_start + len(offsets)], probe_bytes
        )
        argmins = (
            _sliding_minimum(
                (probes * _SCRAMBLE >> 48).astype(np.uint32) << 16 | offsets, n_probes
            )
            & 0xFFFF
        )
        anchors[chunk_start : chunk_start + n_windows] = (
            chunk_start + argmins - (argmins - offsets[:n_windows]) // choices * choices
        )
    tail_lengths = np.minimum(np.diff(text_offsets), length - 1)
    anchors[ragged_range(text_offsets[1:] - tail_lengths, tail_lengths)] = -1

    run_starts = find_run_starts(anchors)
    is_valid = anchors[run_starts] >= 0
    run_lengths = np.diff(run_starts, append=len(anchors))[is_valid]
    anchor_starts = anchors[run_starts[is_valid]].astype(np.int64)
    hashes = np.zeros(len(anchor_starts), np.uint64)
    for byte_offset in range(0, anchor_bytes, 8):
        hashes = combine_hashes(
            hashes,
            keep_first_bytes(
                windows[anchor_starts + byte_offset], anchor_bytes - byte_offset
            ),
        )
    return run_starts[is_valid], run_lengths, hashes


def pack_spans_as_uint64(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, n_columns: int
) -> np.ndarray:
    """Pack the bytes of each span into a zero-padded row of 64-bit integers."""
    padded = np.concatenate([content, np.zeros(8 * n_columns, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, 8 * n_columns)[starts].view(
        "<u8"
    )
    for column in range(int(np.min(lengths, initial=8 * n_columns)) // 8, n_columns):
        rows[:, column] = keep_first_bytes(rows[:, column], lengths - 8 * column)
    return rows


def deduplicate_rows(
    rows: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rows in a deterministic order, the minimum position of each, and the inverse indices.

    Rows are deduplicated by hash for speed and then verified against their bytes. On a hash collision,
    this falls back to sorting the full rows.
    """
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes ^ hashes >> 29 ^ column) * _SCRAMBLE
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    representative_indices = np.empty(len(unique_hashes), np.int64)
    representative_indices[inverse] = np.arange(len(rows))
    unique_rows = rows.take(representative_indices, axis=0)
    if not np.array_equal(unique_rows.take(inverse, axis=0), rows):
        unique_rows, inverse = np.unique(rows, axis=0, return_inverse=True)
    min_positions = np.full(len(unique_rows), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, inverse, positions)
    return unique_rows, min_positions, inverse


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
