"""Per-document word shingle sets, ordered by ascending corpus frequency."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.support.arrays import (
    lengths_to_offsets,
    combine_hashes,
    flatten_column,
    to_list_array,
    lengths_to_parent_indices,
    find_run_starts,
)
from airtally.llm.support.exchange import with_key_frequencies
from airtally.llm.support.texts import hash_spans, find_word_spans

_BYTES_PER_WORD = 6


def content_hash() -> Column:
    """Return the ``content`` column, a text hash that distinguishes rows with the same id."""
    return F.xxhash64(F.col("text").cast("string")).alias("content")


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_percent: int, block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``content``, the shingle set ``size``, and ``shared``: hashes that may occur in other documents.

    The omitted shingles are unique to their document. They would sort first and cannot be part of an
    intersection, so only their count is needed. ``shared`` is empty if it is too small a fraction of
    the set for any similarity to reach ``threshold_percent``.
    """

    def extract_shingles(block: pa.Table):
        hashes, doc_indices = _distinct_shingles(block["text"], shingle_size)

        def build_result(levels: np.ndarray) -> pa.Table:
            sizes, n_shared = (
                np.bincount(indices, minlength=len(block))
                for indices in (doc_indices, doc_indices[levels > 0])
            )
            is_candidate = 100 * n_shared >= threshold_percent * sizes
            shared_indices = np.flatnonzero((levels > 0) & is_candidate[doc_indices])
            sorted_indices = shared_indices[
                np.argsort(
                    doc_indices[shared_indices] << 8 | levels[shared_indices],
                    kind="stable",
                )
            ]
            shared = to_list_array(
                hashes[sorted_indices].view(np.int64), n_shared * is_candidate
            )
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "content": block["content"],
                    "size": sizes,
                    "shared": shared,
                }
            )

        return hashes, build_result

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long"), content_hash(), text.alias("text")
    )
    schema = "doc_id long, content long, size long, shared array<bigint>"
    return with_key_frequencies(
        texts, extract_shingles, _BYTES_PER_WORD, schema, block_bytes
    )


def _distinct_shingles(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the document index of each hash."""
    content, offsets = flatten_column(pc.ascii_lower(texts))
    starts, ends, n_words = find_word_spans(
        (content != 0x20) & ((content < 0x09) | (content > 0x0D)), offsets
    )
    # Zero-pad each text so that a text shorter than a shingle still produces one shingle.
    word_hashes = np.insert(
        hash_spans(content, starts, ends),
        np.repeat(lengths_to_offsets(n_words)[1:], shingle_size),
        0,
    )
    window_hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
    for shift in range(1, shingle_size):
        window_hashes = combine_hashes(
            window_hashes, word_hashes[shift : shift + len(window_hashes)]
        )
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    doc_starts = lengths_to_offsets(n_words + shingle_size)
    hashes = np.concatenate(
        [
            np.sort(window_hashes[start : start + count])
            for start, count in zip(doc_starts, n_shingles)
        ]
    )
    doc_indices = lengths_to_parent_indices(n_shingles)
    unique_indices = find_run_starts(hashes, doc_indices)
    return hashes[unique_indices], doc_indices[unique_indices]
