"""Find repeated substrings in a corpus and remove them from its documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.repeats.doubling import find_repeated_positions
from airtally.llm.repeats.seeds import compute_seed_ranks
from airtally.llm.repeats.stretches import find_shared_segments, with_positions
from airtally.llm.repeats.windows import MAX_WINDOW
from airtally.llm.support.exchange import BLOCK_BYTES
from airtally.llm.support.steps import get_partition_count, stored
from airtally.llm.support.texts import split_batches
from airtally.sources.workspace import create_workspace

_BLOCKS_PER_RANGE = 8
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    seed_bytes: int = 25,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Returns one row per input row: ``doc_id``,
    ``removed`` (the maximal removed spans as byte offsets with exclusive ends) and ``kept`` (the
    remaining bytes). ``kept`` is binary because a span boundary may split a multi-byte character.

    Nothing is removed from null, empty or short texts. Null ids sort last. Different texts with the
    same id are ordered by hash; identical rows count as one document, and each gets the same result.
    Empty input produces empty output. ``seed_bytes`` (the initial prefix doubling depth) and
    ``block_bytes`` (the amount of text a task holds at once, in addition to its longest document)
    do not affect the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW or seed_bytes < 1:
        raise ValueError(
            f"min_bytes must be between 1 and {MAX_WINDOW}, and seed_bytes at least 1"
        )
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long"), content.alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("doc_id", "text"))
    doc_key = F.struct("doc_id", "fingerprint").alias("identity")

    with create_workspace(docs.sparkSession) as workspace:
        shared_segments = stored(
            find_shared_segments(texts, min_bytes, block_bytes), workspace
        )
        n_blocks = get_partition_count(
            shared_segments.agg(F.sum(F.octet_length("content"))).first()[0],
            block_bytes,
        )
        segments = stored(
            with_positions(
                shared_segments, get_partition_count(n_blocks, _BLOCKS_PER_RANGE)
            ),
            workspace,
        )
        depth = min(seed_bytes, min_bytes)
        repeated_runs = find_repeated_positions(
            compute_seed_ranks(segments, depth, n_blocks), depth, min_bytes, workspace
        )

        doc_offset = F.col("stretch") - F.col("start")
        span = F.array(
            F.col("position") - doc_offset, F.col("stop") - doc_offset + min_bytes - 1
        )
        spans_by_doc = (
            repeated_runs.join(segments, "stretch")
            .groupBy(doc_key)
            .agg(F.collect_list(span).alias("covers"))
        )
        spans_by_doc = stored(spans_by_doc)

    return (
        texts.select(doc_key, "text")
        .join(spans_by_doc, "identity", "left")
        .select("identity.doc_id", "text", "covers")
        .mapInArrow(
            _remove_spans_from_batches,
            "doc_id long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        removed_spans = [
            _merge_spans(spans or []) for spans in batch["covers"].to_pylist()
        ]
        deduped_texts = pa.array(
            map(_remove_spans, batch["text"].to_pylist(), removed_spans), pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": deduped_texts,
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, end)
        )
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
