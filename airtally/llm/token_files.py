"""Arrow files of fixed-length token sequences that training data loaders can memory-map.

Documents are concatenated in ``doc_id`` order and split into sequences. Each task writes one range
of documents as one shard: an Arrow IPC file, which is the stream format plus a footer that indexes
every batch. Batches are uncompressed and, except for the last in a shard, have the same row count, so
a sequence can be located by integer division and read zero-copy. Each row contains:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard;
* ``doc_ids``, ``doc_offsets``: the ids and offsets of the documents that start in this sequence.

The Parquet table ``manifest`` lists the shards in order. Each task attempt uses a unique file name and
Spark commits the manifest last, so a partially written shard from a lost executor is never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import repartition_for_explode
from airtally.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
)
from airtally.llm.support.steps import get_partition_count
from airtally.llm.support.texts import split_batches, sanitize_text
from airtally.llm.tokens import Encoder, Vocabulary

_MANIFEST_SCHEMA = (
    "shard long, file string, n_docs long, n_tokens long, n_sequences long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    batch_rows: int = 256,
    shard_bytes: int = 48 << 20,
) -> None:
    """Tokenize ``docs`` and write the shards to a new ``folder``, which both Spark and Arrow must be able to access.

    Each shard covers about ``shard_bytes`` of text. A null or empty text produces only the end-of-document
    id; a long text spans as many sequences as needed. Null ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. An empty input produces an empty manifest and no shards.
    """
    if min(sequence_length, batch_rows) < 1:
        raise ValueError("sequence_length and batch_rows must be at least 1")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded_batches = split_batches(batches)
        if (first_batch := next(bounded_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encoder = Encoder(vocabulary)
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
            writer = _TokenShardWriter(
                sink, encoder.narrowest_type(), sequence_length, batch_rows
            )
            for batch in chain([first_batch], bounded_batches):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
            counts = writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": file_name, **counts}]
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    n_shards = max(
        get_partition_count(n_bytes, shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_texts.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with ``first_token`` and ``first_sequence`` as running totals of the preceding shards."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumns(
            {
                name: F.coalesce(F.sum(count_column).over(preceding_shards), F.lit(0))
                for name, count_column in offset_columns.items()
            }
        )
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from the shards as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. ``token_ids`` is binary:
    little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenShard(f"{folder}/{entry['file']}") as shard:
                    yield from shard.documents(entry["first_token"])

    shards = repartition_for_explode(
        read_manifest(spark, folder).select("file", "first_token")
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences of one shard. Local files are memory-mapped."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._file = pa.ipc.open_file(self._source)
        self._batch_rows = int(self._file.schema.metadata[b"batch_rows"])
        last_batch_index = self._file.num_record_batches - 1
        self._rows = last_batch_index * self._batch_rows + len(
            self._file.get_batch(last_batch_index)
        )

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *exc_info) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        if not 0 <= index < self._rows:
            raise IndexError(index)
        batch = self._file.get_batch(index // self._batch_rows)
        row = index % self._batch_rows
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self, start_offset: int) -> Iterator[pa.RecordBatch]:
        """Reassemble the shard's documents. ``start_offset`` is the first document's token offset in the corpus."""
        pending_doc_id = pa.array([], pa.int64())
        pending_chunks = []
        for batch_index in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_index)
            mask = batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
            token_ids = batch["input_ids"].flatten().to_numpy()[mask]
            row_indices = pc.list_parent_indices(batch["doc_offsets"]).to_numpy()
            doc_starts = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_offsets"].flatten().to_numpy()
            )
            if not len(doc_starts):
                pending_chunks.append(token_ids)
                continue
            doc_ids = pa.concat_arrays([pending_doc_id, batch["doc_ids"].flatten()])
            lengths = np.diff(doc_starts, prepend=-sum(map(len, pending_chunks)))[
                1 - len(pending_doc_id) :
            ]
            yield _build_document_batch(
                doc_ids[:-1],
                start_offset,
                lengths,
                [*pending_chunks, token_ids[: doc_starts[-1]]],
            )
            start_offset += int(lengths.sum())
            pending_doc_id = doc_ids[-1:]
            pending_chunks = [token_ids[doc_starts[-1] :]]
        yield _build_document_batch(
            pending_doc_id,
            start_offset,
            np.array([sum(map(len, pending_chunks))]),
            pending_chunks,
        )


class _TokenShardWriter:
    """Buffers tokenized documents and writes them in batches of ``batch_rows`` sequences."""

    def __init__(
        self, sink: pa.NativeFile, token_dtype: type, length: int, batch_rows: int
    ):
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(token_dtype), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_offsets": pa.list_(pa.int32()),
        }
        self._schema = pa.schema(fields, metadata={"batch_rows": str(batch_rows)})
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._batch_tokens = length * batch_rows
        self._ids = np.empty(0, token_dtype)
        self._begins = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._counts = {"n_docs": 0, "n_tokens": 0, "n_sequences": 0}

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._begins = np.concatenate(
            [self._begins, len(self._ids) + lengths_to_offsets(lengths)[:-1]]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> dict[str, int]:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()
        return self._counts

    def _write(self, n_tokens: int) -> None:
        padding = (0, -n_tokens % self._length)
        token_ids = np.pad(self._ids[:n_tokens], padding)
        mask = np.pad(np.ones(n_tokens, bool), padding)
        n_rows = len(token_ids) // self._length
        n_docs = int(np.searchsorted(self._begins, n_tokens))
        row_indices, offsets = np.divmod(self._begins[:n_docs], self._length)
        docs_per_row = np.bincount(row_indices, minlength=n_rows)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(token_ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            to_list_array(self._doc_ids[:n_docs], docs_per_row),
            to_list_array(offsets.astype(np.int32), docs_per_row),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._begins = self._begins[n_docs:] - n_tokens
        for name, count in zip(self._counts, (n_docs, n_tokens, n_rows)):
            self._counts[name] += count


def _build_document_batch(
    doc_ids: pa.Array,
    start_offset: int,
    lengths: np.ndarray,
    token_chunks: list[np.ndarray],
) -> pa.RecordBatch:
    token_ids = to_binary_array(np.concatenate(token_chunks).astype("<u4"), lengths)
    starts = start_offset + lengths_to_offsets(lengths)[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "n_tokens": lengths,
            "token_ids": token_ids,
        }
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    uri = urlparse(location)
    return (
        (fs.LocalFileSystem(), uri.path)
        if uri.scheme in ("", "file")
        else fs.FileSystem.from_uri(location)
    )
