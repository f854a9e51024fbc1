"""Corpus-wide aggregation of fixed-size count vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.support.texts import split_batches, sanitize_text


def aggregate_corpus_counts(
    docs: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], n_slots: int
) -> np.ndarray:
    """Sum the ``n_slots`` counts returned by ``count_fn`` over all texts. Tasks pre-aggregate before the shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_slots)
        for batch in split_batches(batches):
            sums += count_fn(batch["text"])
        nonzero_slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": nonzero_slots, "amount": sums[nonzero_slots]})

    partial_sums = docs.select(sanitize_text().alias("text")).mapInArrow(
        aggregate_partition, "slot long, amount double"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["amount"].to_numpy(), n_slots)
