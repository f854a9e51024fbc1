"""Fit the span classifier on a corpus, then annotate and redact PII."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.pii.kinds import PII_KINDS
from airtally.llm.pii.labelers import LABELERS, Candidate, find_candidates
from airtally.llm.pii.model import (
    Evidence,
    SpanClassifier,
    estimate_reliabilities,
    train_classifier,
)
from airtally.llm.support.steps import stored
from airtally.llm.support.texts import split_batches, sanitize_text, make_text_udf
from airtally.sources.workspace import create_workspace

_EVIDENCE_SCHEMA = pa.schema(
    {
        "kind": pa.int32(),
        "certain": pa.bool_(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
        "count": pa.int64(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)


def fit_span_classifier(docs: DataFrame, max_examples: int = 20_000) -> SpanClassifier:
    """Train a classifier on the unlabelled corpus to predict which candidate spans are PII.

    Labeler reliabilities are estimated from the votes on all candidates, which Spark aggregates
    into at most 2 * 3^5 patterns per kind. The classifier is trained on at most ``max_examples``
    distinct examples, sampled by hash. With no candidates, all labelers are treated as equally reliable.
    """
    schema = (
        "kind int, certain boolean, votes array<int>, features array<int>, count long"
    )
    candidates_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_candidates, schema
    )
    total_count = F.sum("count").alias("count")
    with create_workspace(docs.sparkSession) as workspace:
        examples_df = stored(
            candidates_df.groupBy("kind", "certain", "votes", "features").agg(
                total_count
            ),
            workspace,
        )
        patterns_df = examples_df.groupBy("kind", "certain", "votes").agg(
            F.min("features").alias("features"), total_count
        )
        reliabilities = estimate_reliabilities(
            _collect_evidence(patterns_df.orderBy("kind", "certain", "votes"))
        )
        train_df = examples_df.orderBy(
            F.xxhash64("kind", "certain", "votes", "features")
        ).limit(max_examples)
        return train_classifier(_collect_evidence(train_df), reliabilities)


def with_pii_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace the ``spans`` column with the ``kind``, ``start``, ``end`` and ``base`` of each PII span.

    Offsets are in code points, ends are exclusive, and spans are sorted by start, then by kind. Base
    spans are valid emails, IPv4 addresses, card numbers and international phone numbers. They are
    always kept and may overlap each other. The classifier only adds non-overlapping spans, keeping the
    earlier one on conflict. Null and empty texts have no spans. Each text is processed in full and
    independently, so duplicate rows get identical results. Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        detections = _detect_pii(texts, classifier)
        spans = (
            [
                (PII_KINDS[span.kind].name, span.start, span.end, span.certain)
                for span in row
            ]
            for row in detections
        )
        return pa.array(spans, _SPANS_TYPE)

    return_type = "array<struct<kind: string, start: long, end: long, base: boolean>>"
    return docs.withColumn(
        "spans", make_text_udf(detect_spans, return_type)(sanitize_text())
    )


def redact_text(classifier: SpanClassifier) -> Column:
    """Return the ``text`` column with each PII span replaced by its kind, e.g. ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and labelled with the kind of the first.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), _detect_pii(texts, classifier)),
            pa.string(),
        )

    return F.when(
        F.col("text").isNotNull(), make_text_udf(redact, "string")(sanitize_text())
    )


def _count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = Counter(
            (span.kind, span.certain, span.votes, span.features)
            for span in find_candidates(batch[0])
        )
        rows = [
            dict(zip(_EVIDENCE_SCHEMA.names, (*evidence, count)))
            for evidence, count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _EVIDENCE_SCHEMA)


def _collect_evidence(evidence_df: DataFrame) -> Evidence:
    table = evidence_df.toArrow()
    votes, features = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("votes", "features")
    )
    kinds, certain, counts = (
        table[name].to_numpy() for name in ("kind", "certain", "count")
    )
    n_features = len(features) // max(len(table), 1)
    return Evidence(
        kinds,
        certain,
        votes.reshape(-1, len(LABELERS)),
        features.reshape(len(table), n_features),
        counts,
    )


def _detect_pii(texts: pa.Array, classifier: SpanClassifier) -> list[list[Candidate]]:
    spans_by_row = defaultdict(list)
    if candidates := sorted(find_candidates(texts)):
        evidence = zip(*((span.kind, span.votes, span.features) for span in candidates))
        for candidate, probability in zip(
            candidates, classifier.probabilities(*map(np.array, evidence))
        ):
            if candidate.certain or probability > 0.5:
                spans_by_row[candidate.row].append(candidate)
    return [
        _remove_overlaps(spans_by_row[row]) if row in spans_by_row else []
        for row in range(len(texts))
    ]


def _remove_overlaps(spans: list[Candidate]) -> list[Candidate]:
    base_starts = [span.start for span in spans if span.certain]
    selected_spans, max_end = [], 0
    for span in spans:
        is_disjoint = span.start >= max_end and bisect_left(
            base_starts, span.start
        ) == bisect_left(base_starts, span.end)
        if span.certain or is_disjoint:
            selected_spans.append(span)
            max_end = max(max_end, span.end)
    return selected_spans


def _redact_spans(text: str, spans: list[Candidate]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [
                text[max_end : span.start],
                f"[{PII_KINDS[span.kind].name.upper()}]",
            ]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])
