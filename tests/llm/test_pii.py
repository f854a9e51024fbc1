"""Test PII detection: base spans against reference regexes, additional spans against hand-labeled cases.

All names, addresses, numbers and credentials in these tests are fictitious.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from airtally.llm import queries
from airtally.llm.pii.detection import fit_span_classifier, redact_text, with_pii_spans
from airtally.llm.pii.model import Evidence, estimate_reliabilities, train_classifier
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, read_sample_rows

REDACTION_CASES = {
    "Write to ada.l@mail.example.org or +44 20 7946 0958.": "Write to [EMAIL] or [PHONE].",
    "🙂 10.0.0.7 paid with 4111-1111-1111-1111": "🙂 [IP] paid with [CARD]",
    "overlap +4111 1111 1117@example.com!": "overlap [PHONE]!",
    "mail ada [at] example [dot] org now": "mail [EMAIL] now",
    "email me: ada at example dot com": "email me: [EMAIL]",
    "+1 (202) 555-0143 4111111111111111 5500005555555559": "[PHONE] [CARD] [CARD]",
    "Call (202) 555-0143 today": "Call [PHONE] today",
    "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00.": "SSN [SSN], IBAN [IBAN].",
    "client 2001:db8::8a2e:370:7334 left": "client [IP] left",
    'api_key = "9f8e7d6c5b4a39281706"': 'api_key = "[SECRET]"',
    "Dear Maria Quillfeather, born 12.03.1985, lives at 42 Maple Street.": (
        "Dear [NAME], born [BIRTH_DATE], lives at [ADDRESS]."
    ),
    "ask Dr. Quillfeather first": "ask Dr. [NAME] first",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0, in New York on 2024-01-15 at 10:30:15:20.",
    "version 1.2.3.400 and order 202-555-0143",
    "the number 4111 1111 1111 1112 and +12 34",
    "password = your_password_here",
    "Anna Anna Anna looked at the dot on Blue Mountain",
]


def is_luhn_valid(digits):
    doubled = [digit * 2 - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def find_expected_pii_spans(text):
    def to_digits(value):
        return [int(char) for char in value if char.isdigit()]

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(to_digits(value)) <= 19
            and is_luhn_valid(to_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(to_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *"0124.. -+@_a(é",
        "255.",
        "0007.",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) ",
        "1.2.3",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(1500)]
    docs = make_corpus_df(spark, rows)
    for row in with_pii_spans(docs, fit_span_classifier(docs)).collect():
        assert [span[:3] for span in row.spans if span.base] == find_expected_pii_spans(
            row.text
        ), row.text
        for extra_span in (span for span in row.spans if not span.base):
            assert (
                sum(
                    other.start < extra_span.end and extra_span.start < other.end
                    for other in row.spans
                )
                == 1
            )


def test_redacts_labeled_pii_and_preserves_other_text(spark):
    long_texts = ["9" * 100_000 + ".1.1.1", "a" * 200_000 + "@b"]
    rows = [
        *enumerate([*REDACTION_CASES, *NON_PII_TEXTS, *long_texts]),
        *make_edge_case_rows(100),
    ]
    docs = make_corpus_df(spark, rows)
    actual = docs.select("doc_id", redact_text(fit_span_classifier(docs))).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, REDACTION_CASES.get(text, text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows_and_fits_usable_classifier(spark):
    classifier = fit_span_classifier(make_corpus_df(spark, []))
    assert with_pii_spans(make_corpus_df(spark, []), classifier).collect() == []
    assert (
        make_corpus_df(spark, [(1, "SSN 078-05-1120")])
        .select(redact_text(classifier))
        .first()[0]
        == "SSN [SSN]"
    )


def test_em_recovers_reliabilities_and_classifier_generalizes_without_votes():
    rng = np.random.default_rng(0)
    n_spans = 8000
    reliabilities = np.array([0.97, 0.9, 0.8, 0.7, 0.6])
    labels = np.where(rng.random(n_spans) < 0.25, 1, -1)[:, None]
    votes = np.where(rng.random((n_spans, 5)) < reliabilities, labels, -labels) * (
        rng.random((n_spans, 5)) < 0.7
    )
    kinds = np.zeros(n_spans, int)
    features = (labels > 0).astype(int)
    is_known_positive = (labels[:, 0] > 0) & (rng.random(n_spans) < 0.3)
    evidence = Evidence(kinds, is_known_positive, votes, features, np.ones(n_spans))
    estimated = estimate_reliabilities(evidence)
    np.testing.assert_allclose(estimated[0], reliabilities, atol=0.03)
    no_vote_probs = train_classifier(evidence, estimated).probabilities(
        kinds[:2], np.zeros((2, 5)), np.array([[0], [1]])
    )
    assert no_vote_probs[1] > no_vote_probs[0] + 0.1


def test_personal_data_spans_query_matches_reference(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    actual = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        base_spans = find_expected_pii_spans(texts[row.doc_id])
        entries, counts = [":".join(map(str, span)) for span in base_spans], Counter(
            span[0] for span in base_spans
        )
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
