"""Test suffix-array deduplication against a brute-force sliding-window scan."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.repeats import windows
from airtally.llm.repeats.removal import remove_repeats
from airtally.llm.support.arrays import lengths_to_offsets
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def brute_force_remove_repeats(rows, length):
    """Return (doc ID, removed spans, remaining bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            if window in seen:
                removed_mask[start : start + length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            tuple(zip(boundaries[::2], boundaries[1::2])),
            remaining,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result_rows = remove_repeats(
        make_corpus_df(spark, rows), length, **kwargs
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force_remove_repeats(rows, length))


def test_repeated_passages_duplicate_documents_and_edge_cases(spark):
    passage = generate_text(1, 80)
    random_text = "".join(random.Random(2).choices("abcdefgh", k=400))
    rows = [
        *(
            (
                doc_id,
                f"{generate_text(10 + doc_id, doc_id)} {passage} {generate_text(60 + doc_id, 9)}",
            )
            for doc_id in range(30)
        ),
        (30, random_text),
        (31, "<" + random_text[:99] + ">" + random_text[150:250] + "!"),
        (32, random_text[:60]),
        (33, random_text[60:120]),
        (34, random_text),
        (35, "é" * 70 + "ab" * 90),
        (-5, random_text[300:]),
        *make_edge_case_rows(100),
    ]
    assert_matches_brute_force(spark, rows, 100, block_bytes=2_000)


@pytest.mark.parametrize(("length", "seed_bytes"), [(13, 1), (40, 12)])
def test_overlapping_repeats_with_binary_alphabet(spark, length, seed_bytes):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=length // 3)) for _ in range(6)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(
        spark, rows, length, seed_bytes=seed_bytes, block_bytes=600
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).collect() == []


def test_repeated_strings_query_matches_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, spans, deduped), (_, text) in zip(
            brute_force_remove_repeats(rows, 100), rows
        )
    }
    assert (
        set(map(tuple, queries.repeated_strings(spark, small_dir).collect()))
        == expected
    )
    assert any(row[2] for row in expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=6),
    st.integers(1, 20),
    st.integers(1, 6),
)
def test_every_window_has_one_content_defined_anchor(texts, length, n_seeds):
    n_seeds = min(n_seeds, length)
    content = "".join(texts).encode()
    offsets = lengths_to_offsets(list(map(len, texts)))
    runs = windows.find_anchor_runs(
        np.frombuffer(content, np.uint8), offsets, length, n_seeds
    )
    anchors = [
        (start + step, anchor)
        for start, count, anchor in zip(*runs)
        for step in range(count)
    ]
    assert [pos for pos, _ in anchors] == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - length + 1)
    ]
    assert runs[1].max(initial=0) <= n_seeds
    window_anchors = sorted(
        {(content[pos : pos + length], anchor) for pos, anchor in anchors}
    )
    assert all(
        len(list(group)) == 1
        for _, group in groupby(window_anchors, key=lambda pair: pair[0])
    )


def test_hash_collisions_do_not_merge_distinct_rows(monkeypatch):
    monkeypatch.setattr(windows, "_SCRAMBLE", np.uint64(0))
    rows = np.array([[1, 2], [2, 1], [1, 2]], np.uint64)
    distinct, earliest, inverse_indices = windows.deduplicate_rows(
        rows, np.array([7, 5, 3])
    )
    assert np.array_equal(distinct[inverse_indices], rows)
    assert earliest[inverse_indices].tolist() == [3, 5, 3]
