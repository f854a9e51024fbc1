"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from airtally.llm import queries
from airtally.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= percent * len(sets[a] | sets[b])
    ]


def brute_force_components(rows, width=5, percent=80):
    """Return a Counter of (doc ID, shingle count, component ID, component size) over all rows."""
    components = [{i} for i in range(len(rows))]
    for a, b in all_links(rows, width, percent):
        merged = components[a] | components[b]
        for i in merged:
            components[i] = merged
    return Counter(
        (
            doc_id,
            len(shingles(text, width)),
            min({rows[i][0] for i in members} - {None}, default=None),
            len(members),
        )
        for (doc_id, text), members in zip(rows, components)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["tiny", "edit", f"own{seed}"])
    return " ".join(words)


def generate_overlapping_docs(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(24)]
    texts = (rng.choices(words, range(1, 25), k=rng.randrange(14)) for _ in range(250))
    return list(enumerate(map(" ".join, texts)))


def test_clusters_variants_chains_threshold_boundaries_and_edge_cases(spark):
    base_text = generate_text(1, 150)
    words = [f"w{i}" for i in range(700)]
    texts = [
        *(apply_random_edits(base_text, seed, seed % 6) for seed in range(60)),
        *(" ".join(words[8 * step : 8 * step + 100]) for step in range(25)),
        *[generate_text(2, 30)] * 20,
        *(" ".join(words[500 : 500 + n_words]) for n_words in (12, 14)),
        *(" ".join(words[600 : 600 + n_words]) for n_words in (11, 13)),
        *("Two  Words", "two\nwords", "words two", "É b", "é b"),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (None, base_text), *make_edge_case_rows(1000)]
    actual = cluster_near_duplicates(
        make_corpus_df(spark, rows), block_bytes=20_000
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_components(rows)


def test_clustering_finds_edges_missed_by_hubs(spark):
    rows = generate_overlapping_docs(1)
    actual = cluster_near_duplicates(
        make_corpus_df(spark, rows), width=1, percent=65, block_bytes=2_000
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_components(rows, 1, 65)


def test_pairs_and_members_cover_every_edge_once(spark):
    rows = generate_overlapping_docs(2)
    pairs, members = (
        df.collect()
        for df in find_similar_pairs(make_corpus_df(spark, rows), width=1, percent=50)
    )
    edges = {frozenset(pair[:2]) for pair in pairs}
    doc_to_set = dict(members)
    assert len(edges) == len(pairs)
    actual = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if doc_to_set[a] == doc_to_set[b]
        or frozenset((doc_to_set[a], doc_to_set[b])) in edges
    ]
    assert actual == all_links(rows, 1, 50)


def test_keeps_one_document_per_cluster_and_preserves_schema(spark):
    text = generate_text(3, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (9, "alone"),
        (9, "alone"),
        (7, None),
        (None, text),
        (8, ""),
    ]
    docs = make_corpus_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 7, 8, 9]


def test_deduplicates_rows_with_duplicate_or_null_ids(spark):
    first, second, third, other = (generate_text(seed, 200) for seed in range(4))
    rows = [
        *((1, apply_random_edits(first, seed, 1)) for seed in range(3)),
        *((None, apply_random_edits(second, seed, 1)) for seed in range(3)),
        *[(2, third), (3, third), (3, other), (None, third)],
    ]
    deduped = [
        (row.doc_id, row.text)
        for row in drop_near_duplicates(make_corpus_df(spark, rows)).collect()
    ]
    assert Counter(doc_id for doc_id, _ in deduped) == Counter([1, 2, 3, None])
    assert (3, other) in deduped and (None, third) not in deduped


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        cluster_near_duplicates(make_corpus_df(spark, []), percent=0)


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
        == expected
    )
