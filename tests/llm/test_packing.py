"""Test that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.packing import assemble_sequences, pack_documents
from airtally.llm.packing_plan import plan_packing
from airtally.llm.tokens import Vocabulary
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.llm.tokenizing import (
    WORD_BPE_FILE,
    checksum,
    get_reference_token_ids,
    unpack_token_ids,
)


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and fit; return the sequence count."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        sequences[sequence].append((offset, length))
    for chunks in sequences.values():
        *starts, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == starts and total <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def count_planned_sequences(histogram, capacity, large_share, n_groups):
    ranks, placements = defaultdict(list), []
    for run in plan_packing(histogram, capacity, large_share, n_groups):
        for i, rank in enumerate(range(run.first_rank, run.end_rank)):
            ranks[run.length].append(rank)
            sequence, slot = divmod(i, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.offset + slot * run.length,
                    run.length,
                )
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    return validate_and_count_sequences(placements, capacity)


def chunk_documents(rows, capacity):
    for doc_id, text in rows:
        token_ids = get_reference_token_ids(text, 0)
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, token_ids[start : start + capacity]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.floats(0.05, 1),
    st.integers(1, 30),
)
def test_plan_places_every_chunk_for_any_histogram(histogram, large_share, n_groups):
    count_planned_sequences(histogram, 60, large_share, n_groups)


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {510: 60, 270: 60, 260: 60, 230: 120}
    assert count_planned_sequences(histogram, 1000, 1, 16) == 110
    assert count_planned_sequences(histogram, 1000, 0.2, 20) == 90


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: int(10**10 * rng.random() / (100 + length)) for length in range(1, 2049)
    }
    plan = plan_packing(histogram, 2048, 1 / 3, 512)
    n_sequences = max(
        run.first_sequence + (run.end_rank - run.first_rank) // run.per_sequence
        for run in plan
    )
    assert len(plan) < 20_000
    assert (
        n_sequences
        < 1.0002 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_round_trip_with_skewed_lengths_and_edge_cases(spark):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)),
        *((doc_id, "the same short text") for doc_id in range(200, 500)),
        *((500 + extra, "a " * (62 + extra)) for extra in range(3)),
        *make_edge_case_rows(1000),
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, rows), Vocabulary.load(WORD_BPE_FILE, 0), capacity=64
    )
    actual = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 64
    ) == len(sequences)
    recovered = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            unpack_token_ids(sequences[row.sequence_id].token_ids)[row.offset :][
                : row.length
            ],
        )
        for row in actual
    )
    assert recovered == Counter(chunk_documents(rows, 64))


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_corpus_df(spark, []), Vocabulary.load(WORD_BPE_FILE, 0)
        ).collect()
        == []
    )


def test_packed_pieces_query_matches_reference_and_is_near_optimal(spark, small_dir):
    actual = queries.packed_pieces(spark, small_dir).collect()
    chunks = chunk_documents(
        read_sample_rows(small_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*key, len(ids), checksum(ids)) for *key, ids in chunks
    )
    n_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert n_sequences <= sum(row.length for row in actual) / 2048 + 2
