"""Test encoding against the reference tokenizer, and the round trip through Arrow files."""

from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.token_files import (
    TokenShard,
    read_documents,
    read_manifest,
    write_token_files,
)
from airtally.llm.tokens import Encoder, Vocabulary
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

FRAGMENTS = [
    *"aZéÉßÿЯİΣ1.,!?#&-' \t\n\x0b\x1c\x00\xa0\u0301\u2003🙂<",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(Vocabulary.load(name, end_id=1))


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example([" ".join(f"{chr(code)} a{chr(code)} {chr(code)}a." for code in range(0x500))])
def test_token_ids_match_full_text_tokenization(name, texts):
    ids, counts = encoder(name).encode(pa.array(texts, pa.string()))
    assert [tuple(part) for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        get_reference_token_ids(t, 1, name) for t in texts
    ]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trip_and_random_access_with_edge_cases(spark, tmp_path, end_id):
    rows = [
        *(
            (doc_id, generate_text(doc_id, doc_id % 23))
            for doc_id in range(90, -10, -1)
        ),
        *make_edge_case_rows(100),
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_corpus_df(spark, rows),
        output_dir,
        Vocabulary.load(WORD_BPE_FILE, end_id),
        sequence_length=8,
        batch_rows=3,
    )
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "token files" / "shard-000000-lost.arrow").write_bytes(b"ARROW1")

    actual = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, get_reference_token_ids(text, end_id)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.token_ids)) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    token_stream = []
    for entry in read_manifest(spark, output_dir).orderBy("shard").collect():
        with TokenShard(f"{output_dir}/{entry.file}") as shard:
            allocated_before = pa.total_allocated_bytes()
            sequences = [shard[index] for index in reversed(range(entry.n_sequences))][
                ::-1
            ]
            assert pa.total_allocated_bytes() <= allocated_before
            assert len(shard) == entry.n_sequences
            assert {(len(ids), ids.itemsize) for ids, _ in sequences} == {
                (8, 2 if end_id == 1 else 4)
            }
            token_stream += [
                token
                for ids, mask in sequences
                for token in ids[np.array(mask)].tolist()
            ]
    assert token_stream == [
        token for row in actual for token in unpack_token_ids(row.token_ids)
    ]


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_token_files(
        make_corpus_df(spark, []), str(tmp_path), Vocabulary.load(WORD_BPE_FILE, 1)
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert not list(tmp_path.glob("*.arrow"))


def test_token_file_index_query_matches_reference(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = get_reference_token_ids(text, 1)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, small_dir).collect()))
        == expected
    )
