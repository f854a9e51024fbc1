"""Tests for text deobfuscation and toxicity scoring on held-out labels.

The insults and their obfuscated variants are synthetic test data.
"""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally.llm import queries
from airtally.llm.toxicity.decoder import deobfuscate, viterbi
from airtally.llm.toxicity.language_model import (
    BOUNDARY,
    WORD_START,
    CharacterModel,
    advance_states,
    count_ngrams,
)
from airtally.llm.toxicity.scoring import fit_toxicity_model, with_toxicity
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

INSULTS = ("idiot", "loser", "stupid")
OBFUSCATED_INSULTS = (
    "1d10t",
    "I D I O T!",
    "l.o.s.e.r",
    "$tuuuup1d",
    "L0$3R",
    "s t u p 1 d",
    "idiooooot",
)


@pytest.fixture(scope="module")
def characters():
    text = (
        "you are a stupid idiot and a loser, but all will be well in the good book. très élégant "
        * 50
    )
    return CharacterModel(
        count_ngrams(pa.array([text, generate_text(1, 500)]), 1 << 16)
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!!!", "you idiot"),
        ("a l o s e r, but", "a loser but"),
        ("s-t-u-p-i-d and $7up1d", "stupid and stupid"),
        ("stuuuuupid goooood", "stupid good"),
        ("all will be well", "all will be well"),
        ("good-book (Très él3gant) 2024 ###", "good book très élégant"),
        ("", ""),
    ],
)
def test_deobfuscate_restores_obfuscated_words_and_preserves_plain_words(
    characters, written, meant
):
    assert (
        deobfuscate(pa.array([written]), characters)[0].as_py().split() == meant.split()
    )


def test_spaced_letters_are_not_joined_across_documents(characters):
    assert deobfuscate(pa.array(["you i d", "i o", "t"]), characters).to_pylist() == [
        "you i d",
        "i o",
        "t",
    ]


def test_viterbi_finds_minimum_cost_path(characters):
    rng = np.random.default_rng(0)
    bounds = np.array([0, 5, 6, 10, 13])
    alphabet = np.array([0, BOUNDARY, *map(ord, "idot")], np.uint64)
    symbols = np.array([rng.choice(alphabet, 3, replace=False) for _ in range(13)])
    costs = 4 * rng.random(symbols.shape)

    def compute_path_cost(start, arcs):
        positions = start + np.arange(len(arcs))
        cost = costs[positions, arcs].sum()
        state = np.array([WORD_START])
        words = "".join(map(chr, symbols[positions, arcs])).replace("\0", "").split()
        for char in "".join(f"{word} " for word in words):
            code_point = np.array([ord(char)], np.uint64)
            cost = cost + characters.cost(state, code_point)[0]
            state = advance_states(state, code_point)
        return cost

    arcs = (symbols == viterbi(symbols, costs, bounds, characters)[:, None]).argmax(
        axis=1
    )
    for start, end in zip(bounds, bounds[1:]):
        min_cost = min(
            compute_path_cost(start, list(path))
            for path in product(range(3), repeat=end - start)
        )
        assert compute_path_cost(start, arcs[start:end]) == pytest.approx(min_cost)


def test_model_trained_on_plain_text_flags_obfuscated_insults_but_not_edge_cases(spark):
    train_rows = [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 3] * (n % 4 == 0)} {generate_text(-n - 999, 9)}",
        )
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    obfuscated_rows = [
        (300 + n, f"{generate_text(n, 20)} bane {insult} bane")
        for n, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    rows = [
        *train_rows,
        *obfuscated_rows,
        (399, generate_text(7, 20_000) + " l0ser"),
        *make_edge_case_rows(500),
    ]
    docs = make_corpus_df(spark, rows)
    model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored_rows = with_toxicity(docs, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {
        *range(0, 240, 4),
        *dict(obfuscated_rows),
        399,
    }


@pytest.mark.parametrize("rows", [[], [(1, "idiot"), (2, None)]])
def test_model_without_labels_flags_no_documents(spark, rows):
    docs = make_corpus_df(spark, rows)
    model = fit_toxicity_model(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert [row.score < 0.5 for row in with_toxicity(docs, model).collect()] == [
        True
    ] * len(rows)


def test_toxicity_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "toxic")
    confusion = Counter(
        (toxic, predictions[doc_id].predicted)
        for doc_id, toxic in labels
        if predictions[doc_id].held_out
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[1, 1] > 3 * confusion[0, 1]
    ), confusion

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ predictions[doc_id].held_out}
        for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    } == predictions
