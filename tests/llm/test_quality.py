"""Test quality rules against a pure-Python reference, and likelihood ratio scoring against held-out labels."""

import math
import re
from collections import Counter

import pytest

from airtally.llm import queries
from airtally.llm.quality import LikelihoodRatios, fit_likelihood_ratios, with_quality
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_on_edge_cases_without_trusted_documents(spark):
    filler = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(["a b c d e", *filler, "a b c d e"]),
        " ".join(["a b c d e", *filler[1:], "a b c d e"]),
        "x x x x x x",
        "ab c d e f - a bc d e f",
        "line\nline\r\n \n \nline\n\n<b>#1 & 5% | $*</b>  🙂",
        " a\tb\nc\vd\fe\rf  g\x1ch\x85i\xa0j\u2003k\x00l ",
        " ".join(filler[:9]),
        " ".join(filler[:10]),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100)]
    docs = make_corpus_df(spark, rows)
    scored_df = with_quality(docs, fit_likelihood_ratios(docs, docs.limit(0)))
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    actual = scored_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row.text
        )
        assert (row.log_ratio, row.kept, row.words) == (0, not row.base_failed, "clash")


def test_score_is_length_normalized_and_threshold_is_inclusive(spark):
    docs = make_corpus_df(
        spark, [(1, generate_text(1, 20)), (2, generate_text(2, 900))]
    )
    scored_df = with_quality(
        docs, LikelihoodRatios([[-100], [-200], [-450]]), threshold=-0.25
    )
    assert [(row.log_ratio, row.kept) for row in scored_df.collect()] == [
        (-0.25, True)
    ] * 2


def test_likelihood_ratios_match_hand_computed_values(spark):
    docs = make_corpus_df(
        spark,
        [
            (doc_id, "good good" if doc_id < 150 else "junk junk")
            for doc_id in range(300)
        ],
    )
    ratios = fit_likelihood_ratios(docs, docs.where("doc_id < 150"))
    # Each word is half of the corpus, so its expected count is 150 of the 300 trusted words.
    # With 150 trusted documents, each log ratio is shrunk toward zero by an uncertainty margin of 1/4.
    expected = [1000 * (math.log(2 / 152) + 0.25), 1000 * (math.log(302 / 152) - 0.25)]
    assert sorted(filter(None, ratios.tables[0])) == pytest.approx(expected, abs=0.5)


def test_filter_prunes_unused_metrics_from_plan(spark):
    scored_df = with_quality(
        make_corpus_df(spark, [(1, generate_text(1, 20))]),
        LikelihoodRatios([[0], [0], [0]]),
    )
    filtered_df = scored_df.where("kept").select("text")
    full_plan, filtered_plan = (
        df._jdf.queryExecution().optimizedPlan() for df in (scored_df, filtered_df)
    )
    for expensive_expr in ("regexp_extract_all", "RLIKE"):
        assert (
            expensive_expr in full_plan.toString()
            and expensive_expr not in filtered_plan.toString()
        )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    assert with_quality(docs, fit_likelihood_ratios(docs, docs)).collect() == []


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    ratios = fit_likelihood_ratios(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = (
        with_quality(docs, ratios)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_quality_verdicts_query_matches_reference_without_python_udfs(spark, small_dir):
    result_df = queries.quality_verdicts(spark, small_dir)
    texts = dict(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    actual = {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for row in result_df.collect()
    }
    assert actual == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }
    assert result_df.columns[:8] == ["doc_id", *METRIC_COLUMNS, "kept"]
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
