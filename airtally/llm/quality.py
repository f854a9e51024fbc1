"""Quality filtering with count-based rules and a likelihood ratio, using only built-in Spark functions.

Two multinomials over hashed n-grams are fitted, one on trusted documents and one on the whole raw
corpus (Xie et al., "Data selection for language models via importance resampling", 2023). A
document's score is the mean, over its n-grams, of log P(n-gram | trusted) - log P(n-gram | raw).
Text similar to the trusted documents scores about 0 or higher; dissimilar text scores much lower.

Only the counts are shuffled. Each document is scored within its own row.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.support.steps import broadcast_if_small
from airtally.llm.support.texts import WORD_PATTERN, sanitize_text

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
_SYMBOLS = "#*$%&|<>"
_OTHER_WHITESPACE = "\t\n\v\f\r"
_NUM_NGRAM_KINDS = 3
# Store log ratios as integer thousandths so sums are exact and filtering is unaffected by rounding error.
_LOG_RATIO_SCALE = 1000
# A language or topic with this share of the corpus should not be penalised by sampling noise in the trusted set.
_MINORITY_SHARE = 0.1
_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "log_ratio",
)


@dataclass(frozen=True)
class LikelihoodRatios:
    """One lookup table per n-gram kind, mapping each hash slot to its log ratio in thousandths."""

    tables: list[list[int]]


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted_docs: DataFrame,
    num_slots: int = 16_384,
    smoothing: float = 2.0,
) -> LikelihoodRatios:
    """Fit n-gram log ratios between the documents whose ``doc_id`` is in ``trusted_docs`` and all ``docs``.

    ``smoothing`` is added to each slot's trusted count and to the count expected from the raw corpus,
    which limits the influence of rare n-grams. A small trusted set can over- or underrepresent whole
    languages by chance, so each ratio is shrunk towards 0 by the standard error of such a share. If
    there are no trusted words, every ratio is 0. Duplicate documents are counted each time, trusted
    ids are deduplicated, and a null id is never trusted.
    """
    trusted_ids = broadcast_if_small(
        trusted_docs.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    words = (
        docs.select("doc_id", "text")
        .join(trusted_ids, "doc_id", "left")
        .select(
            "trusted", F.explode(F.array(_split_words(sanitize_text()))).alias("words")
        )
        .select("trusted", "words", F.posexplode("words").alias("place", "word"))
        .select(
            "trusted",
            "place",
            "word",
            F.get("words", F.col("place") + 1).alias("following"),
        )
    )
    slots = _hash_ngrams(F.col("word"), F.col("following"), num_slots)
    # Spark aggregates fastest on a single non-nullable integer key.
    group_keys = F.array(
        *(
            F.coalesce(slot + kind * num_slots, F.lit(0))
            for kind, slot in enumerate(slots)
        )
    )
    counts = (
        words.select("trusted", "place", F.explode(group_keys).alias("cell"))
        .groupBy("cell")
        .agg(
            F.count("*").alias("raw"),
            F.count("trusted").alias("trusted"),
            F.count_if(F.col("trusted") & (F.col("place") == 0)).alias("trusted_docs"),
        )
        .withColumns(
            {
                "kind": F.floor(F.col("cell") / num_slots),
                "slot": F.col("cell") % num_slots,
            }
        )
    )
    kind_window = Window.partitionBy("kind")
    expected_count = F.col("raw") * (
        F.sum("trusted").over(kind_window) / F.sum("raw").over(kind_window)
    )
    log_ratio = F.log((F.col("trusted") + smoothing) / (expected_count + smoothing))
    std_error = 1 / F.sqrt(
        _MINORITY_SHARE * F.sum("trusted_docs").over(kind_window) + 1
    )
    scaled_ratio = F.round(
        _LOG_RATIO_SCALE
        * F.signum(log_ratio)
        * F.greatest(F.abs(log_ratio) - std_error, F.lit(0))
    ).cast("int")
    tables = [[0] * num_slots for _ in range(_NUM_NGRAM_KINDS)]
    for row in counts.select("kind", "slot", scaled_ratio.alias("ratio")).collect():
        tables[row.kind][row.slot] = row.ratio
    return LikelihoodRatios(tables)


def with_quality(
    docs: DataFrame, ratios: LikelihoodRatios, threshold: float = -0.25
) -> DataFrame:
    """Add quality metrics and filter flags to each document, replacing columns with the same names.

    * ``n_words``, ``word_chars``: count and total code points of the words, split on ASCII whitespace.
    * ``n_symbols``: number of characters in ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a five-word window that occurs more than once in the text.
    * ``base_failed``: there are fewer than 10 words, or over 20% of them are repeated.
    * ``log_ratio``: mean log-likelihood ratio per n-gram, or 0 if there are no words.
    * ``kept``: the base rules pass and ``log_ratio`` is greater than or equal to ``threshold``.

    Null and empty texts get 0 for every metric and fail the filter. Each row is scored independently
    on its full text, so duplicate rows get identical results. Empty input produces empty output.
    """
    text = sanitize_text()

    def build_result(
        words: Column, n_repeat_words: Column, log_ratio: Column
    ) -> Column:
        n_words = F.size(words).cast("long")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (log_ratio >= threshold)).alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    def score_words(words: Column) -> Column:
        expensive_metrics = F.struct(
            _count_repeated_words(words).alias("repeats"),
            _mean_log_ratio(words, ratios).alias("ratio"),
        )
        return _evaluate_once(
            expensive_metrics,
            lambda metrics: build_result(words, metrics["repeats"], metrics["ratio"]),
        )

    # Metrics that ``kept`` does not depend on are separate columns, so Spark can prune them when only filtering.
    scored_docs = docs.drop(*_QUALITY_COLUMNS).select(
        F.struct("*").alias("row"),
        F.inline(F.array(_evaluate_once(_split_words(text), score_words))),
        F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        _count_duplicate_lines(text).alias("n_dup_lines"),
    )
    return scored_docs.select("row.*", *_QUALITY_COLUMNS)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _split_words(text: Column) -> Column:
    """Split text into the matches of ``WORD_PATTERN`` without using the regex engine."""
    for char in _OTHER_WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _hash_ngrams(word: Column, next_word: Column, num_slots: int) -> list[Column]:
    """Hash the unigram, the bigram, and the three characters at the word boundary, which capture case and markup."""
    ngrams = (
        (word,),
        (word, next_word),
        (F.substring(word, -2, 2), F.substring(next_word, 1, 1)),
    )
    return [F.pmod(F.hash(*ngram), F.lit(num_slots)) for ngram in ngrams]


def _mean_log_ratio(words: Column, ratios: LikelihoodRatios) -> Column:
    tables = [
        F.from_json(F.lit(json.dumps(table)), "array<bigint>")
        for table in ratios.tables
    ]

    def sum_log_ratios(word: Column, i: Column) -> Column:
        slots = _hash_ngrams(word, F.get(words, i + 1), len(ratios.tables[0]))
        first, *rest = (F.get(table, slot) for table, slot in zip(tables, slots))
        return sum(rest, first)

    return (
        _total(F.transform(words, sum_log_ratios))
        / F.greatest(F.size(words), F.lit(1))
        / (_NUM_NGRAM_KINDS * _LOG_RATIO_SCALE)
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _evaluate_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _count_repeated_words(words: Column) -> Column:
    def hash_window(word: Column, i: Column) -> Column:
        return F.xxhash64(
            word, *(F.get(words, i + offset) for offset in range(1, REPEAT_WINDOW))
        )

    def count_repeats(window_hashes: Column) -> Column:
        all_unique = F.size(F.array_distinct(window_hashes)) == F.size(window_hashes)
        return F.when(all_unique, 0).otherwise(
            _evaluate_once(
                _find_duplicate_positions(window_hashes), _count_covered_words
            )
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return _evaluate_once(F.transform(start_words, hash_window), count_repeats)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the ascending indices of values that occur more than once. Sorting makes duplicates adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry["value"] == F.get(sorted_entries, i - 1)["value"])
            | (entry["value"] == F.get(sorted_entries, i + 1)["value"]),
        )

    entries = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
    )
    return F.sort_array(_evaluate_once(F.sort_array(entries), keep_duplicates)["place"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted indices ``starts``, counting overlaps once."""
    return _total(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
