"""A sparse noisy-OR classifier over word and prefix features.

Each distinct word that matches a feature makes its text toxic with that feature's probability. Unlike
averaging over words, this does not dilute a single insult in a long text. A feature that also occurs
in clean texts is more likely to match a long text by chance, so its odds scale inversely with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.support.arrays import (
    flatten_column,
    to_list_array,
    lookup_indices,
    lengths_to_parent_indices,
    find_run_starts,
)
from airtally.llm.support.texts import (
    keep_first_bytes,
    hash_spans,
    sliding_uint64,
    split_batches,
    find_word_spans,
)

_PREFIX_BYTE_LENGTHS = range(3, 9)
# Minimum log-likelihood gain to select a feature, and the bonus for each toxic example containing it.
_FEATURE_PENALTY = 7.0
_SUPPORT_BONUS = 0.5
_CLEAN_PSEUDO_COUNT = 0.25
# Toxic support and toxic-to-clean ratio thresholds for keeping a word even if other features explain its examples.
_ATTESTED_EXAMPLES, _ATTESTED_ODDS = 8, 9
# The byte 0xFF never occurs in UTF-8, so it distinguishes whole-word keys from prefix keys.
_WHOLE_WORD_FLAG = np.uint64(0xFF << 56)
_EM_ITERATIONS = 60


@dataclass(frozen=True)
class NoisyOrModel:
    """Fitted feature keys and probabilities. ``ambiguous`` flags features also found in clean examples.

    ``leak`` is the probability when no feature matches, and ``usual_bytes`` is the mean example length.
    """

    keys: np.ndarray
    strengths: np.ndarray
    ambiguous: np.ndarray
    leak: float
    usual_bytes: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        text_idx, feature_idx = _find_feature_occurrences(texts, self.keys)
        length_ratio = np.where(
            self.ambiguous[feature_idx],
            pc.binary_length(texts).to_numpy()[text_idx] / self.usual_bytes,
            1,
        )
        strengths = self.strengths[feature_idx]
        return _toxicity_probability(
            text_idx,
            strengths / (strengths + (1 - strengths) * length_ratio),
            self.leak,
            len(texts),
        )


def fit_noisy_or_model(examples: DataFrame, max_candidates: int) -> NoisyOrModel:
    """Fit the model on a bounded DataFrame of deobfuscated ``text``, ``fingerprint`` and boolean ``toxic``.

    Spark counts every feature by label, then looks up the ``max_candidates`` most informative ones
    in the toxic examples. Only that small occurrence matrix is fitted on the driver.
    """
    n_toxic, n_total, mean_bytes = examples.agg(
        F.count_if("toxic"), F.count("*"), F.avg(F.octet_length("text"))
    ).first()
    base_rate = (n_toxic + 0.1) / (n_total + 1)
    toxic_rate = F.col("n_toxic") / (F.col("n_toxic") + F.col("n_clean"))
    candidates = (
        examples.select("text", "toxic")
        .mapInArrow(_count_features, "key long, n_toxic int, n_clean int")
        .groupBy("key")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .where((F.col("n_toxic") > 1) & (toxic_rate > base_rate + (1 - base_rate) / 3))
        .orderBy(F.desc(F.col("n_toxic") * F.log(toxic_rate / base_rate)), "key")
        .limit(max_candidates)
        .toArrow()
    )
    keys, order = np.unique(
        candidates["key"].to_numpy().view(np.uint64), return_index=True
    )

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_idx, feature_idx = _find_feature_occurrences(batch["text"], keys)
            feature_lists = to_list_array(
                feature_idx.astype(np.int32),
                np.bincount(text_idx, minlength=len(batch)),
            )
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "found": feature_lists}
            )

    occurrences = examples.where("toxic").mapInArrow(
        match_candidates, "fingerprint long, found array<int>"
    )
    feature_lists = (
        occurrences.toArrow().sort_by("fingerprint")["found"].combine_chunks()
    )
    text_idx = pc.list_parent_indices(feature_lists).to_numpy()
    feature_idx = feature_lists.flatten().to_numpy()
    n_clean = candidates["n_clean"].to_numpy()[order]
    strengths, leak = _select_and_fit_features(
        n_clean + _CLEAN_PSEUDO_COUNT, text_idx, feature_idx, n_toxic, n_total
    )

    support = candidates["n_toxic"].to_numpy()[order]
    is_attested = (
        (keys >= _WHOLE_WORD_FLAG)
        & (support >= _ATTESTED_EXAMPLES)
        & (support > _ATTESTED_ODDS * n_clean)
    )
    strengths = np.maximum(strengths, is_attested * support / (support + n_clean + 1))
    is_selected = strengths > 0
    return NoisyOrModel(
        keys[is_selected],
        strengths[is_selected],
        n_clean[is_selected] > 0,
        leak,
        mean_bytes or 1.0,
    )


def _select_and_fit_features(
    n_clean: np.ndarray,
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    n_toxic: int,
    n_total: int,
) -> tuple[np.ndarray, float]:
    """Greedily select features while the gain covers the penalty, then refine strengths and leak by EM."""
    n_features = len(n_clean)
    strengths = np.zeros(n_features)
    unexplained = np.ones(n_toxic)
    bonus = _SUPPORT_BONUS * np.minimum(
        np.bincount(feature_idx, minlength=n_features), _FEATURE_PENALTY
    )
    while True:
        leak = (unexplained.sum() + 0.1) / (unexplained.sum() + n_total - n_toxic + 1)
        residual_support = np.bincount(feature_idx, unexplained[text_idx], n_features)
        trial_strengths = residual_support / (residual_support + n_clean)
        p_clean = (1 - leak) * unexplained[text_idx]
        gains = np.bincount(
            feature_idx,
            np.log((1 - p_clean * (1 - trial_strengths[feature_idx])) / (1 - p_clean)),
            n_features,
        )
        gains = np.where(
            strengths > 0, 0, gains + n_clean * np.log1p(-trial_strengths) + bonus
        )
        if gains.max(initial=0) < _FEATURE_PENALTY:
            break
        # Among features with the same examples, the last key is the longest and so the most specific.
        best = np.flatnonzero(gains == gains.max())[-1]
        strengths[best] = trial_strengths[best]
        unexplained[text_idx[feature_idx == best]] *= 1 - trial_strengths[best]

    text_idx = text_idx[strengths[feature_idx] > 0]
    feature_idx = feature_idx[strengths[feature_idx] > 0]
    for _ in range(_EM_ITERATIONS):
        inverse_probs = 1 / _toxicity_probability(
            text_idx, strengths[feature_idx], leak, n_toxic
        )
        strengths *= np.bincount(feature_idx, inverse_probs[text_idx], n_features) / (
            np.bincount(feature_idx, minlength=n_features) + n_clean
        )
        leak = (leak * inverse_probs.sum() + 0.1) / (n_total + 1)
    return strengths, float(leak)


def _toxicity_probability(
    text_idx: np.ndarray, strengths: np.ndarray, leak: float, n_texts: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(np.bincount(text_idx, np.log1p(-strengths), n_texts))


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, word hashes, keys) for whole words, then per prefix length, keyed by raw bytes."""
    content, offsets = flatten_column(texts)
    starts, ends, counts = find_word_spans(content != ord(" "), offsets)
    text_idx = lengths_to_parent_indices(counts)
    word_hashes = hash_spans(content, starts, ends) | _WHOLE_WORD_FLAG
    yield text_idx, word_hashes, word_hashes
    leading_bytes = sliding_uint64(content)[starts]
    for prefix_length in _PREFIX_BYTE_LENGTHS:
        longer_words = np.flatnonzero(ends - starts > prefix_length)
        yield text_idx[longer_words], word_hashes[longer_words], keep_first_bytes(
            leading_bytes[longer_words], prefix_length
        )


def _find_feature_occurrences(
    texts: pa.Array, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and indices into ``keys``, one pair per distinct word in a text matching a feature."""
    matches = []
    for text_idx, word_hashes, features in _extract_features(texts):
        feature_idx = lookup_indices(keys, features)
        matched = np.flatnonzero(feature_idx >= 0)
        matches.append(
            np.stack(
                [
                    text_idx[matched],
                    feature_idx[matched],
                    word_hashes[matched].view(np.int64),
                ]
            )
        )
    text_idx, feature_idx, _ = np.unique(np.hstack(matches), axis=1)
    return text_idx, feature_idx


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for text_idx, _, features in _extract_features(batch["text"]):
            encoded = pa.array(features.view(np.int64)).dictionary_encode()
            pairs = np.sort(text_idx << 32 | encoded.indices.to_numpy())
            pairs = pairs[find_run_starts(pairs)]
            n_toxic, n_clean = (
                np.bincount(
                    pairs[label_mask] & 0xFFFFFFFF, minlength=len(encoded.dictionary)
                ).astype(np.int32)
                for label_mask in (is_toxic[pairs >> 32], ~is_toxic[pairs >> 32])
            )
            yield pa.record_batch(
                {"key": encoded.dictionary, "n_toxic": n_toxic, "n_clean": n_clean}
            )
