"""A character 5-gram model of lower-case words, with hashed counts and interpolated smoothing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airtally.llm.support.arrays import (
    lengths_to_offsets,
    combine_hashes,
    flatten_column,
    lengths_to_parent_indices,
    ragged_range,
)
from airtally.llm.support.counting import aggregate_corpus_counts

BOUNDARY = ord(" ")
# A state packs the current word's last four characters, 16 bits each, with the most recent in the low bits.
_BITS_PER_CHAR = 16
_HISTORY_MASKS = [
    np.uint64((1 << _BITS_PER_CHAR * n_chars) - 1) for n_chars in range(5)
]
WORD_START = np.uint64(sum(BOUNDARY << _BITS_PER_CHAR * lag for lag in range(4)))
_UNSEEN_CHAR_PROBABILITY = 1e-3
_PRIOR_STRENGTH = 5.0


@dataclass(frozen=True)
class CharacterModel:
    """Hashed counts of (history, next character) pairs. Character 0 holds the total for a history."""

    counts: np.ndarray

    def cost(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each character given its state."""
        probs = np.full(len(states), _UNSEEN_CHAR_PROBABILITY)
        for mask in _HISTORY_MASKS:
            ngram_counts, history_counts = (
                self.counts[slot]
                for slot in _hash_to_slots(states & mask, characters, len(self.counts))
            )
            probs = (
                np.minimum(ngram_counts, history_counts) + _PRIOR_STRENGTH * probs
            ) / (history_counts + _PRIOR_STRENGTH)
        return -np.log(probs)


def fit_character_model(docs: DataFrame, slot_bits: int = 20) -> CharacterModel:
    """Fit the model on all alphabetic words in ``docs`` that have no letter three times in a row."""
    n_slots = 1 << slot_bits
    return CharacterModel(
        aggregate_corpus_counts(
            docs, lambda texts: count_ngrams(texts, n_slots), n_slots
        ).astype(np.float32)
    )


def count_ngrams(texts: pa.Array, n_slots: int) -> np.ndarray:
    """Return hashed character n-gram counts for ``texts``. ``n_slots`` must be a power of two."""
    word_counts = pc.value_counts(
        pc.ascii_trim(
            pc.ascii_split_whitespace(pc.utf8_lower(texts)).flatten(), ".,:;?!\"'()"
        )
    )
    words, weights = word_counts.filter(
        pc.utf8_is_alpha(word_counts.field("values"))
    ).flatten()
    letters, lengths = to_code_points(words)
    characters = np.insert(letters, lengths_to_offsets(lengths)[1:], BOUNDARY).astype(
        np.uint64
    )
    word_idx = lengths_to_parent_indices(lengths + 1)
    positions = ragged_range(0, lengths + 1)
    lagged_chars = [
        np.where(positions >= lag, np.roll(characters, lag), np.uint64(BOUNDARY))
        for lag in (1, 2, 3, 4)
    ]
    weights = weights.to_numpy().astype(float)
    weights[
        word_idx[(characters == lagged_chars[0]) & (characters == lagged_chars[1])]
    ] = 0
    states = sum(
        (chars & _HISTORY_MASKS[1]) << _BITS_PER_CHAR * lag
        for lag, chars in enumerate(lagged_chars)
    )
    all_slots = (
        slot
        for mask in _HISTORY_MASKS
        for slot in _hash_to_slots(states & mask, characters, n_slots)
    )
    weights = weights[word_idx]
    return sum(np.bincount(slot, weights, n_slots) for slot in all_slots)


def advance_states(states: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Advance each state by one character, resetting it at a word boundary."""
    return np.where(
        characters == BOUNDARY,
        WORD_START,
        states << _BITS_PER_CHAR | characters & _HISTORY_MASKS[1],
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    joined = flatten_column(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
        strings
    ).to_numpy().astype(np.int64)


def _hash_to_slots(
    histories: np.ndarray, characters: np.ndarray, n_slots: int
) -> list[np.ndarray]:
    return [
        (combine_hashes(histories, next_char) & (n_slots - 1)).view(np.int64)
        for next_char in (characters, np.uint64(0))
    ]
