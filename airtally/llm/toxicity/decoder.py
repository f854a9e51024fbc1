"""Noisy-channel decoding of obfuscated words.

Each observed character has up to four lattice arcs: identity (a word boundary for non-letters),
substitution by up to two lookalike letters, and deletion as padding or repetition. The Viterbi path
minimises the channel cost of these edits plus the language model cost of the output. Decoding is
vectorised across all distinct lattices in a batch, one character position at a time.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.support.arrays import (
    lengths_to_offsets,
    combine_hashes,
    to_list_array,
    lengths_to_parent_indices,
    ragged_range,
    find_run_starts,
)
from airtally.llm.support.texts import find_word_spans
from airtally.llm.toxicity.language_model import (
    BOUNDARY,
    WORD_START,
    CharacterModel,
    advance_states,
    to_code_points,
)

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "oó",
    "1": "il",
    "2": "z",
    "3": "eé",
    "4": "aä",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "aä",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "€": "eé",
}
# Channel edit costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
_SPLIT_AT_LOOKALIKE_COST = 3.0
_PADDING_COST = 0.3
_LOOKALIKE_AS_PADDING_COST = 6.0
_SPLIT_OF_SPACED_WORD_COST = 2.0
_DOUBLED_CHAR_COST = 7.0
_ELONGATION_COST = 0.2

_SINGLE_CHAR_PATTERN = r"^\pP*[\pL\pN@$!+€]\pP*$"
_MIN_SPACED_RUN_LENGTH = 3
# Longer tokens are decoded in chunks of this many characters, and the results are concatenated.
_MAX_LATTICE_LENGTH = 48
_LATTICE_BATCH_SIZE = 4096
_EPSILON_SYMBOL = 0


def deobfuscate(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely plain form of each text as space-separated, lower-case alphabetic words."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_rtrim(word_lists.flatten(), ".,").dictionary_encode()
    tokens, token_idx, offsets = _join_spaced_letters(
        words, lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    )
    return pc.binary_join(
        to_list_array(_decode_tokens(tokens, model).take(token_idx), np.diff(offsets)),
        " ",
    )


def _join_spaced_letters(
    words: pa.DictionaryArray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each run of single-character words into one token, keeping the spaces, so a lattice can span it."""
    token_idx = words.indices.to_numpy().astype(np.int64)
    is_single_char = pc.match_substring_regex(
        words.dictionary, _SINGLE_CHAR_PATTERN
    ).to_numpy(zero_copy_only=False)
    starts, ends, _ = find_word_spans(is_single_char[token_idx], offsets)
    is_spaced_word = ends - starts >= _MIN_SPACED_RUN_LENGTH
    starts, run_lengths = starts[is_spaced_word], (ends - starts)[is_spaced_word]
    runs = pc.binary_join(
        to_list_array(
            words.dictionary.take(token_idx[ragged_range(starts, run_lengths)]),
            run_lengths,
        ),
        " ",
    )
    token_idx[starts] = len(words.dictionary) + np.arange(len(starts))
    merged_positions = ragged_range(starts + 1, run_lengths - 1)
    tokens = pa.concat_arrays([words.dictionary, runs])
    return (
        tokens,
        np.delete(token_idx, merged_positions),
        offsets - np.searchsorted(merged_positions, offsets),
    )


def _decode_tokens(tokens: pa.Array, model: CharacterModel) -> pa.Array:
    characters, lengths = to_code_points(tokens)
    token_idx = lengths_to_parent_indices(lengths)
    alphabet = np.flatnonzero(np.bincount(characters, minlength=1))
    letter_lookup = np.zeros(alphabet.max(initial=0) + 1, bool)
    letter_lookup[alphabet] = [
        unicodedata.category(chr(code))[0] in "LM" for code in alphabet
    ]
    is_letter = letter_lookup[characters]
    run_starts = find_run_starts(characters, token_idx)
    run_lengths = np.diff(run_starts, append=len(characters))
    repeat_counts = np.repeat(run_lengths, run_lengths)
    repeat_counts[run_starts] = 0

    # Skip tokens with only unrepeated letters (a single path) or with no letters (not obfuscated words).
    decoded = np.where(is_letter, characters, np.uint32(BOUNDARY))
    ambiguous_tokens = np.intersect1d(
        token_idx[~is_letter | (repeat_counts > 0)],
        np.flatnonzero(np.bincount(token_idx[is_letter])),
    )
    for batch_start in range(0, len(ambiguous_tokens), _LATTICE_BATCH_SIZE):
        batch = ambiguous_tokens[batch_start : batch_start + _LATTICE_BATCH_SIZE]
        char_idx = ragged_range(lengths_to_offsets(lengths)[batch], lengths[batch])
        positions = ragged_range(0, lengths[batch])
        symbols, costs = _build_lattice_arcs(
            characters[char_idx],
            is_letter[char_idx],
            repeat_counts[char_idx],
            positions,
        )
        lattice_starts = np.flatnonzero(positions % _MAX_LATTICE_LENGTH == 0)
        decoded[char_idx] = viterbi(
            symbols, costs, np.append(lattice_starts, len(char_idx)), model
        )

    lines = np.insert(decoded, lengths_to_offsets(lengths)[1:], ord("\n"))
    return pa.array(
        lines[lines != _EPSILON_SYMBOL]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[:-1],
        pa.string(),
    )


def _build_lattice_arcs(
    characters: np.ndarray,
    is_letter: np.ndarray,
    repeat_counts: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output symbols and costs of each character's arcs. Missing arcs have infinite cost."""
    symbols = np.full((len(characters), 4), _EPSILON_SYMBOL, np.uint64)
    costs = np.full((len(characters), 4), np.inf)
    symbols[:, 0] = np.where(is_letter, characters, BOUNDARY)
    precedes_letter = np.roll(is_letter & (positions > 0), -1)
    is_recurring_separator = (
        ~is_letter
        & (positions > 2)
        & (characters == np.roll(characters, 2))
        & (repeat_counts == 0)
    )
    costs[:, 0] = _SPLIT_OF_SPACED_WORD_COST * is_recurring_separator
    costs[:, 3] = np.select(
        [~is_letter, repeat_counts == 2], [_PADDING_COST, _DOUBLED_CHAR_COST], np.inf
    )
    for leet_char, replacements in LOOKALIKES.items():
        matched = np.flatnonzero(characters == ord(leet_char))
        costs[matched, 0], costs[matched, 3] = (
            _SPLIT_AT_LOOKALIKE_COST * precedes_letter[matched],
            _LOOKALIKE_AS_PADDING_COST,
        )
        for arc, letter in enumerate(replacements, 1):
            symbols[matched, arc], costs[matched, arc] = ord(letter), _LOOKALIKE_COST
    costs[repeat_counts > 2, 3] = _ELONGATION_COST
    return symbols, costs


def viterbi(
    symbols: np.ndarray, costs: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the symbol at each position of the minimum-cost path through each lattice."""
    lattices = np.arange(len(offsets) - 1)
    states = np.full(len(lattices), WORD_START)
    path_costs = np.zeros(len(lattices))
    active, trellis = lattices, []
    while len(lattices):
        positions = offsets[lattices] + len(trellis)
        paths, arcs = np.nonzero(np.isfinite(costs[positions]))
        lattices = lattices[paths]
        positions = positions[paths]
        arc_symbols = symbols[positions, arcs]
        states, path_costs = _extend_paths(
            states[paths],
            path_costs[paths] + costs[positions, arcs],
            arc_symbols,
            model,
        )
        is_final = positions == offsets[lattices + 1] - 1
        states, path_costs = _extend_paths(
            states,
            path_costs,
            np.where(is_final, BOUNDARY, _EPSILON_SYMBOL).astype(np.uint64),
            model,
        )

        node_keys = combine_hashes(lattices.view(np.uint64), states)
        order = np.lexsort((path_costs, node_keys))
        best = order[find_run_starts(node_keys[order])]
        trellis.append(
            (
                positions[best],
                arc_symbols[best],
                active[paths[best]],
                np.flatnonzero(is_final[best]),
            )
        )
        active = np.flatnonzero(~is_final[best])
        lattices = lattices[best[active]]
        states = states[best[active]]
        path_costs = path_costs[best[active]]

    best_path = np.zeros(len(symbols), np.uint64)
    backtrack_idx = np.empty(0, np.int64)
    for positions, arc_symbols, backpointers, finished in reversed(trellis):
        backtrack_idx = np.concatenate([backtrack_idx, finished])
        best_path[positions[backtrack_idx]] = arc_symbols[backtrack_idx]
        backtrack_idx = backpointers[backtrack_idx]
    return best_path


def _extend_paths(
    states: np.ndarray,
    path_costs: np.ndarray,
    symbols: np.ndarray,
    model: CharacterModel,
) -> tuple[np.ndarray, np.ndarray]:
    """Append a symbol to each path. Epsilon symbols and repeated word boundaries are no-ops."""
    emitting = np.flatnonzero(
        (symbols != _EPSILON_SYMBOL) & ((symbols != BOUNDARY) | (states != WORD_START))
    )
    path_costs[emitting] += model.cost(states[emitting], symbols[emitting])
    states[emitting] = advance_states(states[emitting], symbols[emitting])
    return states, path_costs
