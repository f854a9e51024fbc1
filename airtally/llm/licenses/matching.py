"""Match texts to licence templates by cosine similarity of sparse TF-IDF vectors.

The terms are the unigrams and bigrams of the templates, weighted by inverse document frequency in the
corpus. A header would be diluted in a vector of its whole file, so vectors are built per passage:
a span, anywhere in the text, in which template bigrams occur close together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.licenses.templates import Templates
from airtally.llm.support.arrays import (
    lengths_to_offsets,
    combine_hashes,
    flatten_column,
    lookup_indices,
    lengths_to_parent_indices,
    ragged_range,
    find_run_starts,
)
from airtally.llm.support.texts import hash_spans, find_word_spans

_MAX_GAP = 4


class TemplateIndex:
    """Inverted index mapping each term to the templates that contain it and its frequency in each."""

    def __init__(self, templates: Templates):
        templates = sorted(set(templates))
        self._licenses = pa.array([spdx_id for spdx_id, _ in templates], pa.string())
        template_ids, unigrams, bigrams = _terms(
            pa.array([text for _, text in templates], pa.string())
        )
        hashes = np.concatenate([unigrams, bigrams[bigrams > 0]])
        template_ids = np.concatenate([template_ids, template_ids[bigrams > 0]])
        self._hashes, terms = np.unique(hashes, return_inverse=True)
        self._terms, self._templates, self._frequencies = _term_frequencies(
            terms, template_ids
        )
        self._postings = lengths_to_offsets(np.bincount(self._terms))

    def __len__(self) -> int:
        return len(self._hashes)

    def document_counts(self, texts: pa.Array) -> np.ndarray:
        """Return the document frequency of each term, followed by the total number of texts."""
        text_ids, *columns = self._known_terms(texts)
        terms = np.concatenate(
            [
                _term_frequencies(text_ids[column >= 0], column[column >= 0])[1]
                for column in columns
            ]
        )
        return np.append(np.bincount(terms, minlength=len(self)), len(texts))

    def best_matches(
        self, texts: pa.Array, idf: np.ndarray, threshold: float
    ) -> pa.StructArray:
        """Return ``license`` and ``similarity`` for each text, both null if no passage reaches ``threshold``.

        Each passage is matched to its most similar template. Passages are then ranked by similarity times
        vector norm, so full licence terms outrank a bare "All rights reserved". Ties are broken by identifier.
        """
        text_ids, unigrams, bigrams = self._known_terms(texts)
        hits = np.flatnonzero(bigrams >= 0)
        is_passage_start = (np.diff(hits, prepend=-_MAX_GAP - 2) > _MAX_GAP + 1) | (
            np.diff(text_ids[hits], prepend=-1) > 0
        )
        hit_to_passage = np.cumsum(is_passage_start) - 1
        passage_to_text = text_ids[hits[is_passage_start]]
        is_run_end = np.diff(hits, append=len(bigrams) + 1) > 1
        passages, terms, frequencies = _term_frequencies(
            np.concatenate(
                [hit_to_passage, hit_to_passage, hit_to_passage[is_run_end]]
            ),
            np.concatenate(
                [bigrams[hits], unigrams[hits], unigrams[hits[is_run_end] + 1]]
            ),
        )
        weights, norms = _l2_normalize(passages, frequencies * idf[terms])
        passages, templates, similarities = self._cosines(
            passages, terms, weights, idf, threshold
        )

        best = _first_index_per_group(passages, -similarities, templates)
        best = best[similarities[best] >= threshold]
        passages = passages[best]
        templates = templates[best]
        similarities = similarities[best]
        best = _first_index_per_group(
            passage_to_text[passages],
            np.round(-similarities * norms[passages], 9),
            templates,
        )
        match_indices = np.full(len(texts), -1)
        match_indices[passage_to_text[passages[best]]] = best
        match_indices = pa.array(match_indices, mask=match_indices < 0)
        columns = [
            self._licenses.take(templates).take(match_indices),
            pa.array(similarities, pa.float64()).take(match_indices),
        ]
        return pa.StructArray.from_arrays(columns, ["license", "similarity"])

    def _known_terms(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_ids, unigrams, bigrams = _terms(texts)
        return (
            text_ids,
            lookup_indices(self._hashes, unigrams),
            lookup_indices(self._hashes, bigrams),
        )

    def _cosines(
        self,
        passages: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        idf: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute cosine similarities from the postings, pruning passages whose upper bound is below ``threshold``."""
        template_weights, _ = _l2_normalize(
            self._templates, self._frequencies * idf[self._terms]
        )
        max_weights = np.zeros(len(self))
        np.maximum.at(max_weights, self._terms, template_weights)
        is_candidate = (
            np.bincount(passages, weights * max_weights[terms]) >= threshold - 1e-9
        )[passages]
        passages = passages[is_candidate]
        terms = terms[is_candidate]
        weights = weights[is_candidate]

        counts = np.diff(self._postings)[terms]
        entries = ragged_range(self._postings[terms], counts)
        pair_keys, pair_indices = np.unique(
            np.repeat(passages, counts) << 32 | self._templates[entries],
            return_inverse=True,
        )
        similarities = np.bincount(
            pair_indices, np.repeat(weights, counts) * template_weights[entries]
        )
        return pair_keys >> 32, pair_keys & 0xFFFFFFFF, np.round(similarities, 9)


def inverse_document_frequencies(document_counts: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF from summed ``document_counts``. A term found in every document has weight 1."""
    return 1 + np.log((1 + document_counts[-1]) / (1 + document_counts[:-1]))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, its hash, and the hash of the bigram it starts (0 at the end of a text)."""
    content, bounds = flatten_column(pc.ascii_lower(texts))
    is_word_byte = (
        (content - np.uint8(ord("a")) < 26)
        | (content - np.uint8(ord("0")) < 10)
        | (content >= 0x80)
    )
    starts, ends, counts = find_word_spans(is_word_byte, bounds)
    unigrams = hash_spans(content, starts, ends)
    bigrams = combine_hashes(unigrams, np.roll(unigrams, -1))
    bigrams[lengths_to_offsets(counts)[1:][counts > 0] - 1] = 0
    return lengths_to_parent_indices(counts), unigrams, bigrams


def _term_frequencies(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (major, minor) pairs with their sublinear term frequency, 1 + log(count)."""
    pair_keys, counts = np.unique(
        major.astype(np.int64) << 32 | minor, return_counts=True
    )
    return pair_keys >> 32, pair_keys & 0xFFFFFFFF, 1 + np.log(counts)


def _l2_normalize(
    vector_ids: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.bincount(vector_ids, weights**2))
    return weights / norms[vector_ids], norms


def _first_index_per_group(groups: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    sorted_indices = np.lexsort((*reversed(sort_keys), groups))
    return sorted_indices[find_run_starts(groups[sorted_indices])]
