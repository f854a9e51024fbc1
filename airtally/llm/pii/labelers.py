"""Extract candidate PII spans, their labeler votes, and their features for the span classifier."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from airtally.llm.pii.kinds import PII_KINDS, Vote

LABELERS = ("pattern", "gazetteer", "cue_word", "other_meaning", "inside_token")
NUM_FEATURE_BUCKETS = 4096
_CONTEXT_CHARS = 32
# Keywords suggesting that the following number or name is not PII.
_NON_PII_CONTEXT_PATTERN = r"(?i)\b(?:version|release|build|order|invoice|serial|isbn|sku|ticket|section|chapter|hotel)\W{1,3}$"


class Candidate(NamedTuple):
    """A candidate span with code point offsets. Each vote is 1 (PII), -1 (not PII) or 0 (abstain)."""

    row: int
    start: int
    kind: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    features: tuple[int, ...]


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each PII kind in each text, with votes and features."""
    for kind_idx, kind in enumerate(PII_KINDS):
        pattern = regex.compile(kind.pattern)
        cue_pattern = re.compile(rf"(?i)(?<![^\W_])(?:{kind.cues})(?![^\W_])")
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, kind.trigger)
        ).tolist():
            text = texts[row_idx].as_py()
            for match in pattern.finditer(text):
                (start, end), value = match.span(), match[0]
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                well_formed = kind.well_formed(value)
                votes = (
                    _encode_vote(well_formed),
                    _encode_vote(kind.listed(value)),
                    int(bool(cue_pattern.search(before))),
                    -bool(re.search(_NON_PII_CONTEXT_PATTERN, before)),
                    -bool(
                        re.search(r"\w[-/]?\Z", before[-2:])
                        or re.match(r"[-/]?\w", after)
                    ),
                )
                is_certain = kind.base and bool(well_formed)
                yield Candidate(
                    row_idx,
                    start,
                    kind_idx,
                    end,
                    is_certain,
                    votes,
                    _extract_features(kind_idx, value, before, after),
                )


def _encode_vote(vote: Vote) -> int:
    return 0 if vote is None else 1 if vote else -1


def _extract_features(
    kind_idx: int, value: str, before: str, after: str
) -> tuple[int, ...]:
    """Return hashed features that the labelers do not use: span shape, span length and adjacent words."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", value[:_CONTEXT_CHARS]))
    features = (
        "",
        shape,
        len(value).bit_length(),
        before.lower().split()[-1:],
        after.lower().split()[:1],
    )
    return tuple(
        zlib.crc32(f"{kind_idx} {i} {feature}".encode()) % NUM_FEATURE_BUCKETS
        for i, feature in enumerate(features)
    )
