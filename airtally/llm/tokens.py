"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.support.arrays import lengths_to_offsets, flatten_column

# Normalizers and pre-tokenizers for lowercasing word BPE. With these, no token spans whitespace and a
# run of letters is always one pre-token, so a text's token ids are the concatenation of its words' ids.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PLAIN_WORD_PATTERN = rf"^(?P<letters>{_LETTER_PATTERN}+)(?P<marks>[!-&(-/:;?]*)$"
_WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the end-of-document id appended to each document.

    The file is read on the driver and shipped with the tasks, so executors do not need a local copy.
    """

    definition: str
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load ``file_name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name),
            encoding="utf-8",
        ) as file:
            return cls(file.read(), end_id)


class Encoder:
    """Tokenizes texts within one task, encoding each distinct word only once when that yields the same ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._letter_spelling() if self._works_word_by_word() else None
        self._remembered: dict[str, bytes] = {}

    def narrowest_type(self) -> type[np.unsignedinteger]:
        """Return ``np.uint16`` if every token id fits in 16 bits, otherwise ``np.uint32``."""
        return (
            np.uint16
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end-of-document id after each text, and the token count per text."""
        if self._spelling:
            token_ids, offsets = self._encode_words(texts)
        else:
            token_ids, offsets = flatten_column(self._encode_each(texts), np.uint32)
        return np.insert(token_ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stems = pc.utf8_lower(letters.fill_null("")).dictionary_encode()
        remainders = pc.coalesce(punctuation, words.dictionary).dictionary_encode()
        encoded_words = pc.binary_join_element_wise(
            self._encode_stems(stems.dictionary).take(stems.indices),
            self._encode_each(remainders.dictionary).take(remainders.indices),
            b"",
        )
        token_ids, word_offsets = flatten_column(
            encoded_words.take(words.indices), np.uint32
        )
        return (
            token_ids,
            word_offsets[
                lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
            ],
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode runs of lowercase letters directly with the tokenizer's model, as they need no pre-tokenization."""
        cache = self._remembered
        tokenize = self._tokenizer.model.tokenize
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        stem_values = stems.to_numpy(zero_copy_only=False)
        for stem in stem_values:
            if stem not in cache:
                pre_token = stem if stem.isascii() else stem.translate(self._spelling)
                cache[stem] = array(
                    "I", [token.id for token in tokenize(pre_token)]
                ).tobytes()
        return pa.array([cache[stem] for stem in stem_values], pa.binary())

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _works_word_by_word(self) -> bool:
        tokenizer = self._tokenizer
        normalizer, pre_tokenizer = (
            {} if component is None else json.loads(component.__getstate__())
            for component in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+", token.content) for token in added_tokens)
        )

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from each letter to the pre-tokenizer's byte-level representation."""
        letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x500))))
        return {
            ord(letter): self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
