"""Reference token IDs for tests, produced by encoding the full text with the tokenizers library."""

import os
import zlib
from functools import cache

import numpy as np
from tokenizers import Tokenizer

WORD_BPE_FILE = "word_bpe_49k.json"


@cache
def _tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_reference_token_ids(text, eos_id, name=WORD_BPE_FILE):
    return (*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def unpack_token_ids(token_ids):
    return tuple(np.frombuffer(token_ids, "<u4").tolist())
