"""Fast token ids of whole texts, equal to those of the ``tokenizers`` library.

``load_tokenizer`` caches the library's encodings by word, for tokenizers that
drop white space. ``load_byte_encoder`` reads a byte-level BPE file into a
``tiktoken`` encoding, which holds the same vocabulary and merges faster.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from brokerlake.llm.bpe import load_vocabulary

CACHED_WORDS = 500_000
SPACES, LONG_SPACE = re.compile(r"\s+"), 50_000
# Python splits at these control characters, tokenizers do not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
WORD_CUT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class CachedTokenizer:
    """A tokenizer file whose encodings are kept by word.

    For tokenizers that drop white space and never merge across it. The first
    ``CACHED_WORDS`` words stay in memory, which are the frequent ones; others
    are encoded each time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, without added special tokens, as little-endian unsigned 32-bit integers."""
        known = self._known
        words = [text] if any(c in text for c in SEPARATORS) else text.split()
        found = list(map(known.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found) if ids is None})
            encodings = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            fresh = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(new, encodings)}
            found = [fresh[w] if ids is None else ids for w, ids in zip(words, found)]
            if len(known) < CACHED_WORDS:
                known.update(fresh)
        return b"".join(found)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer at ``path``, loaded once per Python process; Spark's tasks are its parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedTokenizer(path)


@functools.lru_cache(maxsize=2)
def load_byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE file at ``path`` as an encoding whose ids equal those of the file."""
    vocabulary = load_vocabulary(path)
    return tiktoken.Encoding(
        path, pat_str=WORD_CUT, mergeable_ranks=vocabulary.ids, special_tokens=dict(vocabulary.special)
    )


def byte_level_ids(text: str, path: str) -> np.ndarray:
    """Token ids of ``text`` by the byte-level BPE file at ``path``; special tokens written in it count as such.

    The encoder's word pattern gives up on very long white space; texts that
    hold such a run take the slower encoder, which gives the same ids.
    """
    if len(text) > LONG_SPACE and any(len(run.group()) > LONG_SPACE for run in SPACES.finditer(text)):
        return np.frombuffer(load_vocabulary(path).encode(text), "<u4")
    return load_byte_encoder(path).encode_to_numpy(text, allowed_special="all")
