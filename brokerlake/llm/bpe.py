"""Byte-level BPE encoding and decoding of text columns.

Encoding speculates and verifies. Every distinct word is first cut greedily
into the longest vocabulary entries. A sequence of tokens is what exact merging
gives if, and only if, merging the bytes of each adjacent pair gives that same
pair, so one vectorised test of all adjacent pairs accepts most proposals; only
words with a failing pair go through exact merging.

The vocabulary file is the JSON of a byte-level BPE model without normaliser
whose text is cut by the usual word pattern (contractions, letters, numbers,
other characters, each with an optional leading space, and white space).
"""

from __future__ import annotations

import functools
import heapq
import json
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brokerlake.llm.common import map_batches

OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SEGMENT_CHARS = 1 << 20
SHORT_WORD = 64
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
CACHED_WORDS = 400_000
CACHED_PAIRS = 2_000_000


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split_words(text: str) -> list[str]:
    """Cut ``text`` into the pieces that merging never crosses; joined, they give ``text`` again."""
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = character_kinds()[codes]
    starts = np.ones(len(codes), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
    # The last white-space character before a word stands alone, or opens the word if it is a space.
    after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after] = codes[after - 1] != 0x20
    for at in np.flatnonzero((codes == 0x27) & starts).tolist():
        ending = next((c for c in CONTRACTIONS if text.startswith(c, at + 1)), None)
        if ending:
            starts[at + 1] = False
            if at + 1 + len(ending) < len(codes):
                starts[at + 1 + len(ending)] = True
    bounds = np.flatnonzero(starts).tolist()
    return [text[a:b] for a, b in zip(bounds, [*bounds[1:], len(text)])]


def segments(text: str) -> Iterator[str]:
    """Parts of at most about a million characters, cut before a space that follows a non-space."""
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        cut = start + SEGMENT_CHARS
        while (cut := text.find(" ", cut)) > 0 and text[cut - 1].isspace():
            cut += 1
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class ByteLevelBPE:
    """A byte-level BPE vocabulary with its merge ranks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Printable Latin-1 characters stand for their own byte, the other bytes for code points from 256 on.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = sorted(set(range(256)) - set(own))
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}
        vocabulary = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.ids = vocabulary
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.merges: dict[tuple[int, int], int] = {}  # rank in the high bits, merged id in the low ones
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(byte_of[c] for c in part) for part in (merge if isinstance(merge, list) else merge.split(" ")))
            self.merges[vocabulary[left], vocabulary[right]] = rank << ID_BITS | vocabulary[left + right]
        self.longest: dict[bytes, int] = {}  # by the first three bytes
        for token in vocabulary:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: the adjacent pair of lowest rank first, the leftmost of equals."""
        ids: list[int] = [self.byte_ids[b] for b in word]
        if len(ids) > SHORT_WORD:
            return self._merge_long(ids)
        find, none = self.merges.get, len(self.merges) << ID_BITS
        ranks = [find(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            merged = ids[at] = best & ID_MASK
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = find((ids[at - 1], merged), none)
            if at < len(ranks):
                ranks[at] = find((merged, ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of mergeable pairs, for words of any length."""
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        merges = self.merges
        queue = [(found, i) for i, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            best, i = heapq.heappop(queue)
            j, merged = after[i], best & ID_MASK
            if ids[i] < 0 or j >= len(ids) or merges.get((ids[i], ids[j])) != best:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if (found := merges.get((merged, ids[after[i]]))) is not None:
                    heapq.heappush(queue, (found, i))
            if before[i] >= 0 and (found := merges.get((ids[before[i]], merged))) is not None:
                heapq.heappush(queue, (found, before[i]))
        return [i for i in ids if i >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        out, start, size, ids, longest = [], 0, len(word), self.ids, self.longest
        while start < size:
            end = min(size, start + longest.get(word[start : start + 3], 2))
            while (token := ids.get(word[start:end])) is None:
                end -= 1
            out.append(token)
            start = end
        return out

    def compatible(self, pair: int) -> bool:
        """Whether merging the bytes of the two tokens in ``pair`` gives these tokens again."""
        known = self._pairs.get(pair)
        if known is None:
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            known = self._pairs[pair] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word."""
        proposed = [self.propose(word) for word in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        fits = np.fromiter(map(self.compatible, pairs.tolist()), bool, len(pairs))
        for i in np.unique(owner[inside[~fits[which]]]).tolist():
            proposed[i] = self.merge(words[i])
        # A lone token must be what merging its own bytes gives.
        for i in np.flatnonzero(sizes == 1).tolist():
            if not self.reachable[proposed[i][0]]:
                proposed[i] = self.merge(words[i])
        return proposed

    @functools.cached_property
    def reachable(self) -> np.ndarray:
        """For each id, whether merging the token's bytes gives the token itself."""
        return np.fromiter((bool(t) and self.merge(t) == [i] for i, t in enumerate(self.tokens)), bool, len(self.tokens))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._encode_segment, segments(text)))

    def _encode_segment(self, text: str) -> bytes:
        for special, i in self.special.items():
            if special in text:
                return i.to_bytes(4, "little").join(map(self._encode_segment, text.split(special)))
        words, known = split_words(text), self._words
        found = list(map(known.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found) if ids is None})
            encoded = self.encode_words([w.encode() for w in new])
            fresh = {w: struct.pack(f"<{len(ids)}I", *ids) for w, ids in zip(new, encoded)}
            found = [fresh[w] if ids is None else ids for w, ids in zip(words, found)]
            if len(known) < CACHED_WORDS:  # the first words are the frequent ones
                known.update(fresh)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> ByteLevelBPE:
    """The vocabulary at ``path``, loaded once per Python process with its caches."""
    return ByteLevelBPE(path)


def encode_column(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the text's token ids as ``ids`` (array of int). A null text gives no ids."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = load_vocabulary(vocabulary)
        ids = [np.frombuffer(model.encode(t or ""), "<i4") for t in batch.column(1).to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        values = np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], names=[key, "ids"])

    columns = df.select(key, text)
    return map_batches(columns, encode, f"`{key}` {columns.schema[0].dataType.simpleString()}, ids array<int>")


def decode_column(df: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids", keep_ids: bool = False) -> DataFrame:
    """``key`` and the decoded ``text`` of an id column (null ids: empty), with the ids too if ``keep_ids``."""

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = load_vocabulary(vocabulary)
        texts = [model.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in batch.column(1)]
        columns = [batch.column(0), pa.array(texts, pa.string()), *[batch.column(1)] * keep_ids]
        return pa.RecordBatch.from_arrays(columns, names=[key, "text", *["ids"] * keep_ids])

    columns = df.select(key, ids)
    kind = columns.schema[0].dataType.simpleString()
    return map_batches(columns, decode, f"`{key}` {kind}, text string" + ", ids array<int>" * keep_ids)
