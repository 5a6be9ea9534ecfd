"""Removing passages that occur more than once, in one text or in several.

A passage counts as repeated if a window of ``window_words`` words in a row
also starts anywhere else. Instead of comparing all windows, short anchors are
compared first, and only at positions of a difference cover: for any two
positions there is one shift, smaller than the period, that takes both to
covered positions. Two equal windows therefore share an equal anchor at the
same shift. Only windows around anchors found twice are extended to their
whole length and compared exactly.

Hashes are exchanged in packed batches. A batch sends each hash once, however
often it holds it, so a passage found in a third of all texts costs a task no
more than one entry for each batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches, materialize
from brokerlake.llm.hashing import find_words, hash_runs

# Perfect difference sets: every shift below the period is the difference of two members.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

BUCKET_BYTES = 512 << 20  # text whose hashes one task compares

Places = tuple[np.ndarray, np.ndarray, np.ndarray]  # hash, row in the batch, word position in the row


def cover(window_words: int) -> tuple[int, np.ndarray]:
    """The period whose anchors have at least a third of the window's words, and its covered positions."""
    period = max(p for p in DIFFERENCE_COVERS if p <= 1 + 2 * window_words // 3)
    covered = np.zeros(period, bool)
    covered[list(DIFFERENCE_COVERS[period])] = True
    return period, covered


def _anchors(batch: pa.RecordBatch, window_words: int) -> Places:
    words, (period, covered) = find_words(batch.column("text")), cover(window_words)
    size = window_words - period + 1
    first, row = words.windows(size)
    place = first - words.rows[row]
    chosen = covered[place % period]
    return hash_runs(words.hashes, first[chosen], first[chosen] + size), row[chosen], place[chosen]


def _windows(batch: pa.RecordBatch, window_words: int) -> Places:
    """Whole windows that contain a repeated anchor at a covered shift."""
    words, (period, _) = find_words(batch.column("text")), cover(window_words)
    near = np.zeros(len(words.starts) + 1, np.int32)
    for row, places in enumerate(batch.column("places")):
        at = np.frombuffer(places.as_buffer(), "<u4").astype(np.int64)
        start, count = words.rows[row], words.rows[row + 1] - words.rows[row]
        at = at[at < count]
        np.add.at(near, start + np.maximum(at - period + 1, 0), 1)
        np.add.at(near, start + at + 1, -1)
    first, row = words.windows(window_words)
    chosen = np.cumsum(near)[first] > 0
    first, row = first[chosen], row[chosen]
    return hash_runs(words.hashes, first, first + window_words), row, first - words.rows[row]


def _list_places(keys: pa.Array, places: np.ndarray, key: str) -> pa.Table:
    """One row for each distinct key, with its places packed as unsigned 32-bit integers."""
    keys = keys.dictionary_encode()
    codes = keys.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    edges = np.flatnonzero(np.append(np.diff(codes[order], prepend=-1) != 0, True)).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(edges) - 1, [None, pa.py_buffer(4 * edges), pa.py_buffer(places[order].astype("<u4"))]
    )
    return pa.table({key: keys.dictionary.take(pa.array(codes[order][edges[:-1]])), "places": packed})


def _flat(table: pa.Table, name: str) -> pa.Array:
    """All elements of a list column."""
    return pa.concat_arrays([chunk.flatten() for chunk in table[name].chunks])


def _repeated_places(
    texts: DataFrame, find: Callable[[pa.RecordBatch, int], Places], window_words: int, key: str, buckets: int, hash_bytes: int = 8
) -> DataFrame:
    """``key`` and ``places`` (packed word positions) where a hash that ``find`` gives occurs elsewhere too.

    Hashes are compared in ``buckets`` groups. With fewer ``hash_bytes`` less is exchanged, but different words may rarely count as equal.
    """
    kind = texts.schema[key].dataType.simpleString()

    def send(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        """Each distinct hash goes to its bucket with one place; places of hashes that the batch repeats are certain."""
        hashes, row, place = find(batch, window_words)
        if not len(hashes):
            return None
        _, first, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        certain = np.flatnonzero(count[which] > 1)
        bucket = (hashes[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket * len(hashes) + first)
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        short = (hashes >> np.uint64(64 - 8 * hash_bytes)).astype(f"<u{hash_bytes}")  # the bucket tells the low bits
        parts = [first[order[a:b]] for a, b in zip(edges, edges[1:])] + [certain]
        numbers = [int(bucket[order[a]]) for a in edges[:-1]] + [int(hashes[0] % np.uint64(buckets))]
        offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
        keys = batch.column(key).take(pa.array(row[np.concatenate(parts)]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(numbers, pa.int32()),
                pa.array([short[p].tobytes() for p in parts[:-1]] + [b""], pa.binary()),
                pa.array([place[p].astype("<u4").tobytes() for p in parts], pa.binary()),
                pa.ListArray.from_arrays(offsets, keys),
            ],
            names=["bucket", "hashes", "places", "keys"],
        )

    def compare(bucket: pa.Table) -> pa.Table:
        asked = [bool(h) for h in bucket["hashes"].to_pylist()]
        repeated = [np.ones(0, bool)]
        hashes = np.frombuffer(b"".join(bucket["hashes"].to_pylist()), f"<u{hash_bytes}")
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        again, at = count[which] > 1, 0
        sizes = [len(p) // 4 for p in bucket["places"].to_pylist()]
        for size, question in zip(sizes, asked):
            repeated.append(again[at : at + size] if question else np.ones(size, bool))
            at += size * question
        chosen = np.flatnonzero(np.concatenate(repeated))
        places = np.frombuffer(b"".join(bucket["places"].to_pylist()), "<u4")[chosen]
        keys = _flat(bucket, "keys").take(pa.array(chosen))
        # Answers travel packed too: one row for each group of keys, not for each text.
        found = _list_places(keys, places, key)
        group = np.array([zlib.crc32(str(k).encode()) % buckets for k in found[key].to_pylist()], np.int64)
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.append(np.diff(group[order], prepend=-1) != 0, True)).astype(np.int32)
        found, edges = found.take(pa.array(order)).combine_chunks(), pa.array(edges)
        lists = [pa.ListArray.from_arrays(edges, pa.concat_arrays(found[name].chunks) if len(found) else pa.array([], found[name].type)) for name in (key, "places")]
        return pa.table([pa.array(group[order][edges.to_numpy()[:-1]]), *lists], names=["group", "keys", "places"])

    def collect(group: pa.Table) -> pa.Table:
        keys, places = _flat(group, "keys"), _flat(group, "places").to_pylist()
        return _list_places(keys.take(pa.array(np.repeat(np.arange(len(keys)), [len(p) // 4 for p in places]))), np.frombuffer(b"".join(places), "<u4"), key)

    sent = map_batches(texts, send, f"bucket int, hashes binary, places binary, keys array<{kind}>")
    answers = sent.groupBy("bucket").applyInArrow(compare, f"group long, keys array<{kind}>, places array<binary>")
    return answers.groupBy("group").applyInArrow(collect, f"`{key}` {kind}, places binary")


def _bucket_count(texts: DataFrame, bucket_bytes: int) -> int:
    """Enough buckets for all shuffle partitions, and for none to hold the hashes of more than ``bucket_bytes`` of text."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))


def remove_repeats(
    docs: DataFrame, window_words: int = 35, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every word that lies in a window of ``window_words`` words found more than once.

    Windows are judged on the texts as given, so all copies of a passage go.
    Returns ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces (null text: empty). ``key`` is
    unique; rows without a key are neither searched nor cut. Texts shorter
    than a window keep all their words.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key), F.col(text).alias("text"))
    buckets = _bucket_count(texts, bucket_bytes)
    anchors = materialize(_repeated_places(texts, _anchors, window_words, key, buckets, hash_bytes=4), "anchors")
    near = texts.join(anchors, key)
    windows = materialize(_repeated_places(near, _windows, window_words, key, buckets), "windows")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column(text))
        covered = np.zeros(len(words.starts) + 1, np.int32)
        for row, places in enumerate(batch.column("places")):
            if places.is_valid:
                at = np.frombuffer(places.as_buffer(), "<u4") + words.rows[row]
                at = at[at + window_words <= words.rows[row + 1]]
                np.add.at(covered, at, 1)
                np.add.at(covered, at + window_words, -1)
        keep = np.cumsum(covered[:-1]) == 0
        kept, data = [], words.data.tobytes()
        starts, ends = words.starts.tolist(), words.ends.tolist()
        for low, high in zip(words.rows, words.rows[1:]):
            chosen = np.flatnonzero(keep[low:high]) + low
            kept.append(b" ".join([data[starts[i] : ends[i]] for i in chosen.tolist()]))
        counts = np.diff(words.rows)
        left = np.diff(np.append(0, np.cumsum(keep))[words.rows])
        columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "places"]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(counts), pa.array(counts - left), pa.array(kept, pa.binary()).cast(pa.string())],
            names=[*(n for n in batch.schema.names if n != "places"), "n_words", "n_removed", "kept_text"],
        )

    added = ("n_words", "n_removed", "kept_text")
    columns = docs.select(*(c for c in docs.columns if c not in (*added, "places")))
    schema = columns.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("")}).schema
    return map_batches(columns.join(windows, key, "left"), cut, schema)
