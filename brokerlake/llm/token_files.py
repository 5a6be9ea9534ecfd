"""Token ids in compressed tables with access to single documents.

Documents are kept in ascending key order, in blocks of a few megabytes. Ids are
serialized as unsigned 16- or 32-bit integers and each document is compressed on
its own with one zstandard dictionary, trained on serialized ids of a sample, so
that short documents compress well and can be read alone. A folder holds

* ``dictionary``: the dictionary and its hash, in one row;
* ``blocks``: Parquet files with one row for each block: ``frames`` (the compressed
  documents, one after another), the index of the block (``keys``, ``ends`` of the
  frames, token ``counts``), its first and last key, ``width`` (bytes per id), its
  place and the hash of the dictionary.

Spark writes and reads both, so the folder may be on any file system that Spark
knows, and files of failed attempts never count.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlake.llm.common import BATCH_BYTES
from brokerlake.llm.tokenizing import load_tokenizer

DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 20_000
BLOCK_SCHEMA = (
    "part long, block long, start long, tokens long, first_key long, last_key long, width int, dictionary_hash string, "
    "keys array<long>, ends array<long>, counts array<long>, frames binary"
)
BLOCK_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("part", "block", "start", "tokens", "first_key", "last_key")]
    + [("width", pa.int32()), ("dictionary_hash", pa.string())]
    + [(name, pa.list_(pa.int64())) for name in ("keys", "ends", "counts")]
    + [("frames", pa.binary())]
)


def _serialize(text: str | None, tokenizer: str, end_id: int, kind: str) -> bytes:
    ids = np.frombuffer(load_tokenizer(tokenizer).encode(text or ""), "<u4")
    return np.append(ids, end_id).astype(kind).tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for ``samples``; empty if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
    sample_documents: int = 500, sample_characters: int = 5_000,
) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids under ``folder``, an unused path.

    The dictionary alone is trained on a sample: the first ``sample_characters``
    of ``sample_documents`` texts picked by the hash of their key. Keys are
    whole numbers and may repeat; documents without a key come first. A null
    text counts as empty.
    """
    spark = docs.sparkSession
    width = 2 if max(load_tokenizer(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    chosen = rows.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(sample_documents)
    sample = rows.join(F.broadcast(chosen), "key", "left_semi").select(F.substring("text", 1, sample_characters).alias("text"))
    samples = [_serialize(r.text, tokenizer, end_id, f"<u{width}") for r in sample.limit(sample_documents).collect()]
    dictionary = train_dictionary(samples)
    digest = xxhash.xxh64_hexdigest(dictionary)
    spark.createDataFrame([(digest, dictionary)], "hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        keys, frames, counts, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [k for k in keys if k is not None] or [None]
            row = {
                "part": part, "block": number, "start": start, "tokens": sum(counts), "first_key": known[0], "last_key": known[-1],
                "width": width, "dictionary_hash": digest, "keys": keys, "ends": np.cumsum([len(f) for f in frames]).tolist(),
                "counts": counts, "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for own_key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                serialized = _serialize(content, tokenizer, end_id, f"<u{width}")
                keys.append(own_key)
                frames.append(compressor.compress(serialized))
                counts.append(len(serialized) // width)
                size += len(frames[-1])
                if size >= BLOCK_BYTES or len(keys) >= BLOCK_DOCUMENTS:
                    yield block()
                    number, start = number + 1, start + sum(counts)
                    keys, frames, counts, size = [], [], [], 0
        if keys:
            yield block()

    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id", only: Collection[int] | None = None) -> DataFrame:
    """The documents under ``folder``: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).

    ``only`` names the keys to read: other blocks are skipped by their first and
    last key, and of the rest only the asked documents are decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    wanted = None if only is None else set(only)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
        for batch in batches:
            for row in range(len(batch)):
                keys, ends, counts = (batch.column(name)[row].values for name in ("keys", "ends", "counts"))
                if batch.column("dictionary_hash")[row].as_py() != digest:
                    raise ValueError("the block was compressed with another dictionary")
                ends, counts, frames = ends.to_numpy(), counts.to_numpy(), memoryview(batch.column("frames")[row].as_buffer())
                starts = batch.column("start")[row].as_py() + np.cumsum(counts) - counts
                chosen = np.arange(len(keys)) if wanted is None else np.array([i for i, k in enumerate(keys.to_pylist()) if k in wanted], np.int64)
                kind = f"<u{batch.column('width')[row].as_py()}"
                for low in range(0, len(chosen), 512):
                    part = chosen[low : low + 512]
                    ids = [np.frombuffer(decompressor.decompress(frames[ends[i - 1] if i else 0 : ends[i]]), kind).astype("<u4").tobytes() for i in part]
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(part)), pa.array(starts[part]), pa.array(counts[part]), pa.array(ids, pa.binary())],
                        names=[key, "start", "n_tokens", "ids"],
                    )

    # One row for each written partition: few enough for one task to add up, and for a broadcast.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    if wanted is not None:
        blocks = blocks.where(reduce(lambda a, b: a | b, [F.lit(k).between(F.col("first_key"), F.col("last_key")) for k in wanted], F.lit(False)))
    placed = blocks.join(offsets, "part").select(
        "keys", "ends", "counts", "frames", "width", "dictionary_hash", (F.col("start") + F.col("before")).alias("start")
    )
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return placed.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
