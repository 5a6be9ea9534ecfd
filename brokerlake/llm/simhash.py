"""SimHash near-duplicate detection on word shingles.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it. Fingerprints within ``max_distance`` bits are linked: cut into
``max_distance // 2 + 1`` segments, two such fingerprints agree in at least one
segment up to one bit. Each segment is therefore indexed once as it is and once
for every bit left out, equal keys are joined, and each candidate pair is
checked on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches, materialize
from brokerlake.operators.graph import connected_components

BITS = 64
CHUNK = 1 << 14


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint (unsigned) of the XXH64 hashes of all word shingles, A-Z lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        part = words[start : min(start + CHUNK, count) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([digest(b" ".join(s), 42) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``fingerprint`` (long, the 64 bits as signed) of each text. Texts without words have 0."""

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(t or "", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[key, "fingerprint"])

    columns = docs.select(key, text)
    return map_batches(columns, compute, f"`{key}` {columns.schema[0].dataType.simpleString()}, fingerprint long")


def _segment_keys(max_distance: int) -> F.Column:
    """The keys under which a fingerprint is indexed: number, bits that count, and the bit left out (0: none)."""
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        variants += [(segment, 0), *((segment & ~(1 << bit), 1 << bit) for bit in range(low, high))]
    signed = [[x - (1 << BITS) if x >> (BITS - 1) else x for x in v] for v in variants]
    return F.array(*(F.struct(F.lit(i).alias("variant"), F.lit(m).alias("mask"), F.lit(b).alias("bit")) for i, (m, b) in enumerate(signed)))


def close_pairs(prints: DataFrame, max_distance: int = 3, group: str = "fingerprint") -> DataFrame:
    """Pairs ``a``, ``b`` of values of ``fingerprint`` that differ in at most ``max_distance`` bits and in ``group``."""
    value = F.col("fingerprint")
    # Of two values that differ in the bit left out, one has it set and the other does not; so each pair meets once.
    sides = [
        prints.select(value, F.col(group).alias("group"), F.inline(_segment_keys(max_distance))).where(value.bitwiseAND(F.col("bit")) == has)
        .select(value.alias(name), F.col("group").alias(f"group_{name}"), "variant", value.bitwiseAND(F.col("mask")).alias("bits"))
        for name, has in (("a", F.lit(0)), ("b", F.col("bit")))
    ]
    different = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes a side for as small as the fingerprints before they get their keys, and would broadcast it all.
    return (
        sides[0].join(sides[1].hint("merge"), ["variant", "bits"])
        .where((different <= max_distance) & (F.col("group_a") != F.col("group_b")))
        .select("a", "b")
    )


def close_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``node`` and ``component`` of each fingerprint that is close to another one, directly or through others.

    In each pass a fingerprint keeps links to its smallest and its largest
    partner outside its group only, so a large group of close fingerprints never
    writes or shuffles all its pairs. Those with more partners go on to the next
    pass with the groups found so far; at least half of the groups that can
    still be joined disappear each time.
    """
    links, rest = None, prints.select("fingerprint", F.col("fingerprint").alias("group"))
    while True:
        pairs = close_pairs(rest, max_distance, "group")
        ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
        partners = pairs.select(F.inline(ends)).groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most"))
        found = materialize(partners, "close-fingerprints")
        if links is not None and found.isEmpty():
            return components
        kept = found.select("node", F.explode(F.array("least", "most")).alias("other"))
        links = kept if links is None else links.unionByName(kept)
        components = connected_components(links)
        more = found.where("least != most")
        if more.isEmpty():
            return components
        rest = materialize(more.join(components, "node").select(F.col("node").alias("fingerprint"), F.col("component").alias("group")), "open-fingerprints")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of texts whose fingerprints are linked, directly or through others.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, the smallest
    key of the group, for every row. Null and blank texts share fingerprint 0.
    Equal fingerprints are one node of the graph, however many rows have them.
    """
    prints = materialize(fingerprints(docs, shingle_words, key, text), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprint-nodes")
    components = close_groups(nodes.select("fingerprint"), max_distance)
    grouped = nodes.join(components, nodes.fingerprint == components.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(first, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component_id")
