"""Packing token pieces into training sequences by vector best fit.

A sequence has three capacities: tokens, number of pieces, and attention cost
(the sum of squared piece lengths). Pieces are placed longest first. Among the
open sequences that can take a piece under every capacity, the one with the
best score is chosen: the smallest weighted norm of what would remain free, or
the largest weighted dot product of demand and free capacity.

Pieces are dealt into groups of about ``group_size``, each packed by one task,
so tasks stay equally small however many pieces there are; a group wastes at
most a few sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches
from brokerlake.llm.tokenizing import byte_level_ids


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold; attention cost defaults to one piece that fills it."""

    tokens: int = 1024
    pieces: int = 1024
    attention: float | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    score: str = "norm"  # or "dot"

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.pieces, self.attention or float(self.tokens) ** 2])


def pack(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece; raises if a piece exceeds a capacity alone."""
    limits, weights = capacity.limits, np.array(capacity.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    if not len(lengths):
        return sequence, offset
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (demand > limits).any() or (lengths < 1).any():
        raise ValueError("every piece needs at least one token and must fit an empty sequence")
    order, smallest = np.argsort(-lengths, kind="stable"), demand.min(axis=0)
    free, numbers, used, count = np.empty((0, 3)), np.empty(0, np.int64), 0, 0
    room = np.empty((len(lengths), 3))
    ids = np.empty(len(lengths), np.int64)
    for step, item in enumerate(order.tolist()):
        need = demand[item]
        if step % 256 == 0 and used:  # forget sequences that no remaining piece fits
            keep = (room[:used] >= smallest).all(axis=1)
            used = int(keep.sum())
            room[:used], ids[:used] = room[: len(keep)][keep], ids[: len(keep)][keep]
        free = room[:used]
        fits = np.flatnonzero((free[:, 0] >= need[0]) & (free[:, 1] >= need[1]) & (free[:, 2] >= need[2]))
        if len(fits):
            if capacity.score == "dot":
                best = np.argmax((free[fits] / limits) @ (weights * need / limits))
            else:
                best = np.argmin((((free[fits] - need) / limits) ** 2) @ weights)
            at = int(fits[best])
        else:
            at, used = used, used + 1
            room[at], ids[at], count = limits, count, count + 1
        sequence[item], offset[item] = ids[at], limits[0] - room[at, 0]
        room[at] -= need
    return sequence, offset


def pack_sequences(
    pieces: DataFrame, capacity: Capacity = Capacity(), length: str = "length", group_size: int = 16_384
) -> DataFrame:
    """``pieces`` with ``sequence_id`` (long) and ``offset`` (long, gapless from 0 in each sequence).

    Other columns stay as they are. ``pieces`` is read twice, once to count it; it
    should be a written table, so that a repeated task deals its rows alike.
    """
    groups = max(1, -(-pieces.count() // group_size))
    limit = capacity.tokens

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length].to_numpy()
        full = lengths == limit
        sequence, offset = np.arange(len(rows), dtype=np.int64), np.zeros(len(rows), np.int64)
        packed, offset[~full] = pack(lengths[~full], capacity)
        sequence[full], sequence[~full] = np.arange(full.sum()), packed + full.sum()
        group = rows["packing_group"].to_numpy()
        return rows.drop(columns="packing_group").assign(sequence_id=(group << 32) + sequence, offset=offset)

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "packing_group")]
    rows = pieces.select(*columns)
    schema = rows.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    dealt = rows.withColumn("packing_group", F.pmod(F.xxhash64(*columns, F.monotonically_increasing_id()), F.lit(groups)).cast("long"))
    return dealt.groupBy("packing_group").applyInPandas(pack_group, schema)


def token_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, tokens: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text's token ids, ended by ``end_id``, in pieces of at most ``tokens``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only texts
    longer than ``tokens`` are cut; their first piece takes the remainder, the
    others are full. A null text counts as empty.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: tuple[list, ...] = ([], [], [], [], [])
        for row, content in enumerate(batch.column(1).to_pylist()):
            ids = np.append(byte_level_ids(content or "", vocabulary), end_id).astype("<u4")
            start, end = 0, len(ids) % tokens or tokens
            for piece in range(-(-len(ids) // tokens)):
                for column, value in zip(out, (row, piece, start, end - start, ids[start:end].tobytes())):
                    column.append(value)
                start, end = end, end + tokens
        rows, piece, start, length, ids = out
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
            ],
            names=[key, "piece", "start", "length", "ids"],
        )

    columns = docs.select(key, text)
    kind = columns.schema[0].dataType.simpleString()
    return map_batches(columns, cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")
