"""Whitening of embedding vectors on exact integer statistics.

Entries become integers, so every sum is exact and the same for any
partitioning. Products of dimensions are counted bit by bit: within a block of
rows, each bit of a dimension is one bit set over the rows, packed into 64-bit
words, and the cross-product of two dimensions is the weighted sum of how many
rows two such sets share. Only these sums, one per pair of dimensions, leave the
tasks. They are centred as integers, and the covariance becomes floating-point
only for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

SCALE, OFFSET = 1024, 100_000
# Entries beyond this size have no exact integer form here; a vector that holds one is left out.
LARGEST_ENTRY = 2.0**40
BLOCK_ROWS = 8192
# An eigenvalue below this part of the largest one is rounding: its direction has no spread to scale.
LEAST_SPREAD = 1e-12
SUMS_SCHEMA = "i int, j int, total decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """Statistics of the fitted vectors, and the components they are projected on."""

    n: int
    sums: np.ndarray  # of each dimension, as Python integers
    components: np.ndarray  # one unit eigenvector in each column
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all of its entries are finite and not beyond ``LARGEST_ENTRY``."""
    entry = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY), F.lit(False)))
    return F.coalesce(entry & (F.size(vector) > 0), F.lit(False))


def _integers(vectors: pa.Array) -> np.ndarray:
    """The integer form of vectors of one length, a row for each."""
    entries = np.asarray(vectors.flatten()).astype(np.float64)
    return (np.floor(entries * SCALE).astype(np.int64) + OFFSET).reshape(len(vectors), -1)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sums over ``rows`` (non-negative integers) of the product of every two dimensions, from shared bits."""
    dims, bits = rows.shape[1], max(int(rows.max()).bit_length(), 1)
    padded = np.zeros((-(-len(rows) // 64) * 64, dims), np.int64)
    padded[: len(rows)] = rows
    planes = np.empty((dims, bits, len(padded) // 64), np.uint64)
    for bit in range(bits):
        planes[:, bit] = np.packbits(np.ascontiguousarray(((padded >> bit) & 1).astype(np.uint8).T), axis=1).view(np.uint64)
    exact = np.int64 if 2 * bits + len(rows).bit_length() < 63 else object  # Python integers where 64 bits could overflow
    weights = np.array([1 << bit for bit in range(bits)], dtype=exact)
    out = np.zeros((dims, dims), dtype=exact)
    for i in range(dims):
        for bit in range(bits):
            shared = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
            out[i, i:] += (shared.astype(exact) * weights).sum(axis=1) * weights[bit]
    return out + np.triu(out, 1).T


def _scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's sums: of every dimension (``j`` is -1), of every two, and the number of rows (``i`` and ``j`` are -1)."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        values = _integers(batch.column(0))
        for start in range(0, len(values), BLOCK_ROWS):
            block = values[start : start + BLOCK_ROWS]
            low = block.min(axis=0)  # shifted to start at 0, a block needs few bits
            shifted = block - low
            part, low = shifted.sum(axis=0).astype(object), low.astype(object)
            mixed = np.outer(low, part)
            products = products + cross_products(shifted).astype(object) + mixed + mixed.T + np.outer(low, low) * len(block)
            sums, n = sums + part + low * len(block), n + len(block)
    if n:
        upper = np.triu_indices(len(sums))
        i = np.concatenate([[-1], np.arange(len(sums)), upper[0]])
        j = np.concatenate([[-1], np.full(len(sums), -1), upper[1]])
        total = pa.array([Decimal(v) for v in [n, *sums, *products[upper]]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), total], ["i", "j", "total"])


def fit(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> tuple[Whitening | None, int]:
    """The whitening of all usable vectors, or None if there are none, and the length of the vectors it is for.

    Vectors of any other length than the most frequent one are left out. Reads
    the table twice; one number for each pair of dimensions reaches the driver.
    """
    lengths = vectors.where(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None, 0
    kept = vectors.where(usable(vector) & (F.size(vector) == common.length)).select(F.col(vector).cast("array<double>"))
    totals = kept.mapInArrow(_scatter, SUMS_SCHEMA).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    dims = common.length
    sums, products = np.zeros(dims, object), np.zeros((dims, dims), object)
    n = next(int(row.total) for row in totals if row.i == -1)
    for row in totals:
        if row.j >= 0:
            products[row.i, row.j] = products[row.j, row.i] = int(row.total)
        elif row.i >= 0:
            sums[row.i] = int(row.total)
    return _whitening(n, sums, products, components), dims


def _whitening(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    centred = products * n - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)  # Python divides integers with one correct rounding
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    spread = values > max(values[0], 0) * LEAST_SPREAD
    values, vectors = values[spread], vectors[:, spread]
    scaled = vectors / np.sqrt(values)
    # The covariance of projections follows from the exact covariance of what is projected.
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, vectors, values, values / np.trace(covariance), float(error))


def _times_n_from_sums(values: np.ndarray, model: Whitening) -> np.ndarray:
    """``n * values - sums``, in 64 bits where the sum of its squares fits them, else as Python integers."""
    most = max(int(np.abs(values).max(initial=0)) * model.n, int(np.abs(model.sums).max()))
    if most < 1 << 61:
        away = values * model.n - model.sums.astype(np.int64)
        if int(np.abs(away).max(initial=0)) ** 2 * values.shape[1] < 1 << 63:
            return away
    return values.astype(object) * model.n - model.sums


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each usable vector projected on the leading components of all of them, scaled to unit variance.

    One row per vector and component: ``key``, ``component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (n squared times the squared
    distance from the mean, an exact integer), ``whitened``, ``explained`` (the
    component's part of the variance) and ``identity_error`` (how far the
    covariance of the whitened values is from the identity at most).

    Left out are vectors that are null or empty, hold null, non-finite or
    immense entries, or have an unusual length; and components without spread,
    so equal vectors give no rows. Repeated and null keys keep a row each.
    """
    key_type = vectors.schema[key].dataType
    schema = StructType([
        StructField(key, key_type), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", DecimalType(38, 0)), StructField("whitened", DoubleType()),
        StructField("explained", DoubleType()), StructField("identity_error", DoubleType()),
    ])
    model, dims = fit(vectors, components, vector)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    kept = vectors.where(usable(vector) & (F.size(vector) == dims)).select(key, F.col(vector).cast("array<double>").alias("entries"))
    scaled, count = model.components / np.sqrt(model.eigenvalues), len(model.eigenvalues)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _times_n_from_sums(_integers(batch.column(1)), model)
            squares = (away * away).sum(axis=1)
            deviation = pa.array([Decimal(int(v)) for v in squares], pa.decimal128(38, 0))
            whitened = (away / model.n).astype(np.float64) @ scaled
            row = np.repeat(np.arange(len(away)), count)
            same = [np.full(len(row), model.n), np.tile(model.explained, len(away)), np.full(len(row), model.identity_error)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(away))),
                    pa.array(same[0]), deviation.take(pa.array(row)), pa.array(whitened.reshape(-1)), pa.array(same[1]), pa.array(same[2]),
                ],
                schema.names,
            )

    return kept.mapInArrow(project, schema)
