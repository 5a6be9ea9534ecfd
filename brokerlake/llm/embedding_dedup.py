"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median along a direction
between two random ones of them, so what all vectors have in common plays no
part. Of several such splits the one with the least overlap is taken. Vectors close to a split go to both sides (spill), so a close pair
is rarely separated, and several trees make it all but sure to share a leaf.
Vectors are compared only within leaves, every pair found is verified in double
precision, and linked vectors are united into components.

Splits are fitted on a bounded sample; every vector is indexed. Leaves that are
still large are split again, each by a task of its own on a sample of that leaf,
so leaves stay small however many vectors there are. What cannot be split, a
group of vectors close to each other, is cut into blocks, and each pair of
blocks is compared by its own task. Tasks return counts and a spanning forest of
the links they find, never all pairs.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches, materialize
from brokerlake.operators.graph import connected_components

LEAST_SAMPLE = 32  # vectors of the sample that a node needs to be split
MOST_SPILLED = 1.45  # vectors in both halves of a split, for each vector of the node; beyond it the node stays whole
DIRECTIONS = 8  # tried for each split


@dataclass
class Node:
    direction: np.ndarray | None = None  # None: a leaf
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None
    leaf: int = -1  # odd: no split would help


@dataclass
class Forest:
    trees: list[Node]
    spill: float

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of every place where a vector belongs."""
        rows, leaves = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        work = [(tree, np.arange(len(units))) for tree in self.trees]
        while work:
            node, members = work.pop()
            if node.direction is None:
                rows.append(members)
                leaves.append(np.full(len(members), node.leaf))
                continue
            side = units[members] @ node.direction - node.threshold
            work += [(node.low, members[side <= self.spill]), (node.high, members[side >= -self.spill])]
        return np.concatenate(rows), np.concatenate(leaves)


def fit_forest(
    sample: np.ndarray, total: int, min_cosine: float, trees: int = 6, leaf_size: int = 1_000, seed: int = 11
) -> Forest:
    """Split the unit vectors of ``sample``, which stand for ``total``, until a leaf holds about ``leaf_size``.

    Vectors so close to each other that most would go to both halves stay in one leaf, however many they are.
    """
    random, size = np.random.default_rng(seed), sample.shape[1]
    # Half a standard deviation of the projected difference of two vectors that are just close enough.
    spill = 0.5 * np.sqrt(max(0.0, 2 - 2 * min_cosine) / max(size, 1))
    share, leaves = total / max(len(sample), 1), 0

    def split(members: np.ndarray) -> Node:
        nonlocal leaves
        if len(members) * share > leaf_size and len(members) >= LEAST_SAMPLE:
            best = None
            for _ in range(DIRECTIONS):
                one, other = sample[random.choice(members, 2, replace=False)]
                length = np.linalg.norm(one - other)
                if length == 0:
                    continue
                direction = (one - other) / length
                along = sample[members] @ direction
                middle = float(np.median(along))
                low, high = along <= middle + spill, along >= middle - spill
                spilled = low.sum() + high.sum()
                if best is None or spilled < best[0]:
                    best = spilled, direction, middle, low, high
            if best and best[0] <= MOST_SPILLED * len(members):
                _, direction, middle, low, high = best
                return Node(direction, middle, split(members[low]), split(members[high]))
            leaves += 1
            return Node(leaf=2 * leaves + 1)
        leaves += 1
        return Node(leaf=2 * leaves)

    return Forest([split(np.arange(len(sample))) for _ in range(trees)], spill)


def _linked(left: np.ndarray, right: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine is at least ``min_cosine``: single precision proposes, double verifies."""
    a, b = np.nonzero(left.astype(np.float32) @ right.astype(np.float32).T >= min_cosine - 1e-4)
    exact = np.concatenate([np.einsum("ij,ij->i", left[a[i : i + 65536]], right[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.empty(0)])
    return a[exact >= min_cosine], b[exact >= min_cosine]


def _first_shared(leaves: list[np.ndarray], a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the first leaf that both vectors of each pair belong to."""
    rows, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    earlier = [leaves[r][leaves[r] < leaf] for r in rows]
    names, column = np.unique(np.concatenate([*earlier, np.empty(0, np.int64)]), return_inverse=True)
    member = np.zeros((len(rows), len(names)), np.float32)
    member[np.repeat(np.arange(len(rows)), [len(e) for e in earlier]), column] = 1
    return (member @ member.T)[which[: len(a)], which[len(a) :]] == 0


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each row the smallest row it reaches through the pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _large_leaves(routed: DataFrame, block_size: int) -> DataFrame:
    """``leaf`` and ``n``, the number of its vectors, where a leaf has more than ``block_size``."""
    sizes = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("*").alias("n"))
    return materialize(sizes.where(F.col("n") > block_size), "large-leaves")


def _split_again(
    routed: DataFrame, large: DataFrame, min_cosine: float, leaf_size: int, block_size: int, sample_rows: int
) -> DataFrame:
    """``routed`` with each leaf of ``large`` replaced by the leaves of a tree fitted on that leaf's own vectors."""
    placed = routed.select("class", "unit", F.explode("leaves").alias("leaf")).join(large, "leaf")
    draw = F.pmod(F.xxhash64("class", "leaf"), F.lit(1 << 30)) / (1 << 30)

    def fit(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("class")  # the same splits if the task runs again
        sample = np.frombuffer(b"".join(leaf["unit"])).reshape(len(leaf), -1)
        forest = fit_forest(sample, int(leaf["n"].iloc[0]), min_cosine, 1, leaf_size)
        if forest.trees[0].direction is None:
            forest.trees[0].leaf = 1
        return pd.DataFrame({"leaf": leaf["leaf"].iloc[:1], "n": leaf["n"].iloc[:1], "forest": [pickle.dumps(forest)]})

    sampled = placed.where(draw * F.col("n") < sample_rows).select("leaf", "n", "class", "unit")
    forests = materialize(sampled.groupBy("leaf").applyInPandas(fit, "leaf long, n long, forest binary"), "leaf-forests")

    def route(part: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        splits = pickle.loads(forest["forest"][0]) if len(forest) else Forest([Node(leaf=1)], 0.0)
        row, leaf = splits.leaves(np.frombuffer(b"".join(part["unit"])).reshape(len(part), -1)) if len(part) else (np.empty(0, np.int64),) * 2
        old = part["leaf"].to_numpy(np.int64)[row]
        # Numbers of different leaves may coincide; these are then compared as one, which changes no result.
        number = pd.util.hash_array(pd.util.hash_array(old) + leaf.astype(np.uint64)) >> np.uint64(2)
        return pd.DataFrame({"class": part["class"].to_numpy(np.int64)[row], "old": old, "new": 2 * number.astype(np.int64) + leaf % 2})

    parts = F.ceil(F.col("n") / block_size)
    rows = placed.select("leaf", F.pmod(F.xxhash64("class"), parts).alias("part"), "class", "unit")
    copies = forests.select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "forest")
    moved = rows.groupBy("leaf", "part").cogroup(copies.groupBy("leaf", "part")).applyInPandas(route, "class long, old long, new long")
    moved = moved.groupBy("class").agg(F.collect_set("old").alias("old"), F.collect_set("new").alias("new"))
    leaves = F.when(F.col("new").isNull(), F.col("leaves")).otherwise(F.array_union(F.array_except("leaves", "old"), "new"))
    return routed.join(moved, "class", "left").select("unit", "class", "copies", leaves.alias("leaves"))


def assign_leaves(
    classes: DataFrame, min_cosine: float, trees: int = 6, leaf_size: int = 1_000, block_size: int = 4_000, sample_rows: int = 20_000
) -> tuple[DataFrame, DataFrame]:
    """``classes`` (``unit``, ``class``, ``copies``) with the ``leaves`` of each vector, and the leaves above ``block_size``.

    Only leaves that no split would make smaller, whose numbers are odd, stay above ``block_size``.
    """
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("class")).limit(sample_rows).select("unit").toPandas()["unit"]
    fitted_on = np.stack([np.frombuffer(u) for u in sample]) if len(sample) else np.empty((0, 1))
    shared = classes.sparkSession.sparkContext.broadcast(fit_forest(fitted_on, total, min_cosine, trees, leaf_size))

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = np.frombuffer(b"".join(batch.column("unit").to_pylist())).reshape(batch.num_rows, -1)
        row, leaf = shared.value.leaves(matrix)
        order = np.lexsort((leaf, row))
        offsets = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(offsets, leaf[order])], names=[*batch.schema.names, "leaves"]
        )

    routed = materialize(map_batches(classes, route, "unit binary, class long, copies long, leaves array<long>"), "routed")
    large = _large_leaves(routed, block_size)
    while not (splittable := large.where("leaf % 2 = 0")).isEmpty():
        routed = materialize(_split_again(routed, splittable, min_cosine, leaf_size, block_size, sample_rows), "routed")
        large = _large_leaves(routed, block_size)
    return routed, large


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding",
    trees: int = 6, leaf_size: int = 1_000, block_size: int = 4_000, sample_rows: int = 20_000,
) -> DataFrame:
    """Per row: ``key`` (a long), ``n_links`` (other rows with cosine of at least ``min_cosine``) and ``component_id``.

    Rows whose vector is null, zero, or holds null or non-finite components
    link with nothing. Equal vectors are compared once, as one class. All
    vectors have one length. The component id is the smallest key reachable.
    """

    def normalise(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, packed = [], []
        for own, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = values.values.to_numpy(zero_copy_only=False).astype(np.float64) if values.is_valid else np.zeros(1)
            largest = np.abs(raw).max(initial=0.0)
            if len(raw) and np.isfinite(largest) and largest > 0:
                scaled = raw / largest
                keys.append(own)
                packed.append((scaled / np.sqrt(scaled @ scaled)).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], names=["id", "unit"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector))
    units = materialize(map_batches(rows, normalise, "id long, unit binary"), "units")
    classes = materialize(units.groupBy("unit").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    routed, large = assign_leaves(classes, min_cosine, trees, leaf_size, block_size, sample_rows)
    sizes = large.select("leaf", F.ceil(F.col("n") / block_size).alias("blocks"))
    # In a leaf of n blocks, a vector of block i meets all others in the cells (i, j) and (j, i).
    block = F.pmod(F.xxhash64("class"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (
        routed.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf", "left").fillna(1, "blocks")
        .withColumn("block", block).withColumn("other", other)
        .withColumn("cell", F.struct(F.least("block", "other"), F.greatest("block", "other")).cast("struct<low: long, high: long>"))
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("class", ignore_index=True)
        matrix = np.frombuffer(b"".join(cell["unit"])).reshape(len(cell), -1)
        ids, copies, low = cell["class"].to_numpy(), cell["copies"].to_numpy(), (cell["block"] == cell["low"]).to_numpy()
        counts, root = np.zeros(len(cell), np.int64), np.arange(len(cell))
        same = cell["low"][0] == cell["high"][0]
        left, right = (np.arange(len(cell)),) * 2 if same else (np.flatnonzero(low), np.flatnonzero(~low))
        for i in range(0, len(left), 1000):  # in close groups nearly all pairs are links, too many to hold at once
            a, b = _linked(matrix[left[i : i + 1000]], matrix[right], min_cosine)
            a, b = left[a + i], right[b]
            a, b = (a[a < b], b[a < b]) if same else (a, b)
            if len(a):
                root = _spanning(np.append(a, np.arange(len(cell))), np.append(b, root), len(cell))
                new = _first_shared(cell["leaves"].tolist(), a, b, int(cell["leaf"][0]))
                np.add.at(counts, a[new], copies[b[new]])
                np.add.at(counts, b[new], copies[a[new]])
        out = pd.DataFrame({"class": ids, "links": counts, "root": ids[root]})
        return out[(out["links"] > 0) | (out["root"] != out["class"])]

    cells = placed.select("leaf", "cell.*", "block", "class", "copies", "unit", "leaves")
    compared = materialize(cells.groupBy("leaf", "low", "high").applyInPandas(compare, "class long, links long, root long"), "links")
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("class", "root"))
    labelled = (
        classes.join(links, "class", "left").join(components, F.col("class") == F.col("node"), "left")
        .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    )
    found = units.join(labelled, "unit").select("id", "n_links", "component_id")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
