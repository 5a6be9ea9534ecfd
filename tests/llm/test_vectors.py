"""Vector near-duplicates and graph components against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from brokerlake.llm import embedding_dedup


@pytest.mark.parametrize("limits", [{}, {"leaf_size": 60, "block_size": 25, "trees": 8}])
def test_links_and_components(spark, limits):
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 24))
    near = centres[random.integers(0, 4, 120)] + random.normal(scale=0.15, size=(120, 24))
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([centres, near, centres[:5], centres[:3] * 7])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf")] * 24]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(rows, 0.9, **limits).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    close = units @ units.T >= 0.9
    root = np.arange(len(units))
    for _ in root:
        root = np.where(close, root, len(root)).min(axis=1)
    expected = {i: (int(close[i].sum()) - 1, int(root[i])) for i in range(len(units))}
    assert found == expected | {len(units) + i: (0, len(units) + i) for i in range(len(odd))}


def test_a_large_close_group_is_not_copied_to_many_leaves():
    random = np.random.default_rng(2)
    near = random.normal(size=64) + random.normal(scale=0.27, size=(5_000, 64))
    vectors = np.concatenate([near, random.normal(size=(10_000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    forest = embedding_dedup.fit_forest(vectors, 50_000, 0.9)
    places = np.bincount(forest.leaves(vectors)[0])
    assert places[:5_000].mean() <= 5 * len(forest.trees)


def test_large_leaves_are_split_again_on_their_own_samples(spark):
    """With a sample far too small for all vectors, leaves still end up small and nearly all close pairs meet in one."""
    random = np.random.default_rng(3)
    own = random.normal(size=(6_000, 32))
    near = own[:1_000] + random.normal(scale=0.3, size=(1_000, 32))
    units = np.concatenate([own, near])
    units /= np.linalg.norm(units, axis=1)[:, None]
    classes = spark.createDataFrame([(u.tobytes(), i, 1) for i, u in enumerate(units)], "unit binary, class long, copies long")
    limits = {"leaf_size": 150, "block_size": 400, "sample_rows": 200}
    routed, large = embedding_dedup.assign_leaves(classes, 0.9, **limits)
    assert large.count() == 0
    leaves = {r["class"]: set(r.leaves) for r in routed.collect()}
    assert len(leaves) == len(units)
    close = [i for i in range(1_000) if units[i] @ units[6_000 + i] >= 0.9]
    assert len(close) > 500
    assert np.mean([bool(leaves[i] & leaves[6_000 + i]) for i in close]) >= 0.99

    rows = spark.createDataFrame([(i, u.tolist()) for i, u in enumerate(units)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(rows, 0.9, **limits).toPandas().sort_values("vec_id")["n_links"].to_numpy()
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert (found <= links).all()
    assert found.sum() >= 0.99 * links.sum()


def test_no_vectors(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(rows).count() == 0


@pytest.mark.parametrize("common", [0.0, 0.5, 0.7])
def test_forest_splits_vectors_with_a_common_direction_and_keeps_close_pairs(common):
    """Made-up unit vectors with this mean cosine: leaves stay small, and pairs just close enough share one."""
    random = np.random.default_rng(8)
    own = random.normal(size=(20_000, 64))
    own /= np.linalg.norm(own, axis=1)[:, None]
    vectors = np.sqrt(common) * np.eye(64)[0] + np.sqrt(1 - common) * own
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    aside = random.normal(size=(2_000, 64))
    aside -= np.einsum("ij,ij->i", aside, vectors[:2_000])[:, None] * vectors[:2_000]
    partners = 0.905 * vectors[:2_000] + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    forest = embedding_dedup.fit_forest(vectors, len(vectors), 0.9)
    rows, leaves = forest.leaves(vectors)
    assert np.bincount(leaves).max() <= 1_500
    assert len(rows) <= 60 * len(vectors)
    places = [set() for _ in range(2_000)]
    for row, leaf in zip(rows, leaves):
        if row < 2_000:
            places[row].add(leaf)
    met = {row for row, leaf in zip(*forest.leaves(partners)) if leaf in places[row]}
    assert len(met) >= 0.99 * 2_000
