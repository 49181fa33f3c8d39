"""Operators on embeddings against brute-force versions, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from fieldstone.llm import centroids, sortedpasses, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector int, cluster int, place string"


def table(spark, rows):
    """Rows of id, vector and label, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, "x", 1, 2, "y") for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Near and equal vectors, opposite and scaled ones, ties, and rows that no operator can use."""
    r = np.random.default_rng(5)
    base = r.standard_normal((40, 6))
    near = base[r.integers(0, 8, 60)] + 0.05 * r.standard_normal((60, 6))
    vectors = [*base, *near, *[base[0]] * 30, -base[1], 3 * base[2], np.ones(6), np.ones(6)]
    out = [(7 * k + 3, v.tolist(), k % 2 if k < 100 else 0) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [float("nan"), *[1.0] * 5], [float("inf"), *[1.0] * 5], [None, *[1.0] * 5]]
    return out + [(2000 + k, v, 0) for k, v in enumerate(odd)] + [(2100, base[0].tolist(), None)]


def usable(vector, size=6):
    return vector is not None and len(vector) == size and all(x is not None and np.isfinite(x) for x in vector)


def linked(rows):
    """By brute force: each id's number of links and the smallest id it reaches."""
    nodes = [(i, np.array(v), label) for i, v, label in rows if usable(v) and label is not None and any(v)]
    neighbours = {i: {j for j, w, other in nodes if i != j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98}
                  for i, v, label in nodes}
    least = {i: i for i, _, _ in rows}
    while True:
        after = {i: min([least[i], *(least[j] for j in neighbours.get(i, ()))]) for i in least}
        if after == least:
            return {i: (len(neighbours.get(i, ())), least[i], least[i] == i) for i in least}
        least = after


def test_near_vectors(spark, rows):
    got = {r[0]: tuple(r)[1:] for r in sortedpasses.near_vectors(table(spark, rows)).collect()}
    assert got == linked(rows)


def test_near_vectors_in_many_small_blocks(spark, rows, monkeypatch):
    """Windows that cross blocks find no link twice, and together nearly all."""
    monkeypatch.setattr(sortedpasses, "BLOCK", 7)
    want = linked(rows)
    got = {r[0]: tuple(r)[1:] for r in sortedpasses.near_vectors(table(spark, rows), passes=8, window=10).collect()}
    assert all(got[i][0] <= n for i, (n, _, _) in want.items())
    assert sum(n for n, _, _ in got.values()) >= 0.9 * sum(n for n, _, _ in want.values())
    assert {i: c for i, (_, c, _) in got.items()} == {i: c for i, (_, c, _) in want.items()}


def test_near_vectors_without_links(spark):
    assert sortedpasses.near_vectors(table(spark, [])).count() == 0
    same = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0, 0.0], 1), (3, [1.0, 0.1], 2), (None, [1.0, 0.0], 1)]
    got = {tuple(r) for r in sortedpasses.near_vectors(table(spark, same)).collect()}
    assert got == {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (None, 0, None, True)}


def test_whitening(spark, rows):
    kept = [(i, v) for i, v, _ in rows if usable(v)]
    x = np.floor(64 * np.array([v for _, v in kept])).astype(int) + whitening.SHIFT
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    got = {r.id: r for r in whitening.whiten(table(spark, rows), dims=6, components=4).collect()}
    assert sorted(got) == sorted(i for i, _ in kept)
    assert [got[i].deviation for i, _ in kept] == ((n * x - sums) ** 2).sum(1).tolist()
    white = np.array([got[i].whitened for i, _ in kept])
    want = centred @ axes / np.sqrt(values)
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    one = got[kept[0][0]]
    assert np.allclose(one.explained, values / np.trace(centred.T @ centred / n))
    assert one.n == n and one.identity_error < 1e-9


def test_whitening_leaves_out_axes_without_variance(spark):
    flat = [(k, [float(k), 2.0 * k, 5.0], 1) for k in range(5)]
    rows = whitening.whiten(table(spark, flat), dims=3).collect()
    assert all(len(r.whitened) == len(r.explained) == 1 for r in rows) and np.isclose(rows[0].explained[0], 1)
    equal = whitening.whiten(table(spark, [(k, [1.0, 2.0, 3.0], 1) for k in range(3)]), dims=3).collect()
    assert [(r.whitened, r.deviation) for r in equal] == [([], 0)] * 3
    assert whitening.whiten(table(spark, []), dims=3).count() == 0


def test_factorisation_keeps_small_eigenvalues():
    r = np.random.default_rng(1)
    q = np.linalg.qr(r.standard_normal((12, 12)))[0]
    want = 10.0 ** -np.arange(12)
    values, axes = whitening.jacobi_components(whitening.pivoted_cholesky((q * want) @ q.T))
    assert np.allclose(values, want, rtol=1e-4) and np.allclose(abs((axes * q).sum(0)), 1)


def clusters(rows, k, rounds):
    kept = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), i, v) for i, v, _ in rows if usable(v))
    x = np.array([[int(np.floor(64 * c)) for c in v] for _, _, v in kept])
    centres = x[:k].copy()
    for turn in range(rounds + 1):
        distances = ((x[:, None] - centres[None]) ** 2).sum(2)
        best = distances.argmin(1)
        for c in set(best.tolist()) if turn < rounds else ():
            centres[c] = x[best == c].sum(0) // (best == c).sum()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    inertia = np.bincount(best, distances.min(1), k).astype(int)
    return {i: (int(c), int(d), int(inertia[c]), int(inertia.sum()), digest[c]) for (_, i, _), c, d in zip(kept, best, distances.min(1), strict=True)}


@pytest.mark.parametrize(("k", "rounds"), [(1, 1), (5, 3), (500, 2)])
def test_clusters(spark, rows, k, rounds):
    got = centroids.cluster_vectors(table(spark, rows), k=k, rounds=rounds, dims=6)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == clusters(rows, min(k, sum(usable(v) for _, v, _ in rows)), rounds)


def test_clusters_of_odd_tables(spark):
    assert centroids.cluster_vectors(table(spark, []), dims=3).count() == 0
    twice = [(None, [1.0, 1.0], 1), (4, [0.0, 0.0], 1), (4, [0.0, 0.0], 1)]
    got = centroids.cluster_vectors(table(spark, twice), k=1, rounds=1, dims=2).collect()
    assert sorted((r.id or 0, r.cluster, r.distance) for r in got) == [(0, 0, 2 * 43 ** 2), (4, 0, 2 * 21 ** 2), (4, 0, 2 * 21 ** 2)]


def test_nearest_centroid_of_ties():
    """Grid points with many equal distances: the smaller number wins, as in a full comparison."""
    r = np.random.default_rng(2)
    points, centres = r.integers(-3, 4, (3000, 5)), r.integers(-3, 4, (17, 5))
    full = ((points[:, None] - centres[None]) ** 2).sum(2)
    best, distance = centroids.SortedCentroids(centres).nearest(points)
    assert (best == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_registered_queries(spark, sf_small):
    near = sortedpasses.embedding_near_duplicates(spark, sf_small)
    assert near.columns == ["vec_id", "n_links", "component_id", "kept"]
    white = whitening.whitened_embeddings(spark, sf_small)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 32 * white.select("vec_id").distinct().count()
    found = centroids.embedding_clusters(spark, sf_small)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert near.count() == found.count()
