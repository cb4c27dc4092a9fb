"""Operators on embeddings against plain numpy versions. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from encore.llm import eigen, near_vectors, product_codes, queries, whitening

BROKEN = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0], [math.nan] * 8, [math.inf] + [0.0] * 7]


def _rows(vectors, first_id=0):
    return [(first_id + i, None if v is None else [None if c is None else float(c) for c in v], i % 3 or None) for i, v in enumerate(vectors)]


def _table(spark, rows):
    # `id`, `x`, `code` and `component` are names that the operators use themselves
    typed = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return typed.selectExpr("*", "'a' as id", "'b' as x", "1 as code", "2 as component", "3 as node").repartition(3)


def _stored(spark, rows, folder):
    _table(spark, rows).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _vectors(rng, n, d=8):
    out = rng.normal(size=(n, d)).astype(np.float32)
    out[n // 2] = out[0]
    return out


@pytest.mark.parametrize("kind", ["random", "equal values", "one direction", "diagonal"])
@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_eigenpairs_match_numpy(kind, size):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = {"random": rng.random(size), "equal values": np.r_[[5.0] * min(3, size), rng.random(max(0, size - 3))],
              "one direction": np.r_[3.0, np.zeros(size - 1)], "diagonal": rng.random(size)}[kind]
    a = np.diag(values) if kind == "diagonal" else turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = eigen.leading_eigenpairs(a, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitening_matches_numpy(spark, tmp_path):
    vectors = _vectors(np.random.default_rng(1), 60)
    rows = _rows([*vectors, *BROKEN])
    got = queries.whitened_vectors(spark, _stored(spark, rows, tmp_path)).collect()
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert n == 59 and len(got) == 240
    for r in got:
        e, axis = values[-r.component], axes[:, -r.component]
        assert (r.n, r.deviation) == (n, ((n * x[r.vec_id] - total) ** 2).sum())
        assert abs(abs(r.whitened) - abs((x[r.vec_id] - total / n) @ axis / math.sqrt(e))) < 1e-9
        assert abs(r.explained - e / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    line = [[k, 2 * k, 0, 0] for k in range(5)]
    assert {r.component for r in whitening.whiten(_table(spark, _rows(line))).collect()} == {1}
    assert whitening.whiten(_table(spark, _rows([[1, 2], [1, 2]]))).count() == 0


def plain_codes(rows, parts=8, entries=16, rounds=6):
    x = np.floor(4096 * np.array([v for _, v, _ in sorted(rows)], dtype=np.float32).astype(float)).astype(int)
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = apart.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]):
            if turn < rounds and (code[:, p] == e).any():
                books[p, e] = cut[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return books, {i: (bytes(c.tolist()).hex(), int(a)) for (i, _, _), c, a in zip(sorted(rows), code, apart.min(axis=2).sum(axis=1))}


@pytest.mark.parametrize("n", [1, 5, 16, 700])
def test_codes_match_plain_clustering(spark, tmp_path, n):
    vectors = _vectors(np.random.default_rng(n), n, 16)
    vectors[n // 3 :: 3] = np.round(vectors[n // 3 :: 3])  # many equal distances
    rows = _rows(vectors)
    got = queries.vector_codes(spark, _stored(spark, rows + _rows(BROKEN, 1000), tmp_path)).collect()
    books, want = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {product_codes.codebook_digest(books)}
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])


def test_bounds_spare_most_measurements():
    rng = np.random.default_rng(4)
    middles = rng.integers(-4000, 4000, size=(16, 8))
    bounds = product_codes.Bounds(middles[rng.integers(16, size=2000)] + rng.integers(-60, 60, size=(2000, 8)), middles, 4)
    bounds.measure_all(np.arange(2000))
    bounds.entries = middles + rng.integers(-9, 9, size=middles.shape)
    bounds.moved(np.sqrt(((bounds.entries - middles) ** 2).sum(axis=1)))
    bounds.settle()
    assert (bounds.depth > 0).mean() < 0.05


def _turned(rng, v, cosine):
    aside = rng.normal(size=len(v))
    aside -= (aside @ v) * v
    return cosine * v + math.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


def brute_links(vectors, threshold=0.95):
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= threshold
    label = np.arange(len(x))
    while True:
        least = np.where(linked, label, len(x)).min(axis=1)
        if (least == label).all():
            return linked.sum(axis=1) - 1, label
        label = least


def test_near_vectors_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(500, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    pairs = [_turned(rng, v, c) for v, c in zip(base, np.linspace(0.93, 0.999, 300))]
    dense = [_turned(rng, base[400], c) for c in rng.uniform(0.975, 1, 300)]  # a crowd with more links than rows
    loose = [_turned(rng, base[401], c) for c in rng.uniform(0.9, 0.99, 100)]
    vectors = np.array([*base, *pairs, *dense, *loose, *base[:20], 3 * base[30]], dtype=np.float32)
    zero = [[0.0] * 32]
    got = queries.near_vector_groups(spark, _stored(spark, _rows(vectors) + _rows(BROKEN + zero, 5000), tmp_path)).collect()
    links, label = brute_links(vectors)
    assert len(got) == len(vectors) + 6
    found = {r.vec_id: r for r in got}
    assert all(found[5000 + k][1:] == (0, 5000 + k, True) for k in range(6))
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= links).all() and counts.sum() >= 0.99 * links.sum()
    assert np.mean([found[i].component_id == label[i] for i in range(len(vectors))]) > 0.99


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(2000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    vectors = np.concatenate([base, [_turned(rng, v, 0.9502) for v in base]])
    got = near_vectors.near_components(_table(spark, _rows(vectors)))
    assert got.where("n_links = 1").count() >= 0.98 * len(vectors)


def test_empty_tables(spark):
    none = _table(spark, [])
    assert whitening.whiten(none).count() == product_codes.product_codes(none)[0].count() == near_vectors.near_components(none).count() == 0
