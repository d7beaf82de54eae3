"""Embedding groups and whitening against direct computations with NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetalloc.llm import embedding_links, queries, whitening

VECTORS = "id long, label int, vector array<double>, component long, n long, node string"
NAN, INF = float("nan"), float("inf")


def _vectors(spark, rows):
    return spark.createDataFrame([(i, label, None if v is None else [None if e is None else float(e) for e in v], 1, 1, "x") for i, label, v in rows], VECTORS)


def _brute(rows, threshold):
    """id -> (links, smallest reachable id), comparing all pairs."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows}
    near = {i: {j for j, other, w in rows if i != j and other == label and len(w) == len(v) and unit[i] @ unit[j] >= threshold} for i, label, v in rows}
    least = {i: i for i in near}
    while True:
        before = dict(least)
        for i, others in near.items():
            least[i] = min([least[i], *(least[j] for j in others)])
        if least == before:
            return {i: (len(near[i]), least[i]) for i in near}


def test_groups_and_link_counts_equal_all_pairs(spark, monkeypatch):
    # Small windows, blocks and parts, so that groups cross all their borders.
    for name, value in ("WINDOW", 8), ("BLOCK", 32), ("PART", 16):
        monkeypatch.setattr(embedding_links, name, value)
    draw, rows = np.random.default_rng(5), []
    for size, spread in (60, 0.05), (50, 0.25), (2, 0.2), (2, 0.3), (40, 0.0):
        centre = draw.normal(size=12)
        rows += [centre + spread * draw.normal(size=12) for _ in range(size)]
    # A chain whose ends are far apart, and vectors without any partner.
    rows += [[math.cos(0.3 * k), math.sin(0.3 * k), *[0] * 10] for k in range(9)] + [draw.normal(size=12) for _ in range(60)]
    table = [(i, i % 2 if i < 20 else 0, list(v)) for i, v in enumerate(rows)]
    got = embedding_links.near_duplicates(_vectors(spark, table), 0.93).collect()
    assert {r.id: (r.n_links, r.component_id) for r in got} == _brute(table, 0.93)


def test_lone_pairs_at_the_threshold_are_found(spark):
    draw, rows = np.random.default_rng(6), []
    for k in range(1000):
        a, b = draw.normal(size=(2, 16))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        b /= np.linalg.norm(b)
        rows += [(2 * k, 1, list(a)), (2 * k + 1, 1, list(0.9301 * a + math.sqrt(1 - 0.9301**2) * b))]
    got = embedding_links.near_duplicates(_vectors(spark, rows), 0.93)
    assert got.filter("component_id = id - id % 2").count() >= 1990


def test_vectors_without_direction_or_label_link_with_nothing(spark):
    rows = [(1, 1, [1, 0]), (2, 1, [2, 0]), (2, 1, [2, 0]), (3, None, [1, 0]), (4, 2, [1, 0]), (5, 1, None), (5, 1, None), (6, 1, [0, 0]),
            (7, 1, [NAN, 1]), (8, 1, [INF, 1]), (9, 1, [None, 1]), (10, 1, []), (11, 1, [1, 0, 0]), (12, 1, [1e300, 1e290]), (13, 1, [5e-320, 0]), (None, 1, [-1, 0])]
    got = sorted(((r.id is None, r.id or 0, r.n_links, r.component_id) for r in embedding_links.near_duplicates(_vectors(spark, rows)).collect()))
    linked = {1, 2, 12, 13}
    assert got == [(i is None, i or 0, 4 if i in linked else 0, 1 if i in linked else i) for i in sorted((r[0] for r in rows), key=lambda i: (i is None, i))]
    assert embedding_links.near_duplicates(_vectors(spark, [])).count() == 0


@pytest.mark.parametrize("kind", ["spread", "equal variances", "clusters", "flat", "one dimension"])
def test_eigenvectors(kind):
    draw = np.random.default_rng(7)
    q = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    variances = {"spread": draw.random(40), "equal variances": np.ones(40), "clusters": np.repeat([5, 5 - 1e-12, 1, 0.5], 10), "flat": np.eye(40)[0], "one dimension": [2.0]}[kind]
    q = q[:len(variances), :len(variances)] if len(variances) > 1 else np.ones((1, 1))
    matrix = q @ np.diag(variances) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenvectors(matrix, 8)
    assert np.allclose(values, np.sort(variances)[::-1][:8], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def _embeddings(spark, folder, rows):
    spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_embeddings_equal_a_direct_computation(spark, tmp_path):
    draw = np.random.default_rng(8)
    x = (draw.normal(size=(300, 10)) @ draw.normal(size=(10, 10)) / 4).astype(np.float32)
    odd = [(900, None), (901, [None, *[0.0] * 9]), (902, [NAN, *[0.0] * 9]), (903, [INF, *[0.0] * 9]), (904, [1.0]), (905, []), (906, [1e30, *[0.0] * 9])]
    folder = _embeddings(spark, tmp_path, [(i, v.tolist()) for i, v in enumerate(x)] + odd)
    got = sorted(queries.whitened_embeddings(spark, folder).collect())
    fixed = np.floor(x.astype(np.float64) * 1024).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(fixed.T, bias=True))
    expected = (fixed - fixed.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([r.whitened for r in got]).reshape(-1, 8)
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs, atol=1e-9)
    assert [(r.vec_id, r.component, r.n) for r in got] == [(i, c, 300) for i in range(300) for c in range(1, 9)]
    assert [r.deviation for r in got[::8]] == ((300 * fixed - fixed.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in got[:8]], values[::-1][:8] / values.sum())
    assert max(r.identity_error for r in got) < 1e-9


def test_vectors_that_spread_little(spark, tmp_path):
    line = [(i, [i / 4, i / 2, 0.0]) for i in range(5)]
    got = queries.whitened_embeddings(spark, _embeddings(spark, tmp_path / "line", line)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, 1) for i in range(5)]
    assert np.isclose(np.var([r.whitened for r in got]), 1)
    for name, rows in ("point", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), ("none", []):
        assert queries.whitened_embeddings(spark, _embeddings(spark, tmp_path / name, rows)).count() == 0


def test_sums_beyond_64_bits_are_exact(spark):
    big = 2**61
    rows = spark.createDataFrame([(i, [big + i, -big, i]) for i in range(6)], "id long, vector array<long>")
    model = whitening.fit(rows, 2)
    assert model.n == 6 and model.sums == [6 * big + 15, -6 * big, 15]
    got = whitening.whiten(rows, model).filter(F.col("component") == 1).collect()
    assert {r.id: r.deviation for r in got} == {i: 2 * (6 * i - 15) ** 2 for i in range(6)}
