"""Codes and whitening of embeddings against plain computations over the same whole numbers."""

import math

import numpy as np
import pytest

from salescope.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n long"
DRAW = np.random.default_rng(6)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None if i % 4 == 0 else i % 3, "x", 1) for i, v in vectors], SCHEMA)


def with_odd_rows(vectors):
    """``vectors`` by id, a repeated row, and rows that must be left out."""
    width = len(vectors[0])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors, 3)]
    return [*rows, rows[4]], [(0, None), (1, [math.nan] * width), (2, [0.5] * (width - 1) + [None]), (900, [math.inf] + [0.0] * (width - 1))]


def test_search_finds_the_nearest_entry():
    for size in (1, 2, 16):
        points, entries = DRAW.integers(-4, 5, (500, 3)), DRAW.integers(-4, 5, (size, 3))  # so few values that many distances are equal
        distances = ((points[:, None] - entries) ** 2).sum(2)
        best, least = vector_codes.nearest(points, entries)
        assert (best == distances.argmin(1)).all() and (least == distances.min(1)).all()


@pytest.mark.parametrize("count", [5, 300])
def test_codes(spark, count):
    kept, left_out = with_odd_rows(DRAW.normal(0, 0.3, (count, 16)).astype(np.float32))
    coded, codebooks = vector_codes.code_vectors(table(spark, [*left_out, *kept]).repartition(5))

    parts = np.floor(np.array([v for _, v in sorted(kept)]) * 4096).astype(int).reshape(len(kept), 8, 2)
    expected = parts[:16].swapaxes(0, 1).copy()
    for _ in range(7):
        distances = ((parts[:, :, None] - expected) ** 2).sum(3)
        best, last = distances.argmin(2), expected.copy()
        for part, entry in np.ndindex(expected.shape[:2]):
            if (own := parts[best[:, part] == entry, part]).size:
                expected[part, entry] = own.sum(0) // len(own)
    assert (codebooks == last).all()
    found = sorted((r.vec_id, r.code, r.error) for r in coded.collect())
    assert found == [(i, "".join(f"{k:02x}" for k in row), e) for (i, _), row, e in zip(sorted(kept), best, distances.min(2).sum(1), strict=True)]


def test_products_counted_on_bits():
    values = DRAW.integers(-900, 1500, (130, 7))
    assert (whitening.cross_products(values) == values.T @ values).all()
    assert (whitening.cross_products(values[:1] * 0) == 0).all()


def test_whitened_vectors_are_uncorrelated(spark):
    kept, left_out = with_odd_rows((DRAW.normal(0, 0.1, (400, 12)) @ DRAW.normal(0, 1, (12, 12)) + 3).astype(np.float32))
    vectors = table(spark, [*left_out, *kept]).repartition(5)
    model = whitening.learn_whitening(vectors)
    rows = whitening.whiten(vectors, model).orderBy("vec_id").collect()
    numbers = np.floor(np.array([v for _, v in sorted(kept)]) * 1024)
    n, variances = len(kept), np.linalg.eigvalsh(np.cov(numbers.T, bias=True))[::-1]
    assert model.n == n == len(rows) and model.explained == pytest.approx(variances[:8] / variances.sum()) and model.identity_error < 1e-9
    assert np.cov(np.array([r.whitened for r in rows]).T, bias=True) == pytest.approx(np.eye(8), abs=1e-9)
    assert [int(r.deviation) for r in rows] == ((n * numbers - numbers.sum(0)) ** 2).sum(1).astype(int).tolist()


def test_components_without_variance_are_left_out(spark):
    line = np.outer(np.arange(40), [1, 2, 0, -1]) / 64  # all vectors on one line
    model = whitening.learn_whitening(table(spark, [(i, v.tolist()) for i, v in enumerate(line)]))
    assert model.explained == pytest.approx([1.0])
    same = table(spark, [(1, [1.0] * 4), (2, [1.0] * 4)])
    assert [r.whitened for r in whitening.whiten(same, whitening.learn_whitening(same)).collect()] == [[], []]


def test_no_vectors(spark):
    none = table(spark, [(1, None)])
    assert whitening.learn_whitening(none) is None
    assert vector_codes.code_vectors(none)[0].collect() == []
