"""Search, whitening and eigenvectors against direct calculations with NumPy on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdspark.llm import eigen, search, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, size int, tile int, id string"


def table(spark, vectors):
    """The vectors with ids from 0, in a table whose other columns have names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3, "x") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 12)) * 0.4
    rows = [np.float32(centres[i % 5] + draw.normal(size=12) * 0.1) for i in range(260)]
    rows[20], rows[30], rows[40], rows[50] = None, [None, *rows[1][1:]], [math.nan, *rows[1][1:]], [math.inf, *rows[1][1:]]
    rows[60:70] = [rows[3]] * 10  # ties
    rows[80], rows[90] = np.zeros(12), rows[3] * 40
    return rows


def usable(vectors):
    return {i: np.array(v, float) for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("tile_rows", [16, 100_000])
def test_search_equals_all_products(spark, vectors, tile_rows):
    whole = {i: np.floor(256 * v).astype(int) for i, v in usable(vectors).items()}
    expected = {}
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
            expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    found = search.top_matches(table(spark, vectors), F.col("vec_id") % 5 == 0, tile_rows=tile_rows).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected and len(found) == len(expected)


def test_search_with_few_odd_or_no_vectors(spark):
    def found(vectors, ids=None):
        frame = table(spark, vectors)
        frame = frame.withColumn("vec_id", F.element_at(F.lit(ids), F.col("vec_id").cast("int") + 1)) if ids else frame
        return sorted(map(tuple, search.top_matches(frame, F.lit(True)).collect()))

    assert found([]) == [] and found([None, [1.0]]) == []
    assert found([[1.0], [-0.001], [2.0, 1.0]]) == [(0, 1, 1, -256), (1, 1, 0, -256)]  # only equal lengths are compared
    assert found([[3.0], [1.0], [2.0]], [7, 7, 8]) == [(7, 1, 8, 256 * 512), (8, 1, 7, 256 * 512)]  # of a repeated id the smallest vector counts
    assert found([[], []]) == [(0, 1, 1, 0), (1, 1, 0, 0)]
    assert found([[3e38], [3e38]])[0] == (0, 1, 1, 2**63 - 1024)


def test_segment_bounds_hold():
    draw = np.random.default_rng(0)
    for size in (1, 2, 3, 7, 64):
        rows = draw.normal(size=(40, size)) + 3
        for length in search.segment_lengths(size):
            bounds = search.statistics(rows, length)
            assert (bounds @ bounds.T >= rows @ rows.T - 1e-9).all()


def test_whitening_equals_a_direct_calculation(spark, vectors):
    x = {i: np.floor(1024 * v).astype(int) + 100_000 for i, v in usable(vectors).items()}
    rows, n = np.array(list(x.values())), len(x)
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    found = whitening.whiten(table(spark, vectors)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in x for c in range(1, 9)]
    sums = [int(s) for s in rows.sum(axis=0)]
    for r in found:
        value, axis = values[-r["component"]], axes[:, -r["component"]]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - s) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert abs(r["whitened"]) == pytest.approx(abs((x[r["vec_id"]] - rows.mean(axis=0)) @ axis) / math.sqrt(value), abs=1e-8)
        assert r["explained"] == pytest.approx(value / values.sum()) and r["identity_error"] < 1e-9
    signs = {}  # of one component all rows have the same
    for r in found:
        direct = (x[r["vec_id"]] - rows.mean(axis=0)) @ axes[:, -r["component"]]
        if abs(direct) > 1e-3:
            signs.setdefault(r["component"], set()).add(direct * r["whitened"] > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_of_few_constant_or_no_vectors(spark):
    def found(vectors):
        return sorted(tuple(r)[:2] + (r["deviation"], r["whitened"] and round(abs(r["whitened"]), 9), r["explained"]) for r in whitening.whiten(table(spark, vectors)).collect())

    assert found([]) == found([None, []]) == []
    assert found([[1.0, 2.0]]) == [(0, 1, 0, None, None), (0, 2, 0, None, None)]
    assert found([[0.0, 5.0], [1.0, 5.0], [7.0]]) == [(0, 1, 1024**2, 1, 1), (0, 2, 1024**2, None, 0), (1, 1, 1024**2, 1, 1), (1, 2, 1024**2, None, 0)]
    assert [row[2] for row in found([[1e30], [-1e30]])] == [2**126] * 2


@pytest.mark.parametrize("seed", range(40))
def test_eigenvectors_by_counts(seed):
    draw = np.random.default_rng(seed)
    size = int(draw.integers(1, 20))
    turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
    values = draw.choice([0, 1, 1, 2, 5, 1e-9, 3, 1 + 1e-9, 1 + 1e-13], size) if seed % 2 else draw.exponential(size=size)
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in draw.normal(size=5) * 2 + 0.0123:
        assert eigen.count_below(matrix, shift) == (values < shift).sum()
    found, vectors = eigen.leading(matrix, 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-5)
