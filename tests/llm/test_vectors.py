"""Whitening and hard negatives, on small tables of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmend.llm import negatives, vectors, whitening

SCHEMA = "id long, label long, vector array<long>"


def test_scaling_leaves_out_what_is_not_finite(spark):
    rows = [([0.5, -0.26],), ([0.5, None],), ([0.5, float("nan")],), ([float("-inf"), 1.0],), (None,), ([1e300, 0.0],), ([],)]
    frame = spark.createDataFrame(rows, "v array<double>").select(vectors.scaled(F.col("v"), 10, 100).alias("v"))
    assert [r.v for r in frame.collect()] == [[105, 97], None, None, None, None, None, []]
    usual, length = vectors.of_usual_length(spark.createDataFrame([([1],), ([1, 2],), ([3, 4],), (None,)], "v array<long>"), "v")
    assert (usual.count(), length) == (2, 2)


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_pivots_count_eigenvalues(size):
    source = np.random.default_rng(size)
    matrix = source.standard_normal((size, size))
    matrix = matrix + matrix.T
    np.fill_diagonal(matrix, 0)
    values = np.linalg.eigvalsh(matrix)
    for shift in [*(values + 1e-6), *(values - 1e-6), 0.3]:
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


@pytest.mark.parametrize(
    "spectrum", [[9, 8, 7, 1, 0.5], [4, 4, 4, 1, 1], [5, 5 - 1e-9, 2, 1e-3, 0], [1, 0, 0, 0, 0], [0, 0, 0, 0, 0], [3e12, 2, 1, 1, 1]]
)
def test_leading_components_of_a_known_spectrum(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, components = whitening.leading_components(matrix, 4)
    expected = [v for v in spectrum if v > 1e-11 * max(spectrum)][:4]
    assert values == pytest.approx(expected, rel=1e-9, abs=1e-12 * max(spectrum))
    assert components @ components.T == pytest.approx(np.eye(len(values)), abs=1e-9)
    assert matrix @ components.T == pytest.approx(components.T * values, abs=1e-10 * max(max(spectrum), 1))


def test_whitened_rows_are_uncorrelated(spark):
    source = np.random.default_rng(3)
    made = np.floor(source.standard_normal((400, 6)) @ source.standard_normal((6, 6)) * 100).astype(int) + 100_000
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], "id long, vector array<long>, Whitened string").repartition(5)
    fitted = whitening.fit(frame, "vector", 6, 8)
    assert fitted.rows == 400 and (fitted.sums == made.sum(axis=0)).all()
    assert whitening.identity_error(frame, "vector", 6, fitted) < 1e-9
    result = whitening.whiten(frame, "vector", 6, fitted)
    assert result.columns == ["id", "vector", "whitened", "deviation"]
    rows = sorted(result.collect())
    assert np.cov(np.array([r.whitened for r in rows]).T, bias=True) == pytest.approx(np.eye(6), abs=1e-9)
    assert [r.deviation for r in rows] == ((400 * made - made.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_rows_or_variance(spark):
    none = spark.createDataFrame([], "vector array<long>")
    rows, length = vectors.of_usual_length(none, "vector")
    fitted = whitening.fit(rows, "vector", length, 8)
    assert fitted.rows == 0 and whitening.whiten(rows, "vector", length, fitted).count() == 0
    same = spark.createDataFrame([([4, 2],)] * 3, "vector array<long>")
    fitted = whitening.fit(same, "vector", 2, 8)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same, "vector", 2, fitted).collect()] == [([], 0)] * 3


def test_deviation_beyond_64_bits():
    fitted = whitening.Whitening(10, np.array([0]), 0.0, np.zeros(0), np.zeros((0, 1)))
    assert fitted.deviations(np.array([[300_000_000], [3]])) == [9_000_000_000_000_000_000, 900]
    assert fitted.deviations(np.array([[400_000_000], [3]])) == [None, 900]


@pytest.mark.parametrize("size", [3, 300, 2**12, 2**24])
def test_packed_scores_are_exact(size):
    source = np.random.default_rng(size)
    anchors, rows = source.integers(-size, size, (5, 16)), source.integers(-size // 2, size, (71, 16))
    assert (negatives.packed_scores(anchors, rows) == anchors @ rows.T).all()
    assert negatives.packed_scores(anchors[:0], rows).shape == (0, 71)


def expected_negatives(rows):
    table = {i: (label, np.array(v)) for i, label, v in rows}
    found = set()
    for anchor, (label, vector) in table.items():
        if anchor % 5:
            continue
        scores = sorted((-int(vector @ v), i) for i, (_, v) in table.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in scores if table[i][0] == label][:5]:
            near = [(i, -s) for s, i in scores if table[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            found |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(near[:3], 1)}
    return found


def test_negatives_match_brute_force_in_any_blocks(spark, monkeypatch):
    # Few distinct entries give many ties; label 0 holds a third of the rows; label 9 has one row.
    source = np.random.default_rng(5)
    rows = [(i, int(source.integers(0, 4)) if i % 3 else 0, source.integers(-2, 4, 6).tolist()) for i in range(150)] + [(150, 9, [3] * 6)]
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (905, 1, None), (910, 1, [9, 9]), rows[5], rows[10], (10, 99, [9] * 6)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("x"))
    want = expected_negatives(rows)
    for block in (8192, 12):
        monkeypatch.setattr(negatives, "BLOCK", block)
        found = [tuple(r) for r in negatives.mine_negatives(frame, F.col("id") % 5 == 0).collect()]
        assert len(found) == len(want) > 100 and set(found) == want


def test_negatives_without_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1, 2]), (2, 2, [1, 2])], SCHEMA)
    assert negatives.mine_negatives(frame, F.col("id") == 7).count() == 0
    assert negatives.mine_negatives(frame.limit(0), F.col("id") == 1).count() == 0
    assert negatives.mine_negatives(frame, F.col("id") == 1).count() == 0
