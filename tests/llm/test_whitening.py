"""Whitening against a dense eigendecomposition, on made-up vectors far from the origin."""

from __future__ import annotations

import numpy as np
import pytest

from enrichflow.llm.whitening import Spectrum, fit_whitening, identity_error, rank_one_update, usable_vectors, whiten


def assert_same_matrix(found: Spectrum, rows: np.ndarray) -> None:
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    size = max(np.trace(scatter), 1)
    assert np.abs(found.basis * found.values @ found.basis.T - scatter).max() < 1e-10 * size
    assert np.abs(found.basis.T @ found.basis - np.eye(rows.shape[1])).max() < 1e-10
    assert (np.diff(found.values) >= 0).all() and found.count == len(rows)


@pytest.mark.parametrize("kind", ["wide", "few", "repeated", "flat", "one"])
def test_updates_keep_the_spectrum(kind):
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(120, 9)) * np.linspace(1, 200, 9) + 1e5)
    rows = {"wide": rows, "few": rows[:4], "repeated": np.repeat(rows[:3], 30, 0), "flat": np.where(np.arange(9) < 4, rows, 7.0), "one": rows[:1]}[kind]
    assert_same_matrix(Spectrum.of(rows), rows)
    half = (len(rows) + 1) // 2
    if half < len(rows):
        assert_same_matrix(Spectrum.of(rows[:half]).merge(Spectrum.of(rows[half:])), rows)


def test_equal_eigenvalues_and_untouched_directions():
    vector = np.array([3.0, 0, 4.0, 0])
    values, basis = rank_one_update(np.array([2.0, 2.0, 2.0, 5.0]), np.eye(4), vector)
    assert np.allclose(basis * values @ basis.T, np.diag([2.0, 2.0, 2.0, 5.0]) + np.outer(vector, vector))


def test_whitened_numbers_equal_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(400, 12)) * np.linspace(5, 90, 12) + 1e6)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>").repartition(7)
    model = fit_whitening(df, components=5)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ directions[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    found = whiten(df, model)
    got = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
    assert np.abs(got * np.sign(got[0] * expected[0]) - expected).max() < 1e-8
    assert np.allclose(model.variances, variances[:-6:-1]) and np.isclose(model.spread, variances.sum())
    assert identity_error(found, 5) < 1e-10


def test_odd_vectors_take_no_part(spark):
    schema = "vec_id long, vector array<double>, whitened string, n int"
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 2.0, 3.0])]
    plain = [(i, [float(i % 5), 7.0]) for i in range(10, 30)] + [(None, [2.0, 7.0])] * 3
    df = usable_vectors(spark.createDataFrame([(*r, "x", 1) for r in odd + plain], schema).repartition(6))
    model = fit_whitening(df)
    assert model.count == 23 and len(model.variances) == 1  # the second number never changes
    found = whiten(df, model)
    assert found.columns == ["vec_id", "vector", "n", "whitened"] and found.count() == 23
    assert identity_error(found, 1) < 1e-12
    assert fit_whitening(usable_vectors(spark.createDataFrame([], schema))) is None
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(5)], schema)
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 5
