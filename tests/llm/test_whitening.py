"""Whitening: compared with a dense eigensolver, and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm.whitening import corrections, embedding_components, leading_eigenpairs, whiten
from quarry.session import new_run_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark, rows):
    path = new_run_dir(spark, "test-embeddings")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


def test_components_match_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(300, 12)) * np.linspace(1, 0.3, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    rows += [(1000 + i, rows[5][1], None) for i in range(200)]  # one vector repeated often
    odd = [(2000, None, 1), (2001, [None] * 12, 1), (2002, [math.nan] + [0.0] * 11, 1), (2003, [-math.inf] + [0.0] * 11, 1), (2004, [], 1), (None, rows[7][1], 1)]
    got = embedding_components(spark, _table(spark, rows + odd))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = got.collect()
    assert len(got) == 4 * 501
    x = np.floor(256 * values.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    e, u = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, u = e[::-1][:4], u[:, ::-1][:, :4]
    want = (x - sums / n) @ u / np.sqrt(e)
    own = {(r.vec_id, r.component): r for r in got}
    for k in range(4):
        found = np.array([own[i, k + 1].whitened for i in range(300)])
        sign = np.sign(found @ want[:, k])
        assert found == pytest.approx(sign * want[:, k], abs=1e-10)
        assert own[0, k + 1].explained == pytest.approx(e[k] / np.trace(np.cov(fit.T, bias=True)), rel=1e-10)
        assert own[1003, k + 1].whitened == own[5, k + 1].whitened
    assert all(own[i, 1].deviation == ((n * x[i] - sums) ** 2).sum() for i in range(300))
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_few_vectors(spark):
    assert embedding_components(spark, _table(spark, [])).count() == 0
    assert embedding_components(spark, _table(spark, [(1, None, 1)])).count() == 0
    assert embedding_components(spark, _table(spark, [(1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1)])).count() == 0  # no variance
    got = embedding_components(spark, _table(spark, [(1, [0.5, 0.5], 1), (2, [0.25, 0.5], 1)])).collect()
    assert {(r.vec_id, r.component, abs(round(r.whitened, 9)), r.deviation) for r in got} == {(1, 1, 1.0, 64 ** 2), (2, 1, 1.0, 64 ** 2)}


def test_clashing_columns_and_lengths(spark):
    rows = [(i, [float(i % 7), float(i % 3)], "a") for i in range(30)] + [(99, [1.0, 2.0, 3.0], "other length")]
    got = whiten(spark.createDataFrame(rows, "n long, embedding array<double>, whitened string"), scale=1).collect()
    assert {r.row.n for r in got} == set(range(30)) and {r.component for r in got} == {1, 2}


@pytest.mark.parametrize("spectrum", [np.arange(1, 151) / 10, np.r_[[9, 9, 9, 5, 5], np.ones(145)], np.r_[[1e6, 1, 0.5], np.zeros(147)]])
def test_solver_on_hard_spectra(spectrum):
    rng = np.random.default_rng(6)
    q = np.linalg.qr(rng.normal(size=(150, 150)))[0]
    a = (q * spectrum) @ q.T
    values, vectors = leading_eigenpairs(lambda t: a @ t, 150, 4)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:4], abs=1e-12 * max(spectrum) * 10)
    assert vectors.T @ vectors == pytest.approx(np.eye(4), abs=1e-12)
    assert np.linalg.norm(a @ vectors - vectors * values, axis=0).max() < 2e-12 * max(spectrum)


def test_corrections_solve_the_projected_equation():
    rng = np.random.default_rng(8)
    q = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    a = (q * np.linspace(1, 9, 20)) @ q.T
    own, locked = q[:, [18, 17]] + 0.05 * q[:, [3, 4]], q[:, [19]]
    own /= np.linalg.norm(own, axis=0)
    values = np.einsum("ij,ij->j", own, a @ own)
    residuals = a @ own - own * values
    t = corrections(lambda x: a @ x, values, own, residuals, locked, steps=19)
    for i in range(2):
        p = np.eye(20) - np.outer(own[:, i], own[:, i]) - locked @ locked.T
        assert p @ (a - values[i] * np.eye(20)) @ p @ t[:, i] == pytest.approx(-p @ residuals[:, i], abs=1e-9)
        assert own[:, i] @ t[:, i] == pytest.approx(0, abs=1e-12)
