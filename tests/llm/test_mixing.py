"""Mixing: held-out accuracy of the classifier and token shares after mixing."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from quarry.llm.common import text_bytes
from quarry.llm.mixing import _rates, fit_domains, fit_rates, mix, posteriors, present_domains


def test_shares_meet_their_targets(make_docs, spark, prose):
    junk = lambda t: t.replace(" ", " ### ")
    rows = [(i, junk(prose(20 + i % 50, i)) if i % 4 == 0 else prose(20 + i % 90, i), "x") for i in range(1200)]
    rows += [(5000, None, "x"), (None, "no id", "x"), (3, rows[3][1], "x")]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(None, 1), (7, None), (8, 9)], "doc_id long, quality int")
    docs = make_docs(rows, "doc_id long, text string, rate string")
    got = mix(docs, labels, {"0": 0.1, "1": 0.9}).collect()
    assert len(got) == len(rows)
    right = [(r.posterior[0] > 0.5) == (r.row.doc_id % 4 == 0) for r in got if r.row.doc_id and 400 <= r.row.doc_id < 1200]
    assert np.mean(right) > 0.98
    used = np.array([[r.tokens * r.rate * p for p in r.posterior] for r in got]).sum(axis=0)
    assert used / sum(r.tokens for r in got) == pytest.approx([0.1, 0.9], abs=2e-3)
    assert min(r.rate for r in got) >= 0
    copies = sum(r.tokens * r.copies for r in got) / sum(r.tokens for r in got)
    assert copies == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("good", [0.2, 0.05, 0.01])
def test_a_rare_domain_reaches_its_share(spark, good):
    rng = np.random.default_rng(2)
    chance = 1 / (1 + np.exp(-np.where(rng.random(4000) < good, 5, -5) - rng.normal(0, 1.5, 4000)))
    p, tokens = np.c_[1 - chance, chance], rng.integers(50, 900, 4000)
    sized = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, p)], "tokens long, posterior array<double>")
    rate = _rates(p, fit_rates(sized, [0.05, 0.95])[0])
    assert (tokens * rate) @ p / tokens.sum() == pytest.approx([0.05, 0.95], abs=2e-3)
    assert rate.min() >= 0


def _plain_totals(p, tokens, target, rounds=60_000):
    """Token shares that short projected gradient steps end at."""
    share, rate = tokens / tokens.sum(), np.ones(len(p))
    for _ in range(rounds):
        rate = np.maximum(0, rate - 0.5 * (p @ ((share * rate) @ p - target)))
    return (share * rate) @ p


@pytest.mark.parametrize("spread", [0.3, 5])  # sure of most domains; so unsure that no rates reach the targets
def test_rates_are_the_least_squares_solution(spark, spread):
    rng = np.random.default_rng(1)
    p, tokens, target = rng.dirichlet([spread] * 3, 400), rng.integers(1, 500, 400), np.array([0.05, 0.05, 0.9])
    sized = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, p)], "tokens long, posterior array<double>")
    steps, reached = fit_rates(sized, target.tolist())
    used, best = (tokens * _rates(p, steps)) @ p / tokens.sum(), _plain_totals(p, tokens, target)
    assert np.linalg.norm(used - target) <= np.linalg.norm(best - target) + 3e-3
    assert reached == pytest.approx(used / used.sum())


def test_domains_missing_from_labels_or_texts(make_docs, spark, prose):
    good = [(i, prose(20 + i % 50, i)) for i in range(400)]
    docs = make_docs(good)
    shares = {"0": 0.05, "1": 0.95}
    only_good = spark.createDataFrame([(i, 1) for i in range(0, 400, 3)], "doc_id long, quality int")
    got = mix(docs, only_good, shares).collect()
    assert {(r.rate, r.copies) for r in got} == {(1.0, 1)} and got[0].wanted == [None, 1.0] and got[0].reached == [None, 1.0]
    # Trained on a corpus with junk, used where there is none: a third domain keeps its proportion to the good text.
    junk = [(1000 + i, prose(20, i).replace(" ", " ### ")) for i in range(100)]
    capitals = [(2000 + i, prose(20 + i, i).upper()) for i in range(100)]
    labels = spark.createDataFrame([(i, 0 if 1000 <= i < 2000 else 2 if i >= 2000 else 1) for i, _ in good + junk + capitals], "doc_id long, quality int")
    model = fit_domains(make_docs(good + junk + capitals), labels, ["0", "1", "2"])
    sized = make_docs(good + capitals).select(F.lit(10).alias("tokens"), posteriors(text_bytes("text"), model).alias("posterior"))
    present = present_domains(sized, 3)
    assert present == [1, 2]
    assert fit_rates(sized, [0.5, 0.3, 0.2], present=present)[1] == pytest.approx([0.6, 0.4], abs=2e-3)


def test_without_rows_or_labels(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert mix(make_docs([]), none, {"0": 0.5, "1": 0.5}).count() == 0
    got = mix(make_docs([(1, "a b"), (2, "")]), none, {"0": 0.5, "1": 0.5}).collect()
    assert [r.rate for r in got] == pytest.approx([1, 1])
