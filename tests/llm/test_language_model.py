"""Corpus scores against plain counting, and bits saved on held-out text."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import quarry.llm.language_model as lm
from quarry.llm.ppm import PpmModel, count_grams


@pytest.mark.parametrize("max_grams", [lm.MAX_GRAMS, 300, 0])
def test_scores(make_docs, prose, monkeypatch, max_grams):
    monkeypatch.setattr(lm, "MAX_COMMON_WORDS", 50)  # most words take the join
    monkeypatch.setattr(lm, "MAX_GRAMS", max_grams)  # of few, most contexts are looked up
    training = [(i, prose(60, i)) for i in range(80)] + [(500, None), (501, "ÉÉ Éé"), (501, "ÉÉ Éé")]
    tests = [(1, None), (2, ""), (3, prose(40, 999)), (4, "zzqq " * 3 + "ZZQQ"), (None, training[3][1]), (6, "Éé"), (6, "Éé"), (7, "w" * 100_000)]
    docs = make_docs([(*t, -1.0) for t in tests], "doc_id long, text string, score double")
    got = lm.score_texts(docs, make_docs(training)).collect()
    words = Counter(w for _, t in training for w in lm.words_of((t or "").encode()))
    n, v = sum(words.values()) + len(training), len(words) + 1
    model = PpmModel(*count_grams([(t or "").encode() for _, t in training], lm.ORDER), lm.ORDER)
    want = []
    for i, t in tests:
        tokens = [words[w] for w in lm.words_of((t or "").encode())] + [len(training)]
        want.append((i, len(tokens), sum(c > 0 for c in tokens), n, sum(math.log10((c + 0.1) / (n + 0.1 * (v + 1))) for c in tokens),
                     model.score([(t or "").encode()])[0]))
    key = lambda r: (r[0] is None, r[0] or 0)
    got = sorted(((r.row.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got), key=key)
    for a, b in zip(got, sorted(want, key=key), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-4)


def test_pruned_model_still_beats_equal_chances(make_docs, prose, monkeypatch):
    counts = lm.corpus_counts(make_docs([(i, prose(100, i)) for i in range(50)]).selectExpr("cast(text as binary) content"))
    model = lm.ppm_model(counts.where("gram IS NOT NULL").select("gram", "n"), max_grams=300)
    text = prose(100, 77).encode()
    assert len(model.levels[-1].grams) <= 300
    assert -model.score([text])[0] < 0.6 * len(text) * math.log10(256)


def test_very_high_counts_leave_a_model(spark):
    grams = spark.range(400).selectExpr("shiftleft(id + 1, 8) + 97 AS gram", "20000 + 50 * id AS n")
    assert 90 <= len(lm.ppm_model(grams, max_grams=100).levels[-1].grams) <= 100


def test_no_training_rows(make_docs):
    got = lm.score_texts(make_docs([(1, "ab")]), make_docs([])).first()
    assert got.score == pytest.approx(-3 * math.log10(256)) and got.n_known == 0
