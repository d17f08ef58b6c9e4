"""MinHash near duplicates: compared with all pairs of small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import minhash
from quarry.llm.minhash import near_duplicates, shared_counts, shingles_of, similar_documents, sketches
from quarry.session import new_run_dir


def _plain(rows, words=5, similarity=85):
    """``(id, set size, least id reachable)`` from the full sets of every pair of texts."""
    sets = []
    for _, text in rows:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for blank in "\t\n\v\f\r":
            w = w.replace(blank, " ")
        w = [x for x in w.split(" ") if x]
        n = min(words, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def _edited(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 9)}"
    return " ".join(words)


def _rows(prose):
    base, other = prose(150, 1), prose(60, 2)
    rows = [(i, _edited(base, i % 5, i)) for i in range(200)]  # a large group, partly connected
    rows += [(300 + i, _edited(other, i % 3, i)) for i in range(40)]
    rows += [(400 + i, other + " " + prose(60, 50 + i)) for i in range(40)]  # a shared passage is no near copy
    rows += [(500 + i, prose(80, 500 + i)) for i in range(60)] + [(600 + i, rows[3][1].upper()) for i in range(50)]
    rows += [(700, None), (701, ""), (702, " \t\n"), (703, "one two"), (704, "One two"), (705, "one  TWO "), (706, "É b"), (707, "é b")]
    return rows + [(None, "one two"), (703, "one two"), (None, "only this one has no id"), (800, "w " * 30_000), (801, "w " * 20_000)]


def test_registered_columns_match_all_pairs(spark, prose):
    rows = _rows(prose)
    random.Random(1).shuffle(rows)
    path = new_run_dir(spark, "test-documents")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{path}/documents.parquet")
    got = similar_documents(spark, path)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    got = got.collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == _plain(rows)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in got)


def test_buckets_dealt_into_many_cells(make_docs, prose, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(minhash, "CHUNK_SHINGLES", 4000)
    monkeypatch.setattr(minhash, "SHARED_COLUMNS", 64)
    rows = _rows(prose)
    assert sorted(map(tuple, near_duplicates(make_docs(rows)).collect()), key=repr) == _plain(rows)


def test_other_parameters_clashing_columns_and_no_rows(spark, make_docs, prose):
    base = prose(60, 9)
    rows = [(i, _edited(base, i % 6, i)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "key long, bands string, root string, number int")
    got = near_duplicates(docs, "key", "bands", shingle_words=2, similarity=90)
    assert sorted(map(tuple, got.collect()), key=repr) == _plain(rows, 2, 90)
    assert near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("size", [1, 3, 40, 5000])
def test_sketches_fill_and_estimate_similarity(size):
    rng = np.random.default_rng(size)
    agree, share = [], []
    for _ in range(60):
        common = rng.integers(0, 2 ** 63, size, np.uint64)
        own = [np.unique(np.concatenate([common, rng.integers(0, 2 ** 63, size // 4, np.uint64)])) for _ in range(2)]
        found = sketches(own)
        assert not (found == minhash.EMPTY).any()
        agree.append((found[0] == found[1]).mean())
        share.append(len(np.intersect1d(*own)) / len(np.union1d(*own)))
    assert np.mean(agree) == pytest.approx(np.mean(share), abs=0.02)


def test_shared_counts():
    rng = np.random.default_rng(3)
    left, right = ([np.unique(rng.integers(0, 300, rng.integers(0, 200), np.uint64)) for _ in range(n)] for n in (7, 12))
    assert shared_counts(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert shingles_of(b"a b a b a b a b a b", 5).size == 2
