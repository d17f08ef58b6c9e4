"""Vector codes: compared with plain Python over small tables, odd rows and ties."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from quarry.llm.vector_codes import compress, decoded, embedding_codes, nearest, dictionaries
from quarry.session import new_run_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(rows, parts=4, entries=256, rounds=4):
    """``{vec_id: (code, error)}``, errors by label and the codebooks' digest, one vector and entry at a time."""
    kept = [(i, [math.floor(1024 * v) for v in e], label) for i, e, label in rows if e and all(v is not None and math.isfinite(v) for v in e)]
    width = len(kept[0][1]) // parts
    cut = lambda x, p: x[p * width:(p + 1) * width]
    books = [[cut(x, p) for _, x, _ in sorted(kept)[:entries]] for p in range(parts)]

    def assign(x, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut(x, p), e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, x, _ in kept:
                members.setdefault(assign(x, p)[1], []).append(cut(x, p))
            for k, own in members.items():
                books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [assign(x, p) for p in range(parts)] for i, x, _ in kept}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(v) for book in books for e in book for v in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label], digest) for i, _, label in kept}


def _table(spark, rows):
    path = new_run_dir(spark, "test-vectors")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


def test_codes_match_plain_python(spark):
    rng = random.Random(3)
    # Coarse values, so that distances tie; some vectors repeat.
    rows = [(i, [rng.randint(-8, 8) / 16 for _ in range(8)], rng.choice([0, 0, 0, 1, None])) for i in range(600)]
    rows += [(1000 + i, rows[i][1], 2) for i in range(40)]
    odd = [(2000, None, 1), (2001, [0.5, None] + [0.0] * 6, 1), (2002, [math.nan] + [0.0] * 7, 1), (2003, [math.inf] + [0.0] * 7, None), (2004, [], 0)]
    rng.shuffle(rows)
    got = embedding_codes(spark, _table(spark, rows + odd))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == _plain(rows)


def test_fewer_rows_than_entries_and_none(spark):
    rows = [(3, [0.1, 0.2, 0.3, 0.4], 1), (1, [0.5, -0.2, 0.3, 0.4], None)]
    got = {tuple(r) for r in embedding_codes(spark, _table(spark, rows)).collect()}
    assert got == _plain(rows) and {r[2] for r in got} == {0}
    assert embedding_codes(spark, _table(spark, [])).count() == 0
    assert embedding_codes(spark, _table(spark, [(1, None, 1)])).count() == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [0.5] * 6, 1)], SCHEMA))


def test_clashing_columns_null_ids_and_decoding(spark):
    rows = [(None, [0.25, 0.5], "a"), (None, [0.25, 0.5], "a"), (7, [0.75, 0.5], "b")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").withColumnRenamed("code", "x")
    found, books = compress(docs, parts=2, scale=4)
    got = found.collect()
    assert [(r.row.x, r.error) for r in got] == [("a", 0), ("a", 0), ("b", 0)]
    assert decoded(got[2].code, books).tolist() == [3, 2] and books[0][0].tolist() == [3]


def test_large_values_and_blocks():
    rng = np.random.default_rng(5)
    x, entries = rng.integers(-10 ** 8, 10 ** 8, (3000, 3)), rng.integers(-10 ** 8, 10 ** 8, (50, 3))
    code, error = nearest(dictionaries(x), entries)
    distance = ((x[:, None, :] - entries[None]) ** 2).sum(axis=2)
    assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
