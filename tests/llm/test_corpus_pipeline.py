"""The whole pipeline on a small folder with planted cases, and each stage on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quarry.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, prose):
    path = new_run_dir(spark, "test-corpus")
    texts = {i: ". ".join(prose(9, 50 * i + k) for k in range(12)) for i in range(300)}
    for i in range(0, 100, 5):
        texts[i] += " grumbleface. " + prose(5, i)  # a made-up insult
    passage = prose(40, 90_000)
    texts[201], texts[202], texts[203] = texts[3], texts[7].upper(), passage
    texts[204] += " " + passage
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, passage


def test_planted_cases(spark, folder):
    path, passage = folder
    got = corpus_pipeline.run(spark, path).collect()
    ids = {r.doc_id for r in got}
    assert not ids & {*range(0, 100, 5), 201, 202, 203}
    assert len(ids) >= 270 and {3, 7, 204} <= ids
    assert not any(passage in r.text for r in got)
    assert {r.shard for r in got} == set(range(16))


def test_odd_rows(spark, folder):
    rows = [(1, None, None, None, None), (None, "a b", None, "s", 3), (2, "", "en", None, 0), (2, "", "en", None, 0), (3, "w " * 50_000, "en", "s", 1)]
    for docs in (spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([], COLUMNS)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, folder[0])
            assert name == "sharding" or out.columns == docs.columns
            assert out.count() <= 4 * docs.count()
