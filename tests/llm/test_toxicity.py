"""Toxicity: accuracy on documents not trained on, and the offending sentences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm.common import text_bytes
from quarry.llm.toxicity import fit, toxicity


def test_held_out_accuracy_and_sentences(make_docs, spark, prose):
    rng, rows, labels = random.Random(2), [], []
    for i in range(600):
        sentences = [prose(8, 1000 * i + k) for k in range(rng.randint(1, 20))]
        if bad := i % 5 == 0:  # made-up insults, one of them known by its beginning only
            sentences[rng.randrange(len(sentences))] += rng.choice((" grumbleface", f" zorgu{prose(1, i)}"))
        rows.append((i, ". ".join(sentences), "x"))
        labels.append((i, int(bad)))
    docs = make_docs(rows, "doc_id long, text string, score string")
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit(docs, table.where("doc_id < 400").union(spark.createDataFrame([(None, 1), (3, None)], table.schema)))
    found = docs.where("doc_id >= 400").select("doc_id", "text", toxicity(text_bytes("text"), model).alias("t")).collect()
    wrong = [r.doc_id for r in found if (r.t.score >= 0.3) != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 4
    located = [all("grumbleface" in s or "zorgu" in s for s in r.t.sentences) for r in found if r.t.sentences]
    assert sum(located) >= 0.9 * len(located) and len(located) >= 30


def test_odd_rows(make_docs, spark):
    docs = make_docs([(1, None), (2, ""), (3, "é" * 200_000), (None, "word")])
    none = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r.s.score for r in docs.select(toxicity(text_bytes("text"), none).alias("s")).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.01 for s in scores)
    assert docs.limit(0).select(toxicity(text_bytes("text"), none).alias("s")).where(F.col("s.score") > 0).count() == 0
