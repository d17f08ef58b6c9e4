"""Shards: sizes, slots and whole rows, with one text that a third of the rows share."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from quarry.llm.sharding import shard_by_size, text_size


def test_sizes_slots_and_groups(make_docs, prose):
    rows = [(i, "same text" if i % 3 == 0 else prose(1 + i % 40, i), i) for i in range(3000)]
    rows += [(None, None, -1), (5, "", -2), (7, rows[7][1], 7), (9999, "long " * 3000, -3)]
    docs = make_docs(rows, "doc_id long, text string, shard int")
    got = shard_by_size(docs.withColumnRenamed("shard", "n").withColumn("slot", F.lit("old")), text_size(F.col("text")), F.xxhash64("text")).collect()
    assert sorted((str(r.doc_id), r.text or "", r.n) for r in got) == sorted((str(a), b or "", c) for a, b, c in rows)
    size, slots, shards_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        shards_of[r.text].add(r.shard)
    assert sorted(size) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 16
    assert all(abs(s - mean) <= 15_001 for s in size.values())
    assert sum(len(s) > 1 for s in shards_of.values()) <= 16  # copies part only at shard borders


def test_few_rows(make_docs):
    for rows in ([], [(1, "a")]):
        assert shard_by_size(make_docs(rows), text_size(F.col("text")), F.xxhash64("text")).count() == len(rows)
