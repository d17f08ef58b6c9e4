"""Exact duplicates against plain grouping, over several loads and with a digest short enough to collide."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from quarry.llm.exact_dedup import DuplicateState, exact_duplicates
from quarry.session import new_run_dir


def plain(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g)


ROWS = [(i, f"text {i % 7}" + " " * (i % 3) + "\n" * (i % 2)) for i in range(60)]
ROWS += [(100, None), (101, ""), (102, " \t"), (103, "\u00a0"), (104, "É"), (105, "é"), (106, "y" * 200_000), (107, "y" * 200_000 + " ")]


@pytest.mark.parametrize("digest_bytes", [32, 1, 0])
def test_groups(spark, make_docs, digest_bytes):
    state = DuplicateState(spark, new_run_dir(spark, "test-duplicates"))
    docs = make_docs([(*r, "x") for r in ROWS], "doc_id long, text string, digest string")
    got = exact_duplicates(docs, state, digest_bytes=digest_bytes).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == plain(ROWS)


def test_later_loads_meet_earlier_ones(spark, make_docs):
    state = DuplicateState(spark, new_run_dir(spark, "test-duplicates"))
    exact_duplicates(make_docs(ROWS[:20]), state)
    got = exact_duplicates(make_docs(ROWS[20:]), state, earlier=make_docs(ROWS[:20])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == plain(ROWS)


def test_no_rows(spark, make_docs):
    state = DuplicateState(spark, new_run_dir(spark, "test-duplicates"))
    assert exact_duplicates(make_docs([]), state).count() == 0
