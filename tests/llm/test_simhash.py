"""SimHash components against pairwise comparison of plainly computed fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from quarry.operators.components import connected_components
from quarry.llm.simhash import first_of_each, near_duplicates, near_links


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def least_reachable(items, linked):
    """Component id of each (id, value) by comparing every pair."""
    label = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for i, x in items:
            for j, y in items:
                if label[j] < label[i] and linked(x, y):
                    label[i], changed = label[j], True
    return label


def test_documents(make_docs, prose):
    rows = []
    for g in range(12):
        base = prose(150, g).split(" ")
        for c in range(4):
            words = list(base)
            for _ in range(c):
                words[random.Random(100 * g + c).randrange(150)] = "zz"
            rows.append((len(rows), " ".join(words)))
    rows += [(100, None), (101, ""), (102, "One two"), (103, "one\ntwo"), (104, "É é"), (105, "é é"), (7, rows[7][1])]
    want = least_reachable([(i, plain_fingerprint(t)) for i, t in rows], lambda x, y: (x ^ y).bit_count() <= 3)
    got = near_duplicates(make_docs([(*r, "extra") for r in rows], "doc_id long, text string, print string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted((i, want[i]) for i, _ in rows)
    assert {r.doc_id: r.print % 2**64 for r in got} == {i: plain_fingerprint(t) for i, t in rows}
    assert near_duplicates(make_docs([])).count() == 0


def test_different_texts_under_one_id_all_stay(make_docs):
    a, b = (" ".join(f"{name}{i}" for i in range(40)) for name in ("left", "right"))
    rows = [(1, a), (1, b), (1, b), (2, a), (3, a), (None, b), (None, None), (4, "")]
    got = first_of_each(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, a), (1, b), (4, "")]


def test_links_connect_all_near_fingerprints(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 4).tolist()
    prints = set()
    for c in centre:
        for _ in range(150):  # a dense cluster: many fingerprints share a half
            flips = rng.choice(64, rng.integers(0, 6), replace=False)
            prints.add(c ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "print long")
    links = near_links(table)
    found = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    parent = {p: p for p in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, x in enumerate(prints):
        for y in prints[:i]:
            if (x ^ y).bit_count() <= 3:
                parent[top(x)] = top(y)
    classes = lambda f: sorted(sorted(p for p in prints if f(p) == r) for r in {f(p) for p in prints})
    assert classes(top) == classes(lambda p: found.get(p, p))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 999), (999, 1000), (5, 5), (2000, 2000)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 999: 999, 1000: 999}
