"""Benchmark passages against a comparison of every window with every place."""

from __future__ import annotations

import random

import quarry.llm.decontaminate as dc
from quarry.llm.decontaminate import ItemAutomaton, decontaminate, find_benchmark_passages, merged


def plain(words, items, window):
    hit, named = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i in range(len(item) - size + 1):
            for j in range(len(words) - size + 1):
                if size and words[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    named.add(name)
    return hit, named


def test_automaton_finds_every_window():
    rng = random.Random(5)
    for case in range(300):
        letters = [b"a", b"b", b"c"][:rng.choice((2, 3))]
        items = [(str(i), rng.choices(letters, k=rng.randint(1, 9))) for i in range(rng.randint(1, 5))]
        words = rng.choices([*letters, b"x"], k=30)
        spans, named = ItemAutomaton(items, 4).matches(words)
        hit = {i for a, b in spans for i in range(a, b)}
        assert (hit, named) == plain(words, items, 4), case
        assert spans == merged(spans)


def test_documents_and_several_passes(make_docs, spark, prose, monkeypatch):
    items = [(1, prose(30, 1)), (2, prose(25, 2)), (3, "Tiny item"), (4, ""), (5, None), (None, prose(12, 3))]
    passage = " ".join(items[0][1].split()[5:20])
    rows = [(0, prose(80, 10)), (1, prose(50, 11) + "\n" + passage.upper() + "! " + prose(50, 12)), (2, None), (3, ""),
            (4, "a TINY, item é"), (5, items[1][1]), (5, items[1][1])]
    docs = make_docs([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, found int")
    bench = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return {r.row.found: ([tuple(s) for s in r.found.spans], r.found["items"]) for r in find_benchmark_passages(docs, bench).collect()}
    got = found()
    assert got == {0: ([], []), 1: ([(50, 65)], ["1"]), 2: ([], []), 3: ([], []), 4: ([(1, 3)], ["3"]), 5: ([(0, 25)], ["2"]), 6: ([(0, 25)], ["2"])}
    monkeypatch.setattr(dc, "BLOCK_WORDS", 30)  # every item in a pass of its own
    assert found() == got

    left = {r.found: r.text for r in decontaminate(docs, bench, max_coverage=0.5).collect()}
    assert left == {0: rows[0][1], 1: rows[1][1].replace(passage.upper(), ""), 2: None, 3: "", 4: "a  é"}
    assert decontaminate(docs, bench.limit(0)).count() == 7


def test_many_items_with_one_opening():
    """Items that all start alike are placed in time that grows with their number only."""
    opening = [b"which", b"of", b"the", b"following", b"statements", b"about", b"the", b"text", b"is", b"true"]
    items = [(str(i), opening + [str(i).encode()]) for i in range(30_000)]
    automaton = ItemAutomaton(items)
    assert automaton.matches(opening + [b"42"])[0] == [(0, 11)]
    spans, found = automaton.matches([b"so"] + opening)
    assert spans == [(1, 11)] and len(found) == len(items)
