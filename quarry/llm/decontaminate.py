"""Find and remove passages of benchmark items in documents, with a suffix automaton.

The automaton of all items recognises every run of consecutive item words.  Document
words are streamed through it; the state and the length of the longest match that ends
at each word say whether an item window (``window`` consecutive words, or a whole shorter
item) ends there, and in which items it occurs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_bytes
from quarry.sources.files import source_table

WINDOW = 10
#: Item words in one automaton (about 0.7 kB each in a worker); more items take further passes.
BLOCK_WORDS = 200_000

#: Bytes to word characters: a-z, digits and everything beyond ASCII stay, A-Z become small, the rest separates.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

FOUND = "struct<n_words:int,spans:array<struct<start:int,end:int>>,items:array<string>>"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of word sequences that knows which items each window occurs in."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.longest, self.window = [-1], [0], window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._place_items(items)

    def _state(self, longest: int, link: int, follow: dict[bytes, int]) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of exactly the words up to ``before`` and ``word``, split off a longer one if need be."""
        state = self.follow[before][word]
        if self.longest[state] == self.longest[before] + 1:
            return state
        part = self._state(self.longest[before] + 1, self.link[state], dict(self.follow[state]))
        self.link[state] = part
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.follow[last]:
            return self._split(last, word)
        new, at = self._state(self.longest[last] + 1, 0, {}), last
        while at >= 0 and word not in self.follow[at]:
            self.follow[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def _place_items(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note at each state the items whose windows end there, and the least match length that shows one."""
        states = range(len(self.link))
        ends: list[list[tuple[int, str]]] = [[] for _ in states]
        for item, words in items:
            at, size = 0, min(self.window, len(words))
            for n, word in enumerate(words, 1):
                at = self.follow[at][word]
                if n >= size:
                    top = at
                    while self.longest[self.link[top]] >= size:
                        top = self.link[top]
                    if not ends[top] or ends[top][-1] != (size, item):  # an item's windows come one after the other
                        ends[top].append((size, item))
        self.ends, self.needed = ends, [math.inf] * len(self.link)
        for state in sorted(states, key=self.longest.__getitem__)[1:]:  # links lead to shorter states
            self.needed[state] = min([self.needed[self.link[state]], *(size for size, _ in ends[state])])

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside item windows, and the items."""
        follow, link, longest, needed = self.follow, self.link, self.longest, self.needed
        state = length = 0
        ended = []
        for end, word in enumerate(words, 1):
            then = follow[state].get(word)
            while then is None and state:
                state = link[state]
                length = longest[state]
                then = follow[state].get(word)
            if then is not None:
                state = then
                length += 1
                if length >= needed[state]:
                    ended.append((end, state, length))
        spans, items = [], set()
        for end, state, length in ended:
            size = 0
            while state:
                for n, item in self.ends[state]:
                    if n <= length:
                        size = max(size, n)
                        items.add(item)
                state = link[state]
            spans.append((end - size, end))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with words, in blocks of about ``BLOCK_WORDS`` words; only one block is held at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text_bytes(text_column)).toLocalIterator():
        if words := words_of(bytes(text)):
            if block and size + len(words) > BLOCK_WORDS:
                yield block
                block, size = [], 0
            block.append((item, words))
            size += len(words)
    yield block


def _search(automaton: ItemAutomaton):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        counts, spans, items = [], [], []
        for text, old in zip(texts, earlier):
            words = words_of(text.as_py())
            hit, named = automaton.matches(words)
            if old.is_valid:
                past = old.as_py()
                hit = merged(hit + [(s["start"], s["end"]) for s in past["spans"]])
                named |= set(past["items"])
            counts.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in hit])
            items.append(sorted(named))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int32()), pa.array(spans, pa.list_(SPAN)), pa.array(items, pa.list_(pa.string()))],
                                          ["n_words", "spans", "items"])
    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(row, found)``: each document row as a struct, and its number of words, the spans of words that lie
    inside item windows (end exclusive), and the ids of the items.

    Null texts, and items without words, match nothing; an empty benchmark finds nothing.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for n, block in enumerate(item_blocks(benchmark, item_id, item_text)):
        if n:
            found = stored(found, "benchmark-passages")  # one automaton at a time in a worker's memory
        search = _search(ItemAutomaton(block, window))
        found = found.select("row", search(text_bytes(f"row.`{text_column}`"), "found").alias("found"))
    return found


def cut_words(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans``, and without what stands between them."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
            if text is None:
                out.append(None)
                continue
            raw, kept, at = text.encode(), [], 0
            places = [m.span() for m in WORD.finditer(raw)]
            for span in gone:
                kept.append(raw[at:places[span["start"]][0]])
                at = places[span["end"] - 1][1]
            out.append(b"".join([*kept, raw[at:]]).decode())
        return pa.array(out, pa.string())

    return cut(text, spans)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW,
                  max_coverage: float = 0.5) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; all columns stay.

    A document is dropped whole if more than ``max_coverage`` of its words lie in such passages.
    Documents without a passage, null and empty texts come through unchanged.
    """
    found = find_benchmark_passages(docs, benchmark, text_column, window=window)
    n_hit = F.aggregate("found.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    found = found.select("row", "found.spans", (n_hit / F.greatest(F.lit(1), "found.n_words")).alias("coverage")).where(F.col("coverage") <= max_coverage)
    text, hit = F.col(f"row.`{text_column}`"), F.col("coverage") > 0
    cut = found.select("row", cut_words(F.when(hit, text), "spans").alias("cut"))
    columns = [F.coalesce("cut", text).alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns]
    return cut.select(columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the words and benchmark items of the item windows that occur in it."""
    found = find_benchmark_passages(source_table(spark, sf_dir, "documents").select("doc_id", "text"), source_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "row.doc_id", F.col("found.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
