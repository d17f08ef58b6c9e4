"""Prediction by partial matching (PPM) over bytes, as arrays.

The model is a trie of byte contexts up to ``order`` bytes long, each with the counts of the bytes
that followed it in training.  A byte is predicted from the longest known context; a byte not seen
there costs an escape to the context one byte shorter, where the bytes already ruled out no longer
count (symbol exclusion).  Escape chances follow the number of different bytes seen (method C).

Since every byte seen after a context was also seen after the shorter one, what is ruled out depends
on the last context alone.  All probabilities are therefore worked out once, and scoring is a lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Marks the start and end of a text; never occurs in UTF-8.
EDGE = 0xFF
CHUNK_BYTES = 1 << 21
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: list[bytes], order: int):
    """``(grams, text number of each)`` in chunks: every byte and the end of each text with the ``order`` bytes before it."""
    batch, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) + 1, CHUNK_BYTES):  # a very long text goes in parts that overlap
            before = text[max(0, start - order):start].rjust(order, bytes([EDGE]))
            part = text[start:start + CHUNK_BYTES] + (bytes([EDGE]) if start + CHUNK_BYTES > len(text) else b"")
            batch.append((i, before + part, len(part)))
            size += len(part)
            if size >= CHUNK_BYTES:
                yield _grams(batch, order)
                batch, size = [], 0
    if batch:
        yield _grams(batch, order)


def _grams(batch: list[tuple[int, bytes, int]], order: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(b for _, b, _ in batch), np.uint8)
    grams = np.zeros(len(data) - order, np.uint64)
    for k in range(order + 1):
        grams = (grams << np.uint64(8)) | data[k:len(data) - order + k]
    sizes = np.array([n for _, _, n in batch])
    keep = np.ones(len(grams), bool)  # drop those that reach into the text before
    ends = np.cumsum(sizes + order)[:-1]
    for k in range(order):
        keep[ends - order + k] = False
    return grams[keep], np.repeat(np.array([i for i, _, _ in batch]), sizes)


def count_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of ``order + 1`` bytes, and how often each occurs."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for grams, _ in chunks(texts, order):
        grams.sort()
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        keys, counts = summed(np.concatenate([keys, grams[first]]), np.concatenate([counts, np.diff(np.r_[first, len(grams)])]))
    return keys, counts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    by = np.argsort(keys, kind="stable")
    keys, counts = keys[by], counts[by]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def _low(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * n_bytes) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


@dataclass
class Level:
    """Contexts of one length, with log10 values."""
    grams: np.ndarray  # context and next byte
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray  # of a context's counts and escapes
    escape: np.ndarray
    kinds: np.ndarray  # different bytes after a context
    total_after: np.ndarray  # the same for the shorter context, after an escape from this one
    escape_after: np.ndarray


class PpmModel:
    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, lower: list[tuple[np.ndarray, np.ndarray]] | None = None,
                 ready: list[Level] | None = None):
        """``grams`` of ``order + 1`` bytes with counts; ``lower[k]`` gives those of ``k + 1`` bytes if some long ones are left out.

        ``ready`` are the levels of the shortest contexts, if another model has them already.
        """
        self.order, self.levels = order, list(ready or [])
        with np.errstate(divide="ignore"):
            for k in range(len(self.levels), order + 1):
                own = (grams, counts) if k == order else lower[k] if lower else (_low(grams, k + 1), counts)
                self.levels.append(self._level(k, *summed(own[0].astype(np.uint64), own[1].astype(np.int64))))
        self._hash_longest()

    def _level(self, k: int, grams: np.ndarray, counts: np.ndarray) -> Level:
        context = grams >> np.uint64(8)
        first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]]) if len(grams) else np.zeros(0, np.int64)
        n = np.add.reduceat(counts, first) if len(first) else first
        kinds = np.diff(np.r_[first, len(grams)])
        after, escaped = np.zeros(len(first)), np.zeros(len(first))
        if k and len(first):
            short = self.levels[k - 1]
            shorter = _find(short.contexts, _low(context[first], k - 1))
            ruled_out = np.add.reduceat(10 ** short.counts[_find(short.grams, _low(grams, k))], first)
            left = short.kinds[shorter] - kinds
            whole = np.rint(10 ** short.total[shorter] - short.kinds[shorter] - ruled_out) + left
            after = np.where(left > 0, np.log10(np.maximum(whole, 1)), 0.0)
            escaped = np.where(left > 0, np.log10(np.maximum(left, 1)) - after, 0.0)
        total = np.log10(n + kinds)
        return Level(grams, np.log10(counts), context[first], total, np.log10(kinds) - total, kinds, after, escaped)

    def _hash_longest(self) -> None:
        """Longest grams with their log10 probabilities in an open hash table: most bytes need no more."""
        top = self.levels[-1]
        value = top.counts - np.repeat(top.total, top.kinds) if len(top.grams) else np.zeros(0)
        bits = max(4, int(2 * len(top.grams)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, 2 ** 64 - 1, np.uint64), np.zeros(1 << bits, np.float32)
        left, at, self.probes = np.arange(len(top.grams)), self._slot(top.grams), 0
        while len(left):
            free = self.keys[at] == np.uint64(2 ** 64 - 1)
            self.keys[at[free]] = top.grams[left[free]]  # of several for one slot, the last stays
            done = self.keys[at] == top.grams[left]
            self.values[at[done]] = value[left[done]]
            left, at = left[~done], (at[~done] + 1) & self.mask
            self.probes += 1

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * SPREAD) >> self.shift).astype(np.int64)

    def log10_of(self, grams: np.ndarray, known_only: bool = False) -> np.ndarray:
        """log10 probability of each gram's last byte after the others; with ``known_only``, NaN where the longest context is unknown."""
        at = self._slot(grams)
        hit = self.keys[at] == grams
        out = np.where(hit, self.values[at], np.float32(0)).astype(np.float64)
        left = np.flatnonzero(~hit)
        slot = at[left]
        for _ in range(1, self.probes):
            going = self.keys[slot] != np.uint64(2 ** 64 - 1)
            rest, slot = left[going], (slot[going] + 1) & self.mask
            if not len(rest):
                break
            found = self.keys[slot] == grams[rest]
            out[rest[found]] = self.values[slot[found]]
            hit[rest[found]] = True
            left, slot = rest[~found], slot[~found]
        missed = np.flatnonzero(~hit)
        if len(missed):
            distinct, back = np.unique(grams[missed], return_inverse=True)
            values = self._by_escapes(distinct)
            if known_only:
                values[_find(self.levels[-1].contexts, distinct >> np.uint64(8)) < 0] = np.nan
            out[missed] = values[back]
        return out

    def _by_escapes(self, grams: np.ndarray) -> np.ndarray:
        out, open_, last = np.zeros(len(grams)), np.arange(len(grams)), np.full(len(grams), -1)
        for k in range(self.order, -1, -1):
            level, keys = self.levels[k], _low(grams[open_], k + 1)
            gram, context, came = _find(level.grams, keys), _find(level.contexts, keys >> np.uint64(8)), last[open_] >= 0
            longer = self.levels[min(k + 1, self.order)]
            from_ = np.maximum(last[open_], 0)
            if came.any():
                total, escape = longer.total_after[from_ * came], longer.escape_after[from_ * came]
            else:
                total = escape = np.zeros(len(open_))
            if len(level.contexts):
                total = np.where(came, total, level.total[context])
                escape = np.where(came, escape, np.where(context >= 0, level.escape[context], 0.0))
                out[open_] += np.where(gram >= 0, level.counts[gram] - total, escape)
            last[open_] = context
            open_ = open_[gram < 0]
        base = self.levels[0]
        out[open_] -= np.log10(256 - (base.kinds[0] if len(base.kinds) else 0))
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each whole text and its end."""
        total = np.zeros(len(texts))
        for grams, of in chunks(texts, self.order):
            total += np.bincount(of, self.log10_of(grams), len(texts))
        return total

    def score_known(self, texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """The part of each text's score that follows known longest contexts, and the other grams as 8 bytes each."""
        total, unknown = np.zeros(len(texts)), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for grams, of in chunks(texts, self.order):
            values = self.log10_of(grams, known_only=True)
            left = np.isnan(values)
            total += np.bincount(of, np.where(left, 0, values), len(texts))
            unknown.append((grams[left], of[left]))
        grams, of = (np.concatenate(x) for x in zip(*unknown))
        cuts = np.searchsorted(of, np.arange(len(texts) + 1))
        return total, [grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
