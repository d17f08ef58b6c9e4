"""Find secrets in texts: known shapes, and credential values that are hard to guess.

Three patterns find secrets by shape.  Beside them, every value that follows a
credential word (``password=``, ``pwd:``, ``"secret" =>`` ...) is priced by the
number of guesses that an informed attacker needs.  The price is the cheapest way
to write the value as a row of common words, dates, repeats, keyboard walks and
brute-force characters, found by dynamic programming.  Values that cost at least
``10 ** min_guesses_log10`` guesses are reported as kind ``guess``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import source_table

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)"""
    r"""["']?\x20*(?::=|=>|[:=])\x20*["']?([^\s"'<>]{6,})""", re.IGNORECASE | re.ASCII)

#: Words that people put in passwords, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "qwerty", "letmein", "master", "dragon", "monkey", "shadow",
    "sunshine", "princess", "football", "baseball", "hello", "secret", "changeme", "default", "guest", "root",
    "test", "user", "pass", "love", "iloveyou", "summer", "winter", "spring", "autumn", "monday", "friday",
    "january", "october", "michael", "jordan", "charlie", "daniel", "thomas", "robert", "andrew", "jessica",
    "ashley", "jennifer", "hunter", "ranger", "killer", "superman", "batman", "starwars", "trustno", "access",
    "server", "system", "oracle", "postgres", "mysql", "public", "private", "company", "office", "internet",
    "computer", "samsung", "google", "orange", "banana", "cookie", "cheese", "pepper", "ginger", "tiger",
    "flower", "purple", "yellow", "silver", "golden", "freedom", "whatever", "example", "sample", "correct",
    "horse", "battery", "staple", "the", "and", "you", "for", "that", "with", "this", "from", "have", "your")
LEET = str.maketrans("430157@$!", "aeoistasi")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])"
                  r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|[12]\d|3[01])\2(?:19|20)\d\d)|(?:19|20)\d\d")


def _neighbours() -> dict[str, set[str]]:
    near: dict[str, set[str]] = {}
    for r, row in enumerate(KEY_ROWS):
        for c, key in enumerate(row):
            near[key] = {KEY_ROWS[y][x] for y, x in ((r, c - 1), (r, c + 1), (r - 1, c), (r - 1, c + 1), (r + 1, c - 1), (r + 1, c))
                         if 0 <= y < len(KEY_ROWS) and 0 <= x < len(KEY_ROWS[y])}
    return near


NEAR = _neighbours()


def brute_cost(char: str) -> float:
    """log10 of the characters to try for one character of this kind."""
    if char.isdigit():
        return 1.0
    return math.log10(26) if char.isascii() and char.isalpha() else math.log10(33)


def piece_finder(words: tuple[str, ...] = COMMON_WORDS) -> Callable[[str], Callable[[int, float], Iterator[tuple[int, float]]]]:
    """For a value, a function giving the ``(end, log10 guesses)`` of each piece that starts at a place.

    Walks of every length and all readings of a date are pieces of their own; walks that cost the given limit are left out.
    ``guess_cost`` adds the repeats.
    """
    rank = {w: i + 1 for i, w in reversed(list(enumerate(words)))}
    lengths = sorted({len(w) for w in words})

    def prepare(value: str) -> Callable[[int, float], Iterator[tuple[int, float]]]:
        n, lower = len(value), "".join(c.lower() if c.isascii() else c for c in value)
        plain = lower.translate(LEET)
        walk = [0] * (n + 1)  # steps from a character to the next key, as far as they go
        for i in range(n - 2, -1, -1):
            walk[i] = walk[i + 1] + 1 if lower[i + 1] in NEAR.get(lower[i], ()) else 0

        def pieces(i: int, limit: float) -> Iterator[tuple[int, float]]:
            yield i + 1, brute_cost(value[i])
            for length in lengths:
                if (found := rank.get(plain[i:i + length])) and i + length <= n:
                    changed = (value[i:i + length] != lower[i:i + length]) + (plain[i:i + length] != lower[i:i + length])
                    yield i + length, math.log10(found + 1) + changed * math.log10(length)
            if value[i].isdigit():
                for end in range(i + 4, min(i + 10, n) + 1):
                    if DATE.fullmatch(value, i, end):
                        yield end, math.log10(100 * (365 if end - i > 4 else 1))
            for steps in range(2, walk[i] + 1):
                if (cost := math.log10(36 * (steps + 1)) + steps * math.log10(2)) >= limit:
                    break  # and longer walks cost more
                yield i + steps + 1, cost
        return pieces
    return prepare


def guess_cost(value: str, prepare=piece_finder(), limit: float = 20.0) -> float:
    """log10 of the guesses for ``value``: the cheapest way to cut it into pieces, or ``limit`` if that is less.

    A repeat costs its first unit, character by character, and the number of times.  Units may have any length: one that
    costs ``limit`` alone can't matter.  In a long run of repeats, later starts are skipped where an earlier one is as cheap
    for every end; so the time grows with the length of the value, not with its square.
    """
    pieces, best, n = prepare(value), [0.0] + [limit] * len(value), len(value)
    runs: dict[tuple[int, int], tuple[int, int]] = {}  # by unit length and place modulo it: start and end of the last run
    for i in range(n):
        if best[i] >= limit:
            continue
        for end, cost in pieces(i, limit):
            best[end] = min(best[end], best[i] + cost)
        price = best[i]
        for length in range(1, (n - i) // 2 + 1):
            price += brute_cost(value[i + length - 1])
            if price >= limit:
                break
            unit, end = value[i:i + length], i + length
            if not value.startswith(unit, end):
                continue
            start, stop = runs.get((length, i % length), (0, 0))
            if end + length <= stop and best[start] + math.log10((end + length - start) / length) <= best[i] + math.log10(2):
                continue
            times = 1
            while value.startswith(unit, end):
                end, times = end + length, times + 1
                best[end] = min(best[end], price + math.log10(times))
            runs[length, i % length] = i, end
    return best[-1]


def spans_of(text: str, cost: Callable[[str], float], min_guesses_log10: float) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every span, sorted."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:  # both patterns below need one of them
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += [(m.start(1), 3, m.end(1)) for m in CREDENTIAL.finditer(text) if cost(m[1]) >= min_guesses_log10]
    return sorted(found)


def secret_spans(text: Column, words: tuple[str, ...] = COMMON_WORDS, min_guesses_log10: float = 10.0) -> Column:
    """Spans of secrets as ``array<struct<kind, start, end>>``, by start and then kind.

    Offsets count code points; ends are exclusive.  A null or empty text has no spans.
    ``words`` are the attacker's words, most common first.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        prepare = piece_finder(words)
        cost = lru_cache(100_000)(lambda value: guess_cost(value, prepare, min_guesses_log10))
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_of(t.as_py() or "", cost, min_guesses_log10)]
                         for t in texts], pa.list_(struct))

    return find(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per shape, a digest of the shaped spans, and all spans as text."""
    found = source_table(spark, sf_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"), count("guess").alias("n_guess"))
