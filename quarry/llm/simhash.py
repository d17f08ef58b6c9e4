"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most one bit of
one of their 32-bit halves.  Each fingerprint is therefore entered in a table under
both halves and looks up the small Hamming ball around each: the half itself and
every half with one more bit set (the other half of the ball is found from the
other side).  Fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_bytes
from quarry.operators.components import connected_components
from quarry.sources.files import source_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Up to this many fingerprints in a table entry are compared pairwise in one vectorised sweep.
SMALL_ENTRY = 8


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(n)))
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, len(words) - n + 1)
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a binary text column, as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return simhash(text)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """One link for each fingerprint beyond the first of its cluster: enough to keep clusters connected."""
    left = prints
    while len(left):
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            near = _near(left, reached.pop(), max_bits)
            reached.extend(left[near])
            yield from ((int(root), int(x)) for x in left[near])
            left = left[~near]


def links_in_entries(entry: np.ndarray, prints: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a table entry; rows are sorted by entry.

    Entries that only visitors looked up are skipped.  In large entries, one link for each
    fingerprint is given instead of all pairs.
    """
    starts = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]]) if len(entry) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(entry)])
    owned = np.add.reduceat(own.astype(np.int64), starts) > 0 if len(starts) else starts
    size_of_row = np.repeat(np.where(owned, sizes, 0), sizes)
    left, right = [], []
    small = np.flatnonzero((size_of_row > 1) & (size_of_row <= SMALL_ENTRY))
    for step in range(1, SMALL_ENTRY):
        i = small[small + step < len(entry)]
        i = i[entry[i] == entry[i + step]]
        i = i[_near(prints[i], prints[i + step], max_bits)]
        left.append(prints[i])
        right.append(prints[i + step])
    for s, n in zip(starts[owned & (sizes > SMALL_ENTRY)], sizes[owned & (sizes > SMALL_ENTRY)]):
        pairs = np.array(list(_spanning_links(np.unique(prints[s:s + n]), max_bits)), np.uint64).reshape(-1, 2)
        left.append(pairs[:, 0])
        right.append(pairs[:, 1])
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``print`` within ``max_bits`` (at most 3) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one changed bit each find distances up to 3")
    # Entry: the half's place above its 32-bit value.  -1 enters the half itself, i sets its bit i.
    half = F.when(F.col("place") == 0, F.shiftrightunsigned("print", 32)).otherwise(F.col("print").bitwiseAND(0xFFFFFFFF))
    looked_up = (prints.select("print", F.explode(F.array(F.lit(0), F.lit(1))).alias("place"))
                 .select("print", "place", half.alias("half"))
                 .select("print", "place", "half", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("bit"))
                 .withColumn("mask", F.when(F.col("bit") < 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bit)")).cast("long"))
                 .where(F.col("half").bitwiseAND(F.col("mask")) == 0)
                 .select((F.expr("shiftleft(cast(place as bigint), 32)") + F.col("half") + F.col("mask")).alias("entry"),
                         "print", (F.col("bit") < 0).alias("own")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(entry, prints, own):
            a, b = links_in_entries(entry, prints, own, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        rest = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]
        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy(zero_copy_only=False)]
            rest = [np.concatenate(x) for x in zip(rest, new)]
            whole = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0  # the last entry may go on in the next batch
            if whole:
                yield links(*(x[:whole] for x in rest))
                rest = [x[whole:] for x in rest]
        yield links(*rest)

    return looked_up.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(<id>, text_hash, print, component_id, root)`` for each row; ``component_id`` is the least id that links lead to.

    ``root`` is the least fingerprint of the component, which tells components apart even if ids repeat.  Rows link when their fingerprints differ in at most ``max_bits`` bits.  Null and empty texts have
    fingerprint 0 and link like any others.  Repeated rows stay repeated.  A null id takes part but
    is nobody's component unless all ids of the component are null.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                              fingerprint(text_bytes(text_column), shingle_words).alias("print")), "fingerprints")
    first = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    linked = first.join(connected_components(near_links(first.select("print"), max_bits)).withColumnRenamed("node", "print"), "print")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(least, "root").select("print", "component_id", "root")
    of_print = stored(first.join(linked, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"),
                                                                 F.coalesce("root", "print").alias("root")), "fingerprint-components")
    return rows.join(of_print, "print", "left").select(F.col("id").alias(id_column), "text_hash", "print", "component_id", "root")


def first_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the least id.

    Of several rows with that id in a group, the one with the least hash of its text stays.  Texts that
    are no near duplicates all stay, even under one id.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    first = F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), "text_hash")).alias("first")
    firsts = found.groupBy("root").agg(first).select("first.id", "first.text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("key"), F.xxhash64(text_column).alias("hash"))
    same_row = Window.partitionBy("key", "hash").orderBy("hash")
    return (rows.join(firsts, rows.key.eqNullSafe(firsts.id) & (rows.hash == firsts.text_hash), "left_semi")
            .withColumn("n", F.row_number().over(same_row)).where("n = 1").select("row.*"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the least ``doc_id`` among its near duplicates."""
    found = near_duplicates(source_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
