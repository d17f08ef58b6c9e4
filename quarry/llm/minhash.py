"""Near-duplicate documents by MinHash sketches of their word shingles.

Sets of shingles are sketched by fast similarity sketching, which fills every coordinate after a few rounds.  Sets that agree
in a band of coordinates meet in a bucket, and links between them are confirmed on the full sets.  No bucket's pairs
are all compared: first every set is compared with one set of its bucket, and then only sets that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import bound_batches, stored, text_bytes
from quarry.operators.components import connected_components
from quarry.operators.key_filter import maybe_among
from quarry.sources.files import source_table

SHINGLE_WORDS = 5
#: Coordinates of a sketch: a power of two.
COORDINATES = 128
#: Coordinates that make a band.  Sets with a similarity of 0.85 miss each other in all 25 bands once in 2 million times.
BAND = 5
#: Least similarity of two linked sets, in hundredths.
SIMILARITY = 85
#: Texts sketched at a time.
SLICE = 256
#: Shingles, over all its sets, of a block and of a chunk of sets that a task compares with each other.
BLOCK_SHINGLES = 1 << 17
CHUNK_SHINGLES = 1 << 19
#: Distinct shingles looked at together when counting shared ones.
SHARED_COLUMNS = 4096
EMPTY = np.uint64(2 ** 64 - 1)


def shingles_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word shingles; a text with fewer words is one shingle, one without words none."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII space splits
    n = min(shingle_words, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(b" ".join(s)) for s in zip(*(words[i:] for i in range(n)))), np.uint64, len(words) - n + 1))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A fresh hash of each 64-bit value."""
    z = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def sketches(sets: list[np.ndarray], t: int = COORDINATES) -> np.ndarray:
    """A row of ``t`` coordinates for each set of hashes.

    In each round every element is placed in one bin by a hash, and a bin keeps the least hash that it was given first.  From
    round ``t`` on all elements go to one bin after another, so that each bin fills.  A set needs no more rounds once
    its bins are full.  Two sets agree in a coordinate with a chance equal to their similarity.
    """
    out = np.full((len(sets), t), EMPTY)
    own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    shift, low = np.uint64(64 - t.bit_length() + 1), np.uint64(2 ** 55 - 1)
    for turn in range(2 * t):
        if not len(values):
            break
        h = _mixed(values, turn + 1)
        bins = (h >> shift).astype(np.int64) if turn < t else turn - t
        np.minimum.at(out.reshape(-1), own * t + bins, (h & low) | np.uint64(turn << 55))
        open_sets = (out == EMPTY).any(axis=1)
        if not open_sets.all():
            left = open_sets[own]
            own, values = own[left], values[left]
    return out


def bands_of(sketch: np.ndarray, size: int = BAND) -> np.ndarray:
    """A hash of each band of ``size`` coordinates, for each row; bands at different places differ."""
    n = sketch.shape[1] // size
    out = np.zeros((len(sketch), n), np.uint64) + np.arange(n, dtype=np.uint64)
    for i in range(size):
        out = _mixed(out ^ sketch[:, i:n * size:size], i)
    return out


def _sketched(text: Column, shingle_words: int) -> Column:
    """``struct<key, n, bands, shingles>`` of a binary text column.  Equal sets have the same key; an empty one has no bands."""

    @F.arrow_udf("struct<key:binary,n:long,bands:array<long>,shingles:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        keys, sizes, bands, shingles = [], [], [], []
        for start in range(0, len(texts), SLICE):
            sets = [shingles_of(t.as_py(), shingle_words) for t in texts.slice(start, SLICE)]
            raw = [s.tobytes() for s in sets]
            keys += [xxhash.xxh3_128_digest(r) for r in raw]
            sizes += [len(s) for s in sets]
            bands += [b if len(s) else b[:0] for s, b in zip(sets, bands_of(sketches(sets)).view(np.int64))]
            shingles += raw
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                                           pa.array(shingles, pa.binary())], ["key", "n", "bands", "shingles"])
    return sketch(text)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``left`` shares with each of ``right``; sets are sorted."""
    def flat(sets):
        return np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    (a, of_a), (b, of_b) = flat(left), flat(right)
    both = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)

    def placed(values, owners):
        at = np.searchsorted(both, values)
        found = at < len(both)
        found[found] = both[at[found]] == values[found]
        order = np.argsort(at[found], kind="stable")
        return at[found][order], owners[found][order]

    (at_a, of_a), (at_b, of_b) = placed(a, of_a), placed(b, of_b)
    for start in range(0, len(both), SHARED_COLUMNS):
        parts = []
        for at, owners, n in ((at_a, of_a, len(left)), (at_b, of_b, len(right))):
            i, j = np.searchsorted(at, [start, start + SHARED_COLUMNS])
            part = np.zeros((n, min(SHARED_COLUMNS, len(both) - start)), np.float32)
            part[owners[i:j], at[i:j] - start] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T  # whole numbers: exact up to 2^24 shared shingles
    return out.astype(np.int64)


def are_similar(shared: np.ndarray, size: np.ndarray, other_size: np.ndarray, similarity: int) -> np.ndarray:
    return 100 * shared >= similarity * (size + other_size - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the ``pairs(a, b)`` of set numbers whose full sets are similar."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(bool(are_similar(shared, len(a), len(b), similarity)))
        return pa.array(out, pa.bool_())

    side = lambda name: sets.select(F.col("number").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("shingles_a", "shingles_b")).select("a", "b")


def _links_between(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``(a, b)`` between groups of ``members(bucket, number, root)`` that share a bucket and have similar sets.

    In each bucket the sets outside its largest group are compared with all sets of other groups.  Large buckets are dealt
    into cells, each of a block of the former and a chunk of the latter.
    """
    members = members.join(sets.select("number", "n"), "number")
    groups = members.groupBy("bucket", "root").agg(F.sum("n").alias("size"))
    buckets = groups.groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.sum("size").alias("whole"),
                                           F.max("size").alias("most")).where("whole > most")
    blocks = F.ceil((F.col("whole") - F.col("most")) / BLOCK_SHINGLES)
    chunks = F.ceil(F.col("whole") / CHUNK_SHINGLES)
    dealt = (members.join(buckets.select("bucket", "largest", blocks.alias("blocks"), chunks.alias("chunks")), "bucket")
             .withColumn("block", F.pmod(F.xxhash64("number"), "blocks")).withColumn("chunk", F.pmod(F.xxhash64("number", F.lit(1)), "chunks")))
    # A set visits all blocks with its chunk; one outside the largest group also waits in its own block for all chunks.
    visits = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.col("chunk").alias("chunk")))
    waits = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: F.struct(F.col("block").alias("block"), c.alias("chunk")))
    cells = F.when(F.col("root") == F.col("largest"), visits).otherwise(F.array_union(visits, waits))
    dealt = dealt.select("bucket", "number", "root", "block", "chunk", "largest", F.explode(cells).alias("cell")).select(
        F.struct("bucket", "cell.block", "cell.chunk").alias("cell"), "number", "root",
        ((F.col("root") != F.col("largest")) & (F.col("block") == F.col("cell.block"))).alias("waits"),
        (F.col("chunk") == F.col("cell.chunk")).alias("visits"))
    filled = dealt.join(sets.select("number", "shingles"), "number").select(F.xxhash64("cell").alias("cell"), "root", "waits", "visits", "shingles")

    def compare(rows: list[dict]) -> set[tuple[int, int]]:
        waiting, visiting = ([(r["root"], np.frombuffer(r["shingles"], np.uint64)) for r in rows if r[role]] for role in ("waits", "visits"))
        roots, others = np.array([r for r, _ in waiting], np.int64), np.array([r for r, _ in visiting], np.int64)
        if not len(roots) or not len(others):
            return set()
        own, guests = [s for _, s in waiting], [s for _, s in visiting]
        near = are_similar(shared_counts(own, guests), np.array([len(s) for s in own])[:, None], np.array([len(s) for s in guests]), similarity)
        i, j = np.nonzero(near & (roots[:, None] != others))
        return set(zip(roots[i].tolist(), others[j].tolist()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(links):
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
        cell, rows = None, []
        for batch in batches:
            links = set()
            for row in batch.to_pylist():
                if row["cell"] != cell:
                    links |= compare(rows)
                    cell, rows = row["cell"], []
                rows.append(row)
            yield table(list(links))
        yield table(list(compare(rows)))

    return filled.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """``(<id>, n_shingles, component_id)`` for each row; ``component_id`` is the least id that links lead to.

    Two texts link if at least ``similarity`` hundredths of the distinct shingles in either are in both.  Null texts, and those without
    words, link with nothing, not even each other.  Repeated rows stay repeated.  A null id takes part but is nobody's
    component unless all ids of the component are null.
    """
    bound_batches(docs.sparkSession)
    rows = stored(docs.select(F.col(id_column).alias("id"), _sketched(text_bytes(text_column), shingle_words).alias("s"))
                  .select(F.monotonically_increasing_id().alias("number"), "id", "s.*"), "shingle-sets")
    # Copies are told apart from other sets once; from here on each distinct set counts as one.
    distinct = stored(rows.where("n > 0").groupBy("key").agg(F.min("id").alias("first"), F.min("number").alias("number"), F.first("bands").alias("bands")),
                      "distinct-sets")
    members = distinct.select(F.explode("bands").alias("bucket"), "number")
    shared = members.groupBy("bucket").agg(F.min("number").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared.select("bucket", "centre"), "bucket"), "shared-buckets")
    numbers = members.select("number").distinct()  # most sets share no bucket, so they are left out before the join
    sets = stored(maybe_among(rows.select("number", "n", "shingles"), numbers, ["number"]).join(numbers, "number"), "bucket-sets")

    pairs = members.where("number != centre").select(F.col("centre").alias("a"), F.col("number").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, similarity), "links")
    roots = connected_components(links)
    rooted = members.join(roots.withColumnRenamed("node", "number"), "number", "left").select("bucket", "number", F.coalesce("root", "number").alias("root"))
    further = stored(_links_between(stored(rooted, "rooted-members"), sets, similarity), "further-links")
    roots = connected_components(links.union(further))

    linked = distinct.select("key", "number", "first").join(roots.withColumnRenamed("node", "number"), "number", "left").withColumn("root", F.coalesce("root", "number"))
    of_root = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    of_key = linked.join(of_root, "root").select("key", "component_id")
    return (rows.select("id", "n", "key").join(of_key, "key", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the least ``doc_id`` among its near duplicates; those with their own id are kept."""
    found = near_duplicates(source_table(spark, sf_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
