"""Score documents with a byte PPM model and a word-frequency baseline, both trained on the corpus.

One pass over the training texts counts byte contexts and words.  Scoring is a second pass: it holds
the most frequent contexts and words in memory.  Other words are looked up with a join, and bytes after
other contexts in the table of all counts, dealt out by context.  What is in memory changes the speed, not the scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import id_remainder, stored, text_bytes
from quarry.llm.ppm import Level, PpmModel, count_grams, summed
from quarry.sources.files import source_table

ORDER = 5
#: Runs of ``ORDER + 1`` bytes and words kept in memory: those with the most frequent contexts, and the most frequent words.
MAX_GRAMS = 1 << 20
MAX_COMMON_WORDS = 100_000
#: Words and contexts that a task counts before it passes them on.
TASK_WORDS = 250_000
TASK_GRAMS = 1_000_000
#: Contexts up to this length are always in memory whole: UTF-8 has few runs of three bytes.
SHORT = 2
ENDING = (1 << 8 * (SHORT + 1)) - 1
#: The table of all counts is dealt into groups by the last ``SHORT + 1`` bytes of the context; a task holds one at a time.
LEAST_GROUPS = 2048
GROUP_GRAMS = 1 << 18
#: Texts, and grams not in memory, that are looked up together.
BLOCK_TEXTS = 2000
BLOCK_GRAMS = 1 << 21

COUNTS = "word binary, gram bigint, n bigint"
SCORED = "struct<n_tokens:bigint,n_common:bigint,base:double,score:double,rare:array<struct<word:binary,n:int>>,unknown:binary>"


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()  # bytes: only A-Z change, only ASCII space splits


def corpus_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``(word, gram, n)``: how often each word and each run of ``order + 1`` bytes occurs in ``texts(content)``."""

    def table(words: list[bytes], word_counts: list[int], grams: np.ndarray, gram_counts: np.ndarray) -> pa.RecordBatch:
        n = len(words)
        return pa.RecordBatch.from_arrays([
            pa.array(words + [None] * len(grams), pa.binary()),
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(grams.view(np.int64))]),
            pa.concat_arrays([pa.array(word_counts, pa.int64()), pa.array(gram_counts)])], ["word", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, none = Counter(), (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        grams = none
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for text in texts:
                words.update(words_of(text))
            grams = summed(*(np.concatenate(x) for x in zip(grams, count_grams(texts, order))))
            if len(words) > TASK_WORDS:
                yield table(list(words), list(words.values()), *none)
                words.clear()
            if len(grams[0]) > TASK_GRAMS:
                yield table([], [], *grams)
                grams = none
        yield table(list(words), list(words.values()), *grams)

    return texts.select("content").mapInArrow(count, COUNTS).groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame, most: int, size: str = "1") -> int:
    """A count such that rows of at most ``most`` in total ``size`` have it or more, as small as can be.

    Counts are told apart by their first 12 binary digits, so there are few groups however high they go.
    """
    step = F.expr("shiftleft(1L, greatest(length(bin(n)) - 12, 0))")
    rows = counts.groupBy((F.col("n") - F.col("n") % step).alias("n")).agg(F.sum(F.expr(size))).orderBy(F.desc("n")).collect()
    total, least = 0, 1 << 62
    for n, of_count in rows:
        total += of_count
        if total > most:
            break
        least = n
    return least


def _context() -> Column:
    return F.shiftright("gram", 8)


def ppm_model(grams: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS) -> PpmModel:
    """The model of the most frequent contexts in ``grams(gram, n)``, with at most ``max_grams`` of the longest grams.

    A context is in it with all bytes that followed it, or not at all.  As its shorter contexts are at least as
    frequent, the model gives the same chances after it as one of all contexts would.
    """
    least = _least_count(grams.groupBy(_context()).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")), max_grams, "kinds")
    levels = []
    for k in range(order + 1):
        low = grams.select(F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram"), "n").groupBy("gram").agg(F.sum("n").alias("n"))
        if k > SHORT:  # at most 256 rows share a context
            low = low.withColumn("of_context", F.sum("n").over(Window.partitionBy(_context()))).where(F.col("of_context") >= least)
        found = low.select("gram", "n").toArrow()
        levels.append((found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()))
    return PpmModel(*levels[-1], order, levels)


def _group_of(ending: np.ndarray | Column, n_groups: int) -> np.ndarray | Column:
    """Group of each context, from its last ``SHORT + 1`` bytes as a number: the same in numpy and in Spark."""
    return ending * 2654435761 % 4294967291 % n_groups


def _numbers(column: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(column.as_buffer(), kind)


def text_blocks(unknown: DataFrame, n_groups: int) -> DataFrame:
    """Texts in blocks: ``(block, numbers, sizes, codes, grams)`` from ``unknown(number, unknown)``.

    ``grams`` has each of a block's grams once, in order of their group.  ``codes`` tells for every gram of the texts which one
    it is, and ``sizes`` how many a text has.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            numbers, sizes = np.array([n for n, _ in rows], np.int64), np.array([len(g) for _, g in rows], np.int64)
            grams, codes = np.unique(np.concatenate([g for _, g in rows]), return_inverse=True)
            order = np.argsort(_group_of(grams >> 8 & ENDING, n_groups), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            columns = {"numbers": numbers, "sizes": sizes, "codes": rank[codes], "grams": grams[order]}
            return pa.RecordBatch.from_arrays([pa.array(numbers[:1]), *(pa.array([c.tobytes()], pa.binary()) for c in columns.values())], ["block", *columns])

        rows, held = [], 0
        for batch in batches:
            for number, grams in zip(batch["number"].to_pylist(), batch["unknown"]):
                rows.append((number, np.frombuffer(grams.as_py(), np.int64)))
                held += len(rows[-1][1])
                if len(rows) == BLOCK_TEXTS or held >= BLOCK_GRAMS:
                    yield block(rows)
                    rows, held = [], 0
        if rows:
            yield block(rows)

    return unknown.select("number", "unknown").mapInArrow(pack, "block bigint, numbers binary, sizes binary, codes binary, grams binary")


def looked_up(unknown: DataFrame, grams: DataFrame, n_grams: int, short: list[Level], order: int = ORDER) -> DataFrame:
    """``(number, score)``: log10 probability of the grams in ``unknown(number, unknown)`` under a model of all ``grams(gram, n)``.

    A block of texts asks for each of its grams once.  The answers come back to the block, where those of each text are added
    up.  Grams are dealt into groups: a group has all longer contexts that end in the same bytes, so its own model is exact
    for them.  ``short`` are the levels of the contexts up to ``SHORT`` bytes.
    """
    n_groups = max(LEAST_GROUPS, n_grams // GROUP_GRAMS)
    shared = unknown.sparkSession.sparkContext.broadcast(short)
    blocks = stored(text_blocks(unknown, n_groups), "text-blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, wanted in zip(batch["block"].to_pylist(), batch["grams"]):
                own = _numbers(wanted, np.int64)
                groups = _group_of(own >> 8 & ENDING, n_groups)
                cuts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(own) else np.zeros(1, int)
                yield pa.RecordBatch.from_arrays([pa.array(groups[cuts[:-1]], pa.int64()), pa.array(np.full(len(cuts) - 1, block)),
                                                  pa.array([own[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["part", "block", "wanted"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts, model = None, [], None
        for batch in batches:
            parts, wanted = batch["part"].to_numpy(), batch["wanted"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (wanted[1:] != wanted[:-1]), True]) if len(parts) else []
            asked = []
            for a, b in zip(cuts, cuts[1:]):
                rows = batch.slice(a, b - a)
                if parts[a] != part:
                    part, counts, model = parts[a], [(np.zeros(0, np.int64),) * 2], None
                if not wanted[a]:  # a group's counts come before what is wanted of it
                    counts.append((rows["gram"].to_numpy(), rows["n"].to_numpy()))
                    continue
                if model is None:
                    own, n = (np.concatenate(x) for x in zip(*counts))
                    model, counts = PpmModel(own.view(np.uint64), n, order, ready=shared.value), []
                asked += [(block, part, model.log10_of(_numbers(own, np.uint64)).tobytes()) for block, own in zip(rows["block"].to_pylist(), rows["wanted"])]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in asked], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                                             ["block", "part", "found"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(numbers, sizes, codes, found) -> pa.RecordBatch:
            values = np.concatenate([np.zeros(0), *found])
            sums = np.bincount(np.repeat(np.arange(len(numbers)), sizes), values[codes], len(numbers)).astype(float)
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(sums, pa.float64())], ["number", "score"])

        texts, found = None, []
        for batch in batches:
            for i, answered in enumerate(batch["found"]):
                if answered.is_valid:  # answers follow their block, in order of their group
                    found.append(_numbers(answered, np.float64))
                    continue
                if texts is not None:
                    yield table(*texts, found)
                texts, found = [_numbers(batch[c][i], kind) for c, kind in (("numbers", np.int64), ("sizes", np.int64), ("codes", np.uint32))], []
        if texts is not None:
            yield table(*texts, found)

    wanted = blocks.select("block", "grams").mapInArrow(ask, "part bigint, block bigint, wanted binary")
    counts = grams.select(_group_of(_context().bitwiseAND(ENDING), n_groups).alias("part"), "gram", "n")
    answers = (counts.unionByName(wanted, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("wanted").isNotNull())
               .mapInArrow(answer, "block bigint, part bigint, found binary"))
    return (blocks.drop("grams").unionByName(answers, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("part").asc_nulls_first())
            .mapInArrow(add_up, "number bigint, score double"))


def score_texts(docs: DataFrame, training: DataFrame, text_column: str = "text", order: int = ORDER) -> DataFrame:
    """``(row, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    ``score`` is the log10 probability of the text's bytes and its end under a PPM model of the texts in
    ``training``; ``base_score`` that of its words (small letters, cut at white space) and its end by their
    smoothed frequency there.  Null texts count as empty.  Without training rows, all bytes are equally likely.
    """
    spark = docs.sparkSession
    texts = training.select(text_bytes(text_column).alias("content"))
    counts = stored(corpus_counts(texts, order), "corpus-counts")
    words = counts.where("word IS NOT NULL").select("word", "n")
    n_texts = texts.count()
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train = n_words + n_texts
    divisor = math.log10(n_train + 0.1 * (n_distinct + (n_texts > 0) + 1))
    frequent = _least_count(words, MAX_COMMON_WORDS)
    common = {bytes(w): n for w, n in words.where(F.col("n") >= frequent).collect()}
    grams = counts.where("gram IS NOT NULL").select("gram", "n")
    ppm, n_grams = ppm_model(grams, order, MAX_GRAMS), grams.count()
    whole = len(ppm.levels[-1].grams) == n_grams  # then a context that is not in memory is in no training text
    shared = spark.sparkContext.broadcast((ppm, common))
    end = math.log10(n_texts + 0.1) - divisor

    @F.arrow_udf(SCORED)
    def score(texts: pa.Array) -> pa.Array:
        model, common = shared.value
        contents = texts.to_pylist()
        n_tokens, n_common, base, rare = [], [], [], []
        for content in contents:
            found = words_of(content)
            known = [common[w] for w in found if w in common]
            n_tokens.append(len(found) + 1)
            n_common.append(len(known) + (n_texts > 0))
            base.append(float(np.log10(np.array(known) + 0.1).sum()) - len(known) * divisor + end)
            rare.append([{"word": w, "n": n} for w, n in Counter(w for w in found if w not in common).items()] if len(known) < len(found) else [])
        scores, unknown = (model.score(contents), [b""] * len(contents)) if whole else model.score_known(contents)
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens, pa.int64()), pa.array(n_common, pa.int64()), pa.array(base, pa.float64()), pa.array(scores),
             pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))), pa.array(unknown, pa.binary())],
            ["n_tokens", "n_common", "base", "score", "rare", "unknown"])

    scored = stored(docs.select(F.struct(*(c for c in docs.columns if c != text_column)).alias("row"), score(text_bytes(text_column)).alias("s"))
                    .select(F.monotonically_increasing_id().alias("number"), "row", "s.*"), "scored-texts")
    rare = scored.select("number", F.explode("rare").alias("r")).select("number", "r.word", F.col("r.n").alias("times"))
    rest = (rare.join(words.where(F.col("n") < frequent), "word", "left")
            .select("number", (F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.1) - divisor)).alias("rare_base"),
                    F.when(F.col("n") > 0, F.col("times")).alias("n_rare"), F.lit(0.0).alias("rest")))
    if not whole:
        found = looked_up(scored, grams, n_grams, ppm.levels[:SHORT + 1], order)
        rest = rest.unionByName(found.withColumnRenamed("score", "rest"), allowMissingColumns=True)
    rest = rest.groupBy("number").agg(*(F.sum(c).alias(c) for c in ("rare_base", "n_rare", "rest")))
    return scored.join(rest, "number", "left").select(
        "row", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with models trained on nine tenths of them, chosen by id."""
    docs = source_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 10) == 0
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select(F.col("row.doc_id").alias("doc_id"), "n_tokens", "n_known", "train_tokens", "base_score", "score").withColumn("held_out", held_out)
