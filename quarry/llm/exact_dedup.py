"""Exact deduplication with state that outlives the run.

Texts are equal when identical without ASCII white space.  Each text's SHA-256 digest is the key
of a streaming aggregation whose state never expires and is kept on disk by RocksDB.  The state
holds, for each digest, the row that stays: its length, its id and the file that holds its text.
Later loads into the same folder are compared with all earlier ones.  Rows that hit a known digest
are compared byte by byte before they count as copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quarry.llm.common import stored, text_bytes
from quarry.session import new_run_dir
from quarry.sources.files import source_table

#: Size of the filter for digests that several rows share: 8 MB, whatever the number of rows.
FILTER_BITS = 1 << 26
WHITE_SPACE = b" \t\n\v\f\r"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves several MB of disk
}
ENTRY = "id bigint, digest binary, points int, locator string"


@F.arrow_udf(BinaryType())
def without_space(texts: pa.Array) -> pa.Array:
    return pa.array([t.as_py().translate(None, WHITE_SPACE) for t in texts], pa.binary())


def text_digest(text: Column, digest_bytes: int = 32) -> Column:
    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.as_py().translate(None, WHITE_SPACE)).digest()[:digest_bytes] for t in texts], pa.binary())
    return digest(text)


def _best(*more: str) -> Column:
    """The row that stays: most code points, then the smallest id (a null id last)."""
    return F.max(F.struct("points", (-F.col("id")).alias("minus_id"), *more))


class DuplicateState:
    """Digests seen so far, in ``folder`` on the shared file system: one row that stays for each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def add(self, entries: DataFrame) -> None:
        """Append entries and fold those not yet seen into the state; a stopped call is finished by the next."""
        entries.write.mode("append").parquet(f"{self.folder}/entries")
        conf = self.spark.conf
        before = {key: conf.get(key, None) for key in STATE_CONF}
        for key, value in STATE_CONF.items():
            conf.set(key, value)
        try:
            groups = (self.spark.readStream.schema(ENTRY).parquet(f"{self.folder}/entries").groupBy("digest")
                      .agg(_best("locator").alias("best"), F.count("*").alias("size")))
            (groups.writeStream.outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{self.folder}/checkpoint").foreachBatch(self._keep).start().awaitTermination())
        finally:
            for key, value in before.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)

    def _keep(self, groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch}")

    def entries(self) -> DataFrame:
        return self.spark.read.schema(ENTRY).parquet(f"{self.folder}/entries")

    def groups(self) -> DataFrame:
        """``(digest, best, size)`` as of the last batch that changed each digest."""
        changes = self.spark.read.parquet(f"{self.folder}/groups")
        newest = F.max(F.struct("batch", "best", "size"))
        return stored(changes.groupBy("digest").agg(newest.alias("now")).select("digest", "now.best", "now.size"), "duplicate-groups")


def _bit(digest: Column) -> Column:
    """Number of a digest's bit in the filter, from its first four bytes."""
    first = F.coalesce(F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long"), F.lit(0))
    return first.bitwiseAND(FILTER_BITS - 1)


def _differing_digests(groups: DataFrame, docs: DataFrame, text_column: str, digest_bytes: int) -> DataFrame:
    """Digests whose texts are not all the same bytes.

    Only texts with a digest that several rows share are compared, and each task passes on two of a digest at
    most.  A filter of fixed size picks them; what it lets through by mistake does no harm.
    """
    place = _bit(F.col("digest")) + 1
    marked = (groups.where("size > 1").groupBy(F.bitmap_bucket_number(place).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    shared = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in marked:
        shared[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(shared.reshape(-1))

    @F.arrow_udf("struct<digest:binary,plain:binary>")
    def hits(texts: pa.Array) -> pa.Array:
        digests, plains, marks = [], [], shared.value
        for text in texts:
            plain = text.as_py().translate(None, WHITE_SPACE)
            digest = hashlib.sha256(plain).digest()[:digest_bytes]
            bit = int.from_bytes(digest[:4], "big") % FILTER_BITS
            hit = marks[bit >> 3] >> (bit & 7) & 1
            digests.append(digest if hit else None)
            plains.append(plain if hit else None)
        return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(plains, pa.binary())], ["digest", "plain"])

    compared = docs.select(hits(text_bytes(text_column)).alias("hit")).select("hit.*").where(F.col("digest").isNotNull())
    return compared.groupBy("digest").agg((F.min("plain") != F.max("plain")).alias("differ")).where("differ").select("digest")


def exact_duplicates(docs: DataFrame, state: DuplicateState, id_column: str = "doc_id", text_column: str = "text",
                     locator: Column | None = None, digest_bytes: int = 32, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``docs`` to ``state``; ``(<id>, keep_id, group_size, kept, digest)`` for each row added so far.

    ``earlier`` holds the rows of earlier calls with the same state, to compare copies with.  Null texts count as empty.  Of equal
    texts, the row with the most code points in the original stays, then the smallest id.  Rows repeated
    with their id are all kept if one is.
    """
    points = F.length(F.coalesce(F.col(text_column), F.lit("")))
    state.add(docs.select(F.col(id_column).cast("long").alias("id"), text_digest(text_bytes(text_column), digest_bytes).alias("digest"),
                          points.alias("points"), (locator if locator is not None else F.lit(None)).cast("string").alias("locator")))
    docs = docs if earlier is None else docs.select(id_column, text_column).union(earlier.select(id_column, text_column))
    groups = state.groups()
    found = state.entries().join(groups, "digest").select("id", "digest", "points", (-F.col("best.minus_id")).alias("keep"), "size")
    differing = stored(_differing_digests(groups, docs, text_column, digest_bytes), "differing-digests")
    if not differing.isEmpty():
        found = _regrouped(found, differing, docs, id_column, text_column)
    return found.select(F.col("id").alias(id_column), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep")).alias("kept"), "digest")


def _regrouped(found: DataFrame, differing: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Group the rows of digests shared by different texts by their whole texts instead."""
    texts = docs.select(F.col(id_column).alias("text_id"), F.col(text_column).alias("text")).distinct()
    own = found.join(differing, "digest", "left_semi")
    rows = own.join(texts, own.id.eqNullSafe(texts.text_id)).withColumn("plain", without_space(text_bytes("text")))
    same = Window.partitionBy("digest", "plain")
    best = F.max(F.struct("points", (-F.col("id")).alias("minus_id"))).over(same)
    rows = rows.select("id", "digest", "points", (-best["minus_id"]).alias("keep"), F.count("*").over(same).alias("size"))
    return found.join(differing, "digest", "left_anti").unionByName(rows)


def document_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text, and the digest of that text."""
    docs = source_table(spark, sf_dir, "documents")
    state = DuplicateState(spark, new_run_dir(spark, "duplicate-state"))
    found = exact_duplicates(docs, state, locator=F.col("_metadata.file_path"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
