"""Turn raw documents into sharded training text.

Each stage takes the documents that the one before it kept and returns those it keeps.  Stages are
written as Parquet in between, so each starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, mixing, sharding, simhash, toxicity
from quarry.llm.common import bound_batches, stored, text_bytes
from quarry.sources.files import source_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the sentence model, trained on the labels, finds toxic.  Null and empty texts are clean."""
    bound_batches(spark)
    model = toxicity.fit(docs, source_table(spark, sf_dir, "labels"))
    row = docs.select(F.struct("*").alias("row"))
    score = toxicity.toxicity(text_bytes("row.text"), model)["score"]
    return row.where(score < toxicity.THRESHOLD).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; of rows with that id, one.

    Null and empty texts are near duplicates of each other.
    """
    bound_batches(spark)
    return simhash.first_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of texts; drop documents that are mostly such text.  Null and empty texts stay."""
    bound_batches(spark)
    clean = decontaminate.decontaminate(docs, source_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as its rate says, so that quality levels have their wanted token shares.

    Null and empty texts count as one token.
    """
    bound_batches(spark)
    mixed = mixing.mix(docs, source_table(spark, sf_dir, "labels"), mixing.QUALITY_SHARES)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a place in 16 shards of nearly equal bytes; null and empty texts count as one byte."""
    return sharding.shard_by_size(docs, sharding.text_size(F.col("text")), F.xxhash64("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark text", remove_benchmark_text),
    ("mixing", mix_by_quality),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
