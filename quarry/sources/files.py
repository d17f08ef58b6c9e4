"""Readers for landed files.

Each reader is a thin, explicit call of Spark's own data sources, so that file
splitting, column pruning and filter pushdown stay with Spark.  Schemas are
always passed where the job declares one; inference costs an extra pass over
the data and is used only where the job asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str | None


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: Schema = None, header: bool = True,
             sep: str = ",", **options) -> DataFrame:
    """CSV with or without a header; a supplied schema binds columns by position."""
    reader = spark.read.option("header", header).option("sep", sep).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: Schema = None, header: bool = True, **options) -> DataFrame:
    """Tab-separated text with a header; every column is a string unless a schema is given."""
    return read_csv(spark, path, schema=schema, header=header, sep="\t", **options)


def read_json(spark: SparkSession, path: str, schema: Schema = None, multiline: bool = False,
              **options) -> DataFrame:
    """JSON Lines, or whole multi-line documents when ``multiline`` (such files are not split)."""
    reader = spark.read.option("multiLine", multiline).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path, modificationTime, length, content``; bytes are not decoded."""
    return spark.read.format("binaryFile").load(path)


def with_source_file(df: DataFrame, column: str = "file_path") -> DataFrame:
    """Attach the base name of the file each row was read from, taken at the scan."""
    return df.withColumn(column, F.col("_metadata.file_name"))
