"""File streams: sources with fixed or inferred schemas, lineage columns, table sinks."""

from __future__ import annotations

import json
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from quarry.functions.json_fields import variant_schema

log = logging.getLogger(__name__)


def file_stream(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str, **options) -> DataFrame:
    """New files under ``path`` as a stream; a file is read once, identified by its path."""
    return spark.readStream.format(fmt).schema(schema).options(**options).load(path)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the source file base name and the time the row's batch was processed."""
    return df.withColumns({"file_path": F.col("_metadata.file_name"), "ingestion_date": F.current_timestamp()})


def overlay_hints(schema: T.StructType, hints: str | None) -> T.StructType:
    """Replace the types of the columns named in ``hints`` (a DDL list); other columns stay."""
    if not hints:
        return schema
    override = {f.name: f for f in T.StructType.fromDDL(hints).fields}
    return T.StructType([override.get(f.name, f) for f in schema.fields])


#: Column for the fields of a record that its table's schema lacks.
OTHER_FIELDS = "other_fields"


def stored_schema(spark: SparkSession, schema_location: str) -> tuple[int, T.StructType | None]:
    """The newest schema version under ``schema_location`` and its number; 0 and None before the first."""
    try:
        newest = spark.read.text(schema_location).orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return newest.version, T.StructType.fromJson(json.loads(newest.value))


def _store_schema(spark: SparkSession, schema_location: str, version: int, schema: T.StructType) -> None:
    spark.createDataFrame([(schema.json(),)], "value STRING").coalesce(1).write.mode("overwrite").text(f"{schema_location}/version={version}")


def _plain(dtype: T.DataType) -> T.DataType:
    """Types as a file's schema has them: whole numbers, fractions and text."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_plain(dtype.elementType))
    return T.DoubleType() if isinstance(dtype, T.DecimalType) else T.StringType() if isinstance(dtype, (T.NullType, T.VariantType)) else dtype


def evolving_schema(spark: SparkSession, path: str, schema_location: str, table: str, hints: str | None = None) -> T.StructType:
    """The schema for a stream of JSON files: inferred once from the files present, and widened when a run starts.

    Whole numbers become BIGINT and other values text; ``hints`` set the types of the columns that they name.  Each
    version is stored under its number.  A new one is written if the rows at ``table`` hold fields that the last one lacks.
    """
    version, schema = stored_schema(spark, schema_location)
    if schema is None:
        inferred = spark.read.json(path).schema
        new = T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    else:
        try:
            others = spark.read.schema(f"{OTHER_FIELDS} VARIANT").parquet(table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return schema
        found = variant_schema(F.col(OTHER_FIELDS), others)
        # Names differ from each other in more than case, as columns must.
        known = {f.name.lower() for f in schema.fields}
        new = T.StructType([f for f in _plain(found).fields if f.name.lower() not in known] if found else [])
    if not new.fields and schema is not None:
        return schema
    widened = T.StructType([*(schema.fields if schema else []), *overlay_hints(new, hints).fields])
    _store_schema(spark, schema_location, version + 1, widened)
    return widened


def json_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` from JSON text ``value``, and all other fields of the record in the VARIANT ``other_fields``.

    Other columns of ``lines`` stay.  Blank lines are left out; a line that is no JSON object has only nulls.
    """
    names = F.array(*(F.lit(f.name) for f in schema.fields)).cast("array<string>")
    unknown = F.size(F.array_except(F.json_object_keys("value"), names)) > 0
    others = F.map_filter(F.from_json("value", "MAP<STRING, VARIANT>"), lambda key, _: ~F.array_contains(names, key))
    kept = [c for c in lines.columns if c != "value"]
    return (lines.where(F.length(F.trim("value")) > 0)
            .select(F.from_json("value", schema).alias("_record"), F.when(unknown, F.to_variant_object(others)).alias(OTHER_FIELDS), *kept)
            .select("_record.*", OTHER_FIELDS, *kept))


def evolved_rows(spark: SparkSession, table: str, schema: T.StructType, *more: str) -> DataFrame:
    """The rows at ``table`` with all columns of ``schema``, also where a row came before its column did; then ``more`` (a DDL list)."""
    stored = T.StructType([*schema.fields, T.StructField(OTHER_FIELDS, T.VariantType()), *T.StructType.fromDDL(", ".join(more)).fields])
    rows = spark.read.schema(stored).parquet(table)
    earlier = {f.name: F.try_variant_get(OTHER_FIELDS, "$['" + f.name + "']", f.dataType.simpleString()) for f in schema.fields if "'" not in f.name}
    return rows.select(*(F.coalesce(F.col(f"`{n}`"), earlier[n]).alias(n) if n in earlier else F.col(f"`{n}`") for n in stored.fieldNames()))


def start_to_table(df: DataFrame, location: str, checkpoint: str, name: str | None = None, **trigger) -> StreamingQuery:
    """Start appending a stream to a Parquet folder (exactly-once file sink) and return the running query.

    ``stop()`` ends it at any time: a query started later on the same checkpoint goes on after the last whole batch, without
    loss or repeats.  ``trigger`` is one of the options of a stream's trigger, such as ``processingTime="1 minute"``.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", location).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_to_table(df: DataFrame, location: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder until no new files remain."""
    start_to_table(df, location, checkpoint, availableNow=True).awaitTermination()


class StreamProgress(StreamingQueryListener):
    """Logs every batch of the session's streams, and sums up the rows that named queries read.

    Register it with ``spark.streams.addListener``.
    """

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.failed: dict[str, str] = {}
        self._names: dict[str, str] = {}

    def onQueryStarted(self, event) -> None:
        self._names[str(event.runId)] = event.name or str(event.id)

    def onQueryProgress(self, event) -> None:
        name = event.progress.name or str(event.progress.id)
        self.rows[name] = self.rows.get(name, 0) + event.progress.numInputRows
        log.info("stream %s, batch %d: %d rows", name, event.progress.batchId, event.progress.numInputRows)

    def onQueryTerminated(self, event) -> None:
        name = self._names.pop(str(event.runId), str(event.id))
        if event.exception:
            self.failed[name] = event.exception
        log.info("stream %s ended%s", name, " with an error" if event.exception else "")


def run_foreach_batch(df: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process a stream batch by batch with ``handler(batch_df, batch_id)`` until caught up."""
    query = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .outputMode(output_mode).trigger(availableNow=True).start())
    query.awaitTermination()
