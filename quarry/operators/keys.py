"""Write-time column rules: identity (surrogate key) columns and generated columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


class SuppliedValueError(ValueError):
    """A write supplied a value for a column the table computes itself."""


def assign_identity(df: DataFrame, column: str, order_by: str, start: int = 100, step: int = 10,
                    high_water: int | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``column`` = start + step * i for i = 0, 1, ... over rows ordered by ``order_by``.

    ``order_by`` must be unique.  With ``high_water`` (the greatest key already
    used) the new keys continue above it in the same step.  Keys depend only on
    the sort order, so a rerun of a failed load assigns the same keys.  Rows are
    range-partitioned and numbered inside each partition; only one count per
    partition reaches the small offsets table, which is broadcast back.
    """
    if column in df.columns:
        raise SuppliedValueError(f"{column} is an identity column; values cannot be supplied")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, order_by).sortWithinPartitions(order_by).checkpoint()
    mid = F.monotonically_increasing_id()
    numbered = ordered.select("*", F.shiftright(mid, _ROW_BITS).alias("__part"),
                              (mid - F.shiftleft(F.shiftright(mid, _ROW_BITS), _ROW_BITS)).alias("__row"))
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.selectExpr(
        "__part", "coalesce(sum(__n) OVER (ORDER BY __part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS __off")
    first = start if high_water is None else high_water + step
    keyed = numbered.join(F.broadcast(offsets), "__part")
    return keyed.select(*df.columns, (F.lit(first) + F.lit(step) * (F.col("__off") + F.col("__row"))).alias(column))


class KeyLedger:
    """The ranges of surrogate keys that loads have reserved, kept as a small table under ``location``.

    Keys are start, start + step, ...  A range is reserved before its keys are used, so no two loads share a key; those of a
    load that never finished stay unused.  One load at a time may reserve keys.
    """

    def __init__(self, spark: SparkSession, location: str, start: int = 100, step: int = 10):
        self.spark, self.location, self.start, self.step = spark, location, start, step

    def ranges(self) -> DataFrame:
        """``(load, first_key, n_keys)`` of every reservation."""
        schema = "load STRING, first_key BIGINT, n_keys BIGINT"
        try:
            return self.spark.read.schema(schema).parquet(self.location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def reserve(self, load: str, n_keys: int) -> int:
        """The first of ``n_keys`` keys for ``load``: above all others, or the same again if it reserved as many before."""
        ranges = self.ranges()
        if earlier := ranges.where((F.col("load") == load) & (F.col("n_keys") == n_keys)).orderBy(F.desc("first_key")).first():
            return earlier.first_key
        end = ranges.agg(F.max(F.col("first_key") + F.col("n_keys") * self.step)).first()[0]
        first = self.start if end is None else end
        if n_keys:
            self.spark.createDataFrame([(load, first, n_keys)], ranges.schema).coalesce(1).write.mode("append").parquet(self.location)
        return first


def assign_next(df: DataFrame, column: str, order_by: str, ledger: KeyLedger, load: str, partitions: int | None = None) -> DataFrame:
    """Add ``column`` with the next keys of ``ledger``, in the order of the unique column ``order_by``.

    ``load`` names this load.  Repeated after a failure under the same name and with the same rows, it assigns the same keys.
    """
    numbered = assign_identity(df, column, order_by, start=0, step=1, partitions=partitions)
    last = numbered.agg(F.max(column)).first()[0]
    first = ledger.reserve(load, 0 if last is None else last + 1)
    return numbered.withColumn(column, F.lit(first) + F.lit(ledger.step) * F.col(column))


def with_generated(df: DataFrame, column: str, expression: str) -> DataFrame:
    """Derive ``column`` from ``expression`` on write.

    A supplied ``column`` must agree with the expression (null-safe); any row
    that disagrees rejects the whole write.
    """
    derived = F.expr(expression)
    if column in df.columns:
        bad = df.where(~F.col(column).eqNullSafe(derived)).limit(1).count()
        if bad:
            raise SuppliedValueError(f"supplied {column} disagrees with {expression}")
        return df.withColumn(column, derived)
    return df.withColumn(column, derived)
