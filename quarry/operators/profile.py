"""Column profiles: rows, nulls, distinct values, least and greatest value per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _profile_column(df: DataFrame, field: T.StructField) -> DataFrame:
    """Measures of one column, from its distinct values and how often each occurs."""
    values = df.select(F.col(f"`{field.name}`").alias("v")).groupBy("v").agg(F.count("*").alias("n"))
    return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                      F.count("v").alias("distinct_values"), F.min("v").alias("lo"), F.max("v").alias("hi")).select(
        F.lit(field.name).alias("column_name"), "rows", "nulls", "distinct_values",
        _as_text(F.col("lo"), field.dataType).alias("min_value"), _as_text(F.col("hi"), field.dataType).alias("max_value"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column, in table order: rows, nulls, distinct_values, min_value, max_value.

    Minimum and maximum compare in the column's own type and are returned as text.  Each column is read by
    itself and combined to its distinct values before it is shuffled, so all columns together cost one scan.
    """
    simple = [f for f in df.schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    return reduce(DataFrame.union, (_profile_column(df, f) for f in simple))
