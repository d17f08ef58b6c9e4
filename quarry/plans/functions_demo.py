"""Stored SQL functions applied to whole source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import sql_functions
from quarry.sources.files import source_table


def payment_status_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = sql_functions.register(spark)
    source_table(spark, source_dir, "payment_records").createOrReplaceTempView("payment_records_src")
    return spark.sql(f"SELECT payment_id, {schema}.payment_status_label(payment_status) AS status_label "
                     "FROM payment_records_src")


def full_name_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = sql_functions.register(spark)
    source_table(spark, source_dir, "driver_roster").createOrReplaceTempView("driver_roster_src")
    return spark.sql(f"SELECT driverId, {schema}.name_for_lists(name.surname, name.forename) AS full_name "
                     "FROM driver_roster_src")


def square_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = sql_functions.register(spark)
    source_table(spark, source_dir, "race_entries").createOrReplaceTempView("race_entries_src")
    return spark.sql(f"SELECT resultId, {schema}.square(grid) AS grid_squared FROM race_entries_src")
