"""Racing reports: everything known about each race entry, and the standings after each race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators.ranking import group_rank
from quarry.sources.files import source_table

# A qualifying time: minutes, seconds and milliseconds.
LAP_TIME = r"^(\d{1,2}):([0-5]\d)\.(\d{3})\z"


def lap_milliseconds(text: Column) -> Column:
    """``m:ss.SSS`` in milliseconds; null for any other text."""
    part = lambda group: F.regexp_extract(text, LAP_TIME, group).cast("int")
    return F.when(text.rlike(LAP_TIME), part(1) * 60_000 + part(2) * 1000 + part(3))


def race_weekend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race entry: circuit, team, qualifying, pit stops and places gained.

    Qualifying rows and pit stops are summed up per race and driver before the join, so no entry is repeated.  What
    another source lacks is null, and the entry stays.  A pit stop that was delivered twice counts once.  A start from
    the pit lane (grid 0) has no places gained.
    """
    table = lambda name: source_table(spark, source_dir, name)
    entries = table("race_entries").select("resultId", "raceId", "driverId", "constructorId", "grid", "position")
    circuits = table("race_calendar").select("raceId", "circuitId").join(
        table("race_circuits").select("circuitId", F.col("location").alias("circuit_location")), "circuitId").drop("circuitId")
    teams = table("race_constructors").select("constructorId", F.col("name").alias("team"))
    qualifying = table("qualifying_results").groupBy("raceId", "driverId").agg(
        F.min("position").alias("qualifying_position"),
        F.min(F.least(*(lap_milliseconds(F.col(q)) for q in ("q1", "q2", "q3")))).alias("best_qualifying_ms"))
    pits = table("pit_stops").distinct().groupBy("raceId", "driverId").agg(
        F.count("*").alias("stops"), F.sum("milliseconds").alias("pit_time_ms"))
    joined = (entries.join(circuits, "raceId", "left").join(teams, "constructorId", "left")
              .join(qualifying, ["raceId", "driverId"], "left").join(pits, ["raceId", "driverId"], "left"))
    return joined.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "circuit_location", "team", "qualifying_position", "best_qualifying_ms", "grid", "position",
        F.when(F.col("grid") != 0, F.col("grid") - F.col("position")).alias("places_gained"),
        F.coalesce("stops", F.lit(0).cast("bigint")).alias("stops"), "pit_time_ms")


def championship_progress(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The season's standings after each race: every driver's points so far, rank and gap to the leader.

    Drivers appear from their first race of the season on, and keep their points when they miss one.  Entries whose race
    or driver is missing drop out, as in the season's standings.  The totals are stored, since ranks and gaps both read them.
    """
    lake = lake or Lakehouse(spark)
    races = source_table(spark, source_dir, "race_calendar").select("raceId", F.col("year").alias("race_year"), "round")
    drivers = source_table(spark, source_dir, "driver_roster").select("driverId")
    points = (source_table(spark, source_dir, "race_entries").join(drivers, "driverId", "left_semi").groupBy("raceId", "driverId")
              .agg(F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points")))
    scored = lake.replace_table(points.join(races, "raceId"), "silver", "race_points")

    # The window sees one row for each race of a season.
    order = Window.partitionBy("race_year").orderBy("round", "raceId")
    held = scored.select("race_year", "round", "raceId").distinct().withColumn("number", F.row_number().over(order))
    first = scored.join(held.select("raceId", "number"), "raceId").groupBy("race_year", "driverId").agg(F.min("number").alias("first"))
    rows = (first.join(held, "race_year").where(F.col("number") >= F.col("first"))
            .join(scored.select("raceId", "driverId", "points"), ["raceId", "driverId"], "left"))
    so_far = Window.partitionBy("race_year", "driverId").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    race_points = F.coalesce("points", F.lit(0.0))
    totals = lake.replace_table(rows.select(
        "race_year", "round", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        race_points.alias("race_points"), F.sum(race_points).over(so_far).alias("total_points")), "silver", "race_totals")
    leaders = totals.groupBy("race_id").agg(F.max("total_points").alias("leader"))
    return group_rank(totals, ["race_id"], "total_points").join(leaders, "race_id").select(
        "race_year", "round", "race_id", "driver_id", "race_points", "total_points", "rank",
        (F.col("leader") - F.col("total_points")).alias("gap_to_leader"))


# DuckDB SQL stating the same results over the source tables, used by the tests.
WEEKEND_SQL = r"""
WITH times AS (
  SELECT raceId, driverId, position, unnest([q1, q2, q3]) AS t FROM qualifying_results),
ms AS (
  SELECT raceId, driverId, position, CASE WHEN regexp_full_match(t, '\d{1,2}:[0-5]\d\.\d{3}')
         THEN CAST(split_part(t, ':', 1) AS INT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS INT) END AS ms FROM times)
SELECT e.resultId, e.raceId, e.driverId,
       (SELECT location FROM race_calendar c JOIN race_circuits USING (circuitId) WHERE c.raceId = e.raceId),
       (SELECT name FROM race_constructors t WHERE t.constructorId = e.constructorId),
       (SELECT min(position) FROM ms WHERE ms.raceId = e.raceId AND ms.driverId = e.driverId),
       (SELECT min(ms) FROM ms WHERE ms.raceId = e.raceId AND ms.driverId = e.driverId),
       e.grid, e.position, e.grid - CASE WHEN e.grid <> 0 THEN e.position END,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops) p WHERE p.raceId = e.raceId AND p.driverId = e.driverId),
       (SELECT CAST(sum(milliseconds) AS BIGINT) FROM (SELECT DISTINCT * FROM pit_stops) p
        WHERE p.raceId = e.raceId AND p.driverId = e.driverId)
FROM race_entries e
"""

PROGRESS_SQL = """
WITH entries AS (SELECT year, round, raceId, driverId, points FROM race_entries JOIN race_calendar USING (raceId)
                 WHERE driverId IN (SELECT driverId FROM driver_roster)),
races AS (SELECT DISTINCT year, round, raceId FROM entries),
totals AS (
  SELECT r.year, r.round, r.raceId, e.driverId,
         coalesce(sum(CAST(points AS DOUBLE)) FILTER (e.raceId = r.raceId), 0) AS race_points,
         coalesce(sum(CAST(points AS DOUBLE)), 0) AS total
  FROM races r JOIN entries e ON e.year = r.year AND (e.round, e.raceId) <= (r.round, r.raceId) GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY raceId ORDER BY total DESC) AS INT), max(total) OVER (PARTITION BY raceId) - total
FROM totals
"""
