"""Motor racing: file loads into Parquet, season standings and driver queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import to_snake_case
from quarry.lakehouse import Lakehouse
from quarry.operators.ranking import group_rank
from quarry.sources import files

# Declared schemas of the racing source files.
RACES_SCHEMA = "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING"
DRIVERS_SCHEMA = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
                  "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING")
RESULTS_SCHEMA = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
                  "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
                  "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, "
                  "statusId INT")
LAP_TIMES_SCHEMA = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
CIRCUITS_SCHEMA = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                   "lat DOUBLE, lng DOUBLE, alt INT, url STRING")
CONSTRUCTORS_SCHEMA = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
PIT_STOPS_SCHEMA = ("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
                    "milliseconds INT")
QUALIFYING_SCHEMA = ("qualifyingId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                     "position INT, q1 STRING, q2 STRING, q3 STRING")

# A start time is exactly HH:mm:ss on a 24-hour clock.
START_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def load_stamp(load_time: Column | None = None) -> Column:
    """The load instant: one value for every row of a run (injectable for tests)."""
    return load_time if load_time is not None else F.current_timestamp()


def full_name(name: Column) -> Column:
    """``forename surname``; null when the struct or either part is null."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_start() -> Column:
    """The race's ``date`` and start ``time`` as one timestamp; null if the time is null or malformed."""
    text = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(" "), F.col("time"))
    return F.when(F.col("time").rlike(START_TIME),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))).cast("timestamp")


def _write(df: DataFrame, output: str) -> DataFrame:
    df.write.mode("overwrite").parquet(output)
    return df.sparkSession.read.parquet(output)


def ingest_circuits(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """Circuits CSV: snake case, lat/lng/alt spelled out, url dropped, load time stamped."""
    df = to_snake_case(files.read_csv(spark, path, CIRCUITS_SCHEMA, header=True))
    df = (df.withColumnsRenamed({"lat": "latitude", "lng": "longitude", "alt": "altitude"})
          .drop("url").withColumn("ingestion_date", load_stamp(load_time)))
    return _write(df, output)


def ingest_races(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """Races CSV: date and start time combined into ``race_timestamp``; bad times give null."""
    df = files.read_csv(spark, path, RACES_SCHEMA, header=True)
    out = df.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
                    F.col("circuitId").alias("circuit_id"), "name", race_start().alias("race_timestamp"),
                    load_stamp(load_time).alias("ingestion_date"))
    return _write(out, output)


def ingest_constructors(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    df = to_snake_case(files.read_json(spark, path, CONSTRUCTORS_SCHEMA)).drop("url")
    return _write(df.withColumn("ingestion_date", load_stamp(load_time)), output)


def ingest_drivers(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """Nested drivers JSON: name struct flattened to ``forename surname``; url dropped."""
    df = to_snake_case(files.read_json(spark, path, DRIVERS_SCHEMA))
    out = df.select("driver_id", "driver_ref", "number", "code", full_name(F.col("name")).alias("name"),
                    "dob", "nationality", load_stamp(load_time).alias("ingestion_date"))
    return _write(out, output)


def ingest_results(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """Results JSON Lines: snake case, status id dropped."""
    df = to_snake_case(files.read_json(spark, path, RESULTS_SCHEMA)).drop("status_id")
    return _write(df.withColumn("ingestion_date", load_stamp(load_time)), output)


def ingest_pit_stops(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """One multi-line JSON document of pit stops."""
    df = to_snake_case(files.read_json(spark, path, PIT_STOPS_SCHEMA, multiline=True))
    return _write(df.withColumn("ingestion_date", load_stamp(load_time)), output)


def ingest_lap_times(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """A folder of headerless lap-time CSV files."""
    df = to_snake_case(files.read_csv(spark, path, LAP_TIMES_SCHEMA, header=False))
    return _write(df.withColumn("ingestion_date", load_stamp(load_time)), output)


def ingest_qualifying(spark: SparkSession, path: str, output: str, load_time: Column | None = None) -> DataFrame:
    """A folder of multi-line JSON qualifying documents."""
    df = to_snake_case(files.read_json(spark, path, QUALIFYING_SCHEMA, multiline=True))
    return _write(df.withColumn("ingestion_date", load_stamp(load_time)), output)


# ---------------------------------------------------------------- results and standings

def race_results(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                 load_time: Column | None = None) -> DataFrame:
    """Every race entry with its race and driver, stored for reports.  Entries whose race or driver is missing drop out."""
    lake = lake or Lakehouse(spark)
    races = files.source_table(spark, source_dir, "race_calendar").select(
        "raceId", F.col("year").alias("race_year"), F.col("name").alias("race_name"), race_start().alias("race_date"),
        F.col("circuitId").alias("circuit_id"))
    drivers = files.source_table(spark, source_dir, "driver_roster").select(
        "driverId", full_name(F.col("name")).alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"))
    entries = files.source_table(spark, source_dir, "race_entries").select(
        "raceId", "driverId", F.col("constructorId").alias("constructor_id"), "grid",
        F.col("fastestLap").alias("fastest_lap"), F.col("time").alias("race_time"), "points", "position")
    results = entries.join(races, "raceId").join(drivers, "driverId").select(
        F.col("raceId").alias("race_id"), "race_year", "race_name", "race_date", "circuit_id", "driver_name",
        "driver_number", "driver_nationality", "constructor_id", "grid", "fastest_lap", "race_time", "points",
        "position", load_stamp(load_time).alias("created_date"))
    return lake.replace_table(results, "gold", "race_results")


def season_totals(entries: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season and driver: total points and wins.  Entries whose race or driver is missing drop out."""
    joined = (entries.select("raceId", "driverId", "points", "position")
              .join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
              .join(drivers.select("driverId", full_name(F.col("name")).alias("driver_name")), "driverId"))
    return (joined.groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.first("driver_name").alias("driver_name"),
                 F.sum(F.col("points").cast("double")).alias("total_points"),
                 F.count_if(F.col("position") == 1).alias("wins")))


def driver_standings(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Drivers' totals with their rank by points within the season, stored for the year-to-year joins.

    The totals are stored first: ranking reads them twice, and so the race entries only once.
    """
    lake = lake or Lakehouse(spark)
    totals = lake.replace_table(season_totals(files.source_table(spark, source_dir, "race_entries"),
                                              files.source_table(spark, source_dir, "race_calendar"),
                                              files.source_table(spark, source_dir, "driver_roster")),
                                "silver", "season_totals")
    table = group_rank(totals, ["race_year"], "total_points", descending=True, name="rank")
    return lake.replace_table(table.select("race_year", "driver_id", "driver_name", "total_points", "wins", "rank"),
                              "gold", "driver_standings")


_STANDING_FIELDS = ["driver_id", "driver_name", "total_points", "wins", "rank"]


def _season(st: DataFrame, year: int) -> DataFrame:
    return st.where(F.col("race_year") == year).select(*[F.col(c).alias(f"{c}_{year}") for c in _STANDING_FIELDS])


def standings_join(spark: SparkSession, source_dir: str, how: str, first: int = 2018,
                   second: int = 2020) -> DataFrame:
    """Join two seasons' standings on driver name; null names never match."""
    st = driver_standings(spark, source_dir)
    a, b = _season(st, first), _season(st, second)
    cond = a[f"driver_name_{first}"] == b[f"driver_name_{second}"]
    joined = a.join(b, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*a.columns, *b.columns)


def standings_join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_join(spark, source_dir, "inner")


def standings_join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_join(spark, source_dir, "left")


def standings_join_right(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_join(spark, source_dir, "right")


def standings_join_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_join(spark, source_dir, "full")


def standings_join_semi(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_join(spark, source_dir, "left_semi")


def standings_join_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_join(spark, source_dir, "left_anti")


# ---------------------------------------------------------------- driver queries

def _drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.source_table(spark, source_dir, "driver_roster")


def youngest_driver_dob(spark: SparkSession, source_dir: str) -> DataFrame:
    return _drivers(spark, source_dir).agg(F.max("dob").alias("max_dob"))


def british_driver_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _drivers(spark, source_dir).where(F.col("nationality") == "British").agg(F.count(F.lit(1)).alias("n"))


def nationality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return (_drivers(spark, source_dir).groupBy("nationality").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("nationality"))


def nationality_counts_over_100(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = _drivers(spark, source_dir).groupBy("nationality").agg(F.count(F.lit(1)).alias("nationality_count"))
    return counts.where(F.col("nationality_count") > 100).orderBy("nationality")


def driver_age_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank drivers by age within nationality, youngest first; null birth dates rank last."""
    drivers = _drivers(spark, source_dir).select(F.col("driverId").alias("driver_id"), "nationality",
                                                  full_name(F.col("name")).alias("name"), "dob")
    return group_rank(drivers, ["nationality"], "dob", descending=True, name="age_rank").orderBy(
        "nationality", "age_rank")


# ---------------------------------------------------------------- all loads

LOADS = {
    "circuits": ingest_circuits,
    "races": ingest_races,
    "constructors": ingest_constructors,
    "drivers": ingest_drivers,
    "results": ingest_results,
    "pit_stops": ingest_pit_stops,
    "lap_times": ingest_lap_times,
    "qualifying": ingest_qualifying,
}


def ingest_all(spark: SparkSession, sources: dict[str, str], output_root: str,
               load_time: Column | None = None) -> DataFrame:
    """Run the eight racing loads in order, each overwriting its Parquet output.

    The first failing load stops the run (its exception propagates).  Returns
    one row per load: name, output folder and rows written.
    """
    done = []
    for name, load in LOADS.items():
        output = f"{output_root.rstrip('/')}/{name}"
        rows = load(spark, sources[name], output, load_time).count()
        done.append((name, output, rows))
    return spark.createDataFrame(done, "load string, output string, rows bigint")


# DuckDB SQL stating the same results over the source tables, used by the tests.
STANDINGS_SQL = """
WITH j AS (
  SELECT c.year AS race_year, e.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
         e.points, e.position
  FROM race_entries e JOIN race_calendar c ON e.raceId = c.raceId JOIN driver_roster d ON e.driverId = d.driverId),
t AS (SELECT race_year, driver_id, any_value(driver_name) AS driver_name,
             sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
      FROM j GROUP BY race_year, driver_id)
SELECT race_year, driver_id, driver_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank
FROM t
"""


def _season_sql(year: int) -> str:
    return (f"(SELECT driver_id AS driver_id_{year}, driver_name AS driver_name_{year}, "
            f"total_points AS total_points_{year}, wins AS wins_{year}, rank AS rank_{year} "
            f"FROM s WHERE race_year = {year})")


def standings_join_sql(how: str, first: int = 2018, second: int = 2020) -> str:
    a, b = _season_sql(first), _season_sql(second)
    on = f"a.driver_name_{first} = b.driver_name_{second}"
    if how in ("semi", "anti"):
        return f"WITH s AS ({STANDINGS_SQL}) SELECT a.* FROM {a} a {how.upper()} JOIN {b} b ON {on}"
    return f"WITH s AS ({STANDINGS_SQL}) SELECT a.*, b.* FROM {a} a {how.upper()} JOIN {b} b ON {on}"


YOUNGEST_DRIVER_SQL = "SELECT max(dob) AS max_dob FROM driver_roster"
BRITISH_COUNT_SQL = "SELECT count(*) AS n FROM driver_roster WHERE nationality = 'British'"
NATIONALITY_COUNTS_SQL = "SELECT nationality, count(*) AS n FROM driver_roster GROUP BY nationality ORDER BY nationality"
NATIONALITY_OVER_100_SQL = """
SELECT nationality, count(*) AS nationality_count FROM driver_roster GROUP BY nationality
HAVING count(*) > 100 ORDER BY nationality
"""
DRIVER_AGE_RANK_SQL = """
SELECT driverId AS driver_id, nationality, name.forename || ' ' || name.surname AS name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM driver_roster ORDER BY nationality, age_rank
"""
SQUARE_SQL = "SELECT resultId, grid * grid AS grid_squared FROM race_entries"
RACE_RESULTS_SQL = """
SELECT e.raceId, c.year, c.name, CASE WHEN regexp_full_match(c.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN c.date + CAST(c.time AS TIME) END, c.circuitId, d.name.forename || ' ' || d.name.surname, d.number,
       d.nationality, e.constructorId, e.grid, e.fastestLap, e.time, e.points, e.position
FROM race_entries e JOIN race_calendar c USING (raceId) JOIN driver_roster d USING (driverId)
"""
