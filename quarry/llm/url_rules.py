"""Allow or block URLs by rules on a host with its subdomains and a path prefix.

Every URL is expanded into the host-suffix and path-prefix expressions that a rule could
name.  Expressions meet rules on a short hash prefix, so both sides shuffle a few bytes;
full digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import source_table

PREFIX_DIGITS = 8
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The rules of the pages table.
PAGE_RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
AS rules(host, path, action)
"""


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(url_part(url, 1), CAPITALS, CAPITALS.lower())


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, action)`` for each distinct host and path that a rule fits: the longest such rule.

    Rules with a null host or path fit nothing.  Of contradicting copies of a rule, ``block`` wins.
    """
    rules = (rules.select("host", "path", "action", F.concat("host", "path").alias("rule")).where(F.col("rule").isNotNull())
             .withColumn("digest", F.sha2("rule", 256)))
    # Only expressions of a shape that some rule has can match: so many host labels, so long a path.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    shape = F.array(*(F.struct(F.lit(s.labels).alias("labels"), F.lit(s.length).alias("length")) for s in shapes))
    expressions = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.split("host", r"\.").alias("parts"), F.explode(shape.cast("array<struct<labels:int,length:int>>")).alias("shape"))
        .where((F.size("parts") >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
        .select("host", "path", F.sha2(F.concat(
            F.array_join(F.slice("parts", F.size("parts") - F.col("shape.labels") + 1, F.col("shape.labels")), "."),
            F.expr("left(path, shape.length)")), 256).alias("seen"))
        .withColumn("prefix", F.left("seen", F.lit(PREFIX_DIGITS))))
    listed = rules.select(F.left("digest", F.lit(PREFIX_DIGITS)).alias("prefix"), "digest", "rule", "action")
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("action") == "block").alias("blocks"), "rule", "action"))
    return (expressions.join(listed, "prefix").where(F.col("seen") == F.col("digest"))
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``(row, host, path, rule, verdict)`` for each row; ``row`` holds the input's columns.

    ``rule`` is null and the verdict is ``otherwise`` where no rule fits, as for null URLs.
    """
    url = F.col(f"row.`{url_column}`")
    seen = pages.select(F.struct("*").alias("row")).select("row", url_host(url).alias("host"), url_part(url, 2).alias("path"))
    return (seen.join(matching_rules(seen, rules), ["host", "path"], "left")
            .select("row", "host", "path", "rule", F.coalesce("action", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL by the page rules."""
    pages = source_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(PAGE_RULES_SQL)).select("row.page_id", "host", "path", "rule", "verdict")
