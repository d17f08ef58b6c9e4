"""quarry: layered lakehouse ETL on Apache Spark.

Raw landing files become bronze tables, cleaned and reshaped silver tables and
aggregated gold tables.  Every job is a plain function over Spark DataFrames,
so Catalyst plans it and the cluster runs it; nothing passes through the driver
beyond schemas, counts and file listings.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
