"""Table history on plain Parquet: numbered versions, time travel, restore and expiry.

A versioned table has two parts under one root folder:

* ``changes/``: one folder for each write, with the rows that it added (``_weight`` 1) and removed
  (``_weight`` -1).  Signed weights make bags work: tables without a key and with repeated rows.
* ``audit/``: one Parquet table with a row for each version, which names the folder of its changes.
  A write appends its audit rows last.  Changes that no audit row names, left by a stopped run, do not count.

Copies of the whole table lie between the changes, so that a read of any version starts from the copy before it.
They come at growing distances: after as many changed rows as the table has, or ``copy_after`` if it has fewer.

One write may bring many versions (``apply_changes``).  They share a folder, where ``_step`` tells them apart,
and their commit times: the time of the write, then one microsecond more for each version, so that every
version can be found by its time.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.merge import MergeConflict

DEFAULT_RETENTION_HOURS = 7 * 24
EXPIRE = "EXPIRE"
COPY = "COPY"
AUDIT_COLUMNS = ["version", "committed_at", "operation", "rows_added", "rows_removed"]
AUDIT_SCHEMA = ("version BIGINT, committed_at TIMESTAMP, operation STRING, rows_added BIGINT, rows_removed BIGINT, "
                "changes STRING, step STRING")


class VersionError(ValueError):
    """An unknown or expired version, or an instant before the first version."""


class RetentionError(ValueError):
    """A retention period below the default without an explicit override."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str], copy_after: int = 1_000_000):
        self.spark = spark
        self.copy_after = copy_after
        self.root = root.rstrip("/")
        self.columns = list(columns)

    # ------------------------------------------------------------ the audit table
    def _audit(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root}/audit")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], AUDIT_SCHEMA)

    def _versions(self) -> DataFrame:
        """The audit rows of versions, without those of copies and expiries."""
        return self._audit().where(~F.col("operation").isin(COPY, EXPIRE))

    def _copies(self) -> DataFrame:
        return self._audit().where(F.col("operation").isin(COPY, EXPIRE))

    def history(self) -> DataFrame:
        """One row for each version, expired ones too: when and how it was written, and how many rows changed."""
        return self._versions().select(AUDIT_COLUMNS).orderBy("version")

    def latest_version(self) -> int | None:
        return self._audit().agg(F.max("version")).first()[0]

    def _first_readable(self) -> int:
        """The version that the last expiry kept, or 0."""
        return self._audit().where(F.col("operation") == EXPIRE).agg(F.max("version")).first()[0] or 0

    def readable_versions(self) -> DataFrame:
        return self.history().where(F.col("version") >= self._first_readable()).select("version")

    def version_at(self, instant: datetime) -> int:
        """Latest version committed at or before ``instant``; a time without a zone is local time."""
        version = self.history().where(F.col("committed_at") <= F.lit(instant)).agg(F.max("version")).first()[0]
        if version is None:
            raise VersionError(f"no version committed at or before {instant}")
        return version

    # ------------------------------------------------------------ reads
    def changes_for(self, version: int) -> tuple[str | None, DataFrame]:
        """What a read of ``version`` scans: the last copy at or before it, if any, and the audit rows of the versions since."""
        copy = self._copies().where(F.col("version") <= version).orderBy(F.desc("version")).first()
        later = self._versions().where(F.col("version") <= version)
        return (None, later) if copy is None else (copy.changes, later.where(F.col("version") > copy.version))

    def as_of(self, version: int) -> DataFrame:
        """The table's rows as of ``version``; unknown or expired versions raise.

        Reads the last copy of the table before it and the changes since, and sums their weights for each row.
        """
        if self._versions().where(F.col("version") == version).isEmpty():
            raise VersionError(f"version {version} does not exist")
        if version < self._first_readable():
            raise VersionError(f"version {version} has expired")
        copy, later = self.changes_for(version)
        # One row for each write, however many versions it brought.
        writes = later.groupBy("changes").agg(F.min("step").alias("first"), F.max("step").alias("last")).collect()
        rows = [] if copy is None else [self.spark.read.parquet(copy)]
        whole = [w.changes for w in writes if w.first is None]
        if whole:
            rows.append(self.spark.read.parquet(*whole))
        rows += [self.spark.read.parquet(w.changes).where(F.col("_step").between(w.first, w.last))
                 for w in writes if w.first is not None]
        changes = rows[0].select(*self.columns, "_weight")
        for more in rows[1:]:
            changes = changes.unionByName(more.select(*self.columns, "_weight"))
        net = changes.groupBy(*self.columns).agg(F.sum("_weight").cast("int").alias("__n")).where("__n > 0")
        return (net.select(F.explode(F.array_repeat(F.struct(*self.columns), F.col("__n"))).alias("__row"))
                .select("__row.*"))

    def current(self) -> DataFrame:
        latest = self.latest_version()
        if latest is None:
            raise VersionError("the table has no versions")
        return self.as_of(latest)

    # ------------------------------------------------------------ writes
    def _write(self, changes: DataFrame, operation: str, versions: DataFrame) -> None:
        """Write change rows, then the audit rows of ``versions`` (version, step) in one append."""
        folder = f"{self.root}/changes/{uuid.uuid4().hex}"
        # Sorted, so that reads of early versions can skip later steps by Parquet's statistics.
        (changes.select(*self.columns, "_weight", "_step").hint("rebalance").sortWithinPartitions("_step")
         .write.parquet(folder))
        counts = (self.spark.read.parquet(folder).groupBy(F.col("_step").alias("counted"))
                  .agg(F.count_if(F.col("_weight") > 0).alias("added"), F.count_if(F.col("_weight") < 0).alias("removed")))
        before = self._audit().agg(F.max("version").alias("version"), F.max(F.unix_micros("committed_at")).alias("at")).first()
        first = 0 if before.version is None else before.version + 1
        start = F.greatest(F.unix_micros(F.current_timestamp()), F.lit((before.at or 0) + 1))
        rows = versions.join(counts, F.col("step").eqNullSafe(F.col("counted")), "left").select(
            "version", F.timestamp_micros(start + F.col("version") - first).alias("committed_at"),
            F.lit(operation).alias("operation"), F.coalesce("added", F.lit(0)).alias("rows_added"),
            F.coalesce("removed", F.lit(0)).alias("rows_removed"), F.lit(folder).alias("changes"), "step")
        # One file, which appears whole or not at all.
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/audit")
        self._copy_where_far()

    def _copy(self, version: int, operation: str) -> None:
        """Write the rows of ``version`` to a folder of their own, then its audit row."""
        folder = f"{self.root}/changes/{uuid.uuid4().hex}"
        self.as_of(version).withColumn("_weight", F.lit(1)).write.parquet(folder)
        none = F.lit(0).cast("bigint")
        entry = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("committed_at"),
            F.lit(operation).alias("operation"), none.alias("rows_added"), none.alias("rows_removed"),
            F.lit(folder).alias("changes"), F.lit(None).cast("string").alias("step"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/audit")

    def _copy_where_far(self) -> None:
        """Copy the table wherever the changes since the last copy outnumber its rows.

        The audit table alone tells where.  Version 0 lists the whole table, so distances start there.  As copies hold no
        more rows than the changes before them, they at most double what is written.
        """
        last = self._copies().agg(F.max("version")).first()[0] or 0
        sized = self._versions().select(
            "version", (F.col("rows_added") + F.col("rows_removed")).alias("changed"),
            F.sum(F.col("rows_added") - F.col("rows_removed")).over(Window.orderBy("version")).alias("size"))
        far = sized.where(F.col("version") > last)
        distance = F.greatest(F.max("size").over(Window.partitionBy()), F.lit(self.copy_after))
        passed = F.floor(F.sum("changed").over(Window.orderBy("version")) / distance)
        marks = far.select("version", passed.alias("passed")).where("passed > 0").groupBy("passed").agg(F.min("version").alias("version"))
        for mark in marks.orderBy("version").collect():
            self._copy(mark.version, COPY)

    def _write_one(self, changes: DataFrame, operation: str) -> int:
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        self._write(changes.withColumn("_step", F.lit(None).cast("string")), operation,
                    self.spark.createDataFrame([(version, None)], "version BIGINT, step STRING"))
        return version

    def commit(self, new_rows: DataFrame, operation: str) -> int:
        """Record ``new_rows`` as the table's next version (create, overwrite, restore, merge...)."""
        new = new_rows.select(*self.columns)
        if self.latest_version() is None:
            return self._write_one(new.withColumn("_weight", F.lit(1)), operation)
        old = self.current()
        return self._write_one(new.exceptAll(old).withColumn("_weight", F.lit(1)).unionByName(
            old.exceptAll(new).withColumn("_weight", F.lit(-1))), operation)

    def create(self, rows: DataFrame) -> int:
        if self.latest_version() is not None:
            raise VersionError("table already exists")
        return self.commit(rows, "CREATE")

    def insert(self, rows: DataFrame) -> int:
        return self._write_one(rows.select(*self.columns, F.lit(1).alias("_weight")), "WRITE")

    def restore(self, version: int) -> int:
        """Make ``version`` current again as a new version; later versions stay readable."""
        return self.commit(self.as_of(version), "RESTORE")

    def expire(self, retention_hours: float = DEFAULT_RETENTION_HOURS, override: bool = False) -> int:
        """End the reading of versions replaced before the retention period; returns the first that stays readable.

        Its rows are copied, so that reads no longer scan older changes.  The newest version always stays.
        A period shorter than the default needs ``override``.
        """
        if retention_hours < DEFAULT_RETENTION_HOURS and not override:
            raise RetentionError(f"retention {retention_hours}h is below the default "
                                 f"{DEFAULT_RETENTION_HOURS}h; pass override=True to allow it")
        cutoff = F.timestamp_micros(F.unix_micros(F.current_timestamp()) - int(retention_hours * 3_600_000_000))
        keep = self.history().where(F.col("committed_at") <= cutoff).agg(F.max("version")).first()[0] or 0
        if keep > self._first_readable():
            self._copy(keep, EXPIRE)
        return self._first_readable()

    # ------------------------------------------------------------ many change sets at once
    def apply_changes(self, changes: DataFrame, keys: Sequence[str], step: str, action: str,
                      operation: str = "MERGE") -> None:
        """Apply keyed change sets in the order of the text column ``step``, one new version for each of its values.

        ``action`` is 'upsert', 'delete' or null (no effect).  The result equals one MERGE after another,
        but all change rows come from one pass over the changes.  Exact duplicates within a step count
        once; several differing rows for one key raise, whatever their action.  Null keys match no row.
        """
        latest = self.latest_version()
        data = [c for c in self.columns if c not in keys]
        keyed = F.lit(True)
        for key in keys:
            keyed = keyed & F.col(key).isNotNull()
        events = changes.distinct()
        if not events.where(keyed).groupBy(*keys, step).count().where("count > 1").isEmpty():
            raise MergeConflict(f"several differing change rows for one {', '.join(keys)} in one {step}")

        chain = events.where(F.col(action).isNotNull()).select(
            *keys, F.col(step).alias("_step"), F.when(F.col(action) == "upsert", F.struct(*data)).alias("__after"))
        if latest is not None:
            # Rows of the table come before every step.
            chain = chain.unionByName(self.current().where(keyed).select(
                *keys, F.lit(None).cast("string").alias("_step"), F.struct(*data).alias("__after")))
        before = F.lag("__after").over(Window.partitionBy(*keys).orderBy(F.col("_step").asc_nulls_first()))
        changed = (chain.withColumn("__before", F.when(keyed, before)).where("_step IS NOT NULL")
                   .where(~F.col("__after").eqNullSafe(F.col("__before"))))
        sides = F.explode(F.array(F.struct(F.col("__after").alias("row"), F.lit(1).alias("weight")),
                                  F.struct(F.col("__before").alias("row"), F.lit(-1).alias("weight"))))
        rows = changed.select(*keys, "_step", sides.alias("__side")).where("__side.row IS NOT NULL").select(
            *keys, "__side.row.*", F.col("__side.weight").alias("_weight"), "_step")

        # The window sees one row for each step, not the changes.
        steps = changes.select(F.col(step).alias("step")).where("step IS NOT NULL").distinct()
        first = 0 if latest is None else latest + 1
        number = F.row_number().over(Window.orderBy("step")) + F.lit(first - 1)
        self._write(rows, operation, steps.select(number.cast("bigint").alias("version"), "step"))
