"""Versioned tables over plain Parquet: history, time travel, retention.

Every successful load of a table is a version, numbered from 0 in the order the
loads finished. Rows carry the batch that brought them, so a version is read in
place: the audit log of loads tells which batches belong to it, and a filter on
their range reaches the scan. Nothing is copied. Expired versions are listed in
a table of their own, which every later reader of the same folder obeys. A
single writer is assumed; there are no transactions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.columns import utc_time

VERSION = "snapshot_version"


class VersionError(LookupError):
    """Raised for a version or time the table cannot be read at."""


def version_log(load_log: DataFrame) -> DataFrame:
    """(version, load_id, batch_id, operation, loaded_at) of successful loads, numbered by finish order.

    The audit log holds one row per load attempt, so the numbering window runs
    over a table that grows by one row per load, never with the data.
    """
    ok = load_log.where(F.col("status") == "SUCCEEDED")
    order = Window.orderBy(F.col("finished_at").asc_nulls_last(), F.col("load_id").asc_nulls_last())
    return ok.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("version"),
        "load_id", "batch_id", "operation", F.col("finished_at").alias("loaded_at"))


def expired_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The versions that retention has expired, from ``folder``; none if it was never run there."""
    try:
        return spark.read.schema("version long").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "version long")


def expire(log: DataFrame, folder: str, now: str | Column, retention_hours: float) -> DataFrame:
    """Expire versions superseded more than ``retention_hours`` before ``now``, and list them in ``folder``.

    Versions loaded after ``now`` are ignored; the latest version at ``now`` is
    current and always kept. Returns (version, loaded_at, kept). Rows stay reachable
    from the current version in an append-only table, so no data file becomes
    garbage here.
    """
    now = utc_time(now) if isinstance(now, str) else now
    cutoff = now - F.expr(f"make_dt_interval(0, 0, 0, {float(retention_hours) * 3600.0})")
    following = F.lead("loaded_at").over(Window.orderBy("version"))
    decided = (log.where(F.col("loaded_at") <= now).withColumn("next_loaded", following)
               .select("version", "loaded_at", (F.col("next_loaded").isNull() | (F.col("next_loaded") >= cutoff))
                       .alias("kept")))
    decided.where(~F.col("kept")).select("version").write.mode("append").parquet(folder)
    return decided


@dataclass
class SnapshotTable:
    """Rows with a ``batch_id``, the log of their versions, and the folder that lists expired ones, if any."""

    rows: DataFrame
    log: DataFrame
    expired_in: str | None = None

    def check(self, version: int) -> None:
        """Fail on a version that does not exist or has expired."""
        if self.log.where(F.col("version") == version).isEmpty():
            raise VersionError(f"version {version} does not exist")
        if self.expired_in and not expired_versions(self.rows.sparkSession, self.expired_in).where(
                F.col("version") == version).isEmpty():
            raise VersionError(f"version {version} has expired")

    def as_of_version(self, version: int) -> DataFrame:
        """Rows of the table at ``version``, each with the version that added it as ``snapshot_version``."""
        self.check(version)
        batches = (self.log.where(F.col("version") <= version).groupBy("batch_id")
                   .agg(F.min("version").alias(VERSION)))
        first, last = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
        return (self.rows.where(F.col("batch_id").between(first, last)).join(batches, "batch_id")
                .select(*self.rows.columns, VERSION))

    def version_at(self, timestamp: str | Column) -> int:
        """The newest version loaded at or before ``timestamp`` (a timestamp column or literal text)."""
        time = utc_time(timestamp) if isinstance(timestamp, str) else timestamp
        newest = self.log.where(F.col("loaded_at") <= time).agg(F.max("version")).first()[0]
        if newest is None:
            raise VersionError(f"no version was loaded at or before {timestamp}")
        return newest

    def as_of_time(self, timestamp: str | Column) -> DataFrame:
        return self.as_of_version(self.version_at(timestamp))

    def history(self) -> DataFrame:
        """The version log with the number of rows its load's batch carried."""
        added = self.rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added"))
        return (self.log.join(added, "batch_id", "left")
                .select("version", "load_id", "batch_id", "operation", "loaded_at",
                        F.coalesce("rows_added", F.lit(0)).alias("rows_added")))
