"""History of the subscriber table: versions, time travel, diffs, retention, schema-checked appends.

The subscriber table's versions follow from its load audit: every row belongs to the
version whose load carried its batch, daily records and the later addendum
deliveries alike. Reads at a version filter the delivered tables by batch.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.functions.columns import utc_time
from churnlake.operators import snapshots
from churnlake.operators.keyed_table import KeyedTable, buckets_for
from churnlake.operators.schema_rules import append_enforced as enforced_append
from churnlake.operators.schema_rules import append_evolved as evolved_append
from churnlake.operators.schema_rules import SchemaMismatch, read_evolved
from churnlake.plans.inputs import load, records
from churnlake.plans.lakehouse import lakehouse
from churnlake.plans.reports import churn_counts_frame
from churnlake.schema import KEY, RECORD_COLUMNS
from churnlake.sources import tables


def subscriber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records and addendum deliveries with the columns of the daily records."""
    addendum = load(spark, data_dir, "subscriber_addendum").select(*RECORD_COLUMNS)
    return records(spark, data_dir).select(*RECORD_COLUMNS).unionByName(addendum)


def subscriber_snapshots(spark: SparkSession, data_dir: str, expired_in: str | None = None) -> snapshots.SnapshotTable:
    """The subscriber table with its versions; ``expired_in`` is the folder where retention lists expired ones."""
    return snapshots.SnapshotTable(subscriber_rows(spark, data_dir),
                                   snapshots.version_log(load(spark, data_dir, "load_log")), expired_in)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the subscriber table: its load, when and how it ran, and the rows it added."""
    return subscriber_snapshots(spark, data_dir).history()


def snapshot_as_of_version(spark: SparkSession, data_dir: str, version: int = 40) -> DataFrame:
    """The subscriber table as it was at a version number."""
    return subscriber_snapshots(spark, data_dir).as_of_version(version).select(*RECORD_COLUMNS)


def snapshot_as_of_time(spark: SparkSession, data_dir: str,
                        timestamp: str = "2025-03-10 12:00:00") -> DataFrame:
    """The subscriber table as it was at a point in time (UTC)."""
    return subscriber_snapshots(spark, data_dir).as_of_time(timestamp).select(*RECORD_COLUMNS)


def snapshot_as_of_yesterday(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Version and row count of the table at the start of the day before ``run_date`` (today, UTC, by default)."""
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    cutoff = utc_time(f"{day - dt.timedelta(days=1)} 00:00:00")
    table = subscriber_snapshots(spark, data_dir)
    version = table.version_at(cutoff)
    return (table.as_of_version(version).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(version).cast("bigint").alias("version"), "row_count"))


def snapshot_before_april_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version and row count as of the start of the day before a run on 2025-04-01."""
    return snapshot_as_of_yesterday(spark, data_dir, dt.date(2025, 4, 1))


def row_count_as_of(spark: SparkSession, data_dir: str, version: int = 100) -> DataFrame:
    """Number of rows of the subscriber table at a version."""
    rows = subscriber_snapshots(spark, data_dir).as_of_version(version)
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(version).cast("bigint").alias("version"), "row_count")


def churn_counts_as_of_version(spark: SparkSession, data_dir: str, version: int = 100) -> DataFrame:
    """The gender-by-churn count on the table as it was at a version."""
    return churn_counts_frame(subscriber_snapshots(spark, data_dir).as_of_version(version))


def snapshot_diff(spark: SparkSession, data_dir: str, old: int = 60, new: int = 120) -> DataFrame:
    """Customers whose current record changed between two versions ('added' when new at the later one).

    Both versions' current records come from one aggregation over the later
    version: the earlier one only considers rows of versions up to ``old``.
    """
    table = subscriber_snapshots(spark, data_dir)
    table.check(old)
    rows = table.as_of_version(new).where(F.col(KEY).isNotNull())
    order = F.struct("record_time", "record_id")
    current = rows.groupBy(KEY).agg(
        F.max_by("record_id", order).alias("new_record_id"),
        F.max_by("record_id", F.when(F.col(snapshots.VERSION) <= F.lit(old), order)).alias("old_record_id"))
    return (
        current.where(F.col("old_record_id").isNull() | (F.col("old_record_id") != F.col("new_record_id")))
        .select(KEY, F.when(F.col("old_record_id").isNull(), F.lit("added")).otherwise(F.lit("changed"))
                .alias("change_type"), "old_record_id", "new_record_id")
    )


def snapshot_retention(spark: SparkSession, data_dir: str, now: str = "2025-06-01 12:00:00",
                       retention_hours: float = 168, expired_in: str | None = None) -> DataFrame:
    """Expire versions superseded more than the retention period before ``now``; report which are kept.

    Expired versions are listed in the folder ``expired_in``, by default a new one;
    readers of the table that are given the same folder refuse them.
    """
    return snapshots.expire(snapshots.version_log(load(spark, data_dir, "load_log")),
                            expired_in or workspace.new_location(spark, "expired_versions"), now, retention_hours)


def append_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the daily records, try the addendum (rejected: extra columns), then append batch 1001.

    Returns the table afterwards.
    """
    path = workspace.new_location(spark, "subscribers")
    recs = records(spark, data_dir)
    tables.overwrite(recs, path)
    try:
        enforced_append(spark, load(spark, data_dir, "subscriber_addendum"), path)
    except SchemaMismatch as mismatch:
        logging.getLogger(__name__).warning("append rejected: %s", mismatch)
    enforced_append(spark, recs.where(F.col("batch_id") == 1001), path)
    return tables.read_path(spark, path)


def append_evolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the addendum to the daily records, evolving the schema with its two new columns."""
    path = workspace.new_location(spark, "subscribers")
    tables.overwrite(records(spark, data_dir), path)
    evolved_append(spark, load(spark, data_dir, "subscriber_addendum"), path)
    return read_evolved(spark, path)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the subscriber records under a name and read them back by that name."""
    house = lakehouse(spark, "churn_feed")
    tables.create_namespace(spark, house.database)
    path = tables.overwrite(records(spark, data_dir), house.location("subscriber_records"))
    tables.register(spark, house.name("subscriber_records"), path, replace=True)
    return tables.read_table(spark, house.name("subscriber_records"))


def path_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the addendum delivery from its storage folder, without a catalog name."""
    return tables.read_path(spark, f"{data_dir.rstrip('/')}/subscriber_addendum.parquet")


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch, in batch order, into a current-state table keyed by customerID.

    Each merge is a version of the table in the buckets its customers are in; reapplying a
    batch changes nothing. The records are split by batch first, so a merge reads its own only.
    """
    recs = records(spark, data_dir).select(*RECORD_COLUMNS)
    sizes = recs.where(F.col("batch_id").isNotNull()).groupBy("batch_id").count().orderBy("batch_id").collect()
    batches = tables.overwrite(recs.withColumn("_batch", F.col("batch_id")).hint("rebalance", "_batch"),
                               workspace.new_location(spark, "batches"), ["_batch"])
    current = KeyedTable(spark, workspace.new_location(spark, "current_state"), recs.schema, KEY,
                         ["record_time", "record_id"], buckets_for(sum(size["count"] for size in sizes)))
    for version, size in enumerate(sizes):
        current.merge(spark.read.schema(recs.schema).parquet(f"{batches}/_batch={size['batch_id']}"), version)
    return current.read()


# Reference SQL (DuckDB dialect) of the history queries, for testing.

_COLUMNS = ", ".join(RECORD_COLUMNS)
VERSIONS_SQL = f"""
WITH v AS (
  SELECT row_number() OVER (ORDER BY finished_at, load_id) - 1 AS version, load_id, batch_id, operation,
         finished_at AS loaded_at
  FROM load_log WHERE status = 'SUCCEEDED'
), fv AS (SELECT batch_id, min(version) AS version FROM v GROUP BY batch_id),
src AS (SELECT {_COLUMNS} FROM subscriber_records UNION ALL SELECT {_COLUMNS} FROM subscriber_addendum),
t AS (SELECT src.*, fv.version AS snapshot_version FROM src JOIN fv USING (batch_id))"""

SNAPSHOT_HISTORY_SQL = VERSIONS_SQL + """
SELECT v.version, v.load_id, v.batch_id, v.operation, v.loaded_at,
       (SELECT count(*) FROM src WHERE src.batch_id = v.batch_id) AS rows_added
FROM v
"""

SNAPSHOT_AS_OF_VERSION_SQL = VERSIONS_SQL + f"""
SELECT {_COLUMNS} FROM t WHERE snapshot_version <= 40
"""

SNAPSHOT_AS_OF_TIME_SQL = VERSIONS_SQL + f"""
SELECT {_COLUMNS} FROM t
WHERE snapshot_version <= (SELECT max(version) FROM v WHERE loaded_at <= TIMESTAMPTZ '2025-03-10 12:00:00+00')
"""

SNAPSHOT_BEFORE_APRIL_FIRST_SQL = VERSIONS_SQL + """
SELECT (SELECT max(version) FROM v WHERE loaded_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00') AS version,
       count(*) AS row_count
FROM t WHERE snapshot_version <= (SELECT max(version) FROM v WHERE loaded_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00')
"""

ROW_COUNT_AS_OF_SQL = VERSIONS_SQL + """
SELECT 100 AS version, count(*) AS row_count FROM t WHERE snapshot_version <= 100
"""

CHURN_COUNTS_AS_OF_VERSION_SQL = VERSIONS_SQL + """
SELECT gender, churnString, count(churnString) AS customers FROM t WHERE snapshot_version <= 100
GROUP BY gender, churnString
"""

SNAPSHOT_DIFF_SQL = VERSIONS_SQL + """,
at_new AS (SELECT customerID, arg_max(record_id, (record_time, record_id)) AS new_record_id
           FROM t WHERE snapshot_version <= 120 AND customerID IS NOT NULL GROUP BY customerID),
at_old AS (SELECT customerID, arg_max(record_id, (record_time, record_id)) AS old_record_id
           FROM t WHERE snapshot_version <= 60 AND customerID IS NOT NULL GROUP BY customerID)
SELECT n.customerID, CASE WHEN o.old_record_id IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       o.old_record_id, n.new_record_id
FROM at_new n LEFT JOIN at_old o USING (customerID)
WHERE o.old_record_id IS NULL OR o.old_record_id <> n.new_record_id
"""

SNAPSHOT_RETENTION_SQL = VERSIONS_SQL + """,
c AS (SELECT *, lead(loaded_at) OVER (ORDER BY version) AS next_loaded
      FROM v WHERE loaded_at <= TIMESTAMPTZ '2025-06-01 12:00:00+00')
SELECT version, loaded_at,
       next_loaded IS NULL OR NOT (next_loaded < TIMESTAMPTZ '2025-06-01 12:00:00+00' - INTERVAL 168 HOUR) AS kept
FROM c
"""

APPEND_ENFORCED_SQL = f"""
SELECT {_COLUMNS} FROM subscriber_records
UNION ALL SELECT {_COLUMNS} FROM subscriber_records WHERE batch_id = 1001
"""

APPEND_EVOLVED_SQL = f"""
SELECT {_COLUMNS}, NULL::VARCHAR AS streamingMusic, NULL::BIGINT AS supportTickets FROM subscriber_records
UNION ALL SELECT {_COLUMNS}, streamingMusic, supportTickets FROM subscriber_addendum
"""

TABLE_SCAN_SQL = "SELECT * FROM subscriber_records"
PATH_SCAN_SQL = "SELECT * FROM subscriber_addendum"

BRONZE_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY record_time DESC, record_id DESC) AS rn
  FROM subscriber_records WHERE customerID IS NOT NULL
) WHERE rn = 1
"""
