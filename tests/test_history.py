"""Versions, time travel, retention, schema-checked appends and upserts against DuckDB."""

import pytest
from compare import assert_same, data_dir

from churnlake.plans import history

CASES = [
    (history.snapshot_history, history.SNAPSHOT_HISTORY_SQL),
    (history.snapshot_as_of_version, history.SNAPSHOT_AS_OF_VERSION_SQL),
    (history.snapshot_as_of_time, history.SNAPSHOT_AS_OF_TIME_SQL),
    (history.snapshot_before_april_first, history.SNAPSHOT_BEFORE_APRIL_FIRST_SQL),
    (history.row_count_as_of, history.ROW_COUNT_AS_OF_SQL),
    (history.churn_counts_as_of_version, history.CHURN_COUNTS_AS_OF_VERSION_SQL),
    (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    (history.snapshot_retention, history.SNAPSHOT_RETENTION_SQL),
    (history.append_enforced, history.APPEND_ENFORCED_SQL),
    (history.append_evolved, history.APPEND_EVOLVED_SQL),
    (history.table_scan, history.TABLE_SCAN_SQL),
    (history.path_scan, history.PATH_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    directory = data_dir(scale)
    assert_same(job(spark, directory), sql, directory)


def test_unknown_and_expired_versions_fail(spark, sf001):
    from churnlake import workspace
    from churnlake.operators.snapshots import VersionError

    folder = workspace.new_location(spark, "expired")
    table = history.subscriber_snapshots(spark, sf001, folder)
    with pytest.raises(VersionError):
        table.as_of_version(100_000)
    with pytest.raises(VersionError):
        table.as_of_time("2024-12-31 00:00:00")
    kept = {r["version"]: r["kept"] for r in history.snapshot_retention(spark, sf001, expired_in=folder).collect()}
    expired = min(v for v, k in kept.items() if not k)
    reopened = history.subscriber_snapshots(spark, sf001, folder)
    with pytest.raises(VersionError, match="expired"):
        reopened.as_of_version(expired)
    assert reopened.as_of_version(max(kept)).count() > 0


def test_version_read_filters_the_scan_by_batch(spark, sf001):
    table = history.subscriber_snapshots(spark, sf001)
    plan = table.as_of_version(40)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(batch_id" in plan


def test_rejected_append_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    from churnlake import workspace
    from churnlake.operators.schema_rules import SchemaMismatch, append_enforced
    from churnlake.plans.inputs import load, records
    from churnlake.sources import tables

    path = workspace.new_location(spark, "t")
    tables.overwrite(records(spark, sf001), path)
    before = tables.read_path(spark, path).count()
    with pytest.raises(SchemaMismatch, match="extra column streamingMusic"):
        append_enforced(spark, load(spark, sf001, "subscriber_addendum"), path)
    bad = records(spark, sf001).withColumn("tenure", F.col("tenure").cast("string"))
    with pytest.raises(SchemaMismatch, match="tenure"):
        append_enforced(spark, bad, path)
    assert tables.read_path(spark, path).count() == before


def test_upsert_keeps_newer_rows_and_is_idempotent(spark):
    from pyspark.sql import functions as F

    from churnlake.operators.current_state import merge_latest

    schema = "customerID string, record_time timestamp, record_id bigint, v string"
    stored = spark.createDataFrame([("a", None, 1, "old")], schema).withColumn(
        "record_time", F.to_timestamp(F.lit("2025-02-01 00:00:00")))
    batch = spark.createDataFrame(
        [("a", None, 2, "late-older"), ("b", None, 3, "new"), (None, None, 4, "no key")], schema
    ).withColumn("record_time", F.to_timestamp(F.lit("2025-01-01 00:00:00")))
    once = merge_latest(stored, batch, "customerID", ["record_time", "record_id"])
    twice = merge_latest(once, batch, "customerID", ["record_time", "record_id"])
    assert sorted((r["customerID"], r["v"]) for r in once.collect()) == [("a", "old"), ("b", "new")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
