"""A table in buckets holds the latest row of each key, and small merges leave most files alone."""

import datetime as dt

from compare import assert_same, data_dir
from churnlake.plans import history

SCHEMA = "k string, at timestamp, id long, v string"


def _rows(spark, rows):
    return spark.createDataFrame([(k, dt.datetime(2025, 1, day), i, v) for k, day, i, v in rows], SCHEMA)


def _values(table):
    return sorted((r["k"], r["v"]) for r in table.read().collect())


def test_daily_upserts_match_duckdb(spark):
    directory = data_dir("odd")
    assert_same(history.bronze_upsert(spark, directory), history.BRONZE_UPSERT_SQL, directory)
