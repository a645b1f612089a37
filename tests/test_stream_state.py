"""What a micro-batch costs: counts keep their state in one task, and copies are found after one shuffle."""

import os

import pytest
from pyspark.sql import functions as F

from churnlake.streaming import jobs


@pytest.fixture
def stream(spark, tmp_path):
    rows = spark.range(100).select((F.col("id") % 3).cast("string").alias("k"),
                                   F.timestamp_seconds(F.col("id") * 600).alias("at"))
    rows.repartition(3).write.parquet(str(tmp_path / "landing"))
    return jobs.file_stream(spark, str(tmp_path / "landing"), rows.schema)


def _tasks(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()])


def test_state_of_counts(spark, stream, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.running_counts(stream, ["k"], "k", str(tmp_path / "counts"), str(tmp_path / "progress"))
    found = jobs.latest_epoch(spark, str(tmp_path / "counts"))
    assert {row["k"]: row["customers"] for row in found.collect()} == {"0": 34, "1": 33, "2": 33}
    assert _tasks(tmp_path / "progress") == jobs.COUNTING_TASKS < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_state_of_windows(spark, stream, tmp_path):
    jobs.windowed_counts(spark, stream, "at", "1 hour", "100 hours", str(tmp_path / "hours"), str(tmp_path / "progress"))
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 0  # no window has closed yet
    assert _tasks(tmp_path / "progress") == jobs.COUNTING_TASKS


def test_hourly_counts_write_one_state_for_each_micro_batch(spark, stream, tmp_path):
    jobs.windowed_counts(spark, stream, "at", "1 hour", "2 hours", str(tmp_path / "hours"), str(tmp_path / "progress"))
    assert _tasks(tmp_path / "progress") == 1


def test_copies_are_compared_after_the_shuffle_only(spark):
    rows = spark.range(100).select((F.col("id") % 40).alias("k"), F.lit("a").alias("v"))
    once = jobs.once_per_key(rows, "k")
    assert sorted(row["k"] for row in once.collect()) == list(range(40))
    plan = jobs.once_per_key(rows, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")  # the last step stands first
