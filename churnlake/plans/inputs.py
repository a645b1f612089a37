"""Readers for the subscriber feed and the model tracking tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.schema import BRONZE_COLUMNS


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered subscriber records: the bronze columns plus delivery columns."""
    return load(spark, data_dir, "subscriber_records")


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 bronze columns of every delivered record, repeats kept."""
    return records(spark, data_dir).select(*BRONZE_COLUMNS)
