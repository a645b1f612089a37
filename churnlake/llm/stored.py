"""Intermediate tables in the cluster's shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    path = workspace.new_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that ``rejected`` doesn't name by ``doc_id`` and ``text_hash`` (xxhash64 of the text)."""
    rejected = stored(documents.sparkSession, rejected.select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "rejected")
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["_id"])
                          & (F.xxhash64(documents["text"]) == rejected["_hash"]), "left_anti")
