"""From raw documents to shards of a training corpus, stage by stage.

Each stage reads what the one before it wrote, so a failed run can go on from
the last table, and no stage's plan holds another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.llm.decontamination import without_contaminated
from churnlake.llm.mixing import mixed_documents
from churnlake.llm.near_duplicates import without_near_duplicates
from churnlake.llm.quality_rules import good_documents
from churnlake.llm.sharding import dealt_out
from churnlake.llm.stored import stored

SHARDS = 8


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document; shards have nearly equal bytes."""
    return dealt_out(docs, SHARDS)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("source mixture", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
