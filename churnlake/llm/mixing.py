"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target size in words. Its documents stand in a fixed order
and each is expected target / source size times in the mix. Summing these
expectations along the order and adding one random offset for the source, a
document is emitted once for each whole number its step crosses. Every document
thus appears its expected number of times rounded down or up, and because the
order goes by size, the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.numbering import numbered
from churnlake.plans.inputs import load

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, total_share: float, max_repeats: float, weights: list[float]) -> DataFrame:
    """Target words of each source, from a table of ``source`` and ``source_size``, one row for each source.

    Sources take the ``weights`` in turn, by code point with null last. The mix
    holds ``total_share`` times all words, shared by weight; no source gives more
    than ``max_repeats`` times its size, and what it can't give is shared again
    among the others. The table of sources is small (its weights are set by hand),
    so its windows are not partitioned.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    place = (F.row_number().over(order) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    sizes = sizes.withColumn("limit", F.col("source_size") * max_repeats)
    # Sources reach their limits in the order of limit / weight. If the first few are full, the
    # others share what is left; of the levels that fit under the next limit the highest is right.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(whole) * total_share
    level = (wanted - F.coalesce(F.sum("limit").over(full_before), F.lit(0.0))) / F.sum("weight").over(rest)
    sizes = sizes.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level))
    sizes = sizes.withColumn("level", F.max("level").over(whole))
    return sizes.select("source", "source_size", F.least(
        F.coalesce(F.col("level") * F.col("weight"), "limit"), "limit").cast("double").alias("target"))


def mixture(documents: DataFrame, size: Column, total_share: float = 1.5, max_repeats: float = 2.0,
            weights: tuple[float, ...] = (5.0, 2.0, 1.0), seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    Documents need ``doc_id``, ``source`` and what ``size`` is made of; other columns pass through, but
    for columns of the added names, which are replaced. Null sources are one source.
    Documents of size 0 may be taken, as they change no total. The same rows and seed
    give the same mix; equal rows are told apart only by chance and are interchangeable.
    """
    added = ("size", "source_size", "target", "copies")
    documents = documents.drop(*added).withColumn("size", size.cast("long"))
    targets = source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")),
                             total_share, max_repeats, list(weights))
    # Sizes within about 5 % of each other share a step of the order, so that steps stay few.
    documents = documents.withColumn("_step", F.floor(F.log1p("size") * 20))
    placed = numbered(documents, ["source"], ["_step"], F.xxhash64("doc_id"), "place").drop("_step")
    targets = targets.withColumnRenamed("source", "mixed_source")
    placed = placed.join(targets, placed["source"].eqNullSafe(targets["mixed_source"])).drop("mixed_source")
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()),
                    F.lit(1_000_003)) / 1_000_003
    crossed = F.floor((F.col("place") + 1) * step + offset) - F.floor(F.col("place") * step + offset)
    return placed.withColumn("copies", F.least(crossed, F.ceil(step))).drop("place")


def word_count(text: str = "text") -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns and their values unchanged."""
    # A document's own columns stand in one struct, so that none can meet those of the mix.
    apart = documents.select("doc_id", "source", word_count().alias("words"), F.struct("*").alias("document"))
    taken = mixture(apart, F.col("words")).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    documents = load(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    mixed = mixture(documents, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
