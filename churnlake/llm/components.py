"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.stored import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest id of its component.

    ``links`` has columns ``a`` and ``b``; the result has ``id`` and ``component``
    for every node that is linked with another one. Each turn hangs the larger
    neighbours of a node, and then its smaller ones, to its smallest neighbour
    (the large-star and small-star steps of Kiveris et al., SoCC 2014), until
    every component is a star around its smallest id. The number of turns grows
    with the logarithm of the longest path, not with the number of links.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low")
    before = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
        links = (both.filter("other > node").join(smallest, "node")
                 .select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct())
        smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
        around = links.join(smallest, "high")
        links = stored(spark, around.select(F.col("low").alias("high"), F.col("smallest").alias("low"))
                       .filter("high > low")
                       .unionByName(smallest.select("high", F.col("smallest").alias("low"))).distinct(), "stars")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        before = after
