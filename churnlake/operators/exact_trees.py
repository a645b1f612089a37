"""Boosted trees with exact splits: every value of a feature is a candidate threshold.

For each level of a tree, gradients are added up by node, feature and value. A feature's values
are cut into ranges by approximate quantiles; tasks form running sums within a range, and one
row for each range carries what smaller ranges add. So neither rows nor distinct values have
to fit into one task or the driver, which only sees the best split of each node.

Gains, penalties and ties follow ``operators.boosting``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.operators.boosting import TIE_TOLERANCE, BoostParams, in_parts, leaf_value
from churnlake.operators.running import below_each_value, value_range

RANGES = 100
CHECKPOINT_EVERY = 10


@dataclass
class Node:
    """A node of one tree; a leaf has a ``leaf`` value and no feature. ``feature`` is an index."""

    depth: int
    feature: int | None = None
    threshold: float | None = None
    gain: float | None = None
    left: int | None = None
    right: int | None = None
    leaf: float | None = None


def _reached(tree: list[Node], what: str, at: int = 0) -> Column:
    """For each row the index of the node it reaches, or that leaf's value."""
    node = tree[at]
    if node.feature is None:
        return F.lit(at if what == "node" else node.leaf)
    return (F.when(F.col("x")[node.feature] < node.threshold, _reached(tree, what, node.left))
            .otherwise(_reached(tree, what, node.right)))


def _score(g: Column, h: Column, p: BoostParams) -> Column:
    shrunk = F.greatest(F.abs(g) - p.alpha, F.lit(0.0))
    return F.try_divide(shrunk * shrunk, h + p.reg_lambda)


def value_sums(rows: DataFrame, ranges: Column) -> DataFrame:
    """Sums g, h and n by node, feature and value, and the value's range.

    ``rows`` has ``node``, ``g``, ``h`` and the features as the array ``x``.
    """
    return (rows.select("node", "g", "h", F.posexplode("x").alias("feature", "value"))
            .groupBy("node", "feature", "value").agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.count("*").alias("n"))
            .withColumn("range", ranges))


def best_splits(cells: DataFrame, p: BoostParams) -> dict[int, Row]:
    """The best split of each node that has one: feature, value, gain, and sums below the value and of the whole node."""
    sides = below_each_value(cells, ["node", "feature"], "value", "range", ["g", "h", "n"])
    left_h = F.col("below_h")
    right_h = F.col("all_h") - left_h
    allowed = (F.col("below_n") > 0) & (left_h >= p.min_child_weight) & (right_h >= p.min_child_weight)
    gain = (_score(F.col("below_g"), left_h, p) + _score(F.col("all_g") - F.col("below_g"), right_h, p)
            - _score(F.col("all_g"), F.col("all_h"), p)) / 2 - p.gamma
    scored = sides.where(allowed).withColumn("gain", gain).where("gain > 0").persist()
    top = {row["node"]: row["top"] for row in scored.groupBy("node").agg(F.max("gain").alias("top")).collect()}
    least = F.from_json(F.lit(json.dumps([top.get(node) for node in range(max(top, default=0) + 1)])), "array<double>")
    best = (scored.where(F.col("gain") >= least[F.col("node")] * (1 - TIE_TOLERANCE)).groupBy("node")
            .agg(F.min_by(F.struct(*scored.columns), F.struct("feature", "value")).alias("best")).select("best.*"))
    found = {row["node"]: row for row in best.collect()} if top else {}
    scored.unpersist()
    return found


def fit_exact(df: DataFrame, features: list[str], label: str, p: BoostParams) -> list[list[Node]]:
    """Boost ``p.rounds`` trees on all rows and features of ``df``; nodes are numbered breadth-first.

    Sampling and early stopping are those of ``operators.boosting.Booster``, not of this trainer.
    Features must be numbers without nulls.
    """
    workspace.shared_root(df.sparkSession)
    rows = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
                     F.col(label).cast("double").alias("y"), F.lit(0.0).alias("margin"))
    start = rows = in_parts(rows, df.sparkSession.sparkContext.defaultParallelism).persist()
    ranges = value_range(rows.select(F.posexplode("x").alias("feature", "value")), "feature", "value", RANGES)
    trees = []
    for round_no in range(1, p.rounds + 1):
        chance = 1 / (1 + F.exp(-F.col("margin")))
        graded = rows.select("x", (chance - F.col("y")).alias("g"), (chance * (1 - chance)).alias("h"))
        tree, level = [Node(0)], [0]
        while level:
            placed = graded.withColumn("node", _reached(tree, "node")).where(F.col("node").isin(level))
            cells = value_sums(placed, ranges).persist()
            best = best_splits(cells, p) if p.max_depth else {}
            cells.unpersist()
            level = [child for at in level if at in best for child in _divide(tree, at, best[at], p)]
        if tree[0].feature is None:
            g, h = graded.agg(F.sum("g"), F.sum("h")).first()
            tree[0].leaf = 0.0 if g is None else leaf_value(g, h, p)
        trees.append(tree)
        rows = rows.withColumn("margin", F.col("margin") + _reached(tree, "leaf"))
        if round_no % CHECKPOINT_EVERY == 0:
            rows = rows.checkpoint()
    start.unpersist()
    return trees


def _divide(tree: list[Node], at: int, best: Row, p: BoostParams) -> list[int]:
    """Split a node; returns those of its children that may be split further. Until then they are leaves."""
    node = tree[at]
    node.feature, node.threshold, node.gain, node.leaf = best["feature"], best["value"], best["gain"], None
    node.left, node.right = len(tree), len(tree) + 1
    sides = [(best["below_g"], best["below_h"]), (best["all_g"] - best["below_g"], best["all_h"] - best["below_h"])]
    tree += [Node(node.depth + 1, leaf=leaf_value(g, h, p)) for g, h in sides]
    return [node.left, node.right] if node.depth + 1 < p.max_depth else []
