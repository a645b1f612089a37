"""Why a model scores a customer as it does: the effect of each feature on the margin.

At each split that a customer passes, the split's feature gains the mean margin of
those who took the same branch there minus that of all who reached the split. Along a
path these differences add up to the reached leaf's value minus the tree's mean, so a
customer's effects and the mean margin together give the customer's own margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.trees import Forest, feature_column, load_ensemble
from churnlake.plans.features import current_records
from churnlake.plans.inputs import load
from churnlake.plans.scoring import has_inputs
from churnlake.plans.tracking import version_in_stage
from churnlake.schema import CATEGORICAL_COLUMNS, KEY


def _inputs(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def node_means(forest: Forest, scored: DataFrame, inputs: str) -> np.ndarray:
    """For each node the mean of what its tree adds to the margin, over all rows that reach the node.

    One aggregation counts the rows in each leaf; its result has one row for each leaf of the model.
    """
    width = len(forest.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.zeros(len(forest.leaf), dtype=np.int64)
        for batch in batches:
            x = _inputs(batch.column(0), width)
            for root in forest.roots:
                reached += np.bincount(forest.ends(x, root), minlength=len(reached))
        leaves = np.flatnonzero(reached)
        yield pa.RecordBatch.from_pydict({"leaf": leaves, "rows": reached[leaves]})

    counts = scored.select(inputs).mapInArrow(count, "leaf long, rows long").groupBy("leaf").agg(F.sum("rows").alias("rows"))
    rows = np.zeros(len(forest.leaf))
    for leaf, reached in counts.collect():
        rows[leaf] = reached
    sums = rows * forest.leaf
    for root in forest.roots:  # children before their parents
        order = [root]
        for node in order:
            if forest.feature[node] >= 0:
                order += [int(forest.left[node]), int(forest.right[node])]
        for node in reversed(order):
            if forest.feature[node] >= 0:
                sides = [forest.left[node], forest.right[node]]
                rows[node], sums[node] = rows[sides].sum(), sums[sides].sum()
    return np.divide(sums, rows, out=np.zeros(len(rows)), where=rows > 0)


def feature_effects(forest: Forest, means: np.ndarray, scored: DataFrame, key: str, inputs: str) -> DataFrame:
    """Each row's effects on the margin, one row for each feature of the model, with the row's probability."""
    width, names = len(forest.names), forest.names

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _inputs(batch.column(1), width)
            effects, margins = np.zeros((len(x), width)), np.zeros(len(x))
            for root in forest.roots:
                end = np.full(len(x), root)
                for rows, at, to in forest.steps(x, root):
                    effects[rows, forest.feature[at]] += means[to] - means[at]
                    end[rows] = to
                margins += forest.leaf[end]
            places = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(places), pa.array(names * len(x), pa.string()),
                 pa.array(np.round(effects, 12).ravel() + 0.0),
                 pa.array(1 / (1 + np.exp(-margins))).take(places)], names=[key, "feature", "effect", "predictions"])

    return scored.select(key, inputs).mapInArrow(explain, f"`{key}` string, feature string, effect double, predictions double")


def churn_reasons(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                  stage: str = "Production") -> DataFrame:
    """How much each feature raised or lowered the staged model's score of every current customer.

    Customers with a missing numeric input are left out, as in scoring.
    """
    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    forest = Forest(load_ensemble(load(spark, data_dir, "model_trees"), model_name, version))
    inputs = F.array(*[feature_column(name, CATEGORICAL_COLUMNS) for name in forest.names]).alias("inputs")
    scored = current_records(spark, data_dir).where(has_inputs()).select(KEY, inputs).persist()
    return feature_effects(forest, node_means(forest, scored, "inputs"), scored, KEY, "inputs")
