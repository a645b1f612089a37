"""Scoring with tree ensembles stored one node per row.

A row goes left when its feature value is below the node's threshold, else
right; the margin is the sum of the reached leaves and the probability is
sigmoid(margin). Small ensembles compile to one native expression (nested CASE
per tree, summed), which stays inside whole-stage code generation. Ensembles
too large for one expression are evaluated by a pandas UDF over Arrow batches,
with the node arrays shipped once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.columns import model_feature_value

# Above this many nodes a model is scored by the pandas UDF rather than one expression.
MAX_EXPRESSION_NODES = 4000


@dataclass
class TreeEnsemble:
    """Nodes of all trees as parallel arrays, indexed by (tree, node)."""

    tree: np.ndarray
    node: np.ndarray
    feature: list
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf: np.ndarray

    @property
    def size(self) -> int:
        return len(self.node)

    def features(self) -> list[str]:
        return sorted({f for f in self.feature if f is not None})

    @classmethod
    def from_pandas(cls, pdf: pd.DataFrame) -> TreeEnsemble:
        pdf = pdf.sort_values(["tree", "node"]).reset_index(drop=True)
        return cls(
            tree=pdf["tree"].to_numpy(np.int64), node=pdf["node"].to_numpy(np.int64),
            feature=[None if (f is None or (isinstance(f, float) and np.isnan(f))) else f
                     for f in pdf["feature"]],
            threshold=pdf["threshold"].to_numpy(np.float64, na_value=np.nan),
            left=pdf["left_node"].to_numpy(np.float64, na_value=np.nan),
            right=pdf["right_node"].to_numpy(np.float64, na_value=np.nan),
            leaf=pdf["leaf_value"].to_numpy(np.float64, na_value=np.nan),
        )


def load_ensemble(model_trees: DataFrame, model_name: str, version: int) -> TreeEnsemble:
    """Bring one model version's nodes to the driver (a model, not data: its size is fixed by training)."""
    nodes = model_trees.where((F.col("model_name") == model_name) & (F.col("version") == version))
    pdf = nodes.select("tree", "node", "feature", "threshold", "left_node", "right_node",
                       "leaf_value").dropDuplicates().toPandas()
    if pdf.empty:
        raise LookupError(f"model {model_name} version {version} has no trees")
    return TreeEnsemble.from_pandas(pdf)


def feature_column(name: str, categorical: list[str]) -> Column:
    """Value of a model feature: a numeric column itself, or a 0/1 indicator ``column_value``.

    An indicator is 1.0 when the column's value, spelled as the model spells
    categories, equals the suffix; null gives 0.0.
    """
    for column in sorted(categorical, key=len, reverse=True):
        prefix = column + "_"
        if name.startswith(prefix):
            value = name[len(prefix):]
            return F.when(model_feature_value(F.col(column)) == value, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(name).cast("double")


def _tree_expr(model: TreeEnsemble, rows: dict[int, int], node: float,
               values: dict[str, Column]) -> Column:
    """Nested CASE for the subtree at ``node``; a missing node or leaf value contributes null."""
    if np.isnan(node) or int(node) not in rows:
        return F.lit(None).cast("double")
    i = rows[int(node)]
    f = model.feature[i]
    if f is None:
        return F.lit(None if np.isnan(model.leaf[i]) else float(model.leaf[i])).cast("double")
    if np.isnan(model.threshold[i]):
        # No value is below a missing threshold: every row goes right.
        return _tree_expr(model, rows, model.right[i], values)
    return F.when(values[f] < F.lit(float(model.threshold[i])),
                  _tree_expr(model, rows, model.left[i], values)) \
        .otherwise(_tree_expr(model, rows, model.right[i], values))


def margin_expression(model: TreeEnsemble, values: dict[str, Column]) -> Column:
    """Sum over trees of the reached leaf value, as one native expression (a tree reaching no value adds 0)."""
    total = None
    for t in np.unique(model.tree):
        idx = np.flatnonzero(model.tree == t)
        rows = {int(model.node[i]): int(i) for i in idx}
        e = F.coalesce(_tree_expr(model, rows, 0.0, values), F.lit(0.0))
        total = e if total is None else total + e
    return total if total is not None else F.lit(0.0)


class Forest:
    """A model's trees as one set of arrays for fast walks, prepared once and sent to every task.

    A missing root or child stands for a leaf without a value; such leaves add 0.
    """

    def __init__(self, model: TreeEnsemble) -> None:
        self.names = model.features()
        column = {name: i for i, name in enumerate(self.names)}
        place = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(model.tree, model.node))}
        self.feature = [-1 if f is None else column[f] for f in model.feature]
        self.leaf = np.nan_to_num(model.leaf, nan=0.0).tolist()

        def child(tree: int, node: float) -> int:
            at = None if np.isnan(node) else place.get((tree, int(node)))
            if at is None:
                at = len(self.feature)
                self.feature.append(-1)
                self.leaf.append(0.0)
            return at

        sides = [(child(int(t), left), child(int(t), right)) if f is not None else (-1, -1)
                 for t, f, left, right in zip(model.tree, model.feature, model.left, model.right)]
        self.roots = [child(int(t), 0.0) for t in np.unique(model.tree)]
        extra = len(self.feature) - len(sides)
        self.left, self.right = np.array(sides + [(-1, -1)] * extra, dtype=np.int64).reshape(-1, 2).T
        self.threshold = np.concatenate([model.threshold, np.full(extra, np.nan)])
        self.feature = np.array(self.feature, dtype=np.int64)
        self.leaf = np.where(self.feature < 0, self.leaf, 0.0)

    def steps(self, x: np.ndarray, root: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``x`` (a column for each of ``names``) on their way down: which rows, from where, to where."""
        rows = np.arange(len(x))
        at = np.full(len(x), root)
        while True:
            on = self.feature[at] >= 0
            rows, at = rows[on], at[on]
            if not len(rows):
                return
            below = x[rows, self.feature[at]] < self.threshold[at]  # false for null thresholds and values
            to = np.where(below, self.left[at], self.right[at])
            yield rows, at, to
            at = to

    def ends(self, x: np.ndarray, root: int) -> np.ndarray:
        """The leaf that each row reaches."""
        end = np.full(len(x), root)
        for rows, _, to in self.steps(x, root):
            end[rows] = to
        return end

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for root in self.roots:
            total += self.leaf[self.ends(x, root)]
        return total


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict_column(model: TreeEnsemble, categorical: list[str]) -> Column:
    """Churn probability of each row as a column, native when the model is small enough."""
    if model.size <= MAX_EXPRESSION_NODES:
        values = {f: feature_column(f, categorical) for f in model.features()}
        return probability(margin_expression(model, values))
    return model_udf(model, categorical)(*[feature_column(f, categorical) for f in model.features()])


def model_udf(model: TreeEnsemble, categorical: list[str]):
    """A pandas UDF taking the model's feature values (in ``model.features()`` order)."""
    forest = Forest(model)

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        x = np.stack([c.to_numpy(np.float64) for c in cols], axis=1)
        return pd.Series(1.0 / (1.0 + np.exp(-forest.margins(x))))

    return score


def struct_udf(model: TreeEnsemble, categorical: list[str], required: list[str]):
    """A column function over a struct of all row columns; features are bound by name.

    Rows with a null or NaN in any ``required`` numeric input get a null prediction.
    """
    names = model.features()
    cat = sorted(categorical, key=len, reverse=True)

    def parse(name: str) -> tuple[str, str | None]:
        for column in cat:
            if name.startswith(column + "_"):
                return column, name[len(column) + 1:]
        return name, None

    bound = [parse(n) for n in names]
    forest = Forest(model)

    @F.pandas_udf(T.DoubleType())
    def score(rows: pd.DataFrame) -> pd.Series:
        n = len(rows)
        x = {}
        valid = np.ones(n, dtype=bool)
        for column in required:
            valid &= ~np.isnan(pd.to_numeric(rows[column], errors="coerce").to_numpy(np.float64))
        for name, (column, value) in zip(names, bound):
            if column not in rows.columns:
                raise KeyError(f"input has no column {column} for model feature {name}")
            if value is None:
                x[name] = pd.to_numeric(rows[column], errors="coerce").to_numpy(np.float64)
            else:
                spelled = (rows[column].astype("string").str.replace(" ", "", regex=False)
                           .str.replace("(", "-", regex=False).str.replace(")", "", regex=False))
                x[name] = (spelled == value).fillna(False).to_numpy(np.float64)
        values = np.stack([x[name] for name in names], axis=1) if names else np.zeros((n, 0))
        p = pd.Series(1.0 / (1.0 + np.exp(-forest.margins(values))))
        return p.where(valid, None)

    return score
