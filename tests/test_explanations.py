"""Feature effects against plain recursion over the trees, on a small model built here."""

import math

import numpy as np
import pandas as pd
import pytest

from churnlake.operators.trees import Forest, TreeEnsemble
from churnlake.plans.explanations import churn_reasons, feature_effects, node_means

COLUMNS = ["tree", "node", "feature", "threshold", "left_node", "right_node", "leaf_value"]
NODES = [
    (0, 0, "a", 2.0, 1, 2, None), (0, 1, None, None, None, None, -0.5), (0, 2, "b", 0.5, 3, 4, None),
    (0, 3, "a", 5.0, 5, 6, None), (0, 4, None, None, None, None, 0.75), (0, 5, None, None, None, None, 0.1),
    (0, 6, None, None, None, None, None),
    (1, 0, "b", None, 1, 2, None), (1, 2, "c", 1.0, 9, 3, None), (1, 3, None, None, None, None, 0.3),
    (2, 0, None, None, None, None, 0.2), (3, 1, None, None, None, None, 9.0),
]


def path(tree, x):
    """Nodes that a row passes and the value at the end; None stands for a missing node."""
    nodes = {n[1]: n for n in NODES if n[0] == tree}
    at, passed = 0, []
    while True:
        passed.append(at if at in nodes else (passed[-1], "missing") if passed else "missing")
        if at not in nodes or nodes[at][2] is None:
            return passed, (nodes[at][6] or 0.0) if at in nodes else 0.0
        _, _, feature, threshold, left, right, _ = nodes[at]
        at = left if threshold is not None and x["abc".index(feature)] < threshold else right


def test_effects_equal_plain_recursion_and_add_up(spark):
    forest = Forest(TreeEnsemble.from_pandas(pd.DataFrame(NODES, columns=COLUMNS)))
    draw = np.random.default_rng(4)
    rows = [(f"c{i}", [float(v) for v in draw.integers(0, 8, 3) / (1, 4, 4)]) for i in range(200)]
    scored = spark.createDataFrame(rows, "id string, inputs array<double>").repartition(4)
    means = node_means(forest, scored, "inputs")
    got = {}
    for row in feature_effects(forest, means, scored, "id", "inputs").collect():
        got.setdefault(row["id"], {})[row["feature"]] = row["effect"]
        got[row["id"]]["p"] = row["predictions"]

    reached = {}
    for _, x in rows:
        for tree in range(4):
            passed, value = path(tree, x)
            for node in passed:
                reached.setdefault((tree, node), []).append(value)
    margins = {key: sum(path(tree, x)[1] for tree in range(4)) for key, x in rows}
    for key, x in rows:
        want = dict.fromkeys("abc", 0.0)
        for tree in range(4):
            passed, _ = path(tree, x)
            for at, to in zip(passed, passed[1:]):
                feature = next(n[2] for n in NODES if n[:2] == (tree, at))
                want[feature] += np.mean(reached[tree, to]) - np.mean(reached[tree, at])
        assert {name: got[key][name] for name in "abc"} == pytest.approx(want, abs=1e-11)
        assert sum(got[key][name] for name in "abc") + np.mean(list(margins.values())) == pytest.approx(margins[key])
        assert got[key]["p"] == pytest.approx(1 / (1 + math.exp(-margins[key])))


def test_reasons_of_current_customers(spark, sf001):
    got = churn_reasons(spark, sf001).toPandas()
    assert not got.duplicated(["customerID", "feature"]).any()
    margin = np.log(got.groupby("customerID")["predictions"].first() / (1 - got.groupby("customerID")["predictions"].first()))
    total = got.groupby("customerID")["effect"].sum()
    assert np.allclose(margin - total, (margin - total).mean(), atol=1e-9) and np.isclose((margin - total).mean(), margin.mean())
