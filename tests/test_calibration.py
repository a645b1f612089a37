"""Calibrated scores equal pooled neighbours, and add up to the churn observed."""

import random

import pytest

from churnlake.plans.calibration import calibrated, calibrated_churn_scores


def _pooled(rows):
    """Isotonic regression by pooling neighbours that fall: {score: value}."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        seen = [y for s, y in rows if s == score]
        blocks.append([sum(seen), len(seen), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {score: total / n for total, n, scores in blocks for score in scores}


@pytest.mark.parametrize("n", [0, 1, 400])
def test_equals_pooling_by_hand(spark, n):
    draw = random.Random(4)
    rows = [(round(draw.random(), 2), float(draw.random() < 0.4)) for _ in range(n)]
    want = _pooled(rows)
    got = calibrated(spark.createDataFrame(rows, "s double, y double").repartition(5), "s", "y").collect()
    assert len(got) == n
    for row in got:
        assert row["calibrated"] == pytest.approx(want[row["s"]])


def test_laws_on_all_records(spark, sf001):
    rows = calibrated_churn_scores(spark, sf001).toPandas().sort_values("predictions")
    churned = spark.read.parquet(f"{sf001}/subscriber_records.parquet").where("churnString = 'Yes'")
    churned = churned.join(spark.createDataFrame(rows[["record_id"]]), "record_id").select("record_id").distinct().count()
    assert rows["record_id"].is_unique and rows["calibrated"].between(0, 1).all()
    assert (rows["calibrated"].diff().dropna() >= -1e-12).all()
    assert rows.groupby("predictions")["calibrated"].nunique().max() == 1
    assert rows["calibrated"].sum() == pytest.approx(churned)


def test_records_are_scored_once(spark, sf001):
    # The result reads the stored scores, not the records that would have to be scored again.
    assert not [file for file in calibrated_churn_scores(spark, sf001).inputFiles() if "subscriber_records" in file]
