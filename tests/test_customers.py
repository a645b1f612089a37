"""Customer histories, survival and point-in-time joins against DuckDB over the same tables."""

import datetime as dt

import pytest
from compare import assert_same, data_dir
from pyspark.sql import functions as F

from churnlake.operators.running import before_each_row
from churnlake.plans import customers

CASES = [
    (customers.churn_survival_curve, customers.CHURN_SURVIVAL_CURVE_SQL),
    (customers.customer_plan_history, customers.CUSTOMER_PLAN_HISTORY_SQL),
    (customers.point_in_time_training_set, customers.POINT_IN_TIME_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    directory = data_dir(scale)
    assert_same(job(spark, directory), sql, directory)


def test_running_sum_crosses_days(spark):
    start = dt.datetime(2025, 1, 1, 23, tzinfo=dt.timezone.utc)
    rows = [("a", start + dt.timedelta(hours=hour), number) for number, hour in enumerate([0, 0, 2, 50])]
    df = spark.createDataFrame(rows, "key string, at timestamp, number int")
    out = before_each_row(df, "key", "at", ["number"], F.lit(1), "seen", F.sum,
                          lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    assert [r["seen"] for r in out.orderBy("number").collect()] == [0, 1, 2, 3]


def test_plan_history_moves_records_once(spark, sf001):
    plan = customers.customer_plan_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Records are dealt out by customer and day; what is shuffled after that are runs of equal plans.
    assert plan.count("FileScan") <= 2
    assert plan.count("Exchange hash") <= 5
