"""Silver features, the feature table, fitted-vocabulary encoding and the hash split."""

import pytest
from compare import assert_same, data_dir

from churnlake.plans import features

CASES = [
    (features.silver_features, features.SILVER_FEATURES_SQL),
    (features.churn_feature_table, features.CHURN_FEATURE_TABLE_SQL),
    (features.one_hot_with_vocabulary, features.ONE_HOT_WITH_VOCABULARY_SQL),
    (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    directory = data_dir(scale)
    assert_same(job(spark, directory), sql, directory)


def test_silver_has_no_python_evaluation(spark, sf001):
    plan = features.silver_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _bronze(spark, rows):
    from churnlake.schema import BRONZE_SCHEMA

    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _row(**changes):
    base = dict(customerID="0001-AAAAA", gender="Female", seniorCitizen=0.0, partner="Yes",
                dependents="No", tenure=5.0, phoneService="Yes", multipleLines="No",
                internetService="DSL", onlineSecurity="No", onlineBackup="Yes",
                deviceProtection="No", techSupport="No", streamingTV="No", streamingMovies="No",
                contract="Month-to-month", paperlessBilling="Yes", paymentMethod="Mailed check",
                monthlyCharges=20.0, totalCharges=100.0, churnString="No")
    base.update(changes)
    return tuple(base.values())


def test_null_category_keeps_row_with_zero_indicators(spark):
    bronze = _bronze(spark, [_row(), _row(customerID="0002-B", partner=None)])
    silver, _ = features.build_silver(bronze)
    rows = {r["customerID"]: r for r in silver.collect()}
    assert rows["0002-B"]["partner_Yes"] == 0
    assert "partner_No" not in silver.columns or rows["0002-B"]["partner_No"] == 0


def test_category_only_on_dropped_row_still_gets_a_column(spark):
    bronze = _bronze(spark, [_row(), _row(customerID="0003-C", contract="Two year", totalCharges=None)])
    silver, _ = features.build_silver(bronze)
    assert "contract_Twoyear" in silver.columns
    assert [r["contract_Twoyear"] for r in silver.collect()] == [0]


def test_nan_charges_drop_the_row(spark):
    bronze = _bronze(spark, [_row(), _row(customerID="0004-D", totalCharges=float("nan"))])
    silver, _ = features.build_silver(bronze)
    assert [r["customerID"] for r in silver.collect()] == ["0001-AAAAA"]


def test_unexpected_label_fails(spark):
    bronze = _bronze(spark, [_row(), _row(customerID="0005-E", churnString="maybe")])
    silver, _ = features.build_silver(bronze)
    with pytest.raises(Exception, match="unexpected label"):
        silver.collect()


def test_case_colliding_indicator_names_fail(spark):
    bronze = _bronze(spark, [_row(), _row(customerID="0006-F", partner="yes")])
    with pytest.raises(ValueError, match="differ only in case"):
        features.build_silver(bronze)


def test_split_is_stable_under_repartitioning(spark, sf001):
    a = features.train_test_split(spark, sf001)
    b = features.train_test_split(spark, sf001).repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
