"""Tree-model scoring and AUC against a recursive tree walk in DuckDB."""

import pytest
from compare import assert_same, data_dir

from churnlake.plans import scoring

CASES = [
    (scoring.score_batch, scoring.SCORE_BATCH_SQL),
    (scoring.staged_model_scoring, scoring.STAGED_MODEL_SCORING_SQL),
    (scoring.score_udf, scoring.SCORE_UDF_SQL),
    (scoring.roc_auc, scoring.ROC_AUC_SQL),
    (scoring.auc_by_contract, scoring.AUC_BY_CONTRACT_SQL),
    (scoring.score_by_run_id, scoring.SCORE_BY_RUN_ID_SQL),
    (scoring.model_drift_report, scoring.MODEL_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    directory = data_dir(scale)
    assert_same(job(spark, directory), sql, directory)


def test_binned_auc_within_a_hundredth(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in scoring.roc_auc(spark, sf001).collect()}
    binned = {(r[0], r[1]): r[2] for r in scoring.roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert abs(binned[k] - v) <= 0.01


def test_expression_and_batch_udf_agree(spark, sf001):
    from pyspark.sql import functions as F

    from churnlake.operators.trees import load_ensemble, model_udf, predict_column
    from churnlake.plans.inputs import load, records
    from churnlake.schema import CATEGORICAL_COLUMNS
    from churnlake.operators.trees import feature_column

    model = load_ensemble(load(spark, sf001, "model_trees"), "churn_classifier", 4)
    rows = scoring.scorable(records(spark, sf001)).limit(500)
    udf = model_udf(model, CATEGORICAL_COLUMNS)
    both = rows.select(predict_column(model, CATEGORICAL_COLUMNS).alias("a"),
                       udf(*[feature_column(f, CATEGORICAL_COLUMNS) for f in model.features()]).alias("b"))
    assert both.where(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0


def test_lift_by_decile_covers_every_record(spark, sf001):
    out = scoring.churn_lift_by_decile(spark, sf001).orderBy("decile").collect()
    scored = scoring.staged_model_scoring(spark, sf001)
    assert sum(r["records"] for r in out) == scored.count()
    assert [r["decile"] for r in out] == list(range(1, len(out) + 1))
    for hi, lo in zip(out, out[1:]):
        assert hi["min_score"] >= lo["max_score"]


def test_run_without_stored_model_fails(spark, sf001, tmp_path):
    with pytest.raises(LookupError):
        scoring.score_with_run(spark, sf001, "no such run", str(tmp_path))
