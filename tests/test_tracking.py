"""Search-run and registry queries against DuckDB over the same tables."""

import pytest
from compare import assert_same, data_dir

from churnlake.plans import lineage, tracking

CASES = [
    (tracking.run_metrics, tracking.RUN_METRICS_SQL),
    (tracking.best_run, tracking.BEST_RUN_SQL),
    (tracking.search_summary, tracking.SEARCH_SUMMARY_SQL),
    (tracking.search_space_audit, tracking.SEARCH_SPACE_AUDIT_SQL),
    (tracking.model_stage_current, tracking.MODEL_STAGE_CURRENT_SQL),
    (tracking.model_feature_usage, tracking.MODEL_FEATURE_USAGE_SQL),
    (tracking.registry_promotion_audit, tracking.REGISTRY_PROMOTION_AUDIT_SQL),
    (lineage.model_lineage, lineage.MODEL_LINEAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    directory = data_dir(scale)
    assert_same(job(spark, directory), sql, directory)


def test_register_best_model_appends_two_rows(spark, sf001):
    from compare import duck_rows

    out = tracking.register_best_model(spark, sf001).orderBy("change_seq").collect()
    _, top = duck_rows("SELECT max(version), max(change_seq) FROM model_registry "
                       "WHERE model_name = 'churn_classifier'", sf001)
    _, best = duck_rows("""
        WITH r AS (SELECT DISTINCT * FROM tuning_runs),
        s AS (SELECT run_id FROM r WHERE parent_run_id IS NULL ORDER BY start_time, run_id LIMIT 1)
        SELECT t.run_id FROM r t JOIN s ON t.parent_run_id = s.run_id
        WHERE t.loss IS NOT NULL ORDER BY t.loss, t.run_id LIMIT 1""", sf001)
    assert [r["stage"] for r in out] == ["None", "Staging"]
    assert {r["version"] for r in out} == {top[0][0] + 1}
    assert [r["change_seq"] for r in out] == [top[0][1] + 1, top[0][1] + 2]
    assert {r["run_id"] for r in out} == {best[0][0]}
