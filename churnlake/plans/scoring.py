"""Scoring customer records with registered tree models, and measuring them.

Models are read from the tree table (one row per node) and resolved by version
or by registry stage. Scoring is a projection, so it needs no shuffle; quality
metrics use the distributed AUC of ``operators.metrics``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.columns import is_number
from churnlake.operators import metrics
from churnlake.operators.trees import TreeEnsemble, load_ensemble, predict_column, struct_udf
from churnlake.plans.inputs import load, records
from churnlake.plans.tracking import runs, version_in_stage
from churnlake.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from churnlake.workspace import new_location


def has_inputs() -> Column:
    """Whether a record's numeric inputs are all present and not NaN."""
    return reduce(and_, [is_number(c) for c in NUMERIC_COLUMNS])


def scorable(recs: DataFrame) -> DataFrame:
    """Each distinct record whose numeric inputs are all present and not NaN."""
    return recs.where(has_inputs()).dropDuplicates(["record_id"])


def label(c: str = "churnString"):
    return F.when(F.col(c) == "Yes", F.lit(1)).when(F.col(c) == "No", F.lit(0))


def score_version(spark: SparkSession, data_dir: str, model_name: str, version: int) -> DataFrame:
    model = load_ensemble(load(spark, data_dir, "model_trees"), model_name, version)
    return scorable(records(spark, data_dir)).withColumn(
        "predictions", predict_column(model, CATEGORICAL_COLUMNS))


def score_batch(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                version: int = 2) -> DataFrame:
    """Churn probability of every scorable record from one model version."""
    return score_version(spark, data_dir, model_name, version).select(
        "record_id", "customerID", "predictions")


def staged_model_scoring(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                         stage: str = "Production") -> DataFrame:
    """Score records with the highest version of a model currently in a registry stage."""
    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    return score_version(spark, data_dir, model_name, version).select(
        "record_id", "customerID", F.lit(version).cast("int").alias("model_version"), "predictions")


def score_udf(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier_compact",
              version: int = 1) -> DataFrame:
    """Append a model's prediction to every record through a column function bound to columns by name."""
    model = load_ensemble(load(spark, data_dir, "model_trees"), model_name, version)
    predict = struct_udf(model, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    recs = records(spark, data_dir)
    return recs.withColumn("predictions", predict(F.struct(*[F.col(c) for c in recs.columns])))


def _versions(spark: SparkSession, data_dir: str) -> list[tuple[str, int]]:
    rows = (load(spark, data_dir, "model_trees").select("model_name", "version").distinct()
            .orderBy("model_name", "version").collect())
    return [(r["model_name"], int(r["version"])) for r in rows]


def _scored_by_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Label of every scorable record and one score column for each registered version."""
    trees = load(spark, data_dir, "model_trees")
    versions = _versions(spark, data_dir)
    return scorable(records(spark, data_dir)).select(label().alias("label"), *[
        predict_column(load_ensemble(trees, m, v), CATEGORICAL_COLUMNS).alias(f"p{i}")
        for i, (m, v) in enumerate(versions)]), versions


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every registered model version on the scorable records, all in one pass."""
    scored, versions = _scored_by_all(spark, data_dir)
    long = scored.select("label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model_name"), F.lit(v).cast("int").alias("version"), F.col(f"p{i}").alias("score"))
        for i, (m, v) in enumerate(versions)])))
    return metrics.grouped_auc(long, ["model_name", "version"], "score", "label").select("model_name", "version", "auc")


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of every model version evaluated at no more than ``bins`` score thresholds."""
    scored, versions = _scored_by_all(spark, data_dir)
    scored.cache()
    try:
        counts = metrics.class_counts(scored, "label")
        rows = [(m, v, metrics.auc(scored, f"p{i}", "label", bins, counts)) for i, (m, v) in enumerate(versions)]
    finally:
        scored.unpersist()
    return spark.createDataFrame(rows, "model_name string, version int, auc double")


def auc_by_contract(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                    stage: str = "Production") -> DataFrame:
    """Production model quality per contract type: records, positives and exact AUC."""
    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    scored = score_version(spark, data_dir, model_name, version).select(
        "contract", "predictions", label().alias("label"))
    return metrics.grouped_auc(scored, ["contract"], "predictions", "label")


def churn_lift_by_decile(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                         stage: str = "Production", relative_error: float = 0.0001) -> DataFrame:
    """Churn rate and lift per score decile of the production model (decile 1 holds the highest scores).

    Decile bounds are approximate quantiles of the scores (a fixed-size sketch
    per task), then one aggregation counts each decile: no global sort and no
    single-task ranking.
    """
    from pyspark.ml.feature import Bucketizer

    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    scored = score_version(spark, data_dir, model_name, version).select(
        "predictions", label().alias("label")).cache()
    try:
        bounds = scored.approxQuantile("predictions", [q / 10 for q in range(1, 10)], relative_error)
        splits = [-float("inf")] + sorted(set(bounds)) + [float("inf")]
        buckets = Bucketizer(splits=splits, inputCol="predictions", outputCol="bucket").transform(scored)
        overall = scored.agg(F.avg("label")).first()[0]
        per = buckets.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("label") == 1).alias("churned"),
            F.min("predictions").alias("min_score"), F.max("predictions").alias("max_score"))
        top = len(splits) - 2
        return per.select(
            (F.lit(top) - F.col("bucket") + 1).cast("int").alias("decile"), "records", "churned",
            (F.col("churned") / F.col("records")).alias("churn_rate"),
            (F.col("churned") / F.col("records") / F.lit(overall)).alias("lift"), "min_score", "max_score")
    finally:
        scored.unpersist()


# Reference SQL (DuckDB dialect): walk each tree with a recursive query, for testing.

def store_run_models(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the trees of every registered run's model to the run's ``model_path`` below ``root``.

    A run that was registered several times gives its first version by model name and number.
    """
    registered = load(spark, data_dir, "model_registry").groupBy("run_id").agg(
        F.min(F.struct("model_name", "version")).alias("first"))
    paths = runs(spark, data_dir).where(F.col("model_path").isNotNull()).select("run_id", "model_path").distinct()
    trees = load(spark, data_dir, "model_trees")
    for run in registered.join(paths, "run_id").collect():  # one small file per registered model
        name, version = run["first"]
        nodes = trees.where((F.col("model_name") == name) & (F.col("version") == version))
        nodes.drop("model_name", "version").dropDuplicates().coalesce(1).write.parquet(f"{root}/{run['model_path']}")


def run_model(spark: SparkSession, data_dir: str, run_id: str, root: str) -> TreeEnsemble:
    """The model stored at a run's ``model_path`` below ``root``; raises when the run has none."""
    run = (runs(spark, data_dir).where((F.col("run_id") == run_id) & F.col("model_path").isNotNull())
           .select("model_path").first())
    if run is None:
        raise LookupError(f"run {run_id} has no stored model")
    try:
        nodes = spark.read.parquet(f"{root}/{run['model_path']}").toPandas()
    except AnalysisException as missing:
        raise LookupError(f"run {run_id} has no stored model") from missing
    return TreeEnsemble.from_pandas(nodes)


def score_with_run(spark: SparkSession, data_dir: str, run_id: str, root: str) -> DataFrame:
    """Every record with the prediction of a run's model, null where a numeric input is missing."""
    model = run_model(spark, data_dir, run_id, root)
    return records(spark, data_dir).select(
        "*", F.lit(run_id).alias("run_id"),
        F.when(has_inputs(), predict_column(model, CATEGORICAL_COLUMNS)).alias("predictions"))


def score_by_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registered runs' models, then score all records with the run that has the smallest loss."""
    root = new_location(spark, "run_models")
    store_run_models(spark, data_dir, root)
    registered = load(spark, data_dir, "model_registry").select("run_id").distinct()
    best = (runs(spark, data_dir).where(F.col("loss").isNotNull() & F.col("model_path").isNotNull())
            .join(registered, "run_id", "left_semi").agg(F.min(F.struct("loss", "run_id")).alias("best"))
            .select("best.run_id").first())
    if best["run_id"] is None:
        raise LookupError("no registered run has a loss and a model")
    return score_with_run(spark, data_dir, best["run_id"], root)


def model_drift_report(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                       stage: str = "Production") -> DataFrame:
    """How far the model's numeric inputs and scores drift from the first month, for each month and measure.

    ``drift`` is the Kolmogorov-Smirnov distance between a month's values and the
    first month's. Rows are counted per distinct value first, so that the windows
    grow with the values of a measure and not with the records.
    """
    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    utc_date = F.date_from_unix_date(F.floor(F.unix_micros("record_time") / 86_400_000_000).cast("int"))
    month = F.date_format(utc_date, "yyyy-MM")
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in NUMERIC_COLUMNS]
    measures.append(F.struct(F.lit("predictions").alias("measure"), F.round("predictions", 6).alias("value")))
    counts = (score_version(spark, data_dir, model_name, version)
              .select(month.alias("month"), F.inline(F.array(*measures)))
              .groupBy("month", "measure", "value").agg(F.count("*").alias("n")))
    totals = counts.groupBy("month", "measure").agg(
        F.sum("n").alias("records"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean_value"))
    # One row per measure: its months, and how many records the first one has.
    months = totals.groupBy("measure").agg(F.collect_set("month").alias("months"), F.min("month").alias("first_month"),
                                           F.min_by("records", "month").alias("first_records"))
    first = (counts.join(months, "measure").where("month = first_month")
             .select("measure", "value", F.explode("months").alias("month"),
                     (-F.col("n") / F.col("first_records")).alias("share")))
    shares = (counts.join(totals, ["month", "measure"])
              .select("measure", "value", "month", (F.col("n") / F.col("records")).alias("share")))
    up_to = Window.partitionBy("month", "measure").orderBy("value")
    drift = (shares.unionByName(first).groupBy("month", "measure", "value").agg(F.sum("share").alias("share"))
             .withColumn("distance", F.abs(F.sum("share").over(up_to)))
             .groupBy("month", "measure").agg(F.max("distance").alias("drift")))
    return totals.join(drift, ["month", "measure"]).select("month", "measure", "records", "mean_value", "drift")


_SCORABLE_SQL = """complete AS (
  SELECT * FROM subscriber_records
  WHERE seniorCitizen IS NOT NULL AND NOT isnan(seniorCitizen) AND tenure IS NOT NULL AND NOT isnan(tenure)
    AND monthlyCharges IS NOT NULL AND NOT isnan(monthlyCharges)
    AND totalCharges IS NOT NULL AND NOT isnan(totalCharges)
), r AS (SELECT DISTINCT ON (record_id) * FROM complete)"""


def tree_scores_sql(models: str, rows_cte: str = _SCORABLE_SQL) -> str:
    """SQL giving (model_name, version, record_id, margin) for the models selected by ``models``.

    ``rows_cte`` must define ``r``, the rows to score, one per record_id.
    """
    cats = ", ".join(CATEGORICAL_COLUMNS)
    numeric = "\n    UNION ALL ".join(
        f"SELECT record_id, '{c}' AS feature, {c} AS value FROM r" for c in NUMERIC_COLUMNS)
    return f"""
WITH RECURSIVE {rows_cte},
nodes AS (SELECT DISTINCT * FROM model_trees WHERE {models}),
trees AS (SELECT DISTINCT model_name, version, tree FROM nodes),
fv AS (
    {numeric}
    UNION ALL
    SELECT record_id, name || '_' || replace(replace(replace(value, ' ', ''), '(', '-'), ')', ''), 1.0
    FROM (UNPIVOT (SELECT record_id, {cats} FROM r) ON COLUMNS(* EXCLUDE record_id)
          INTO NAME name VALUE value)
),
walk(model_name, version, record_id, tree, node) AS (
  SELECT t.model_name, t.version, r.record_id, t.tree, 0 FROM r CROSS JOIN trees t
  UNION ALL
  SELECT w.model_name, w.version, w.record_id, w.tree,
         CASE WHEN coalesce(f.value, 0.0) < n.threshold THEN n.left_node ELSE n.right_node END
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.version = w.version AND n.tree = w.tree
              AND n.node = w.node
  LEFT JOIN fv f ON f.record_id = w.record_id AND f.feature = n.feature
  WHERE n.feature IS NOT NULL
),
margins AS (
  SELECT w.model_name, w.version, w.record_id, round(sum(n.leaf_value), 10) AS margin
  FROM walk w JOIN nodes n ON n.model_name = w.model_name AND n.version = w.version
                         AND n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NULL GROUP BY ALL
)"""


SCORE_BATCH_SQL = tree_scores_sql("model_name = 'churn_classifier' AND version = 2") + """
SELECT r.record_id, r.customerID, 1 / (1 + exp(-m.margin)) AS predictions
FROM margins m JOIN r USING (record_id)
"""

PRODUCTION_SQL = """(model_name, version) IN (
  SELECT ('churn_classifier', max(version)) FROM (
    SELECT model_name, version, arg_max(stage, change_seq) AS stage FROM model_registry GROUP BY ALL)
  WHERE model_name = 'churn_classifier' AND stage = 'Production')"""

STAGED_MODEL_SCORING_SQL = tree_scores_sql(
    "model_name = 'churn_classifier' AND version = (SELECT max(version) FROM (SELECT version, "
    "arg_max(stage, change_seq) AS stage FROM model_registry WHERE model_name = 'churn_classifier' "
    "GROUP BY version) WHERE stage = 'Production')") + """
SELECT r.record_id, r.customerID, m.version AS model_version, 1 / (1 + exp(-m.margin)) AS predictions
FROM margins m JOIN r USING (record_id)
"""

SCORE_UDF_SQL = tree_scores_sql(
    "model_name = 'churn_classifier_compact' AND version = 1",
    rows_cte=_SCORABLE_SQL.replace("SELECT DISTINCT ON (record_id) * FROM complete",
                                   "SELECT DISTINCT ON (record_id) * FROM subscriber_records")) + """
SELECT s.*, CASE WHEN s.record_id IN (SELECT record_id FROM complete)
                 THEN 1 / (1 + exp(-m.margin)) END AS predictions
FROM subscriber_records s LEFT JOIN margins m USING (record_id)
"""

_AUC_SQL = """
scored AS (
  SELECT m.*, CASE r.churnString WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label
  FROM margins m JOIN r USING (record_id)
), by_score AS (
  SELECT {group}, margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY margin
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
)"""

ROC_AUC_SQL = tree_scores_sql("true") + "," + _AUC_SQL.format(group="model_name, version") + """
SELECT model_name, version,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY model_name, version
"""

AUC_BY_CONTRACT_SQL = tree_scores_sql(PRODUCTION_SQL) + """,
scored AS (
  SELECT r.contract, m.margin, CASE r.churnString WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label
  FROM margins m JOIN r USING (record_id)
), by_score AS (
  SELECT contract, margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY contract ORDER BY margin
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
)
SELECT contract, sum(pos + neg) AS records, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY contract
"""

_BEST_REGISTERED_RUN_SQL = """(
  SELECT run_id FROM tuning_runs WHERE loss IS NOT NULL AND model_path IS NOT NULL
    AND run_id IN (SELECT run_id FROM model_registry) ORDER BY loss, run_id LIMIT 1)"""

SCORE_BY_RUN_ID_SQL = tree_scores_sql(
    "(model_name, version) = (SELECT (model_name, version) FROM model_registry "
    f"WHERE run_id = {_BEST_REGISTERED_RUN_SQL} ORDER BY model_name, version LIMIT 1)") + f"""
SELECT s.*, {_BEST_REGISTERED_RUN_SQL} AS run_id, 1 / (1 + exp(-m.margin)) AS predictions
FROM subscriber_records s LEFT JOIN margins m USING (record_id)
"""

MODEL_DRIFT_REPORT_SQL = tree_scores_sql(PRODUCTION_SQL) + """,
scored AS (
  SELECT strftime(r.record_time AT TIME ZONE 'UTC', '%Y-%m') AS month, seniorCitizen, tenure, monthlyCharges,
         totalCharges, round(1 / (1 + exp(-m.margin)), 6) AS predictions
  FROM margins m JOIN r USING (record_id)
), long AS (
  UNPIVOT scored ON seniorCitizen, tenure, monthlyCharges, totalCharges, predictions INTO NAME measure VALUE value
), grid AS (
  SELECT m.month, v.measure, v.value FROM (SELECT DISTINCT month FROM long) m,
         (SELECT DISTINCT measure, value FROM long) v
), counts AS (
  SELECT g.month, g.measure, g.value, count(l.value) AS n FROM grid g LEFT JOIN long l USING (month, measure, value)
  GROUP BY ALL
), shares AS (
  SELECT *, sum(n) OVER (PARTITION BY month, measure ORDER BY value)
            / sum(n) OVER (PARTITION BY month, measure) AS share FROM counts
), drifts AS (
  SELECT s.month, s.measure, max(abs(s.share - f.share)) AS drift
  FROM shares s JOIN shares f USING (measure, value) WHERE f.month = (SELECT min(month) FROM long) GROUP BY ALL
)
SELECT month, measure, count(*) AS records, avg(value) AS mean_value, any_value(drift) AS drift
FROM long JOIN drifts USING (month, measure) GROUP BY month, measure
"""
