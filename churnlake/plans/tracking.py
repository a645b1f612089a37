"""Hyperparameter search runs and the model registry, as tables.

A search is a parent run with one child run per trial; each trial records its
parameters, metrics, loss and model path. The registry is an append-only log of
stage changes, and a version's current stage is the one of its latest change.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.plans.inputs import load
from churnlake.sources import tables

PARAMS = ["learning_rate", "max_depth", "min_child_weight", "subsample", "colsample_bytree",
          "gamma", "alpha", "lambda"]
METRICS = ["test_auc", "runtime", "best_iteration"]

# Inclusive ranges of the tuning search space, per parameter.
SEARCH_SPACE_RANGES = {
    "learning_rate": (math.exp(-7), 1.0),
    "max_depth": (1.0, 99.0),
    "min_child_weight": (math.exp(-2), math.exp(3)),
    "subsample": (0.5, 1.0),
    "colsample_bytree": (0.5, 1.0),
    "gamma": (math.exp(-10), math.exp(10)),
    "alpha": (math.exp(-10), math.exp(10)),
    "lambda": (math.exp(-10), math.exp(10)),
}


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked runs with exact repeats written twice collapsed to one."""
    return load(spark, data_dir, "tuning_runs").dropDuplicates()


def trials(run_table: DataFrame) -> DataFrame:
    return run_table.where(F.col("parent_run_id").isNotNull())


def run_metrics_frame(run_table: DataFrame) -> DataFrame:
    """Long table (run_id, parent_run_id, kind, name, value) of numeric params and metrics."""
    entries = [F.struct(F.lit("param").alias("kind"), F.lit(p).alias("name"),
                        F.col(f"params.`{p}`").cast("double").alias("value")) for p in PARAMS]
    entries += [F.struct(F.lit("metric").alias("kind"), F.lit(m).alias("name"),
                         F.col(f"metrics.{m}").cast("double").alias("value")) for m in METRICS]
    return (
        trials(run_table)
        .select("run_id", "parent_run_id", F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial's numeric parameters and metrics as one long table for comparing runs."""
    return run_metrics_frame(runs(spark, data_dir))


def best_trials(run_table: DataFrame) -> DataFrame:
    """Per search, the finished trial with the smallest loss, ties to the smallest run_id."""
    scored = trials(run_table).where(F.col("loss").isNotNull())
    best = scored.groupBy("parent_run_id").agg(
        F.min_by(F.struct("run_id", "loss", F.col("metrics.test_auc").alias("test_auc"), "model_path"),
                 F.struct("loss", "run_id")).alias("b"))
    return best.select("parent_run_id", "b.run_id", "b.loss", "b.test_auc", "b.model_path")


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-loss trial of each search."""
    return best_trials(runs(spark, data_dir))


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: trials, how they ended, the best loss and total runtime."""
    run_table = runs(spark, data_dir)
    searches = run_table.where(F.col("parent_run_id").isNull()).select(
        F.col("run_id").alias("search_run_id"), F.col("start_time").alias("started_at"))
    per_search = trials(run_table).groupBy(F.col("parent_run_id").alias("search_run_id")).agg(
        F.count(F.lit(1)).alias("trials"),
        *[F.count_if(F.col("status") == s).alias(s.lower())
          for s in ("FINISHED", "FAILED", "KILLED", "RUNNING")],
        F.min("loss").alias("best_loss"),
        F.sum("metrics.runtime").alias("total_runtime"))
    zero = {c: 0 for c in ("trials", "finished", "failed", "killed", "running")}
    return (
        searches.join(per_search, "search_run_id", "left").fillna(zero)
        .select("search_run_id", "started_at", "trials", "finished", "failed", "killed", "running",
                "best_loss", "total_runtime")
    )


def search_space_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials whose recorded parameters fall outside the declared search space (NaN counts as outside)."""
    with_params = runs(spark, data_dir).where(F.col("params").isNotNull())
    entries = [F.struct(F.lit(p).alias("parameter"), F.col(f"params.`{p}`").cast("double").alias("value"))
               for p in SEARCH_SPACE_RANGES]
    low = F.element_at(F.map_from_arrays(
        F.array(*[F.lit(p) for p in SEARCH_SPACE_RANGES]),
        F.array(*[F.lit(lo) for lo, _ in SEARCH_SPACE_RANGES.values()])), F.col("parameter"))
    high = F.element_at(F.map_from_arrays(
        F.array(*[F.lit(p) for p in SEARCH_SPACE_RANGES]),
        F.array(*[F.lit(hi) for _, hi in SEARCH_SPACE_RANGES.values()])), F.col("parameter"))
    exploded = with_params.select("run_id", F.inline(F.array(*entries)))
    return exploded.where(
        F.col("value").isNotNull()
        & (F.isnan("value") | (F.col("value") < low) | (F.col("value") > high))
    ).select("run_id", "parameter", "value")


def current_stages(registry: DataFrame) -> DataFrame:
    """Each (model_name, version): stage, run_id and time of its latest change, and its number of changes."""
    latest = registry.groupBy("model_name", "version").agg(
        F.max_by(F.struct("stage", "run_id", "changed_at"), "change_seq").alias("c"),
        F.count(F.lit(1)).alias("changes"))
    return latest.select("model_name", "version", "c.stage", "c.run_id",
                         F.col("c.changed_at").alias("changed_at"), "changes")


def model_stage_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lifecycle stage of every registered model version."""
    return current_stages(load(spark, data_dir, "model_registry"))


def version_in_stage(registry: DataFrame, model_name: str, stage: str) -> int:
    """Highest version of a model whose current stage is ``stage``; raises when there is none."""
    row = (current_stages(registry)
           .where((F.col("model_name") == model_name) & (F.col("stage") == stage))
           .agg(F.max("version").alias("v")).first())
    if row is None or row["v"] is None:
        raise LookupError(f"no version of {model_name} is currently in stage {stage}")
    return int(row["v"])


def registry_promotion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage change with the version's stage before it and the version that it replaced in the new stage.

    ``replaced_active`` tells whether the replaced version was still in the stage.
    """
    of_version = Window.partitionBy("model_name", "version").orderBy("change_seq")
    of_stage = Window.partitionBy("model_name", "stage").orderBy("change_seq")
    entered = F.struct("version", "left_at")
    return (load(spark, data_dir, "model_registry")
            .withColumn("from_stage", F.lag("stage").over(of_version))
            .withColumn("left_at", F.lead("change_seq").over(of_version))
            .withColumn("before", F.lag(entered).over(of_stage))
            .withColumn("before", F.when(F.col("before.version") != F.col("version"), F.col("before")))
            .select("model_name", "change_seq", "version", "stage", "from_stage",
                    F.col("before.version").alias("replaced_version"),
                    F.when(F.col("before").isNotNull(),
                           F.coalesce(F.col("before.left_at") > F.col("change_seq"), F.lit(True)))
                    .alias("replaced_active"),
                    "changed_at", "changed_by"))


def model_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many split nodes and distinct trees of each model version use each feature."""
    nodes = load(spark, data_dir, "model_trees").where(F.col("feature").isNotNull())
    return nodes.groupBy("model_name", "version", "feature").agg(
        F.count(F.lit(1)).alias("splits"), F.countDistinct("tree").alias("trees"))


def registration_rows(registry: DataFrame, best: DataFrame, model_name: str) -> DataFrame:
    """The two registry rows that register ``best`` (one trial row) as a new version and promote it to Staging.

    The next version and change numbers come from one aggregate row of the log.
    """
    top = registry.agg(
        F.max(F.when(F.col("model_name") == model_name, F.col("version"))).alias("v"),
        F.max("change_seq").alias("seq")).first()
    version = (top["v"] or 0) + 1
    seq = top["seq"] or 0
    stages = F.array(
        F.struct(F.lit("None").alias("stage"), F.lit(seq + 1).cast("bigint").alias("change_seq")),
        F.struct(F.lit("Staging").alias("stage"), F.lit(seq + 2).cast("bigint").alias("change_seq")))
    return best.select(
        F.lit(model_name).alias("model_name"), F.lit(version).cast("int").alias("version"),
        "run_id", F.inline(stages), "changed_at", "changed_by")


def register_best_model(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier") -> DataFrame:
    """Register the best trial of the earliest search as a new model version and promote it to Staging.

    The two new registry rows are appended to the registry log; earlier rows are
    never rewritten. They carry the time and user of the registering job.
    """
    run_table = runs(spark, data_dir)
    first = (run_table.where(F.col("parent_run_id").isNull())
             .agg(F.min_by("run_id", F.struct("start_time", "run_id")).alias("s")))
    best = (best_trials(run_table).join(first, F.col("parent_run_id") == F.col("s"))
            .select("run_id", F.current_timestamp().alias("changed_at"),
                    F.lit(spark.sparkContext.sparkUser()).alias("changed_by")))
    registry = load(spark, data_dir, "model_registry")
    log_path = workspace.new_location(spark, "model_registry")
    tables.overwrite(registry, log_path)
    seq = registry.agg(F.max("change_seq")).first()[0] or 0
    tables.append(registration_rows(registry, best, model_name), log_path)
    stored = tables.read_path(spark, log_path)
    return stored.where(F.col("change_seq") > F.lit(seq)).select(*registry.columns)


# Reference SQL (DuckDB dialect) of the tracking queries, for testing.

RUN_METRICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tuning_runs WHERE parent_run_id IS NOT NULL)
SELECT * FROM (
  SELECT run_id, parent_run_id, 'param' AS kind, 'learning_rate' AS name, params.learning_rate::DOUBLE AS value FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'max_depth', params.max_depth::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'min_child_weight', params.min_child_weight::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'subsample', params.subsample::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'colsample_bytree', params.colsample_bytree::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'gamma', params.gamma::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'alpha', params.alpha::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'param', 'lambda', params."lambda"::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'metric', 'test_auc', metrics.test_auc::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'metric', 'runtime', metrics.runtime::DOUBLE FROM t
  UNION ALL SELECT run_id, parent_run_id, 'metric', 'best_iteration', metrics.best_iteration::DOUBLE FROM t
) WHERE value IS NOT NULL
"""

BEST_RUN_SQL = """
SELECT parent_run_id, run_id, loss, metrics.test_auc AS test_auc, model_path FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY loss, run_id) AS rn
  FROM (SELECT DISTINCT * FROM tuning_runs) WHERE parent_run_id IS NOT NULL AND loss IS NOT NULL
) WHERE rn = 1
"""

SEARCH_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM tuning_runs)
SELECT s.run_id AS search_run_id, s.start_time AS started_at,
       COUNT(t.run_id) AS trials,
       COUNT(*) FILTER (WHERE t.status = 'FINISHED') AS finished,
       COUNT(*) FILTER (WHERE t.status = 'FAILED') AS failed,
       COUNT(*) FILTER (WHERE t.status = 'KILLED') AS killed,
       COUNT(*) FILTER (WHERE t.status = 'RUNNING') AS running,
       MIN(t.loss) AS best_loss, SUM(t.metrics.runtime) AS total_runtime
FROM r s LEFT JOIN r t ON t.parent_run_id = s.run_id
WHERE s.parent_run_id IS NULL
GROUP BY s.run_id, s.start_time
"""

SEARCH_SPACE_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM tuning_runs WHERE params IS NOT NULL),
p AS (
  SELECT run_id, 'learning_rate' AS parameter, params.learning_rate::DOUBLE AS value, exp(-7) AS lo, 1.0 AS hi FROM t
  UNION ALL SELECT run_id, 'max_depth', params.max_depth::DOUBLE, 1, 99 FROM t
  UNION ALL SELECT run_id, 'min_child_weight', params.min_child_weight, exp(-2), exp(3) FROM t
  UNION ALL SELECT run_id, 'subsample', params.subsample, 0.5, 1 FROM t
  UNION ALL SELECT run_id, 'colsample_bytree', params.colsample_bytree, 0.5, 1 FROM t
  UNION ALL SELECT run_id, 'gamma', params.gamma, exp(-10), exp(10) FROM t
  UNION ALL SELECT run_id, 'alpha', params.alpha, exp(-10), exp(10) FROM t
  UNION ALL SELECT run_id, 'lambda', params."lambda", exp(-10), exp(10) FROM t
)
SELECT run_id, parameter, value FROM p
WHERE value IS NOT NULL AND (isnan(value) OR value < lo OR value > hi)
"""

MODEL_STAGE_CURRENT_SQL = """
SELECT model_name, version, arg_max(stage, change_seq) AS stage, arg_max(run_id, change_seq) AS run_id,
       arg_max(changed_at, change_seq) AS changed_at, COUNT(*) AS changes
FROM model_registry GROUP BY model_name, version
"""

MODEL_FEATURE_USAGE_SQL = """
SELECT model_name, version, feature, COUNT(*) AS splits, COUNT(DISTINCT tree) AS trees
FROM model_trees WHERE feature IS NOT NULL GROUP BY model_name, version, feature
"""

REGISTRY_PROMOTION_AUDIT_SQL = """
WITH replaced AS (
  SELECT c.change_seq, arg_max(e.version, e.change_seq) AS version, max(e.change_seq) AS entered
  FROM model_registry c JOIN model_registry e
    ON e.model_name = c.model_name AND e.stage = c.stage AND e.change_seq < c.change_seq
  GROUP BY c.change_seq
)
SELECT c.model_name, c.change_seq, c.version, c.stage,
       (SELECT arg_max(e.stage, e.change_seq) FROM model_registry e
        WHERE e.model_name = c.model_name AND e.version = c.version AND e.change_seq < c.change_seq) AS from_stage,
       r.version AS replaced_version,
       CASE WHEN r.version IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM model_registry e WHERE e.model_name = c.model_name AND e.version = r.version
           AND e.change_seq > r.entered AND e.change_seq < c.change_seq) END AS replaced_active,
       c.changed_at, c.changed_by
FROM model_registry c LEFT JOIN replaced r ON r.change_seq = c.change_seq AND r.version <> c.version
"""
