"""From a registered model back to its run, its search and the table version it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.plans.history import VERSIONS_SQL, subscriber_snapshots
from churnlake.plans.inputs import load
from churnlake.plans.tracking import runs


def table_sizes(history: DataFrame) -> DataFrame:
    """``version``, ``load_id``, ``loaded_at`` and ``table_rows`` of every version; a batch counts from its first version on."""
    first = F.row_number().over(Window.partitionBy("batch_id").orderBy("version")) == 1
    return (history.withColumn("new_rows", F.when(first, F.col("rows_added")).otherwise(0))
            .select("version", "load_id", "loaded_at", F.sum("new_rows").over(Window.orderBy("version")).alias("table_rows")))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered model version with its run, search and test AUC, and the table version that was current at training.

    Only the registry, the runs and the load log are ordered in one task; they grow by a row for each
    training or load. The delivered rows are counted by batch.
    """
    registered = (load(spark, data_dir, "model_registry").groupBy("model_name", "version")
                  .agg(F.min_by("run_id", "change_seq").alias("run_id")))
    tracked = runs(spark, data_dir).select("run_id", F.col("parent_run_id").alias("search_run_id"),
                                           F.col("start_time").alias("trained_at"), F.col("metrics.test_auc").alias("test_auc"))
    models = registered.join(tracked, "run_id", "left")
    loads = table_sizes(subscriber_snapshots(spark, data_dir).history()).where(F.col("loaded_at").isNotNull())
    # Loads and trainings in the order of their times, a load before a training at the same moment.
    table = F.struct(F.col("version").alias("table_version"), "load_id", "table_rows")
    events = (loads.select(F.col("loaded_at").alias("at"), F.lit(0).alias("training"), table.alias("table"))
              .unionByName(models.select(F.col("trained_at").alias("at"), F.lit(1).alias("training"),
                                         F.struct("model_name", "version", "run_id", "search_run_id", "trained_at", "test_auc")
                                         .alias("model")), allowMissingColumns=True))
    up_to = Window.orderBy("at", "training").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("table", F.max("table").over(up_to)).where("training = 1")
            .select("model.*", F.when(F.col("at").isNotNull(), F.col("table")).alias("table"))
            .select("model_name", "version", "run_id", "search_run_id", "trained_at", "test_auc", "table.*"))


MODEL_LINEAGE_SQL = VERSIONS_SQL + """,
m AS (SELECT model_name, version, arg_min(run_id, change_seq) AS run_id FROM model_registry GROUP BY ALL),
d AS (SELECT m.*, r.parent_run_id AS search_run_id, r.start_time AS trained_at, r.metrics.test_auc AS test_auc
      FROM m LEFT JOIN (SELECT DISTINCT * FROM tuning_runs) r USING (run_id)),
w AS (SELECT d.*, (SELECT max(v.version) FROM v WHERE v.loaded_at <= d.trained_at) AS table_version FROM d)
SELECT model_name, version, run_id, search_run_id, trained_at, test_auc, table_version,
       (SELECT load_id FROM v WHERE v.version = w.table_version) AS load_id,
       CASE WHEN table_version IS NOT NULL THEN (SELECT count(*) FROM t WHERE t.snapshot_version <= w.table_version) END
         AS table_rows
FROM w
"""
