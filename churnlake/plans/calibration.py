"""Churn scores corrected by the churn observed, so that they can be read and added up as probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.plans.inputs import load
from churnlake.plans.scoring import score_version
from churnlake.plans.tracking import version_in_stage
from churnlake.sources import tables

DIGITS = 6


def calibrated(scored: DataFrame, score: str, observed: str) -> DataFrame:
    """Add ``calibrated``: the isotonic regression of the 0/1 column ``observed`` on ``score``, each row counting once.

    ``score`` lies between 0 and 1, rounded to ``DIGITS`` digits. Rows are counted by score first, so the regression
    works on at most a million and one rows however many there are; its steps reach the driver as the model.
    """
    by_score = scored.groupBy(score).agg(F.avg(observed).alias("_share"), F.count("*").cast("double").alias("_rows")).persist()
    if by_score.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol=score, labelCol="_share", weightCol="_rows", predictionCol="calibrated").fit(by_score)
    by_score.unpersist()
    return model.transform(scored)


def calibrated_churn_scores(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                            stage: str = "Production") -> DataFrame:
    """Score every complete record with the production model, and calibrate the scores on the records' own churn.

    The scores are written once and read back, as fitting and calibrating both need them.
    """
    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    scored = score_version(spark, data_dir, model_name, version).select(
        "record_id", "customerID", F.round("predictions", DIGITS).alias("predictions"),
        F.when(F.col("churnString") == "Yes", 1.0).otherwise(0.0).alias("observed"))
    scored = tables.read_path(spark, tables.overwrite(scored, workspace.new_location(spark, "scores")))
    return calibrated(scored, "predictions", "observed").select("record_id", "customerID", "predictions", "calibrated")
