"""What the production model says of a customer's other possible contracts and payment methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.trees import load_ensemble, predict_column
from churnlake.plans.features import current_records
from churnlake.plans.inputs import load
from churnlake.plans.scoring import PRODUCTION_SQL, has_inputs, tree_scores_sql
from churnlake.plans.tracking import version_in_stage
from churnlake.schema import CATEGORICAL_COLUMNS, KEY, NUMERIC_COLUMNS

OFFERED = ["contract", "paymentMethod"]


def retention_offer_scores(spark: SparkSession, data_dir: str, model_name: str = "churn_classifier",
                           stage: str = "Production", offered: list[str] = OFFERED) -> DataFrame:
    """Each current customer's churn probability, and what it would be under every other value of the ``offered`` columns.

    Scoring is a projection: a customer's row is repeated for each offer, so nothing is shuffled after the
    current records are found. The offers are the values that occur, a short list.
    """
    version = version_in_stage(load(spark, data_dir, "model_registry"), model_name, stage)
    model = load_ensemble(load(spark, data_dir, "model_trees"), model_name, version)
    customers = current_records(spark, data_dir).where(has_inputs()).select(KEY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
    found = customers.agg(*[F.collect_set(c).alias(c) for c in offered]).first()
    offers = [(c, value) for c in offered for value in sorted(found[c])]
    if not offers:
        return spark.createDataFrame([], f"{KEY} string, offer_column string, offer_value string, predictions double, "
                                         "offer_predictions double")
    choices = F.array(*[F.struct(F.lit(c).alias("offer_column"), F.lit(value).alias("offer_value")) for c, value in offers])
    own = F.coalesce(*[F.when(F.col("offer_column") == c, F.col(c)) for c in offered])
    scored = (customers.withColumn("predictions", predict_column(model, CATEGORICAL_COLUMNS))
              .select("*", F.inline(choices)).where(~own.eqNullSafe(F.col("offer_value"))))
    changed = scored.withColumns({c: F.when(F.col("offer_column") == c, F.col("offer_value")).otherwise(F.col(c)) for c in offered})
    return changed.select(KEY, "offer_column", "offer_value", "predictions",
                          predict_column(model, CATEGORICAL_COLUMNS).alias("offer_predictions"))


# One row to score for each customer as they are (no offer) and for each of their offers.
_OFFER_ROWS_SQL = f"""latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY record_time DESC, record_id DESC) AS rn
                 FROM subscriber_records WHERE customerID IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT * EXCLUDE (record_id, rn) FROM latest WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in NUMERIC_COLUMNS)}
), r AS (
  SELECT customerID || '|' AS record_id, NULL AS offer_column, NULL AS offer_value, c.* FROM c
  UNION ALL
  SELECT customerID || '|contract|' || o.v, 'contract', o.v, c.* REPLACE (o.v AS contract)
  FROM c, (SELECT DISTINCT contract AS v FROM c WHERE contract IS NOT NULL) o WHERE c.contract IS DISTINCT FROM o.v
  UNION ALL
  SELECT customerID || '|paymentMethod|' || o.v, 'paymentMethod', o.v, c.* REPLACE (o.v AS paymentMethod)
  FROM c, (SELECT DISTINCT paymentMethod AS v FROM c WHERE paymentMethod IS NOT NULL) o
  WHERE c.paymentMethod IS DISTINCT FROM o.v
)"""

RETENTION_OFFER_SCORES_SQL = tree_scores_sql(PRODUCTION_SQL, _OFFER_ROWS_SQL) + """,
p AS (SELECT r.customerID, offer_column, offer_value, 1 / (1 + exp(-m.margin)) AS p FROM margins m JOIN r USING (record_id))
SELECT o.customerID, o.offer_column, o.offer_value, own.p AS predictions, o.p AS offer_predictions
FROM p o JOIN p own USING (customerID) WHERE o.offer_column IS NOT NULL AND own.offer_column IS NULL
"""
