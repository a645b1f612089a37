"""Customers over time: how long they stay, which plans they had, and what was known about them when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.columns import is_number, strict_label
from churnlake.operators.current_state import latest_per_key
from churnlake.operators.running import before_each_row
from churnlake.plans.inputs import records
from churnlake.schema import BRONZE_COLUMNS, KEY

ATTRIBUTES = [c for c in BRONZE_COLUMNS if c not in (KEY, "churnString")]

CHURN_SURVIVAL_CURVE_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (customerID) * FROM subscriber_records WHERE customerID IS NOT NULL
  ORDER BY customerID, record_time DESC, record_id DESC
), steps AS (
  SELECT contract, tenure, count(*) AS n, count(*) FILTER (WHERE churnString = 'Yes') AS churned
  FROM latest WHERE tenure IS NOT NULL AND NOT isnan(tenure) GROUP BY contract, tenure
), risks AS (
  SELECT *, sum(n) OVER (PARTITION BY contract ORDER BY tenure DESC) AS at_risk FROM steps
)
SELECT contract, tenure, at_risk::BIGINT AS at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM risks
"""


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still subscribed after each month, per contract.

    Customers are counted per contract and tenure first, so the windows only see
    one row for each month of tenure.
    """
    order = ["record_time", "record_id"]
    current = latest_per_key(records(spark, data_dir).select(KEY, *order, "contract", "tenure", "churnString"),
                             KEY, order)
    months = (current.where(is_number("tenure")).groupBy("contract", "tenure")
              .agg(F.count("*").alias("customers"), F.count_if(F.col("churnString") == "Yes").alias("churned")))
    longer = Window.partitionBy("contract").orderBy(F.desc("tenure"))
    shorter = Window.partitionBy("contract").orderBy("tenure")
    return (months.withColumn("at_risk", F.sum("customers").over(longer))
            .select("contract", "tenure", "at_risk", "churned",
                    F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter).alias("survival")))


CUSTOMER_PLAN_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT customerID, record_id, record_time, contract, paymentMethod
  FROM subscriber_records WHERE customerID IS NOT NULL
), marked AS (
  SELECT *, row_number() OVER w = 1 OR contract IS DISTINCT FROM lag(contract) OVER w
            OR paymentMethod IS DISTINCT FROM lag(paymentMethod) OVER w AS starts
  FROM r WINDOW w AS (PARTITION BY customerID ORDER BY record_time, record_id)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY customerID ORDER BY record_time, record_id) AS period FROM marked
), periods AS (
  SELECT customerID, period::BIGINT AS period, contract, paymentMethod, min(record_time) AS valid_from,
         count(*) AS records
  FROM numbered GROUP BY ALL
)
SELECT customerID, period, contract, paymentMethod, valid_from,
       lead(valid_from) OVER (PARTITION BY customerID ORDER BY period) AS valid_to, records
FROM periods
"""


def customer_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and period of unchanged contract and payment method, with the time it was valid.

    A record starts a period when the one before it, by record time and then
    record id, names another plan. The last period has no end. Each day's records of
    a customer are dealt out once and become one row for each run of equal plans; only
    one row for each day is ordered over a customer's whole time.
    """
    day = F.floor(F.unix_micros("record_time") / 86_400_000_000)
    plan = F.struct("contract", "paymentMethod")
    feed = (records(spark, data_dir).where(F.col(KEY).isNotNull())
            .select(KEY, day.alias("day"), "record_time", "record_id", plan.alias("plan"))
            .repartition(KEY, "day").distinct())
    within = Window.partitionBy(KEY, "day").orderBy("record_time", "record_id")
    changed = ~F.col("plan").eqNullSafe(F.lag("plan").over(within)) & (F.row_number().over(within) > 1)
    runs = (feed.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(within))
            .groupBy(KEY, "day", "run", "plan").agg(F.min("record_time").alias("start"), F.count("*").alias("records")))

    days = Window.partitionBy(KEY).orderBy("day")
    changes = F.col("opens") + F.col("last.run")
    carried = (runs.groupBy(KEY, "day").agg(F.min(F.struct("run", "plan")).alias("first"), F.max(F.struct("run", "plan")).alias("last"))
               .withColumn("opens", (~F.col("first.plan").eqNullSafe(F.lag("last.plan").over(days))).cast("int"))
               .select(KEY, "day", "opens", (F.sum(changes).over(days) - F.col("last.run")).alias("period_of_first")))
    period = F.col("period_of_first") + F.col("run")
    # The start of a period is also the end of the one before it.
    own = F.struct(period.alias("period"), "plan", "start", "records", F.lit(None).cast("timestamp").alias("end"))
    before = F.struct((period - 1).alias("period"), F.lit(None).alias("plan"), F.lit(None).alias("start"),
                      F.lit(0).cast("long").alias("records"), F.col("start").alias("end"))
    starts = ((F.col("run") > 0) | (F.col("opens") == 1)) & (period > 1)
    parts = runs.join(carried, [KEY, "day"]).select(KEY, F.inline(F.when(starts, F.array(own, before)).otherwise(F.array(own))))
    return (parts.groupBy(KEY, "period").agg(F.max("plan").alias("plan"), F.min("start").alias("valid_from"),
                                             F.max("end").alias("valid_to"), F.sum("records").alias("records"))
            .select(KEY, "period", "plan.contract", "plan.paymentMethod", "valid_from", "valid_to", "records"))


POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subscriber_records WHERE customerID IS NOT NULL),
pairs AS (
  SELECT l.record_id, l.customerID, l.record_time AS observed_at, l.churnString AS label,
         k.record_id AS feature_record_id,
         row_number() OVER (PARTITION BY l.record_id ORDER BY k.record_time DESC, k.record_id DESC) AS place
  FROM r l JOIN r k ON k.customerID = l.customerID AND greatest(k.record_time, k.arrival_time) < l.record_time
)
SELECT p.record_id, p.customerID, observed_at, feature_record_id, {", ".join(f"k.{c}" for c in ATTRIBUTES)},
       CASE label WHEN 'Yes' THEN 1.0::DOUBLE WHEN 'No' THEN 0.0::DOUBLE END AS churn
FROM pairs p JOIN r k ON k.record_id = p.feature_record_id WHERE place = 1
"""


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every churn label with the customer's attributes as they were known just before it was observed.

    A record is known once it is both valid and delivered. Labels of customers
    about whom nothing was known yet are left out. Only ids and times are
    ordered; the attributes are joined to the result.
    """
    feed = records(spark, data_dir).where(F.col(KEY).isNotNull()).dropDuplicates(["record_id"])
    labels = feed.select(KEY, F.col("record_time").alias("at"), F.lit(0).alias("known"), "record_id", "record_time",
                         strict_label("churnString").alias("churn"))
    known = feed.select(KEY, F.greatest("record_time", "arrival_time").alias("at"), F.lit(1).alias("known"),
                        "record_id", "record_time", F.lit(None).cast("double").alias("churn"))
    # At equal times labels come first: what becomes known at that very moment is too late for them.
    newest = before_each_row(labels.unionByName(known), KEY, "at", ["known", "record_id"],
                             F.when(F.col("known") == 1, F.struct("record_time", "record_id")), "newest",
                             F.max, F.greatest)
    chosen = newest.where((F.col("known") == 0) & F.col("newest").isNotNull()).select(
        "record_id", KEY, F.col("at").alias("observed_at"), F.col("newest.record_id").alias("feature_record_id"), "churn")
    attributes = feed.select(F.col("record_id").alias("feature_record_id"), *ATTRIBUTES)
    return chosen.join(attributes, "feature_record_id").select(
        "record_id", KEY, "observed_at", "feature_record_id", *ATTRIBUTES, "churn")
