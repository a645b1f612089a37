"""Silver features: one-hot categoricals, a numeric label, incomplete rows removed.

The vocabulary is fitted once (one aggregation over the categorical columns)
and is part of the output: it is stored with the silver table so scoring jobs
encode new rows into exactly the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from churnlake.functions.columns import held_out, silver_indicator_name, strict_label, utc_time
from churnlake.operators.current_state import latest_per_key
from churnlake.operators.encoding import fit_vocabulary, one_hot, vocabulary_to_json
from churnlake.plans.inputs import bronze_rows, records
from churnlake.plans.lakehouse import lakehouse
from churnlake.sources import tables
from churnlake.schema import CATEGORICAL_COLUMNS, KEY, LABEL, LABEL_TEXT, NUMERIC_COLUMNS

SILVER_TABLE = "silver_customers"
FEATURE_TABLE = "silver_features"
PASSTHROUGH = [KEY, *NUMERIC_COLUMNS, LABEL_TEXT]
VOCABULARY_PROPERTY = "churnlake.vocabulary"
FEATURE_TABLE_DESCRIPTION = (
    "Model inputs keyed by customerID, taken from the latest record of each customer. Categories are 0/1 columns "
    "named after their values; customers with a missing value are left out.")


def silver_frame(bronze: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Encode bronze rows with ``vocabulary``, map the label and drop rows with a null or NaN.

    Output columns: key, numeric columns, label text, the indicators (columns in
    bronze order, values sorted) and ``churn``. A label other than Yes/No fails.
    """
    encoded = one_hot(bronze, vocabulary, silver_indicator_name, before=PASSTHROUGH,
                      after=[strict_label(LABEL_TEXT).alias(LABEL)])
    return encoded.na.drop(how="any")


def feature_names(silver: DataFrame) -> list[str]:
    """Model inputs of a silver frame: everything but the key and both label columns."""
    return [c for c in silver.columns if c not in (KEY, LABEL_TEXT, LABEL)]


def build_silver(bronze: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Fit the vocabulary on all bronze rows (dropped ones included) and encode them."""
    vocabulary = fit_vocabulary(bronze, CATEGORICAL_COLUMNS)
    return silver_frame(bronze, vocabulary), vocabulary


def silver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the silver feature table; its vocabulary is stored with it."""
    silver, vocabulary = build_silver(bronze_rows(spark, data_dir))
    house = lakehouse(spark)
    tables.create_namespace(spark, house.database)
    path = tables.overwrite(silver, house.location(SILVER_TABLE))
    tables.register(spark, house.name(SILVER_TABLE), path, replace=True)
    tables.set_properties(spark, house.name(SILVER_TABLE),
                          {VOCABULARY_PROPERTY: vocabulary_to_json(vocabulary)})
    return tables.read_table(spark, house.name(SILVER_TABLE))


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(records(spark, data_dir), KEY, ["record_time", "record_id"])


def key_problems(df: DataFrame, key: str) -> tuple[int, int]:
    """(null keys, keys held by more than one row), counted in one aggregation."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated"),
    ).first()
    return int(row["nulls"]), int(row["repeated"])


def churn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver features of each customer's current record as a described table keyed by customerID.

    The job refuses to write when a key is null or repeated.
    """
    current = current_records(spark, data_dir).select(*bronze_rows(spark, data_dir).columns)
    features, vocabulary = build_silver(current)
    nulls, repeated = key_problems(features, KEY)
    if nulls or repeated:
        raise ValueError(f"feature table key {KEY}: {nulls} null and {repeated} repeated keys")
    house = lakehouse(spark)
    tables.create_namespace(spark, house.database)
    path = tables.overwrite(features, house.location(FEATURE_TABLE))
    tables.register(spark, house.name(FEATURE_TABLE), path, comment=FEATURE_TABLE_DESCRIPTION,
                    replace=True)
    tables.set_properties(spark, house.name(FEATURE_TABLE), {
        "primary_key": KEY, VOCABULARY_PROPERTY: vocabulary_to_json(vocabulary)})
    return tables.read_table(spark, house.name(FEATURE_TABLE))


def one_hot_with_vocabulary(spark: SparkSession, data_dir: str,
                            fitted_before: str = "2025-05-01 00:00:00") -> DataFrame:
    """Encode every distinct record with a vocabulary fitted on records before a cut-off time.

    Values the vocabulary has never seen, and nulls, give all zeros, so the
    schema does not change when new values appear. The vocabulary is saved as a
    small table for scoring jobs.
    """
    recs = records(spark, data_dir)
    history = recs.where(F.col("record_time") < utc_time(fitted_before))
    vocabulary = fit_vocabulary(history, CATEGORICAL_COLUMNS)
    house = lakehouse(spark)
    vocab_rows = [(c, v) for c, values in vocabulary.items() for v in values]
    tables.overwrite(spark.createDataFrame(vocab_rows, "column_name string, value string").coalesce(1),
                     house.location("vocabulary"))
    distinct = recs.dropDuplicates(["record_id"])
    return one_hot(distinct, vocabulary, silver_indicator_name, before=["record_id"])


def assembled(silver: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(customerID, features array<double>, label) with features in silver column order."""
    features = features or feature_names(silver)
    return silver.select(KEY, array(*[F.col(c).cast("double") for c in features]).alias("features"),
                         F.col(LABEL).alias("label"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the silver feature columns into one array of doubles per row, with the label."""
    silver, _ = build_silver(bronze_rows(spark, data_dir))
    return assembled(silver)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out flag of every customer from a seeded hash of the key, stable under repartitioning."""
    keys = records(spark, data_dir).select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return keys.select(KEY, held_out(KEY).alias("held_out"))


# Reference SQL (DuckDB dialect) of the split, for testing.
TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT customerID,
       (('0x' || substr(md5('42:' || customerID), 1, 8))::BIGINT % 100) < 20 AS held_out
FROM subscriber_records WHERE customerID IS NOT NULL
"""


# The category values of the subscriber feed, in bronze column order and code-point order,
# as the reference SQL below spells them out.
FEED_VOCABULARY = {
    "gender": ["Female", "Male"],
    "partner": ["No", "Yes"],
    "dependents": ["No", "Yes"],
    "phoneService": ["No", "Yes"],
    "multipleLines": ["No", "No phone service", "Yes"],
    "internetService": ["DSL", "Fiber optic", "No"],
    "onlineSecurity": ["No", "No internet service", "Yes"],
    "onlineBackup": ["No", "No internet service", "Yes"],
    "deviceProtection": ["No", "No internet service", "Yes"],
    "techSupport": ["No", "No internet service", "Yes"],
    "streamingTV": ["No", "No internet service", "Yes"],
    "streamingMovies": ["No", "No internet service", "Yes"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "paperlessBilling": ["No", "Yes"],
    "paymentMethod": ["Bank transfer (automatic)", "Credit card (automatic)", "Digital wallet",
                      "Electronic check", "Mailed check"],
}


def _indicators_sql(vocabulary: dict[str, list[str]]) -> str:
    return ",\n       ".join(
        f"CAST(coalesce({c} = '{v}', false) AS BIGINT) AS \"{silver_indicator_name(c, v)}\""
        for c, values in vocabulary.items() for v in values)


_COMPLETE_SQL = """customerID IS NOT NULL AND churnString IS NOT NULL
  AND seniorCitizen IS NOT NULL AND NOT isnan(seniorCitizen) AND tenure IS NOT NULL AND NOT isnan(tenure)
  AND monthlyCharges IS NOT NULL AND NOT isnan(monthlyCharges)
  AND totalCharges IS NOT NULL AND NOT isnan(totalCharges)"""

SILVER_FEATURES_SQL = f"""
SELECT customerID, seniorCitizen, tenure, monthlyCharges, totalCharges, churnString,
       {_indicators_sql(FEED_VOCABULARY)},
       CASE churnString WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END AS churn
FROM subscriber_records
WHERE {_COMPLETE_SQL}
"""

CHURN_FEATURE_TABLE_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY record_time DESC, record_id DESC) AS rn
    FROM subscriber_records WHERE customerID IS NOT NULL) WHERE rn = 1
)
SELECT customerID, seniorCitizen, tenure, monthlyCharges, totalCharges, churnString,
       {_indicators_sql(FEED_VOCABULARY)},
       CASE churnString WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END AS churn
FROM cur
WHERE {_COMPLETE_SQL}
"""

_BEFORE_MAY = {c: [v for v in values if v != "Digital wallet"] for c, values in FEED_VOCABULARY.items()}

ONE_HOT_WITH_VOCABULARY_SQL = f"""
SELECT record_id, {_indicators_sql(_BEFORE_MAY)}
FROM (SELECT DISTINCT ON (record_id) * FROM subscriber_records)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT customerID,
       [seniorCitizen, tenure, monthlyCharges, totalCharges,
        {", ".join(f"CAST(coalesce({c} = '{v}', false) AS DOUBLE)" for c, values in FEED_VOCABULARY.items() for v in values)}]
         AS features,
       CASE churnString WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END AS label
FROM subscriber_records
WHERE {_COMPLETE_SQL}
"""
