"""Column layout of the subscriber feed and the tables derived from it.

The bronze layout is the 21-column CRM export. Delivered record tables add five
delivery columns after it. Everything else in the library takes column names as
arguments; this module is the one place that knows the customer schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The CRM export's columns, in file order, with their declared types.
BRONZE_FIELDS: list[tuple[str, T.DataType]] = [
    ("customerID", T.StringType()),
    ("gender", T.StringType()),
    ("seniorCitizen", T.DoubleType()),
    ("partner", T.StringType()),
    ("dependents", T.StringType()),
    ("tenure", T.DoubleType()),
    ("phoneService", T.StringType()),
    ("multipleLines", T.StringType()),
    ("internetService", T.StringType()),
    ("onlineSecurity", T.StringType()),
    ("onlineBackup", T.StringType()),
    ("deviceProtection", T.StringType()),
    ("techSupport", T.StringType()),
    ("streamingTV", T.StringType()),
    ("streamingMovies", T.StringType()),
    ("contract", T.StringType()),
    ("paperlessBilling", T.StringType()),
    ("paymentMethod", T.StringType()),
    ("monthlyCharges", T.DoubleType()),
    ("totalCharges", T.DoubleType()),
    ("churnString", T.StringType()),
]

BRONZE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_FIELDS])
BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS]

KEY = "customerID"
LABEL_TEXT = "churnString"
LABEL = "churn"

# Categorical inputs of the model: every bronze string column except key and label.
CATEGORICAL_COLUMNS = [
    n for n, t in BRONZE_FIELDS if isinstance(t, T.StringType) and n not in (KEY, LABEL_TEXT)
]
NUMERIC_COLUMNS = [n for n, t in BRONZE_FIELDS if isinstance(t, T.DoubleType)]
# Numeric features the boosting and quantile jobs bin (seniorCitizen is a 0/1 flag).
CONTINUOUS_COLUMNS = ["tenure", "monthlyCharges", "totalCharges"]

# Delivery columns a landed record carries after the bronze columns.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("batch_id", T.LongType()),
    ("record_time", T.TimestampType()),
    ("arrival_time", T.TimestampType()),
    ("source_file", T.StringType()),
]
RECORD_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in BRONZE_FIELDS + DELIVERY_FIELDS]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# The reporting table: output name and the bronze column it comes from.
GOLD_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]

# Contract codes of the reporting table; any other value, null included, is 2.
CONTRACT_CODES = {"Month-to-month": 0, "One year": 1}
CONTRACT_OTHER = 2
