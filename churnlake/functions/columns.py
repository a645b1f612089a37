"""Column expressions shared by the table jobs.

All of these are native Catalyst expressions, so they run inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.schema import CONTRACT_CODES, CONTRACT_OTHER


def utc_time(text: str) -> Column:
    """A timestamp from text like ``2025-03-10 12:00:00`` in UTC, whatever the session's time zone."""
    return F.to_timestamp(F.lit(f"{text}+00:00"))


def yes_flag(c: Column | str) -> Column:
    """True exactly when the value is 'Yes' (case-sensitive); false for anything else, null included."""
    return (F.col(c) if isinstance(c, str) else c).eqNullSafe("Yes")


def senior_flag(c: Column | str) -> Column:
    """True exactly when the 0/1 senior-citizen value is 1.0; false otherwise and for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == F.lit(1.0), F.lit(False))


def contract_code(c: Column | str) -> Column:
    """Ordinal contract code: 0 month-to-month, 1 one year, 2 anything else including null."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for text, code in CONTRACT_CODES.items():
        expr = (F.when(col == text, F.lit(code)) if expr is None
                else expr.when(col == text, F.lit(code)))
    return expr.otherwise(F.lit(CONTRACT_OTHER)).cast("int")


def strict_label(c: Column | str, positive: str = "Yes", negative: str = "No") -> Column:
    """1.0 for the positive text, 0.0 for the negative; any other value, null included, fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col == positive, F.lit(1.0))
        .when(col == negative, F.lit(0.0))
        .otherwise(F.raise_error(F.concat(F.lit("unexpected label value: "),
                                          F.coalesce(col, F.lit("NULL")))))
    )


def is_number(c: Column | str) -> Column:
    """True when a double column holds a value that is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def hash_bucket(key: Column | str, seed: str, buckets: int = 100) -> Column:
    """Stable bucket of a key: md5 of 'seed:key', first 8 hex digits as an unsigned integer, modulo ``buckets``.

    It depends only on the key, so the assignment survives repartitioning and reruns.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def held_out(key: Column | str, seed: str = "42", percent: int = 20) -> Column:
    """True for keys in the held-out share of a seeded hash split."""
    return hash_bucket(key, seed) < F.lit(percent)


def silver_indicator_name(column: str, value: str) -> str:
    """Name of a silver indicator: spaces and ')' deleted, '(' and '-' turned into '_'."""
    cleaned = value.replace(" ", "").replace(")", "").replace("(", "_").replace("-", "_")
    return f"{column}_{cleaned}"


def model_feature_value(value: Column) -> Column:
    """A category as the model tables spell it: spaces deleted, '(' to '-', ')' deleted."""
    return F.translate(F.regexp_replace(value, " ", ""), "()", "-")
