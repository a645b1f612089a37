"""Category vocabularies and one-hot encoding against a fitted vocabulary.

The vocabulary is found with one scan that unpivots the categorical columns into
(column, value) pairs and aggregates them; each task pre-aggregates its own
rows, so only distinct pairs cross the shuffle. The encoded frame is then a
single projection, which keeps its schema fixed however the data changes.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Guard against encoding a free-text column: beyond this many distinct values a
# column is not a category, and its vocabulary should not travel to the driver.
MAX_VALUES_PER_COLUMN = 10_000


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per input row and listed column: (kept columns..., column_name, value), nulls dropped."""
    keep = keep or []
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return (
        df.select(*keep, F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null value of each column with its row count: (column_name, value, rows)."""
    return (
        unpivot_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def fit_vocabulary(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column (code-point order).

    Only distinct (column, value) pairs reach the driver, and at most
    MAX_VALUES_PER_COLUMN per column: a wider column is refused as not categorical.
    """
    cap = MAX_VALUES_PER_COLUMN * len(columns)
    pairs = (
        unpivot_values(df, columns)
        .select("column_name", "value").distinct()
        .limit(cap + 1)
        .collect()
    )
    found: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs:
        found[r["column_name"]].append(r["value"])
    for c, values in found.items():
        if len(values) > MAX_VALUES_PER_COLUMN or len(pairs) > cap:
            raise ValueError(f"column {c} has too many distinct values to one-hot encode")
        values.sort()
    return found


def vocabulary_to_json(vocabulary: dict[str, list[str]]) -> str:
    return json.dumps({"columns": list(vocabulary), "values": vocabulary})


def vocabulary_from_json(text: str) -> dict[str, list[str]]:
    data = json.loads(text)
    return {c: data["values"][c] for c in data["columns"]}


def indicator_columns(vocabulary: dict[str, list[str]],
                      name: Callable[[str, str], str]) -> list[Column]:
    """One bigint 0/1 column per (column, value): 1 on an exact match, 0 otherwise and for null."""
    out = []
    seen: dict[str, str] = {}
    for column, values in vocabulary.items():
        for value in values:
            alias = name(column, value)
            folded = alias.lower()
            if folded in seen:
                raise ValueError(
                    f"indicator names {seen[folded]!r} and {alias!r} differ only in case")
            seen[folded] = alias
            out.append(F.col(column).eqNullSafe(value).cast("long").alias(alias))
    return out


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]], name: Callable[[str, str], str],
            before: list[str], after: list[Column | str] | None = None) -> DataFrame:
    """Project ``before`` columns, the indicators of ``vocabulary``, then ``after`` columns.

    Values absent from the vocabulary, and nulls, give all zeros for their
    column, so the output schema depends only on the vocabulary.
    """
    return df.select(*before, *indicator_columns(vocabulary, name), *(after or []))
