"""Collapse a change feed to the current row of each key.

The newest row per key is chosen with ``max_by`` over an ordering struct. It is
an ordinary aggregate, so every task first reduces its own rows to one per key
and only those partial winners are shuffled: a key holding a third of the feed
costs one row per task, not a third of the data in one task, as a window
partitioned by the key would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each non-null ``key``, the row with the greatest ``order`` tuple (earlier fields first).

    Exact repeats of a row collapse to one. Rows with a null key are left out.
    """
    cols = df.columns
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                      F.struct(*[F.col(c) for c in order])).alias("_row"))
        .select("_row.*")
    )


def merge_latest(current: DataFrame, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert a batch into a current-state table keyed by ``key``.

    A batch row replaces the stored row only when its ``order`` tuple is
    greater, so a late, older record never overwrites a newer one and applying
    the same batch twice changes nothing.
    """
    combined = current.unionByName(batch.select(*current.columns))
    return latest_per_key(combined, key, order)
