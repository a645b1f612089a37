"""Running aggregates per key that no single task has to work through.

A window partitioned by the key alone puts all rows of a busy key into one task.
Here each task orders one part of a key's rows (a day, or a range of values), and what
earlier parts add comes from a table with one row per key and part.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def before_each_row(rows: DataFrame, key: str, time: str, ties: list[str], value: Column, name: str,
                    aggregate: Callable[[Column | str], Column],
                    combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: the aggregate of ``value`` over the key's rows that come before each row, else null.

    Rows are ordered by ``time`` and then by the columns ``ties``; neither ``key``
    nor ``time`` may be null. ``combine`` joins the aggregates of two sets of rows
    and must pass over nulls.
    """
    rows = rows.withColumn("_day", F.floor(F.unix_micros(time) / 86_400_000_000)).withColumn("_value", value)
    days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(key, "_day").agg(aggregate("_value").alias("_of_day"))
               .select(key, "_day", aggregate("_of_day").over(days).alias("_earlier")))
    within = Window.partitionBy(key, "_day").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_same_day", aggregate("_value").over(within)).join(earlier, [key, "_day"])
            .withColumn(name, combine(F.col("_earlier"), F.col("_same_day")))
            .drop("_day", "_value", "_same_day", "_earlier"))


def value_range(rows: DataFrame, key: str, value: str, ranges: int = 100) -> Column:
    """A column that gives the place of a row's ``value`` among ranges that hold about equally many of its key's rows.

    The bounds are approximate quantiles, found once, so that every use sees the same ranges. There
    must be few keys: ``ranges`` numbers of each come to the driver.
    """
    shares = [q / ranges for q in range(1, ranges)]
    cuts = {row[0]: sorted(set(row[1] or [])) for row in
            rows.groupBy(F.col(key).cast("string")).agg(F.percentile_approx(value, shares)).collect()}
    bounds = F.from_json(F.lit(json.dumps(cuts)), "map<string,array<double>>")[F.col(key).cast("string")]
    return F.size(F.filter(bounds, lambda cut: cut <= F.col(value)))


def below_each_value(cells: DataFrame, keys: list[str], value: str, ranges: str, sums: list[str]) -> DataFrame:
    """For each row and each of ``sums`` the sum over the key's smaller values (``below_``) and over all (``all_``).

    ``cells`` has one row for each key and value. The column ``ranges`` numbers ranges of values upwards:
    a task orders the values of one range, and one row for each range carries what smaller ones add.
    """
    smaller = Window.partitionBy(*keys, ranges).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    totals = (cells.groupBy(*keys, ranges).agg(*[F.sum(s).alias(s) for s in sums])
              .select(*keys, ranges, *[F.sum(s).over(whole).alias(f"all_{s}") for s in sums],
                      *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"_earlier_{s}") for s in sums]))
    below = [(F.col(f"_earlier_{s}") + F.coalesce(F.sum(s).over(smaller), F.lit(0))).alias(f"below_{s}") for s in sums]
    return (cells.join(totals, [*keys, ranges])
            .select(*keys, value, *sums, *[f"all_{s}" for s in sums], *below))
