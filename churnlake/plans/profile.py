"""A profile of the bronze table: gaps, distinct values, range and most frequent value of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.operators.running import below_each_value, value_range
from churnlake.plans.inputs import bronze_rows
from churnlake.schema import BRONZE_COLUMNS, NUMERIC_COLUMNS
from churnlake.sources import tables


def value_counts(df: DataFrame, numbers: list[str]) -> DataFrame:
    """How often each value of each column occurs: ``column_name``, ``text`` or ``number``, ``n``. A null has neither."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 (F.lit(None) if c in numbers else F.col(c)).cast("string").alias("text"),
                                 (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("number"))
                        for c in df.columns])
    return df.select(F.inline(entries)).groupBy("column_name", "text", "number").agg(F.count("*").alias("n"))


def profiled(df: DataFrame, numbers: list[str]) -> DataFrame:
    """One row for each column of ``df``; the columns in ``numbers`` are described as numbers, the others as text.

    Rows are counted by value first, in one pass whose result is stored. Medians are exact: values are
    ordered range by range, so that no task orders all values of a column.
    """
    spark = df.sparkSession
    counts = tables.read_path(spark, tables.overwrite(value_counts(df, numbers), workspace.new_location(spark, "value_counts")))
    number = F.when(~F.isnan("number"), F.col("number"))
    known = F.col("text").isNotNull() | number.isNotNull()
    rows_of = F.when(number.isNotNull(), F.col("n"))
    summary = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("text").isNull() & F.col("number").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.isnan("number"), F.col("n"))), F.lit(0)).alias("nan_count"),
        F.count_if(known).alias("distinct_count"),
        F.min(number).alias("min_value"), (F.sum(number * F.col("n")) / F.sum(rows_of)).alias("mean_value"),
        F.max(number).alias("max_value"),
        F.min(F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("n"), "text"))).alias("top"))
    valid = counts.where(number.isNotNull()).select("column_name", "number", "n")
    placed = below_each_value(valid.withColumn("range", value_range(valid, "column_name", "number")),
                              ["column_name"], "number", "range", ["n"])
    middles = [F.sum(F.when((F.col("below_n") <= at) & (at < F.col("below_n") + F.col("n")), F.col("number")))
               for at in (F.floor((F.col("all_n") - 1) / 2), F.floor(F.col("all_n") / 2))]
    medians = placed.groupBy("column_name").agg(((middles[0] + middles[1]) / 2).alias("median_value"))
    names = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    return (names.join(summary, "column_name", "left").join(medians, "column_name", "left")
            .select("column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("null_count", "nan_count", "distinct_count")],
                    "min_value", "mean_value", "median_value", "max_value", F.col("top.text").alias("top_value"),
                    (-F.col("top.n")).alias("top_count")))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 21 bronze columns over all delivered records, repeats included."""
    return profiled(bronze_rows(spark, data_dir), NUMERIC_COLUMNS)


def _column_sql(column: str) -> str:
    if column in NUMERIC_COLUMNS:
        valid = f"CASE WHEN NOT isnan({column}) THEN {column} END"
        numbers = f"min({valid}), avg({valid}), median({valid}), max({valid}), NULL::VARCHAR, NULL::BIGINT"
        return (f"SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count, "
                f"count(*) FILTER (WHERE isnan({column})) AS nan_count, count(DISTINCT {valid}) AS distinct_count, "
                f"{numbers} FROM subscriber_records")
    top = f"FROM subscriber_records WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return (f"SELECT '{column}', count(*) - count({column}), 0, count(DISTINCT {column}), NULL::DOUBLE, NULL::DOUBLE, "
            f"NULL::DOUBLE, NULL::DOUBLE, (SELECT {column} {top}), (SELECT count(*) {top}) FROM subscriber_records")


BRONZE_PROFILE_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(f"({_column_sql(c)})" for c in BRONZE_COLUMNS)
    + ") AS p(column_name, null_count, nan_count, distinct_count, min_value, mean_value, median_value, max_value, "
      "top_value, top_count)")
