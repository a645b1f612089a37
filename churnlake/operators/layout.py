"""File layout of stored tables: compaction, Z-order clustering, per-file statistics.

Compaction reads a table and writes it to a new folder as about
``total bytes / target`` files without a shuffle (``coalesce``). Z-ordering maps
each clustering column to an approximate-quantile bucket, interleaves the
bucket bits into one key and range-partitions on it, so rows close on any of
the columns share files and min/max statistics of every column stay narrow.
Per-file statistics are one aggregation keyed by the file each row came from.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Strings drawn for each bucket of a clustering column, to find the buckets' bounds.
SAMPLE_PER_BUCKET = 64
ZKEY = "_zkey"


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(file, bytes) of every data file of the table at ``path``."""
    files = spark.read.parquet(path).inputFiles()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        out.append((f, int(p.getFileSystem(conf).getFileStatus(p).getLen())))
    return out


def file_count_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def compact(spark: SparkSession, path: str, new_path: str, target_bytes: int = TARGET_FILE_BYTES,
            columns: list[str] | None = None) -> str:
    """Rewrite the table at ``path`` into ``new_path`` as ceil(bytes / target) files, rows unchanged.

    The new files go to a new folder, so readers of the old ones are unaffected
    until they switch to it.
    """
    total = sum(size for _, size in data_files(spark, path))
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    df.coalesce(file_count_for(total, target_bytes)).write.mode("overwrite").parquet(new_path)
    return new_path


def string_bounds(df: DataFrame, column: str, buckets: int) -> list[str]:
    """Up to ``buckets`` - 1 strings that cut the column into ranges of about equally many rows.

    They are quantiles of a random sample of ``SAMPLE_PER_BUCKET`` rows for each bucket, as whole strings.
    """
    sample = df.select(column).where(F.col(column).isNotNull()).orderBy(F.rand(0)).limit(buckets * SAMPLE_PER_BUCKET)
    values = sorted(row[0] for row in sample.collect())
    return sorted({values[len(values) * q // buckets] for q in range(1, buckets)}) if values else []


def _place(value: Column, bounds: list[str], first: int = 0) -> Column:
    """How many ``bounds`` are at or below ``value``, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return (F.when(value < bounds[middle], _place(value, bounds[:middle], first))
            .otherwise(_place(value, bounds[middle + 1:], first + middle + 1)))


def zorder_key(df: DataFrame, columns: list[str], bits: int = 8, relative_error: float = 0.001) -> DataFrame:
    """Add ``_zkey``: the bits of each column's quantile bucket interleaved, the first column taking the higher bit.

    Bucket bounds are approximate quantiles, of numbers from one sketch per column and task, of strings
    from a sample; nulls and NaN fall in bucket 0.
    """
    buckets = 1 << bits
    probs = [q / buckets for q in range(1, buckets)]
    texts = [isinstance(df.schema[c].dataType, T.StringType) for c in columns]
    numbers = {c: f"_k{i}" for i, c in enumerate(columns) if not texts[i]}
    keyed = df.select("*", *[F.col(c).cast("double").alias(k) for c, k in numbers.items()])
    bounds = dict(zip(numbers.values(), keyed.approxQuantile(list(numbers.values()), probs, relative_error) if numbers else []))
    for i, c in enumerate(columns):
        if texts[i]:
            place = F.when(F.col(c).isNull(), 0).otherwise(_place(F.col(c), string_bounds(df, c, buckets)))
            keyed = keyed.withColumn(f"_b{i}", place.cast("long"))
            continue
        splits = [-math.inf] + sorted(set(x for x in bounds[f"_k{i}"] if not math.isnan(x))) + [math.inf]
        keyed = Bucketizer(splits=splits, inputCol=f"_k{i}", outputCol=f"_b{i}",
                           handleInvalid="keep").transform(keyed)
        keyed = keyed.withColumn(
            f"_b{i}", F.when(F.col(f"_b{i}") >= len(splits) - 1, F.lit(0.0))
            .otherwise(F.col(f"_b{i}")).cast("long"))
    k = len(columns)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for j in range(k):
            piece = F.shiftright(F.col(f"_b{j}"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(piece, k * bit + (k - 1 - j)))
    helper = [f"_k{i}" for i in range(k)] + [f"_b{i}" for i in range(k)]
    return keyed.withColumn(ZKEY, z).drop(*helper)


def zorder(df: DataFrame, columns: list[str], files: int, bits: int = 8) -> DataFrame:
    """Rows arranged into ``files`` partitions by ranges of the Z key, sorted by it within each."""
    keyed = zorder_key(df, columns, bits)
    return (keyed.repartitionByRange(files, ZKEY).sortWithinPartitions(ZKEY, *columns)
            .drop(ZKEY))


def write_zordered(df: DataFrame, columns: list[str], path: str, files: int) -> str:
    zorder(df, columns, files).write.mode("overwrite").parquet(path)
    return path


def file_statistics(df: DataFrame, max_columns: int = 32) -> DataFrame:
    """Per data file and column (first ``max_columns``): rows, min, max and null count.

    min and max are rendered as text so one long table covers all types.
    """
    cols = df.columns[:max_columns]
    tagged = df.select(F.col("_metadata.file_name").alias("file_name"), *cols)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).cast("string").alias(f"mn{i}"), F.max(c).cast("string").alias(f"mx{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"nl{i}")]
    per_file = tagged.groupBy("file_name").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"),
                 F.col(f"mx{i}").alias("max_value"), F.col(f"nl{i}").alias("null_count"))
        for i, c in enumerate(cols)])
    return per_file.select("file_name", "rows", F.inline(entries))


def column_ranges(df: DataFrame, column: str) -> list[tuple]:
    """(min, max) of ``column`` in each data file: one small row per file reaches the driver."""
    rows = (df.select(F.col("_metadata.file_name").alias("f"), column)
            .groupBy("f").agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect())
    return [(r["lo"], r["hi"]) for r in rows]


def files_touched(value: Column, ranges: list[tuple]) -> Column:
    """How many files' [min, max] could hold ``value`` (an all-null file never matches)."""
    total = F.lit(0)
    for lo, hi in ranges:
        if lo is None:
            continue
        total = total + ((value >= F.lit(lo)) & (value <= F.lit(hi))).cast("int")
    return total


def range_files_touched(low, high, ranges: list[tuple]) -> int:
    """How many files' [min, max] overlap [low, high]."""
    return sum(1 for lo, hi in ranges if lo is not None and not (hi < low or lo > high))
