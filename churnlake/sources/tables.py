"""Reading, writing and naming tables.

Tables are Parquet folders registered in the session catalog as external tables,
so SQL cells can address them by name while the files stay where the job put
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a table straight from its storage location, without a catalog name."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole registered table by name, as a notebook or SQL cell does."""
    return spark.table(name)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the rows at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Add the rows of ``df`` to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of an unpartitioned table to the folder of another one, without rewriting them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in fs.globStatus(path(f"{source}/part-*")):
        if not fs.rename(file.getPath(), path(target, file.getPath().getName())):
            raise OSError(f"could not move {file.getPath()} to {target}")


def quote(name: str) -> str:
    """Backtick-quote each part of a dotted table name."""
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace(spark: SparkSession, database: str, rebuild: bool = False) -> None:
    """Create a database; with ``rebuild`` first drop it and every table in it."""
    if rebuild:
        spark.sql(f"DROP DATABASE IF EXISTS {quote(database)} CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def register(spark: SparkSession, name: str, path: str, comment: str | None = None,
             replace: bool = False) -> None:
    """Name the Parquet files at ``path`` so SQL can query them.

    With ``replace`` an existing name is dropped first (the files of an external
    table survive the drop).
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    comment_sql = ""
    if comment:
        escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
        comment_sql = f" COMMENT '{escaped}'"
    spark.sql(f"CREATE TABLE {quote(name)} USING PARQUET LOCATION '{path}'{comment_sql}")


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Store key/value metadata with a table (keys, rules, descriptions)."""
    pairs = ", ".join(
        f"'{k}' = '{v.replace(chr(39), chr(92) + chr(39))}'" for k, v in properties.items()
    )
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({pairs})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def cache_table(spark: SparkSession, name: str) -> DataFrame:
    """Preload a table into executor memory and return the cached view of it."""
    spark.sql(f"CACHE TABLE {quote(name)}")
    return spark.table(name)


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table: its name (without namespace) and its number of rows."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n.split(".")[-1]).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
