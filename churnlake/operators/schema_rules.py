"""Schema enforcement and evolution for appends to Parquet tables.

Plain Parquet accepts any append, so a batch with a renamed column or a changed
type would silently corrupt a table. These appends compare the batch schema
with the table's first (names case-insensitively, types exactly) and write
nothing when they differ; the evolving variant accepts new columns, rejects
type changes and reads the table back with the merged schema.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.sources import tables


class SchemaMismatch(ValueError):
    """A batch whose schema differs from the table's; carries the differing columns."""

    def __init__(self, differences: list[str]):
        self.differences = differences
        super().__init__("batch schema differs from the table: " + "; ".join(differences))


def differences(table: T.StructType, batch: T.StructType, allow_new: bool = False) -> list[str]:
    """Human-readable differences between two schemas, matching names case-insensitively."""
    have = {f.name.lower(): f for f in table.fields}
    got = {f.name.lower(): f for f in batch.fields}
    out = []
    for name, f in have.items():
        if name not in got:
            out.append(f"missing column {f.name} {f.dataType.simpleString()}")
        elif got[name].dataType != f.dataType:
            out.append(f"column {f.name} is {got[name].dataType.simpleString()}, "
                       f"table has {f.dataType.simpleString()}")
    if not allow_new:
        out += [f"extra column {f.name} {f.dataType.simpleString()}"
                for name, f in got.items() if name not in have]
    return out


def _table_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def append_enforced(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append ``batch`` by column name only when its schema equals the table's; otherwise raise and write nothing."""
    schema = _table_schema(spark, path)
    diff = differences(schema, batch.schema)
    if diff:
        raise SchemaMismatch(diff)
    by_name = {f.name.lower(): f.name for f in batch.schema.fields}
    tables.append(batch.select(*[F.col(by_name[f.name.lower()]).alias(f.name) for f in schema.fields]), path)


def append_evolved(spark: SparkSession, batch: DataFrame, path: str) -> T.StructType:
    """Append ``batch``, adding its new columns to the table; a changed type of an existing column is rejected.

    Returns the evolved schema, which is also stored next to the data.
    """
    schema = _table_schema(spark, path)
    diff = [d for d in differences(schema, batch.schema, allow_new=True) if not d.startswith("missing")]
    if diff:
        raise SchemaMismatch(diff)
    by_name = {f.name.lower(): f.name for f in batch.schema.fields}
    known = {f.name.lower() for f in schema.fields}
    ordered = [F.col(by_name[f.name.lower()]).alias(f.name) if f.name.lower() in by_name
               else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(f.name) for f in batch.schema.fields if f.name.lower() not in known]
    evolved = T.StructType(schema.fields + [batch.schema[f.name] for f in batch.schema.fields
                                            if f.name.lower() not in known])
    tables.append(batch.select(*ordered, *extra), path)
    _save_schema(spark, path, evolved)
    return evolved


def _schema_path(path: str) -> str:
    return path.rstrip("/") + "_schema"


def _save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1) \
        .write.mode("overwrite").parquet(_schema_path(path))


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its recorded evolved schema; older files read new columns as null."""
    stored = spark.read.parquet(_schema_path(path)).first()["schema"]
    schema = T.StructType.fromJson(json.loads(stored))
    return spark.read.schema(schema).parquet(path)
