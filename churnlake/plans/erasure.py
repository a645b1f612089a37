"""Erase customers who asked for it from every stored customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.plans.features import SILVER_TABLE, build_silver
from churnlake.plans.inputs import bronze_rows, load, records
from churnlake.plans.lakehouse import BRONZE_TABLE, GOLD_TABLE, Lakehouse, gold_frame, lakehouse
from churnlake.schema import KEY, RECORD_COLUMNS
from churnlake.sources import tables


def erase(spark: SparkSession, house: Lakehouse, table: str, requests: DataFrame, key: str = KEY) -> None:
    """Rewrite a table of ``house`` without the rows whose ``key`` is requested; all others stay, as often as before.

    The remaining rows are written once, to a new folder. Then the table's files are replaced by an empty one and the new
    files move in, so no file with an erased row is left, and a run that is cut off there leaves all remaining rows in the
    two folders. Keys are compared exactly; rows without a key stay. Repeating the same requests changes nothing.
    """
    place = house.location(table)
    stored = tables.read_path(spark, place)
    remaining = stored.join(requests.select(key).distinct(), key, "left_anti").select(*stored.columns)
    kept = tables.overwrite(remaining, workspace.new_location(spark, f"{table}_kept"))
    tables.overwrite(spark.createDataFrame([], stored.schema), place)
    tables.move_files(spark, kept, place)
    spark.catalog.refreshTable(house.name(table))


def stored_tables(spark: SparkSession, data_dir: str, house: Lakehouse) -> list[str]:
    """Write and register the customer tables of the delivered records: bronze with its delivery columns, silver and gold."""
    bronze = bronze_rows(spark, data_dir)
    tables.create_namespace(spark, house.database)
    frames = {BRONZE_TABLE: records(spark, data_dir).select(*RECORD_COLUMNS), SILVER_TABLE: build_silver(bronze)[0],
              GOLD_TABLE: gold_frame(bronze)}
    for table, frame in frames.items():
        tables.register(spark, house.name(table), tables.overwrite(frame, house.location(table)), replace=True)
    return list(frames)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the customers of the first addendum delivery from bronze, silver and gold; returns the remaining bronze rows."""
    house = lakehouse(spark, "churn_erasure")
    addendum = load(spark, data_dir, "subscriber_addendum")
    first = addendum.agg(F.min("batch_id")).first()[0]
    requests = addendum.where((F.col("batch_id") == first) & F.col(KEY).isNotNull()).select(KEY).distinct()
    for table in stored_tables(spark, data_dir, house):
        erase(spark, house, table, requests)
    return tables.read_table(spark, house.name(BRONZE_TABLE))


CUSTOMER_ERASURE_SQL = f"""
SELECT {", ".join(RECORD_COLUMNS)} FROM subscriber_records s WHERE NOT EXISTS (
  SELECT 1 FROM subscriber_addendum a
  WHERE a.batch_id = (SELECT min(batch_id) FROM subscriber_addendum) AND a.customerID = s.customerID)
"""
