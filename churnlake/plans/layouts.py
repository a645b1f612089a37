"""Layout jobs for the subscriber and gold tables: compaction, clustering, statistics, caching.

Tables first land the way loads write them (many files in arrival order); the
jobs rewrite them into fewer, clustered files and report how many files a
range predicate has to open before and after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.operators import layout
from churnlake.plans.inputs import bronze_rows, records
from churnlake.plans.lakehouse import GOLD_TABLE, gold_frame, lakehouse
from churnlake.schema import BRONZE_COLUMNS, RECORD_COLUMNS
from churnlake.sources import tables

CLUSTER_COLUMNS = ["customerID", "tenure"]
LANDED_FILES = 64
CLUSTERED_FILES = 16


def land(df: DataFrame, path: str, files: int, order: str | None = None) -> str:
    """Write rows the way daily loads leave them: ``files`` files in ``order`` (arrival) order."""
    arranged = df.repartitionByRange(files, order).sortWithinPartitions(order) if order \
        else df.repartition(files)
    arranged.write.mode("overwrite").parquet(path)
    return path


def compact_files(spark: SparkSession, data_dir: str, target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Compact the subscriber records, landed as many small files, into files near the target size."""
    landed = land(records(spark, data_dir), workspace.new_location(spark, "landed"), LANDED_FILES,
                  order="arrival_time")
    compacted = layout.compact(spark, landed, workspace.new_location(spark, "compacted"), target_bytes,
                               columns=RECORD_COLUMNS)
    return tables.read_path(spark, compacted)


def zorder_cluster(spark: SparkSession, data_dir: str, files: int = CLUSTERED_FILES) -> DataFrame:
    """Write the bronze rows as one file set clustered jointly on customerID and tenure."""
    path = layout.write_zordered(bronze_rows(spark, data_dir), CLUSTER_COLUMNS,
                                 workspace.new_location(spark, "zordered"), files)
    return tables.read_path(spark, path).select(*BRONZE_COLUMNS)


def file_statistics(spark: SparkSession, data_dir: str, files: int = CLUSTERED_FILES) -> DataFrame:
    """Per-file min, max and null count of the first 32 columns of the clustered subscriber records."""
    path = layout.write_zordered(records(spark, data_dir), CLUSTER_COLUMNS,
                                 workspace.new_location(spark, "zordered"), files)
    return layout.file_statistics(tables.read_path(spark, path))


def _lookup_average(df: DataFrame, key: str, ranges: list[tuple]) -> float:
    """Average over every distinct key value of the files whose range could hold it."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return float(keys.agg(F.avg(layout.files_touched(F.col(key), ranges))).first()[0] or 0.0)


def skipping_effectiveness(spark: SparkSession, data_dir: str, files: int = CLUSTERED_FILES,
                           width: float = 6.0) -> DataFrame:
    """Files a predicate must open on the gold table as landed (arrival order) and after Z-ordering.

    Rows: the average over all customerID lookups, the average over tenure
    windows of ``width`` spanning the data, and one fixed tenure range.
    """
    recs = records(spark, data_dir)
    landed_gold = gold_frame(recs.repartitionByRange(files, "arrival_time").sortWithinPartitions("arrival_time"))
    before_path = workspace.new_location(spark, "gold_landed")
    landed_gold.write.mode("overwrite").parquet(before_path)
    after_path = layout.write_zordered(gold_frame(recs), CLUSTER_COLUMNS,
                                       workspace.new_location(spark, "gold_zordered"), files)
    before, after = tables.read_path(spark, before_path), tables.read_path(spark, after_path)
    out = []
    ids_before = layout.column_ranges(before, "customerID")
    ids_after = layout.column_ranges(after, "customerID")
    out.append(("customerID lookup, average", len(ids_before),
                _lookup_average(before, "customerID", ids_before),
                _lookup_average(after, "customerID", ids_after)))
    ten_before = layout.column_ranges(before, "tenure")
    ten_after = layout.column_ranges(after, "tenure")
    lo, hi = recs.agg(F.min("tenure"), F.max("tenure")).first()
    starts = [lo + i * width for i in range(int((hi - lo) // width) + 1)] if lo is not None else []
    if starts:
        out.append((f"tenure window of width {width:g}, average", len(ten_before),
                    sum(layout.range_files_touched(s, s + width, ten_before) for s in starts) / len(starts),
                    sum(layout.range_files_touched(s, s + width, ten_after) for s in starts) / len(starts)))
    out.append(("tenure between 12 and 24", len(ten_before),
                float(layout.range_files_touched(12.0, 24.0, ten_before)),
                float(layout.range_files_touched(12.0, 24.0, ten_after))))
    return spark.createDataFrame(out, "predicate string, files bigint, files_before double, files_after double")


def gold_layout_optimize(spark: SparkSession, data_dir: str,
                         target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the gold table into fewer files near the target size, Z-ordered on customerID and tenure, and cache it."""
    house = lakehouse(spark, "churn_layout")
    tables.create_namespace(spark, house.database)
    landed = house.location(GOLD_TABLE)
    land(gold_frame(bronze_rows(spark, data_dir)), landed, LANDED_FILES)
    tables.register(spark, house.name(GOLD_TABLE), landed, replace=True)
    total = sum(size for _, size in layout.data_files(spark, landed))
    optimized = layout.write_zordered(tables.read_path(spark, landed), CLUSTER_COLUMNS,
                                      house.location(GOLD_TABLE + "_optimized"),
                                      layout.file_count_for(total, target_bytes))
    spark.sql(f"ALTER TABLE {tables.quote(house.name(GOLD_TABLE))} SET LOCATION '{optimized}'")
    spark.catalog.refreshTable(house.name(GOLD_TABLE))
    return tables.cache_table(spark, house.name(GOLD_TABLE))


COMPACT_FILES_SQL = "SELECT * FROM subscriber_records"
ZORDER_CLUSTER_SQL = "SELECT " + ", ".join(BRONZE_COLUMNS) + " FROM subscriber_records"
