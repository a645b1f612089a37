"""Compaction, Z-order clustering and file statistics keep rows and narrow file ranges."""

import math

import pytest

from churnlake.operators import layout
from churnlake.plans import layouts


def test_compaction_file_count(spark, sf001):
    from churnlake import workspace
    from churnlake.plans.inputs import records

    landed = layouts.land(records(spark, sf001), workspace.new_location(spark, "l"), 64, "arrival_time")
    total = sum(s for _, s in layout.data_files(spark, landed))
    assert len(layout.data_files(spark, landed)) == 64
    for target in (layout.TARGET_FILE_BYTES, 100_000):
        out = layout.compact(spark, landed, workspace.new_location(spark, "c"), target)
        assert 1 <= len(layout.data_files(spark, out)) <= max(1, math.ceil(total / target))


def _average_lookup_files(spark, df):
    ranges = layout.column_ranges(df, "customerID")
    return layouts._lookup_average(df, "customerID", ranges)


def _average_window_files(df, ranges, width=6.0):
    lo = min(r[0] for r in ranges if r[0] is not None)
    hi = max(r[1] for r in ranges if r[1] is not None)
    starts = [lo + i * width for i in range(int((hi - lo) // width) + 1)]
    return sum(layout.range_files_touched(s, s + width, ranges) for s in starts) / len(starts)


def test_zorder_beats_single_column_sorts(spark, sf001):
    from churnlake import workspace
    from churnlake.plans.inputs import bronze_rows

    z = layouts.zorder_cluster(spark, sf001)
    assert len(z.inputFiles()) >= 8
    files = len(z.inputFiles())
    rows = bronze_rows(spark, sf001)
    by_tenure = workspace.new_location(spark, "t")
    rows.repartitionByRange(files, "tenure").sortWithinPartitions("tenure").write.parquet(by_tenure)
    by_id = workspace.new_location(spark, "i")
    rows.repartitionByRange(files, "customerID").sortWithinPartitions("customerID").write.parquet(by_id)
    t_df, i_df = spark.read.parquet(by_tenure), spark.read.parquet(by_id)
    assert _average_lookup_files(spark, z) < _average_lookup_files(spark, t_df)
    assert (_average_window_files(z, layout.column_ranges(z, "tenure"))
            < _average_window_files(i_df, layout.column_ranges(i_df, "tenure")))


def test_zorder_bits_interleave(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(2, 1)], "a long, b long")
    # Two-bit buckets a = 2 and b = 1, a taking the higher bit of each pair: 1001.
    z = F.lit(0).cast("long")
    for bit in range(2):
        for j, c in enumerate(["a", "b"]):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(F.col(c), bit).bitwiseAND(F.lit(1)), 2 * bit + (1 - j)))
    assert df.select(z).first()[0] == 9


def test_file_statistics_cover_each_file(spark, sf001):
    stats = layouts.file_statistics(spark, sf001)
    per_file = {r["file_name"]: r["rows"] for r in stats.select("file_name", "rows").distinct().collect()}
    assert sum(per_file.values()) == spark.read.parquet(f"{sf001}/subscriber_records.parquet").count()
    assert stats.select("column_name").distinct().count() == 26


def test_skipping_improves_after_clustering(spark, sf001):
    rows = {r["predicate"]: r for r in layouts.skipping_effectiveness(spark, sf001).collect()}
    for r in rows.values():
        assert r["files_after"] <= r["files_before"]
    assert rows["customerID lookup, average"]["files_after"] < rows["customerID lookup, average"]["files_before"]


def test_strings_with_a_common_prefix_are_clustered(spark):
    from churnlake import workspace

    rows = [(f"subscriber-{i * 7919 % 4000:05d}", float(i % 50)) for i in range(4000)] + [(None, 1.0), ("", 2.0)]
    df = spark.createDataFrame(rows, "k string, n double").repartition(4)
    path = layout.write_zordered(df, ["k", "n"], workspace.new_location(spark, "z"), 16)
    stored = spark.read.parquet(path)
    ranges = [r for r in layout.column_ranges(stored, "k") if r[0]]
    touched = [layout.range_files_touched(k, k, ranges) for k, _ in rows if k]
    assert sum(touched) / len(touched) <= len(ranges) / 2
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
