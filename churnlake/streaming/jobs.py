"""Structured Streaming jobs over landing folders of customer records.

Every job reads files as they land (``maxFilesPerTrigger`` bounds a micro-batch),
keeps its progress in a checkpoint folder and processes what is available, then
stops (``Trigger.AvailableNow``); run again on the same checkpoint it resumes
where it stopped. Sinks are exactly-once: the Parquet file sink commits through
its own log, and ``foreachBatch`` sinks write each micro-batch to a folder
named by its batch id, so a replayed micro-batch overwrites rather than adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from churnlake.operators.keyed_table import KeyedTable
from churnlake.sources.csv import LINE_OPTIONS, LINE_SCHEMA, parsed
from churnlake.schema import BRONZE_SCHEMA
from churnlake.workspace import local_path

EPOCH = "epoch"
# Tasks that keep the state of counts. Every one of them writes files for each micro-batch, however
# little it holds, and a micro-batch is counted where it is read: only its groups' counts come here.
COUNTING_TASKS = 1
_TASKS = "spark.sql.shuffle.partitions"
_SINGLE_OPERATOR = "spark.sql.streaming.statefulOperator.allowMultiple"
_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_RENAMING = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def file_stream(spark: SparkSession, source: str, schema: T.StructType | str, fmt: str = "parquet",
                files_per_trigger: int = 1, options: dict | None = None) -> DataFrame:
    """Files landing in ``source``, oldest first, ``files_per_trigger`` files per micro-batch."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def csv_stream(spark: SparkSession, source: str, schema: T.StructType = BRONZE_SCHEMA,
               files_per_trigger: int = 1) -> DataFrame:
    """CSV export files as they land, parsed under the declared schema (header skipped, nothing inferred)."""
    return parsed(file_stream(spark, source, LINE_SCHEMA, "csv", files_per_trigger, LINE_OPTIONS), schema=schema)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Session settings that hold until the block ends."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(stream: DataFrame, writer: DataStreamWriter, checkpoint: str, settings: dict[str, object] | None = None) -> None:
    """Process what is available, with progress kept in ``checkpoint``.

    On mounted folders Spark's default way to write progress and state starts a process for
    each file to set its permissions, which takes longer than a small micro-batch. Writing
    to a temporary name and renaming is as safe there.
    """
    spark, settings = stream.sparkSession, dict(settings or {})
    if local_path(checkpoint) and spark.version.startswith("4.1") and spark.conf.get(_FILE_MANAGER, None) is None:
        settings[_FILE_MANAGER] = _RENAMING
    with _settings(spark, settings):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every micro-batch to a Parquet table (the file sink's log makes it exactly-once)."""
    _run(stream, stream.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def read_epochs(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders of a foreachBatch sink, without the epoch column."""
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).parquet(sink).drop(EPOCH)


def running_counts(stream: DataFrame, keys: list[str], counted: str, sink: str, checkpoint: str) -> None:
    """Keep per-key counts of non-null ``counted`` values; the whole result is replaced after each micro-batch."""
    counts = stream.groupBy(*keys).agg(F.count(counted).alias("customers"))

    def replace(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{EPOCH}={epoch_id}")

    _run(counts, counts.writeStream.outputMode("complete").foreachBatch(replace), checkpoint, {_TASKS: COUNTING_TASKS})


def latest_epoch(spark: SparkSession, sink: str) -> DataFrame:
    """The result written by the newest micro-batch of a replace-per-batch sink."""
    df = spark.read.parquet(sink)
    newest = df.agg(F.max(EPOCH)).first()[0]
    return df.where(F.col(EPOCH) == newest).drop(EPOCH)


def windowed_counts(spark: SparkSession, stream: DataFrame, event_time: str, window: str, delay: str,
                    sink: str, checkpoint: str) -> None:
    """Count rows per event-time window, accepting rows up to ``delay`` late; each window is written once, when it closes.

    A row is late when its window ends at or before the watermark in effect for
    its micro-batch (the newest event time of earlier micro-batches minus
    ``delay``). The query has one stateful operator, so it runs with Spark's
    single-operator watermark rule, which judges late rows by that watermark
    rather than the one of the batch before.
    """
    counts = (stream.withWatermark(event_time, delay)
              .groupBy(F.window(event_time, window))
              .agg(F.count(F.lit(1)).alias("records"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "records"))
    _run(counts, counts.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint,
         {_SINGLE_OPERATOR: "false", _TASKS: COUNTING_TASKS})


def score_to_files(stream: DataFrame, prediction: Column, keep: list[str], sink: str, checkpoint: str) -> None:
    """Append ``keep`` columns and a prediction for every streamed row to a Parquet table."""
    append_to_files(stream.select(*keep, prediction.alias("predictions")), sink, checkpoint)


def once_per_key(batch: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``.

    Rows are dealt to tasks before they are compared. Comparing them where they are read too would
    sort each row twice, the first time in the few tasks that read a delivery.
    """
    return batch.repartition(key).dropDuplicates([key])


def dedup_ingest(stream: DataFrame, key: str, sink: str, checkpoint: str) -> None:
    """Append each micro-batch's rows once per ``key``.

    Copies of a record arrive in the same delivery, so de-duplicating within a
    micro-batch is exact and keeps no state between batches. Each batch is
    written to its own folder, so a replay after a restart overwrites it.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        once_per_key(batch, key).write.mode("overwrite").parquet(f"{sink}/{EPOCH}={epoch_id}")

    _run(stream, stream.writeStream.foreachBatch(write), checkpoint)


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Merge every micro-batch into a current-state table, as the version with the micro-batch's number.

    A replayed micro-batch is merged into the versions before it again, with the same result.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, epoch_id)

    _run(stream, stream.writeStream.foreachBatch(merge), checkpoint)
