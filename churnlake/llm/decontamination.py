"""Benchmark decontamination by winnowed fingerprints.

Every run of ``window`` words is represented by the smallest hash among its
k-grams (winnowing, Schleimer et al., SIGMOD 2003). Two equal runs have equal
smallest hashes, so joining documents and benchmark on these fingerprints finds
every shared run; each hit is then extended to the whole run by comparing its
words. A benchmark item shorter than the window is one run of its own length,
and documents are then also looked through in runs of that length.

Documents hold far more fingerprints than a benchmark matches. A Bloom filter
of the benchmark's fingerprints, whose size is a parameter and does not grow
with the data, drops most others before the join; what it lets through by
chance finds no partner there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.membership import FILTER_BITS, filter_of, may_hold
from churnlake.llm.stored import stored, without
from churnlake.llm.words import LETTERS, Words, run_hashes, split_words
from churnlake.plans.inputs import load

def window_fingerprints(words: Words, window: int, gram: int) -> np.ndarray:
    """For each run of ``window`` words, the smallest hash of its runs of ``gram`` words."""
    gram = min(gram, window)
    grams = run_hashes(words.hashes, gram)
    span = window - gram + 1
    if len(grams) < span:
        return np.empty(0, dtype=np.uint64)
    return sliding_window_view(grams, span).min(axis=1)


_WINDOWS = "item_id string, length int, fingerprint long, run string"


def _benchmark_windows(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column("item_id"), batch.column("text"), strict=True):
            words = split_words(text.as_py(), LETTERS)
            length = min(window, len(words))
            if not length:
                continue
            prints = window_fingerprints(words, length, gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item.as_py()] * len(prints), pa.string()), pa.array([length] * len(prints), pa.int32()),
                 pa.array(prints.view(np.int64)),
                 pa.array([words.text(start, length) for start in range(len(prints))], pa.string())],
                ["item_id", "length", "fingerprint", "run"])


_HITS = "id long, text_hash long, n_words long, hits array<struct<start:int,length:int,fingerprint:long,run:string>>"


def _document_windows(batches: Iterator[pa.RecordBatch], lengths: list[int], gram: int,
                      known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's word count and the runs whose fingerprint may be in the benchmark."""
    hit_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()),
                                   ("run", pa.string())]))
    for batch in batches:
        counts, hits = [], []
        for text in batch.column("text"):
            words = split_words(text.as_py(), LETTERS)
            counts.append(len(words))
            found = []
            for length in lengths:
                prints = window_fingerprints(words, length, gram)
                found += [{"start": int(start), "length": length, "fingerprint": int(prints[start].astype(np.int64)),
                           "run": words.text(int(start), length)} for start in np.flatnonzero(may_hold(known, prints))]
            hits.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(hits, hit_type)],
            ["id", "text_hash", "n_words", "hits"])


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5,
                       filter_bits: int = FILTER_BITS) -> DataFrame:
    """Mark the words of each document that lie in a run of ``window`` words shared with a benchmark item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns a row for each distinct pair of id
    and text: ``doc_id``, ``text_hash`` (xxhash64 of the text), ``n_words``, ``n_hit``
    and ``item_ids`` (sorted strings). Null and empty texts have no words and no
    hits; items without words match nothing; items without an id still mark
    words but are not listed.
    """
    spark = documents.sparkSession
    windows = stored(spark, benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        lambda batches: _benchmark_windows(batches, window, gram), _WINDOWS), "benchmark_windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())  # at most `window` values
    known = filter_of(windows.select("fingerprint"), filter_bits)

    looked_at = documents.select(F.col("doc_id").cast("long").alias("id"), "text",
                                 F.xxhash64("text").alias("text_hash"))
    marked = looked_at.mapInArrow(
        lambda batches: _document_windows(batches, lengths, gram, known.value), _HITS)
    runs = windows.groupBy("fingerprint", "run").agg(F.collect_set("item_id").alias("item_ids"))
    hits = (marked.select("id", "text_hash", "n_words", F.explode_outer("hits").alias("hit"))
            # Documents without hits get a key of their own, so that the join spreads them.
            .select("id", "text_hash", "n_words", "hit.start", "hit.length", "hit.run",
                    F.coalesce("hit.fingerprint", F.xxhash64("id", "text_hash")).alias("fingerprint"))
            .join(runs, ["fingerprint", "run"], "left")
            .groupBy("id", "text_hash", "n_words")
            .agg(F.sort_array(F.collect_set(F.when(F.col("item_ids").isNotNull(), F.struct("start", "length"))))
                 .alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    # Spans sorted by start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), span["start"] + span["length"]
                                          - F.greatest(so_far["end"], span["start"]))).alias("words"),
            F.greatest(so_far["end"], span["start"] + span["length"]).alias("end")),
        lambda total: total["words"].cast("long"))
    return hits.select(F.col("id").alias("doc_id"), "text_hash", "n_words", covered.alias("n_hit"),
                       F.sort_array("item_ids").alias("item_ids"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no run of words with the benchmark, columns unchanged."""
    return without(documents, contaminated_words(documents, benchmark).filter("n_hit > 0"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark item too, and in which items."""
    found = contaminated_words(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
