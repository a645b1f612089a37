"""Count the tokens of each document in flat token files that have no index.

A token file is a plain sequence of 16-bit ids in which an end-of-document id
closes each document. Files are cut into blocks that are searched for that id
independently. A block reports how many documents end in it and how many tokens
follow the last end; running sums over the blocks then tell which document
each end belongs to and how many of its tokens stand in earlier blocks.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.llm.stored import stored
from churnlake.plans.inputs import load

TOKEN = np.dtype("<u2")
BLOCK_TOKENS = 4 << 20
_PIECE = 256
#: How texts are split before byte pairs are merged, as the rank files expect it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a line for each, the token in base 64 and its id."""
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines.splitlines())}


def end_of_document(ranks: dict[bytes, int]) -> int:
    """The first id that no token has; it closes each document."""
    return max(ranks.values()) + 1


def write_token_files(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each text of ``doc_id`` and ``text`` into flat token files.

    Returns ``file``, ``document`` (its place in the file, from 0) and ``doc_id``. Null
    texts have no tokens but the closing id. Each task writes one file under a name
    that no other attempt uses; only files in the returned table count.
    """
    spark = documents.sparkSession
    folder = workspace.new_location(spark, "tokens")
    end = end_of_document(ranks)
    if end >= 2 ** (8 * TOKEN.itemsize):
        raise ValueError(f"token files hold 16-bit ids; this vocabulary needs ids up to {end}")
    shared = spark.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, place = f"tokens-{uuid.uuid4().hex}.bin", None, 0
        for batch in batches:
            for first in range(0, batch.num_rows, _PIECE):
                piece = batch.slice(first, _PIECE)
                if out is None:
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                for text in piece.column("text"):
                    ids = encoding.encode_ordinary(text.as_py() or "")
                    out.write(np.array([*ids, end], dtype=TOKEN).tobytes())
                places = pa.array(range(place, place + piece.num_rows), pa.int64())
                place += piece.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * piece.num_rows), places, piece.column("doc_id")],
                    ["file", "document", "doc_id"])
        if out is not None:
            out.close()

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(spark, chosen.mapInArrow(write, "file string, document long, doc_id long"), "token_documents")


def count_tokens(files: DataFrame, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` and ``n_tokens`` for every closed document of the files that column ``file`` names.

    The closing id isn't counted. Tokens after a file's last closing id belong to no
    document. A file of any length is searched in blocks of ``block_tokens``.
    """
    spark = files.sparkSession

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                starts = range(0, store.get_file_info(path).size // TOKEN.itemsize, block_tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(starts), pa.string()), pa.array(starts, pa.int64())], ["file", "start"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as source:
                    tokens = np.frombuffer(source.read_at(
                        block_tokens * TOKEN.itemsize, row["start"] * TOKEN.itemsize), dtype=TOKEN)
                ends = np.flatnonzero(tokens == end_id)
                lengths = np.diff(ends, prepend=-1) - 1
                rest = len(tokens) - (int(ends[-1]) + 1 if len(ends) else 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["start"]]), pa.array([len(ends)], pa.int64()),
                     pa.array([rest], pa.int64()), pa.array([lengths], pa.list_(pa.int64()))],
                    ["file", "start", "n_ends", "rest", "lengths"])

    listed = stored(spark, files.select("file").distinct().mapInArrow(blocks, "file string, start long"), "blocks")
    dealt = listed.repartition(max(1, listed.count()), "file", "start")
    searched = stored(spark, dealt.mapInArrow(
        search, "file string, start long, n_ends long, rest long, lengths array<long>"), "block_ends")
    # A document may run over several blocks. The tokens carried into a block are all open rests
    # before it, less those that stood open before the last block in which a document ended.
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = (searched.select("file", "start", "n_ends", "rest")
              .withColumn("first", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)))
              .withColumn("rests", F.coalesce(F.sum("rest").over(earlier), F.lit(0)))
              .withColumn("carried", F.col("rests") - F.coalesce(
                  F.max(F.when(F.col("n_ends") > 0, F.col("rests"))).over(earlier), F.lit(0))))
    # A few bytes of a stored block hold many documents, so sizes on disk say little about these
    # joins: both sides are sorted, neither is gathered in one place.
    return (searched.select("file", "start", "lengths")
            .join(before.select("file", "start", "first", "carried").hint("merge"), ["file", "start"])
            .select("file", "first", "carried", F.posexplode("lengths").alias("place", "length"))
            .select("file", (F.col("first") + F.col("place")).alias("document"),
                    (F.col("length") + F.when(F.col("place") == 0, F.col("carried")).otherwise(0)).alias("n_tokens")))


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every document, counted in flat token files written from the texts.

    ``rank_file`` lists the byte-pair vocabulary; by default it is
    ``byte_bpe_multi_50k.tiktoken`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as source:
        ranks = byte_pair_ranks(source.read())
    written = write_token_files(load(spark, data_dir, "documents"), ranks)
    counts = count_tokens(written, end_of_document(ranks))
    return written.join(counts.hint("merge"), ["file", "document"], "left").select("doc_id", "n_tokens")
