"""Deal documents into shards of nearly equal bytes by histogram sort.

Every document has a sort key, a hash of its text followed by a hash of its
id, so equal texts stand together. The boundaries between shards are found by
counting exact bytes below candidate keys: each turn splits the key ranges that
hold a wanted boundary into 256 parts and counts those, until every boundary is
close enough. Only these counts reach the driver, at most 256 for each boundary
and turn. Rows then move once. A group of equal texts is cut only where a
boundary must fall inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.numbering import numbered
from churnlake.llm.stored import stored
from churnlake.plans.inputs import load

_DIGITS = 2
_KEY_LENGTH = 24


def document_bytes() -> Column:
    """UTF-8 bytes of the text, and one for the separator; null has none but that."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def text_checksum() -> Column:
    """CRC-32 of the text's UTF-8 bytes; null counts as no bytes."""
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def sort_key() -> Column:
    """24 hexadecimal digits: the text's checksum, then a hash of the id."""
    return F.lower(F.concat(F.lpad(F.hex(text_checksum()), 8, "0"), F.lpad(F.hex(F.xxhash64("doc_id")), 16, "0")))


def shard_boundaries(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[str]:
    """Keys at which the next shard begins, for a table of ``key`` and ``size``.

    The bytes below each boundary differ from their even share by at most
    ``tolerance`` of a shard, unless a single key holds more than that.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    # For each boundary: the bytes wanted below it, and the range (a key prefix) it falls into.
    searches = {number: (total * number / shards, "", 0) for number in range(1, shards)}
    found: dict[int, str] = {}
    length = 0
    while searches and total:
        prefixes = sorted({prefix for _, prefix, _ in searches.values()})
        inside = keys.filter(F.substring("key", 1, length).isin(prefixes)) if length else keys
        length += _DIGITS
        counts = sorted((row["part"], row["bytes"]) for row in inside.groupBy(
            F.substring("key", 1, length).alias("part")).agg(F.sum("size").alias("bytes")).collect())
        for number, (wanted, prefix, below) in list(searches.items()):
            parts = [(part, size) for part, size in counts if part.startswith(prefix)]
            for part, size in parts:
                if below + size >= wanted or part == parts[-1][0]:
                    break
                below += size
            before, after = abs(wanted - below), abs(below + size - wanted)
            if min(before, after) <= slack or length >= _KEY_LENGTH:
                # "g" follows every hexadecimal digit, so part + "g" is above all keys of the part.
                found[number] = part if before <= after else part + "g"
                del searches[number]
            else:
                searches[number] = (wanted, part, below)
    return [found[number] for number in sorted(found)]


def with_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Add column ``shard``, 0 to ``shards`` - 1; an existing column of that name is replaced.

    Documents need ``doc_id`` and ``text``. Rows equal in both get the same shard, null
    counts as a value, and a table with fewer bytes than shards may leave some empty.
    """
    keys = stored(documents.sparkSession, documents.select(sort_key().alias("key"), document_bytes().alias("size")),
                  "shard_keys")
    boundaries = shard_boundaries(keys, shards)
    key, shard = sort_key(), F.lit(0)
    for boundary in boundaries:
        shard = shard + (key >= boundary).cast("int")
    return documents.withColumn("shard", shard)


def dealt_out(documents: DataFrame, shards: int, files_per_shard: int = 64) -> DataFrame:
    """The documents with their ``shard``, moved once so that a shard's rows lie in few partitions."""
    return with_shards(documents, shards).repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(files_per_shard)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among eight of equal bytes, and its place in that shard."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    dealt = with_shards(documents, 8).select("doc_id", document_bytes().alias("size"),
                                             text_checksum().alias("text_crc32"), "shard")
    placed = numbered(dealt, ["shard"], [], F.xxhash64("doc_id"), "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
