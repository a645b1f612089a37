import zlib

from made_up import ODD, documents, sentence
from pyspark.sql import functions as F

from churnlake.llm.numbering import numbered
from churnlake.llm.sharding import dealt_out, document_bytes, text_checksum, with_shards


def test_shards_have_equal_bytes_even_with_a_hot_text(spark):
    texts = [sentence(i, 10 + i % 90) for i in range(1200)] + [sentence(5000, 50)] * 700
    rows = with_shards(documents(spark, texts), 8).select(
        "shard", document_bytes().alias("bytes"), "text").collect()
    sizes = [sum(r.bytes for r in rows if r.shard == shard) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r.bytes for r in rows)
    shards = {}
    for r in rows:
        shards.setdefault(r.text, set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 7


def test_odd_texts(spark):
    df = documents(spark, [*ODD, *ODD])
    found = with_shards(df, 3).select("doc_id", document_bytes().alias("b"), text_checksum().alias("c")).collect()
    for r in found:
        text = ((ODD * 2)[r.doc_id] or "").encode()
        assert (r.b, r.c) == (len(text) + 1, zlib.crc32(text))
    dealt = dealt_out(df, 3)
    assert dealt.columns == df.columns
    assert dealt_out(documents(spark, []), 3).count() == 0


def test_numbers_have_no_gap(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"),
                                  (F.col("id") % 7).alias("o"))
    rows = numbered(df, ["g"], ["o"], F.xxhash64("id"), "n", parts=5).collect()
    for g in (None, 1, 2):
        mine = sorted((r.n, r.o) for r in rows if r.g == g)
        assert [n for n, _ in mine] == list(range(len(mine)))
        assert [o for _, o in mine] == sorted(o for _, o in mine)
