import re

from made_up import ODD, documents, sentence

from pyspark.sql import functions as F

from churnlake.llm.mixing import mixed_documents, mixture, word_count
from churnlake.llm.sharding import dealt_out, with_shards


def targets(sizes, share=1.5, most=2, weights=(5, 2, 1)):
    """Share by weight, cut at the limits and share the excess again until nothing is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    wanted, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = wanted - sum(full.values())
        given = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: most * sizes[s] for s in rest if given[s] > most * sizes[s]}
        if not above:
            return full | given
        full |= above


def test_sources_reach_their_targets(spark):
    texts = [(i, sentence(i, 20 + i % 60), ["a", "b", "é", "Z", None][min(i % 9, 4)]) for i in range(900)]
    texts += [(1000 + i, text, "odd") for i, text in enumerate(ODD)]
    rows = mixture(documents(spark, texts), word_count()).collect()
    again = mixture(documents(spark, texts).repartition(5), word_count()).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    sizes, taken = {}, {}
    for r in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", dict((t[0], t[1]) for t in texts)[r.doc_id] or ""))
        assert r.size == words and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + words
        taken[r.source] = taken.get(r.source, 0) + r.copies * words
    wanted = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 * max(1, r.target)
    for source in wanted:
        if source != "odd":  # one of its texts holds nearly all its words
            assert abs(taken[source] - wanted[source]) <= 0.03 * wanted[source]


def test_repeats_and_columns(spark):
    df = documents(spark, [(1, "a b", "s"), (1, "a b", "s"), (2, None, None), (None, "c d e", "s")])
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    assert mixed.count() >= 3
    assert mixed_documents(documents(spark, [])).count() == 0


def test_columns_named_like_those_of_the_mix_keep_their_values(spark):
    names = ["size", "target", "copies", "copy", "place", "source_size", "document", "words", "_part", "_tie", "_step", "_key"]
    df = documents(spark, [(i, sentence(i, 9), "s") for i in range(40)]).drop("size", "shard", "kept")
    df = df.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for result in (mixed_documents(df), with_shards(df, 3).drop("shard"), dealt_out(df, 3).drop("shard")):
        assert result.columns == df.columns
        assert set(result.collect()) == set(df.collect())
