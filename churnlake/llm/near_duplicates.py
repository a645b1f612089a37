"""Near-duplicate documents by MinHash sketches, banding and exact verification.

A document is the set of its distinct word shingles. Sketches come from fast
similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017): in each round
every shingle is thrown into one of the sketch's bins; the first rounds choose
the bin by hash, the last ones visit each bin in turn, so that every bin fills
whatever the set's size, and two sketches agree in a share of bins that
concentrates around the sets' Jaccard similarity.

Documents with equal sets form a class and only its smallest id goes on.
Classes that agree in two whole bands of bins are candidates, and each candidate
link is confirmed on the full shingle sets:

1. every class is compared with the smallest id that it shares bands with;
2. confirmed links are contracted to components. Where a band's bucket still
   holds several components, its members are compared with a few central ones,
   those with the smallest share of shingles that nobody else has;
3. documents of buckets that even then hold several components are joined on
   their rarest shingles. Two sets can only be similar enough if they share one
   of these (prefix filtering, Bayardo et al., WWW 2007), so all other links are
   found, while shingles that a whole group shares pair nobody.

A dense group of near copies thus costs a few comparisons for each member
instead of one for each pair, and no candidate link between components is left
out. With 50 bands of 5 bins a pair at similarity 0.8 shares fewer than two
bands with a probability of 6e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components
from churnlake.llm.membership import filter_of, may_hold
from churnlake.llm.stored import stored
from churnlake.llm.words import SPACED, mix, run_hashes, split_words
from churnlake.plans.inputs import load

BANDS = 50
BINS_PER_BAND = 5
SHARED_BANDS = 2
CENTRES = 3


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, a text without words has none."""
    words = split_words(text, SPACED).hashes
    return np.unique(run_hashes(words, min(words_per_shingle, len(words))))


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: the smallest (round, hash) that fell into each bin."""
    empty = np.uint64(2**64 - 1)
    smallest = np.full(bins, empty)
    for turn in range(2 * bins):
        thrown = mix(shingles + np.uint64((turn + 1) * 0xA24BAED4963EE407 % 2**64))
        values = (np.uint64(turn) << np.uint64(48)) | (thrown & np.uint64(2**48 - 1))
        if turn < bins:
            # The upper 16 bits choose the bin, the lower 48 are the value.
            np.minimum.at(smallest, (thrown >> np.uint64(48)) * np.uint64(bins) >> np.uint64(16), values)
        else:
            smallest[turn - bins] = min(smallest[turn - bins], values.min())
        if (smallest != empty).all():
            break
    return smallest


def _band_keys(shingles: np.ndarray, bands: int, bins_per_band: int) -> np.ndarray:
    rows = sketch(shingles, bands * bins_per_band).reshape(bands, bins_per_band)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in range(bins_per_band):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, column])
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], words_per_shingle: int, bands: int,
                bins_per_band: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, low, high, keys = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), words_per_shingle)
            counts.append(len(shingles))
            total = int(mix(shingles).sum()) if len(shingles) else 0
            other = int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))) if len(shingles) else 0
            low.append(np.uint64(total).astype(np.int64))
            high.append(np.uint64(other).astype(np.int64))
            keys.append(_band_keys(shingles, bands, bins_per_band).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(low, pa.int64()),
             pa.array(high, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n_shingles", "low", "high", "bands"])


def _shingle_sets(texts: DataFrame, ids: DataFrame, words_per_shingle: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents that ``ids`` names.

    Tasks pass over texts that a filter of the ids rules out, so texts aren't shuffled.
    """
    known = filter_of(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("id")
            for row in np.flatnonzero(may_hold(known.value, names.to_numpy().view(np.uint64))):
                shingles = shingle_set(batch.column("text")[int(row)].as_py(), words_per_shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [names.slice(row, 1), pa.array([shingles], pa.list_(pa.int64()))], ["id", "shingles"])

    found = texts.mapInArrow(sets, "id long, shingles array<long>")
    return stored(texts.sparkSession, found.join(ids, "id", "left_semi"), "shingle_sets")


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
            shared = len(np.intersect1d(left.values.to_numpy(), right.values.to_numpy(), assume_unique=True))
            keep.append(100 * shared >= percent * (len(left.values) + len(right.values) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return stored(pairs.sparkSession, (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
        .select("a", "b", "left_set", "right_set")
        .mapInArrow(lambda batches: _similar(batches, percent), "a long, b long")), "links")


def _open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, with their ``component``."""
    labelled = (members.drop("component").join(labels, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    several = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("bucket"))
    return stored(members.sparkSession, labelled.join(several, "bucket"), "open_buckets")


def _with_shared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``shared``, how many of a member's shingles others have too, and drop members that have too few."""
    alone = (sets.join(members.select("id").distinct(), "id", "left_semi")
             .select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("owners"), F.min("id").alias("id"))
             .filter("owners = 1").groupBy("id").agg(F.count("*").alias("alone")))
    shared = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    return stored(members.sparkSession, members.join(alone, "id", "left").withColumn("shared", shared).drop("alone")
                  .filter(100 * F.col("shared") >= percent * F.col("n_shingles")), "shared_shingles")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each member with a few of the most central members of its buckets that lie in other components."""
    unshared = F.floor(50 * (1 - F.col("shared") / F.col("n_shingles")))
    centres = members.groupBy("bucket").agg(F.array(*[
        F.min(F.struct(unshared.alias("unshared"), F.xxhash64(F.lit(number), "id").alias("draw"),
                       F.col("id").alias("centre"), F.col("component").alias("around")))
        for number in range(CENTRES)]).alias("centres"))
    return (members.join(centres, "bucket").select("id", "component", F.explode(F.array_distinct("centres")).alias("c"))
            .filter(F.col("component") != F.col("c.around"))
            .select(F.least("id", "c.centre").alias("a"), F.greatest("id", "c.centre").alias("b")).distinct())


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each member, of which similar sets share one, with their places from the rarest on."""
    spark = members.sparkSession
    nodes = stored(spark, members.select("id", "component").distinct(), "open_documents")
    owned = stored(spark, sets.join(nodes, "id").select("id", "component", F.size("shingles").alias("n"),
                                                        F.explode("shingles").alias("shingle")), "open_shingles")
    owners = owned.groupBy("shingle").agg(F.count("*").alias("owners")).filter("owners > 1")
    ranked = (owned.join(owners, "shingle").groupBy("id", "component", "n")
              .agg(F.sort_array(F.collect_set(F.struct("owners", "shingle"))).alias("ranked"))
              .withColumn("alone", F.col("n") - F.size("ranked")))
    # Places count from the rarest shingle on; those that nobody shares come first and pair nobody.
    return stored(spark, ranked.select("id", "component", "n", "alone", F.posexplode("ranked").alias("at", "one"))
                  .select("id", "component", "n", (F.col("at") + F.col("alone")).alias("place"),
                          F.col("one.shingle").alias("shingle"))
                  .filter(100 * F.col("place") <= (100 - percent) * F.col("n")), "rare_shingles")


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs in different components that may be similar enough."""
    joined = _joined_prefixes(_rare_shingles(members, sets, percent), percent)
    # Similar sets have `common` shingles in common, so one of them comes before the last `common` of each.
    common = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    return (joined.filter((F.col("component") != F.col("other_component"))
                          & (F.col("place") <= F.col("n") - common) & (F.col("other_place") <= F.col("other_n") - common))
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())


def _joined_prefixes(rare: DataFrame, percent: int) -> DataFrame:
    """Smaller sets joined with larger ones by their rarest shingles.

    A set shares more of its shingles with a similar one that is larger than with one that is
    smaller: at 80 %, eight ninths and not four fifths. So the smaller set's first ninth is enough.
    Pages of one template that fall just short of similar have more than that to themselves,
    and don't meet.
    """
    smaller = rare.filter((100 + percent) * F.col("place") <= (100 - percent) * F.col("n"))
    larger = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "place")])
    return smaller.join(larger, "shingle").filter(
        (F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("id") < F.col("other_id"))))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 5, percent: int = 80, bands: int = BANDS,
                    bins_per_band: int = BINS_PER_BAND) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100, directly or through others.

    Returns one row for each input row: ``id``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached. Texts that are null, empty or without words are
    linked with nothing. Ids are integers that name one text each; rows that repeat an
    id and its text get the same answer, and rows without an id get a null component.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marked = stored(spark, texts.mapInArrow(
        lambda batches: _signatures(batches, words_per_shingle, bands, bins_per_band),
        "id long, n_shingles long, low long, high long, bands array<long>"), "sketches")
    same_set = ["n_shingles", "low", "high"]
    classes = stored(spark, marked.filter("n_shingles > 0 and id is not null").groupBy(*same_set)
                     .agg(F.min("id").alias("class_id")), "classes")

    members = (marked.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
               .dropDuplicates(["id"]).select("id", "n_shingles", F.explode("bands").alias("bucket")))
    shared = (members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .filter("first < last").select("bucket", "first"))
    members = stored(spark, members.join(shared, "bucket"), "buckets")

    texts = texts.filter("id is not null")
    nearest = stored(spark, members.filter("first < id").groupBy(F.col("first").alias("a"), F.col("id").alias("b"))
                     .agg(F.count("*").alias("bands")).filter(F.col("bands") >= SHARED_BANDS)
                     .groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "nearest")
    sets = _shingle_sets(texts, members.select("id").distinct(), words_per_shingle)
    links = _confirmed(nearest, sets, percent)

    members = _open_buckets(members.drop("first"), connected_components(spark, links))
    members = _with_shared(members, sets, percent)
    links = links.unionByName(_confirmed(_central_pairs(members), sets, percent))
    members = _open_buckets(members, connected_components(spark, links))
    links = links.unionByName(_confirmed(_remaining_pairs(members, sets, percent), sets, percent))
    labels = connected_components(spark, links)

    classes = (classes.join(labels.withColumnRenamed("id", "class_id"), "class_id", "left")
               .select(*same_set, F.coalesce("component", "class_id").alias("component_id")))
    return (marked.join(classes, same_set, "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns unchanged.

    Documents without words belong to no group and stay, as do those without an id.
    Rows that repeat an id are one document and stay or go together.
    """
    groups = near_duplicates(documents)
    repeats = stored(documents.sparkSession, groups.filter("id > component_id").select(F.col("id").alias("_id"))
                     .distinct(), "repeats")
    return documents.join(repeats, documents["doc_id"] == repeats["_id"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles; ``kept`` marks the one to keep of each group."""
    groups = near_duplicates(load(spark, data_dir, "documents"), words_per_shingle=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
