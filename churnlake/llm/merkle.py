"""A hash tree over a dataset: one digest that stands for all rows, and for each row a short proof that it is part.

Rows are the leaves of one tree for each group (``source``), in the order of their
keys. Sixteen consecutive nodes have a parent: the SHA-256 of their digests. The
groups' roots form a last tree in the same way, whose root stands for the dataset.

A parent keeps a copy of its hash state before each child. To check a changed row,
hashing resumes from the copy before the row's node and takes in the new digest and
the siblings to its right only; those to its left are in the state already.

Trees are cut into chunks of 16 ** ``levels`` leaves, each of which fits into one task
however large its group is. Chunks' roots are the leaves of the next tier, up to
one node for each group. The way from a chunk's root to the top is then handed down
to the chunk, as 16 digests for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.stored import stored
from churnlake.plans.inputs import load

FAN = 16
DIGEST = 64
LEVELS = 3
#: Leaves that one task takes, in whole chunks; they need about 20 microseconds each.
LEAVES_A_TASK = 1 << 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_NODES = "tree string, place long, size long, digest string"
_TRAIL = "trail array<struct<slot: int, digests: string>>, subroot string, root string"


class Parent:
    """A node above up to 16 others, with a copy of the hash state before each of them."""

    def __init__(self, digests: bytes) -> None:
        self.digests = digests
        self.states = []
        state = hashlib.sha256()
        for start in range(0, len(digests), DIGEST):
            self.states.append(state.copy())
            state.update(digests[start:start + DIGEST])
        self.digest = state.hexdigest().encode()

    def left_of(self, slot: int) -> bytes:
        return self.digests[:slot * DIGEST]

    def right_of(self, slot: int) -> bytes:
        return self.digests[(slot + 1) * DIGEST:]

    def folded(self, slot: int, digest: bytes) -> bytes:
        """This node's digest with another one in ``slot``."""
        state = self.states[slot].copy()
        state.update(digest)
        state.update(self.right_of(slot))
        return state.hexdigest().encode()


def _grown(digests: list[str], size: int, levels: int) -> tuple[list[list[Parent]], bytes]:
    """The parents of a chunk's nodes, level by level, and its root.

    A tree of ``size`` nodes has as many levels as it takes to leave one; all its chunks have
    the same number of them, ``levels`` at most, also a last chunk with a single node.
    """
    nodes = [digest.encode() for digest in digests]
    grown = []
    while size > 1 and len(grown) < levels:
        parents = [Parent(b"".join(nodes[start:start + FAN])) for start in range(0, len(nodes), FAN)]
        grown.append(parents)
        nodes = [parent.digest for parent in parents]
        size = -(-size // FAN)
    return grown, nodes[0]


def _steps(grown: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents above the node at ``place`` of a chunk, and which of their children leads there."""
    for parents in grown:
        place, slot = divmod(place, FAN)
        yield parents[place], slot


def _by_chunk(nodes: DataFrame, levels: int, tasks: int) -> DataFrame:
    chunk = F.floor(F.col("place") / FAN ** levels).cast("long")
    return nodes.withColumn("chunk", chunk).repartition(tasks, "tree", "chunk")


def _chunk_roots(nodes: DataFrame, levels: int, tasks: int) -> DataFrame:
    """The nodes of the next tier: the roots of all chunks, in the same layout."""
    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        _, digest = _grown(table["digest"].to_pylist(), size, levels)
        return pa.table({"tree": table["tree"][:1], "place": table["chunk"][:1].cast(pa.int64()),
                         "size": pa.array([-(-size // FAN ** levels)], pa.int64()), "digest": [digest.decode()]})

    chunked = _by_chunk(nodes.select("tree", "place", "size", "digest"), levels, tasks)
    return chunked.groupBy("tree", "chunk").applyInArrow(root, _NODES)


def _tiers(nodes: DataFrame, rows: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """``nodes`` and the chunk roots above them, tier by tier, and at last one node for each tree."""
    spark, tiers = nodes.sparkSession, [nodes]
    while True:
        top = stored(spark, _chunk_roots(tiers[-1], levels, _tasks(rows)), "tree_tier")
        if not top.filter("size > 1").head(1):
            return tiers, top
        tiers.append(top)
        rows = -(-rows // FAN ** levels)


def _tasks(rows: int) -> int:
    return max(1, -(-rows // LEAVES_A_TASK))


def _trails(nodes: DataFrame, above: DataFrame, levels: int, tasks: int) -> DataFrame:
    """The way from each of ``nodes`` to the top, given that of its chunk's root."""
    def trail(table: pa.Table, chunk: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        grown, _ = _grown(table["digest"].to_pylist(), table["size"][0].as_py(), levels)
        onwards = chunk["trail"][0].as_py()
        trails = [[{"slot": slot, "digests": parent.digests.decode()} for parent, slot in _steps(grown, place)] + onwards
                  for place in range(len(table))]
        return pa.table({"tree": table["tree"], "place": table["place"],
                         "trail": pa.array(trails, chunk.schema.field("trail").type),
                         "subroot": pa.array([chunk["subroot"][0].as_py()] * len(table), pa.string()),
                         "root": pa.array([chunk["root"][0].as_py()] * len(table), pa.string())})

    return (_by_chunk(nodes, levels, tasks).groupBy("tree", "chunk")
            .cogroup(above.withColumnRenamed("place", "chunk").repartition(tasks, "tree", "chunk").groupBy("tree", "chunk"))
            .applyInArrow(trail, f"tree string, place long, {_TRAIL}"))


def _proofs(leaves: DataFrame, above: DataFrame, levels: int, tasks: int) -> DataFrame:
    """Proof and folded root of each leaf, given the way from its chunk's root to the top."""
    def prove(table: pa.Table, chunk: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests = table["digest"].to_pylist()
        grown, _ = _grown(digests, table["size"][0].as_py(), levels)
        onwards = [(Parent(step["digests"].encode()), step["slot"]) for step in chunk["trail"][0].as_py()]
        proofs, folded = [], []
        for place, (digest, changed) in enumerate(zip(digests, table["changed"].to_pylist())):
            node, proof = (digest if changed is None else changed).encode(), hashlib.sha256()
            for parent, slot in [*_steps(grown, place), *onwards]:
                proof.update(parent.left_of(slot))
                proof.update(parent.right_of(slot))
                node = parent.folded(slot, node)
            proofs.append(proof.hexdigest())
            folded.append(node.decode())
        root = chunk["root"][0].as_py()
        return pa.table({"key": table["key"], "leaf": table["digest"],
                         "subroot": pa.array([chunk["subroot"][0].as_py()] * len(table), pa.string()),
                         "root": pa.array([root] * len(table), pa.string()), "proof_sha256": proofs,
                         "folded_root": folded, "verified": [one == root for one in folded]})

    return (_by_chunk(leaves, levels, tasks).groupBy("tree", "chunk")
            .cogroup(above.withColumnRenamed("place", "chunk").repartition(tasks, "tree", "chunk").groupBy("tree", "chunk"))
            .applyInArrow(prove, "key long, leaf string, subroot string, root string, proof_sha256 string, "
                                 "folded_root string, verified boolean"))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, each row's number in its ``tree`` by ``order`` from 0, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks, so a large tree spans several of them, and only the
    rows that each task has of each tree are counted. The sorted rows are written first:
    their partitions must not change between counting and numbering.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = ["tree", *order]
    rows = stored(spark, rows.repartitionByRange(tasks, *by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "tree_leaves")
    of_tree = Window.partitionBy("tree")
    runs = (rows.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
            .select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), F.sum("rows").over(of_tree).alias("size"),
                    (F.sum("rows").over(of_tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift")))
    return (rows.join(runs, rows["tree"].eqNullSafe(runs["_tree"]) & (rows["part"] == runs["_part"]))
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "_tree", "_part", "shift"))


def proven(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the trees over ``leaves`` and check each leaf, or what it was changed to, against the root.

    ``leaves`` has ``tree`` (string; null is a tree of its own), ``key`` (long), ``digest`` (hexadecimal
    SHA-256) and ``changed`` (the digest to check in its place; null: the same). Leaves stand by key, nulls
    first, and equal keys by digest; repeated rows are leaves of their own. Returns one row for each leaf:
    ``key``, ``leaf``, ``subroot`` of its tree, ``root`` of all, ``proof_sha256`` (the SHA-256 of all siblings on
    the way to the root), ``folded_root`` and ``verified``. Without leaves there are no rows.
    """
    spark = leaves.sparkSession
    leaves = stored(spark, _placed(leaves, ["key", "digest"]), "tree_leaves")
    rows = leaves.count()
    tiers, subroots = _tiers(leaves, rows, levels)
    # The trees' roots, by the trees' names, are the leaves of the last tree. Its only group has no name.
    names = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("digest"))
    names = stored(spark, _placed(names, ["name"]), "subroots")
    trees = names.count()
    last_tiers, root = _tiers(names, trees, levels)
    above = root.select("tree", "place", F.expr("CAST(array() AS array<struct<slot: int, digests: string>>)").alias("trail"),
                        F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(last_tiers):
        above = _trails(tier.select("tree", "place", "size", "digest"), above, levels, _tasks(trees))
    named = names.select(F.col("place").alias("_place"), F.col("name"), F.col("digest").alias("subroot"))
    above = above.drop("subroot").join(named, F.col("place") == F.col("_place")).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "trail", "subroot", "root")
    for tier in reversed(tiers[1:]):
        above = _trails(tier, above, levels, _tasks(rows))
    return _proofs(leaves, above, levels, _tasks(rows))


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and itself, and ``-`` for null."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(column) for column in columns]), 256)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, proof and check of every document against the root of all, with a fifth of the texts lower-cased.

    The lower-cased ones stand for a damaged copy of the dataset; ``verified`` tells which
    documents of that copy still are what the root stands for.
    """
    columns = [F.col(name) for name in COLUMNS]
    lowered = [*columns[:-1], F.translate("text", CAPITALS, CAPITALS.lower())]
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = load(spark, data_dir, "documents").select(
        F.col("source").alias("tree"), F.col("doc_id").cast("long").alias("key"), row_digest(columns).alias("digest"),
        F.when(altered, row_digest(lowered)).alias("changed"))
    return proven(leaves).withColumnRenamed("key", "doc_id")
