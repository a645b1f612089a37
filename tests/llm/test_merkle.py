import hashlib
import zlib

import pytest

from churnlake.llm.merkle import document_proofs, proven
from tests.llm.made_up import LOWER

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, size string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(nodes, place):
    """The root above ``nodes`` and the siblings on the way from ``place`` to it, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], []
    runs = [nodes[at:at + 16] for at in range(0, len(nodes), 16)]
    run = runs[place // 16]
    root, more = climbed([sha(*one) for one in runs], place // 16)
    return root, [*run[:place % 16], *run[place % 16 + 1:], *more]


def expected(trees):
    """Results by brute force: for each leaf its key, digest, subroot, root, proof, folded root and verdict."""
    def roots(of):
        names = sorted(of, key=lambda name: (name is not None, (name or "").encode()))
        subroots = [climbed([digest for _, digest, _ in of[name]], 0)[0] for name in names]
        return names, subroots

    names, subroots = roots(trees)
    rows = []
    for at, name in enumerate(names):
        leaves = trees[name]
        for place, (key, digest, changed) in enumerate(leaves):
            subroot, below = climbed([leaf for _, leaf, _ in leaves], place)
            root, above = climbed(subroots, at)
            altered = [leaf for _, leaf, _ in leaves]
            altered[place] = changed or digest
            others = list(subroots)
            others[at] = climbed(altered, 0)[0]
            folded = climbed(others, 0)[0]
            rows.append((key, digest, subroot, root, sha(*below, *above), folded, folded == root))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_plain_recursion(spark, levels):
    sizes = {None: 1, "": 16, "a": 17, "hot": 700, "é": 257, "z": 2, **{f"s{n}": 1 for n in range(14)}}
    trees = {name: [(key, sha(str(name), str(key)), sha("other") if key % 3 == 0 else None) for key in range(size)]
             for name, size in sizes.items()}
    rows = [(name, *leaf) for name, leaves in trees.items() for leaf in leaves]
    leaves = spark.createDataFrame(rows, "tree string, key long, digest string, changed string").repartition(5)
    assert sorted(map(tuple, proven(leaves, levels).collect()), key=repr) == expected(trees)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, tmp_path):
    rows = [(1, "a", None, 3, "Abc", "x", "y"), (5, "a", "en", None, None, "x", "y"), (5, "a", "en", None, None, "x", "y"),
            (None, None, None, None, "É-", None, None), (7, None, "de", 0, "", None, None),
            *[(n, "b", "en", 1, f"Text {n}" * (n % 7), None, None) for n in range(10, 60)], (60, "b", "fr", 9, "Ü x " * 50_000, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    def digest(row):
        return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))

    trees = {}
    for doc_id, source, lang, n_chars, text, *_ in rows:
        changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        lowered = text.translate(LOWER) if text else text
        leaf = digest((doc_id, source, lang, n_chars, text))
        trees.setdefault(source, []).append((doc_id, leaf, digest((doc_id, source, lang, n_chars, lowered)) if changed else None))
    for leaves in trees.values():
        leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
    got = document_proofs(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(trees)
    assert not all(row["verified"] for row in got.collect())


def test_no_rows(spark):
    assert proven(spark.createDataFrame([], "tree string, key long, digest string, changed string")).collect() == []
