import itertools
import random
import zlib

import numpy as np

from churnlake.llm.quality_classifier import (document_scores, fit, hinge_model, labelled_texts, log_count_ratios,
                                              text_features, trained)
from tests.llm.made_up import COLUMNS, sentence

CLASHING = ("en", "s", 1, "size", "shard", "kept")


def written(spark, folder, texts, labels):
    spark.createDataFrame([(key, text, *CLASHING) for key, text in texts], COLUMNS).repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return document_scores(spark, str(folder))


def junk(seed):
    """Made-up junk: words repeated over and over, or broken up by signs."""
    draw = random.Random(seed)
    if seed % 2:
        return " | ".join(sentence(seed, 40).split())
    return " ".join(word for word in sentence(seed, 6).split() for _ in range(draw.randrange(5, 30)))


def test_tells_held_out_junk_from_text(spark, tmp_path):
    texts = [(key, junk(key) if key % 5 == 0 else sentence(key, 5 + key % 200 if key % 7 else 4000))
             for key in range(1200)]
    odd = [(5000, None), (5001, ""), (5002, sentence(3, 20_000)), *[(5003, "w12 w7 w31 w2 w9 w11")] * 2, (5004, "퟿ \U0001f600 é")]
    got = written(spark, tmp_path, texts + odd, [(key, int(key % 5 > 0), 0) for key, _ in texts]).collect()
    assert len(got) == len(texts) + len(odd) and all(0 <= row["score"] <= 1 for row in got)
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in got)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in got)
    judged = [row for row in got if row["held_out"] and row["doc_id"] < 5000]
    right = [row["predicted"] == (row["doc_id"] % 5 > 0) for row in judged]
    assert len(judged) > 200 and np.mean(right) > 0.98
    assert {(row["doc_id"], row["predicted"]) for row in got if row["doc_id"] in (5002, 5003)} == {(5002, 1), (5003, 1)}


def test_held_out_labels_change_nothing(spark, tmp_path):
    texts = [(key, junk(key) if key % 3 == 0 else sentence(key)) for key in range(120)]
    labels = [(key, int(key % 3 > 0), 0) for key, _ in texts]
    turned = [(key, 1 - label if zlib.crc32(str(key).encode()) % 4 == 2 else label, 1) for key, label, _ in labels]
    first, second = (sorted(written(spark, tmp_path / name, texts, some).collect())
                     for name, some in (("first", labels), ("second", turned)))
    assert first == second


def test_without_two_kinds_of_labels_all_texts_score_alike(spark, tmp_path):
    for name, labels in (("none", []), ("null", [(1, None, None)]), ("good", [(key, 1, 0) for key in range(40)])):
        got = written(spark, tmp_path / name, [(key, sentence(key)) for key in range(40)], labels).collect()
        assert len({row["score"] for row in got}) == 1 and len(got) == 40
    assert written(spark, tmp_path / "empty", [], labels).collect() == []


def test_contradicting_labels_are_left_out_and_the_bound_holds(spark):
    documents = spark.createDataFrame([(key, f"text {key}") for key in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 1), (99, 1), *[(key, 1) for key in range(2, 30)]],
                                   "doc_id long, quality int")
    assert {row["doc_id"] for row in labelled_texts(documents, labels).collect()} == set(range(2, 30))
    assert labelled_texts(documents, labels, 7).count() == 7
    assert trained(labelled_texts(documents, labels, 7)).count() == 1


def test_features_equal_plain_ones():
    """Every run of up to three bytes is a feature; repeated words and shapes are told apart."""
    assert set(text_features("abc")) <= set(text_features("xabcx"))
    assert text_features("").size == text_features(None).size == 0
    plain, repeated = text_features("one two one two"), text_features("two two one one")
    assert set(plain) != set(repeated)
    long = "ab c" * 200_000
    assert set(text_features(long)) == set(text_features(long[:4000]))


def test_descent_reaches_the_least_loss():
    """On a few tiny rows no small change of the weights lowers the objective."""
    rows = [np.array(row) for row in ([0, 1], [1, 2], [0, 3], [2, 3], [1], [3])]
    good = np.array([True, True, True, False, True, False])
    ratios = log_count_ratios(rows, good)
    weights, intercept = hinge_model(rows, ratios, good)

    def objective(change):
        w, b = weights[:4] + change[:4], intercept + change[4]
        margins = [ratios[row] @ w[row] / np.linalg.norm(ratios[row]) + b for row in rows]
        return (w @ w + b * b) / 2 + np.maximum(0, 1 - np.where(good, 1, -1) * margins).sum()

    least = objective(np.zeros(5))
    assert all(objective(np.array(change)) > least - 0.01 for change in itertools.product((-0.1, 0, 0.1), repeat=5))
    assert fit([], np.array([], dtype=bool))[0].offset == 0
