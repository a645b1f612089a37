"""A quality classifier for texts: naive Bayes features in a support vector machine (Wang and Manning, ACL 2012).

A text's features are the n-grams that it holds, each counted once: runs of one to three
bytes, and runs of one to three words by their shape. Each feature is scaled by how much
more often good texts hold it than bad ones do, as a logarithm of the ratio. A linear model
with hinge loss is then fitted by dual coordinate descent (Hsieh et al., ICML 2008), and a
sigmoid turns its margin into a probability.

A shape has one sign for each run of capitals, other letters or digits, and keeps other
characters once. A word that repeats the one before it has a shape of its own. So text of
a kind can be told by its looks, whatever its words and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.stored import stored
from churnlake.llm.words import SPACED, mix, run_hashes, split_words
from churnlake.plans.inputs import load

FEATURES = 1 << 18
LONGEST = 3
#: Labelled texts that the model is fitted on, at most: those with the smallest hashes of their ids.
MAX_TRAINING = 6000
#: One in so many of them sets the sigmoid instead of the model.
SIGMOID_SHARE = 5
PENALTY = 1.0
MAX_EPOCHS = 30
TOLERANCE = 0.01
_BLOCK = 1 << 18

_CAPITAL, _LETTER, _DIGIT, _REPEAT = 1, 2, 3, 0x5F3759DF
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A"):ord("Z") + 1] = _CAPITAL
_SHAPE[ord("a"):ord("z") + 1] = _LETTER
_SHAPE[0x80:] = _LETTER
_SHAPE[ord("0"):ord("9") + 1] = _DIGIT


def _word_shapes(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each word's shape, given the text's bytes and the hashes of its words."""
    shape = _SHAPE[data]
    keep = np.ones(len(shape), dtype=bool)
    keep[1:] = (shape[1:] != shape[:-1]) | ~SPACED[data[1:]]
    shapes = split_words(shape[keep].tobytes().decode("ascii"), SPACED).hashes.copy()
    shapes[1:][words[1:] == words[:-1]] = _REPEAT
    return shapes


def text_features(text: str | None) -> np.ndarray:
    """Numbers of the features that a text has, ascending; none for null or empty texts."""
    has = np.zeros(FEATURES, dtype=bool)
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    for start in range(0, len(data), _BLOCK):
        run = data[start:start + _BLOCK + LONGEST - 1].astype(np.uint64)
        for length in range(1, LONGEST + 1):
            gram = np.full(max(0, len(run) - length + 1), length, dtype=np.uint64)
            for offset in range(length):
                gram = (gram << np.uint64(8)) | run[offset:offset + len(gram)]
            has[mix(gram) % np.uint64(FEATURES)] = True
    if len(data):
        shapes = _word_shapes(data, split_words(text, SPACED).hashes)
        for length in range(1, LONGEST + 1):
            has[run_hashes(shapes, length) % np.uint64(FEATURES)] = True
    return np.flatnonzero(has)


@dataclass
class Classifier:
    """Weights of the features and the intercept of the margin, with the slope and offset of its sigmoid."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def score(self, features: np.ndarray, scales: np.ndarray) -> float:
        """How likely a text with these features is good. ``scales`` are the squares of the features' ratios."""
        length = np.sqrt(scales[features].sum()) or 1.0
        margin = self.weights[features].sum() / length + self.intercept
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature the logarithm of its share among good texts over that among bad ones, from counts plus 1."""
    shares = []
    for side in (good, ~good):
        counts = np.ones(FEATURES)
        for row in np.flatnonzero(side):
            counts[rows[row]] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def hinge_model(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least hinge loss, by dual coordinate descent."""
    sides = np.where(good, 1.0, -1.0)
    values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1.0) for row in rows]
    sizes = np.array([value @ value + 1 for value in values])
    weights, intercept, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        farthest = 0.0
        for at in draw.permutation(len(rows)):
            row, value, side = rows[at], values[at], sides[at]
            slope = side * (weights[row] @ value + intercept) - 1
            moved = min(max(dual[at] - slope / sizes[at], 0.0), PENALTY) - dual[at]
            if moved:
                dual[at] += moved
                weights[row] += moved * side * value
                intercept += moved * side
                farthest = max(farthest, abs(moved))
        if farthest < TOLERANCE:
            break
    return weights, float(intercept)


def sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability by margin (Platt, 1999), by Newton's method.

    Targets are a little inside 0 and 1, so that margins that part the sides fully still give a finite slope.
    """
    count, bad = good.sum(), (~good).sum()
    target = np.where(good, (count + 1) / (count + 2), 1 / (bad + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.array([0.0, np.log((count + 1) / (bad + 1))])

    def loss(at: np.ndarray) -> float:
        return float((np.logaddexp(0, inputs @ at) - target * (inputs @ at)).sum())

    for _ in range(100):
        chance = 1 / (1 + np.exp(-(inputs @ line)))
        slope = inputs.T @ (chance - target)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-9 * np.eye(2)
        step, size = np.linalg.solve(bend, slope), 1.0
        while loss(line - size * step) > loss(line) and size > 1e-6:
            size /= 2
        line = line - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> tuple[Classifier, np.ndarray]:
    """The model and the squares of its features' ratios. With one side only, all texts score that side's share."""
    for_line = np.arange(len(rows)) % SIGMOID_SHARE == SIGMOID_SHARE - 1
    for_model = [row for row, aside in zip(rows, for_line) if not aside]
    sides = good[~for_line]
    if not sides.any() or sides.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return Classifier(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share)))), np.zeros(FEATURES)
    ratios = log_count_ratios(for_model, sides)
    weights, intercept = hinge_model(for_model, ratios, sides)
    model, scales = Classifier(weights * ratios, intercept, 1.0, 0.0), np.square(ratios)
    aside = [row for row, one in zip(rows, for_line) if one]
    margins = np.array([model.weights[row].sum() / (np.sqrt(scales[row].sum()) or 1.0) + intercept for row in aside])
    model.slope, model.offset = sigmoid(margins, good[for_line])
    return model, scales


def trained(labelled: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """Fit on ``labelled`` (``doc_id``, ``text``, boolean ``good``) and return the model as a table of one row.

    One task fits the model on at most ``max_training`` texts, which have been chosen by the hashes of
    their ids, so their number doesn't grow with the table.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows, good = [], [], []
        for batch in batches:
            keys += batch.column("key").to_pylist()
            good += batch.column("good").to_pylist()
            rows += [text_features(text.as_py()).astype(np.int32) for text in batch.column("text")]
        order = np.argsort(np.array(keys, dtype=np.int64), kind="stable")
        model, scales = fit([rows[at] for at in order], np.array(good, dtype=bool)[order])
        yield pa.RecordBatch.from_pydict({
            "weights": [model.weights.tobytes()], "scales": [scales.tobytes()], "intercept": [model.intercept],
            "slope": [model.slope], "offset": [model.offset]})

    sample = labelled.select(F.xxhash64("doc_id").alias("key"), "text", "good").orderBy("key", "text").limit(max_training)
    return sample.repartition(1).mapInArrow(
        learn, "weights binary, scales binary, intercept double, slope double, offset double")


def labelled_texts(documents: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """Texts with a label ``quality`` of 0 or 1, for training: those with the smallest hashes of their ids.

    Ids with both labels are left out. The labels are cut to ``max_training`` ids before any text moves.
    """
    agreed = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).filter("low = high"))
    chosen = agreed.join(documents.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_training)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", (F.col("low") == 1).alias("good"))


def scored(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score`` to ``texts`` (``doc_id``, ``text``): from 0 to 1, higher where a good text is likelier.

    Null and empty texts have no features and score what the intercept gives. An empty ``model``, fitted
    without any label, scores every text 0.5.
    """
    row = model.first()
    arrays = [np.frombuffer(row[name]) if row else np.zeros(FEATURES) for name in ("weights", "scales")]
    intercept, slope, offset = (row["intercept"], row["slope"], row["offset"]) if row else (0.0, 0.0, 0.0)
    shared = texts.sparkSession.sparkContext.broadcast(arrays)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, scales = shared.value
        classifier = Classifier(weights, intercept, slope, offset)
        for batch in batches:
            scores = [classifier.score(text_features(text.as_py()), scales) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double")


def document_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, from a model that never saw a label of the held-out quarter."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")

    def held_out():
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))

    model = stored(spark, trained(labelled_texts(documents, labels.filter(~held_out()))), "quality_model")
    return scored(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
