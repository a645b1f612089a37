"""Whiten embeddings: their coordinates along the directions of greatest variance, each scaled to variance 1.

The directions are the right singular vectors of the centred vectors X, found by
Golub-Kahan-Lanczos bidiagonalisation (Golub and Kahan, 1965): products Xv and X'u
take turns and turn X into a small bidiagonal matrix, whose singular values and
vectors give the components and their deviations. Each vector is made orthogonal to
all earlier ones again.

The vectors u are as long as the table, but each is X times a short vector w. So only w
is kept: a task computes its part of u = Xw, multiplies it by its own rows, and returns
one sum as long as an embedding. One pass over the rows makes one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.stored import stored
from churnlake.plans.inputs import load

SCALE = 256
COMPONENTS = 4
#: Rows of a block: few enough for a task, many enough for fast products.
BLOCK = 8192
EPSILON = float(np.finfo(np.float64).eps)

_SUMS = "sums binary"


@dataclass
class Whitening:
    """What turns a vector into whitened coordinates: ``directions`` has a column for each component."""

    vectors: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.vectors

    def coordinates(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Exact sums of squares of ``vectors * row - sums``; -1 where one doesn't fit into 64 bits.

        Products wrap around at 2 ** 64, which leaves a final sum below 2 ** 63 exact.
        """
        with np.errstate(over="ignore"):
            off = np.int64(self.vectors) * rows - self.sums
            exact = (off * off).sum(axis=1)
        size = np.square(float(self.vectors) * rows.astype(np.float64) - self.sums).sum(axis=1)
        return np.where(size < 2.0 ** 62.9, exact, -1)


def on_grid(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add ``x``, the entries in steps of 1/256 as whole numbers, and drop rows with a missing or non-finite entry."""
    entries = F.col(vector)
    usable = entries.isNotNull() & F.forall(entries, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return embeddings.filter(usable).withColumn(
        "x", F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers as a matrix; rows shorter than ``width`` end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(lengths), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def _blocks(distinct: DataFrame, width: int) -> DataFrame:
    """The distinct vectors as blocks of whole numbers, in the narrowest type that holds each block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = _matrix(batch.slice(start, BLOCK).column(0), width)
                kind = np.result_type(np.min_scalar_type(rows.min()), np.min_scalar_type(rows.max()), np.int8)
                kind = kind if kind.kind == "i" else np.dtype(np.int64)
                yield pa.RecordBatch.from_pydict({"kind": [kind.str], "rows": [rows.astype(kind).tobytes()]})

    return distinct.mapInArrow(pack, "kind string, rows binary")


def _each_block(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for kind, rows in zip(batch.column("kind").to_pylist(), batch.column("rows")):
            yield np.frombuffer(rows.as_buffer(), dtype=kind).reshape(-1, width)


def _summed(blocks: DataFrame, width: int, kind: type, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks; every task returns one vector."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in _each_block(batches, width):
            one = part(rows)
            total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.astype(kind).tobytes()]})

    parts = blocks.mapInArrow(add, _SUMS).toArrow().column("sums").to_pylist()
    return np.sum([np.frombuffer(part, dtype=kind) for part in parts], axis=0)


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``others`` (unit, orthogonal); done twice to lose no digits."""
    for _ in range(2 if others else 0):
        basis = np.array(others)
        vector = vector - basis.T @ (basis @ vector)
    return vector


def _components(product: Callable[[np.ndarray], np.ndarray], width: int, total: float,
                wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of X, as columns, and their squared singular values.

    ``product`` gives X'Xw; ``total`` is the sum of all squared singular values. Steps end once
    the wanted vectors stand to double precision and what the steps haven't seen yet is
    too small to hide another one, at the latest after ``width`` steps.
    """
    draw = np.random.default_rng(0)
    right, short, short_products = [], [], []  # v; w with u = Xw; X'u
    bidiagonal = np.zeros((width, width))
    v, beta = draw.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    for step in range(width):
        # u = Xv - beta * previous u, orthogonal to all earlier ones.
        w = v - beta * short[-1] if beta else v
        back = product(w)
        for _ in range(2 if short else 0):
            along = np.array(short_products) @ w
            w, back = w - np.array(short).T @ along, back - np.array(short_products).T @ along
        alpha = float(np.sqrt(max(w @ back, 0.0)))
        right.append(v)
        if alpha <= width * EPSILON * np.sqrt(total):
            # v adds no variance: nothing is left but directions like it.
            alpha, w, back = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, back = w / alpha, back / alpha
        short.append(w)
        short_products.append(back)
        bidiagonal[step, step] = alpha
        # The next v = X'u - alpha * v, orthogonal to all earlier ones; any other such vector if none is left.
        rest = _orthogonal(back - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        known = bidiagonal[:step + 1, :step + 1]
        left, sizes, mixed = np.linalg.svd(known)
        unseen = total - float(np.square(known).sum())
        if step + 1 >= min(wanted, width) and step + 1 < width:
            errors = beta * np.abs(left[-1, :wanted])
            if (errors <= EPSILON * sizes[0]).all() and unseen < sizes[wanted - 1] ** 2 / 2:
                break
        if step + 1 == width:
            break
        if beta <= width * EPSILON * np.sqrt(total):
            beta, rest = 0.0, _orthogonal(draw.standard_normal(width), right)
        v = rest / np.linalg.norm(rest)
        bidiagonal[step, step + 1] = beta
    directions = np.array(right).T @ mixed[:wanted].T
    return directions, np.square(sizes[:wanted])


def _identity_error(blocks: DataFrame, width: int, fitted: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity.

    Blocks are centred on their own means before they are multiplied; the parts are then merged pairwise.
    """
    wanted = len(fitted.variances)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_block(batches, width):
            at = fitted.coordinates(rows)
            mean = at.mean(axis=0)
            part = np.concatenate([[len(at)], mean, ((at - mean).T @ (at - mean)).ravel()])
            yield pa.RecordBatch.from_pydict({"sums": [part.tobytes()]})

    count, mean, scatter = 0.0, np.zeros(wanted), np.zeros((wanted, wanted))
    for row in blocks.mapInArrow(spread, _SUMS).toLocalIterator(prefetchPartitions=True):
        part = np.frombuffer(row["sums"])
        n, off = part[0], part[1:wanted + 1] - mean
        scatter = scatter + part[wanted + 1:].reshape(wanted, wanted) + np.outer(off, off) * count * n / (count + n)
        mean, count = mean + off * n / (count + n), count + n
    return float(np.abs(scatter / count - np.eye(wanted)).max())


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct ``x`` of ``vectors`` once; None where there is no variance.

    ``x`` is an array of whole numbers. Shorter arrays count as ending in zeros. There are as
    many components as wanted, or as the vectors have directions with any variance.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    full = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    blocks = stored(spark, _blocks(vectors.select(full.alias("x")).distinct(), width), "vector_blocks").persist()
    try:
        sums = _summed(blocks, width, np.int64, lambda rows: np.append(rows.sum(axis=0, dtype=np.int64), len(rows)))
        fitted = Whitening(int(sums[-1]), sums[:-1], np.zeros((width, 0)), np.zeros(0), 0.0)
        mean = fitted.mean
        total = float(_summed(blocks, width, np.float64, lambda rows: np.array([np.square(rows - mean).sum()]))[0])
        if total <= 0:
            return None

        def product(short: np.ndarray) -> np.ndarray:
            def both(rows: np.ndarray) -> np.ndarray:
                centred = rows - mean
                return (centred @ short) @ centred

            return _summed(blocks, width, np.float64, both)

        directions, squares = _components(product, width, total, min(components, width))
        some = squares > (width * EPSILON) ** 2 * total
        signs = np.where(directions[np.abs(directions).argmax(axis=0), range(directions.shape[1])] < 0, -1.0, 1.0)
        fitted.directions, fitted.variances = (directions * signs)[:, some], squares[some] / fitted.vectors
        fitted.total_variance = total / fitted.vectors
        fitted.identity_error = _identity_error(blocks, width, fitted)
        return fitted
    finally:
        blocks.unpersist()


def whitened(vectors: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """One row for each row of ``vectors`` and component.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    wanted, width = len(fitted.variances), len(fitted.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            deviations = np.repeat(fitted.deviations(rows), wanted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), wanted))),
                 pa.array(np.tile(np.arange(1, wanted + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(deviations), fitted.vectors, dtype=np.int64)),
                 pa.array(deviations, mask=deviations < 0), pa.array(fitted.coordinates(rows).ravel()),
                 pa.array(np.tile(fitted.variances / fitted.total_variance, len(rows))),
                 pa.array(np.full(len(deviations), fitted.identity_error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col(key).cast("long"), "x").mapInArrow(
        project, f"`{key}` long, component int, n long, deviation long, whitened double, explained double, "
                 "identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's coordinates along the four directions of greatest variance, scaled to variance 1."""
    vectors = on_grid(load(spark, data_dir, "embeddings")).select("vec_id", "x")
    fitted = fit_whitening(vectors)
    if fitted is None:
        fitted = Whitening(1, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 1.0)
        vectors = vectors.limit(0)
    return whitened(vectors, fitted)
