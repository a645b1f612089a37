"""Bloom filters of 64-bit values: a fixed number of bits that tasks use to drop most rows before a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.words import mix

FILTER_BITS = 1 << 23
_PROBES = 3


def _positions(values: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each value, one row for each probe."""
    return np.stack([mix(values + np.uint64(probe)) % np.uint64(bits) for probe in range(1, _PROBES + 1)])


def filter_of(values: DataFrame, bits: int = FILTER_BITS) -> Broadcast[np.ndarray]:
    """A filter of the values in the only column, a long, of ``values``.

    At most ``bits`` / 8 rows reach the driver, whatever the table's size. The more
    values there are for these bits, the more others pass by chance; the join after
    the filter stays right.
    """
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _positions(batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(found).view(np.int64))], ["bit"])

    byte = F.call_function("shiftright", "bit", F.lit(3)).alias("byte")
    filled = (values.mapInArrow(positions, "bit long").groupBy(byte)
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))).alias("value"))
              .toPandas())
    known = np.zeros(bits // 8, dtype=np.uint8)
    known[filled["byte"].to_numpy(dtype=np.int64)] = filled["value"].to_numpy(dtype=np.uint8)
    return values.sparkSession.sparkContext.broadcast(known)


def may_hold(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``values`` may be in the filter; those that are in it always pass."""
    found = _positions(values, len(known) * 8)
    return ((known[found >> np.uint64(3)] >> (found & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
