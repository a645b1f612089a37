"""Number the rows of each group without a gap, with no group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def numbered(rows: DataFrame, group: list[str], order: list[str], spread: Column, name: str,
             parts: int = PARTS) -> DataFrame:
    """Add column ``name``: 0, 1, 2 ... within each ``group`` (nulls are a group), going by ``order``.

    Rows equal in ``group`` and ``order`` are dealt into ``parts`` cells by the hash
    ``spread``. Cells are counted first; a row's number is the count of all earlier
    cells of its group plus its place within its cell, so only a cell, never a
    group, has to fit into one task. ``order`` should have few distinct values, as
    the counts of a group's cells are summed in one task.
    """
    rows = rows.withColumn("_part", F.pmod(spread, F.lit(parts))).withColumn("_tie", spread)
    cell = [*group, *order, "_part"]
    earlier = (Window.partitionBy(*group).orderBy(*order, "_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy(*cell).agg(F.count("*").alias("_rows"))
    counts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in cell],
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"))
    same_cell = None
    for column in cell:
        equal = F.col(column).eqNullSafe(F.col(f"_of_{column}"))
        same_cell = equal if same_cell is None else same_cell & equal
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*cell).orderBy("_tie")) - 1)
    return (placed.join(counts, same_cell).withColumn(name, F.col("_earlier") + F.col("_place"))
            .select(*[c for c in rows.columns if c not in ("_part", "_tie", name)], name))
