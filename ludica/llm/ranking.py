"""Ranks inside groups of any size: no group ever meets in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(rows: DataFrame, group: list[str], part: Column, order: list, size: str | None = None) -> DataFrame:
    """``rows`` with _rank, counted from 0 inside each group of the (never null) ``group`` columns.

    With a column ``size``, _rank is the sum of the sizes of all rows before, instead of their number.

    ``part`` splits a group into parts; ranks follow the parts in ascending order and ``order`` inside a
    part. Only the parts' sizes are summed over the group, so ``part`` must spread a large group well.
    ``rows`` is read twice and should be a written table.
    """
    rows = rows.withColumn("_part", part)
    count = F.count(F.lit(1)) if size is None else F.sum(size)
    keys = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*keys).agg(count.alias("_n"))
             .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    # Rows that come from a join by group lie together, and would be sorted like that if not dealt out by part.
    in_part = Window.partitionBy(*keys).orderBy(*order)
    earlier = (F.row_number().over(in_part) - 1 if size is None else
               F.sum(size).over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
    numbered = rows.repartition(*keys).withColumn("_rank", earlier)
    return (numbered.join(parts, keys).withColumn("_rank", F.col("_rank") + F.col("_before"))
            .drop("_part", "_before"))
