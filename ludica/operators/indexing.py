"""Dense, gap-free integer indexes over sorted distinct values, computed without a single-task sort.

Values are range-partitioned and sorted within partitions; each row's position inside its partition comes
from ``monotonically_increasing_id`` (which counts rows per partition), and per-partition offsets come from
a small table with one row per (partition, kind). The layout is written once before it is read twice, so
the range boundaries (drawn from a sample) cannot change between the two reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.sources.storage import materialize

_ROW_BITS = 33


def dense_index(values: DataFrame, kind_col: str, order_cols: list[str], work_path: str,
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``kind_col`` in ascending ``order_cols`` order.

    The order must be total (no two rows of a kind equal in all ``order_cols``). ``work_path`` receives
    the written layout. Output: the input columns plus ``idx``.
    """
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [kind_col, *order_cols]
    laid_out = values.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .select(*values.columns, F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_mid"))
    laid_out = materialize(laid_out, work_path)
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    counts = laid_out.groupBy("_part", kind_col).agg(F.count(F.lit(1)).alias("_n"))
    by_kind = Window.partitionBy(kind_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("_part").orderBy(kind_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", kind_col,
        F.coalesce(F.sum("_n").over(by_kind), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_n").over(in_part), F.lit(0)).alias("_start"))
    # ``offsets`` has one row per (partition, kind): bounded by the partition count, safe to broadcast.
    return laid_out.join(F.broadcast(offsets), ["_part", kind_col]).select(
        *values.columns, (F.col("_before") + local - F.col("_start") + 1).alias("idx"))
