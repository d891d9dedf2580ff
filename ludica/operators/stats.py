"""Distribution statistics and column profiles as single aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe(values: Column, quantiles=(0.25, 0.5, 0.75)) -> list[Column]:
    """count, mean, sample deviation, min, exact interpolated quantiles and max of one column.

    ``percentile`` keeps a count per distinct value and merges partial buffers, so its state is bounded by
    the number of distinct values, not by the number of rows.
    """
    q = F.percentile(values, list(quantiles))
    cols = [F.count(values).alias("count"), F.avg(values).alias("mean"),
            F.stddev_samp(values).alias("std"), F.min(values).alias("min")]
    cols += [q[i].alias(f"q{int(p * 100)}") for i, p in enumerate(quantiles)]
    cols.append(F.max(values).alias("max"))
    return cols


def sample_skewness(values: Column) -> Column:
    """Adjusted Fisher-Pearson skewness: sqrt(n (n - 1)) / (n - 2) * m3 / m2^1.5; null if n < 3 or m2 = 0."""
    n = F.count(values)
    biased = F.skewness(values)
    adjusted = biased * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n >= 3) & (F.var_pop(values) > 0), adjusted)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, lower-case type, non-null count, row count.

    A single aggregate pass counts every column at once; the result is unpivoted into rows.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{i}").alias("non_null"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))
