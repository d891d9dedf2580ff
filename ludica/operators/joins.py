"""Layout of inputs for steps that run Python on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_python(df: DataFrame) -> DataFrame:
    """Deal the rows out to all shuffle partitions, so that slow parsing runs on every core.

    The number of partitions comes from the session and not from the data, so no job runs to find it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
