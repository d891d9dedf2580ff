"""A table with one row per key that batches are merged into, in any order and as often as they come.

Rows lie in buckets by key. A batch only reads and rewrites the buckets it touches: their new contents become
the batch's own version of them, and readers take the newest finished version of each bucket. A batch that was
stopped half-way runs again from the versions before it and replaces its own. Older versions stay on disk; whoever runs
the stream may delete those that a newer one of the same bucket has replaced. Large buckets are written in several parts.

The aggregates that combine rows of a key must not depend on order or repeats, like ``max`` and ``min``. Then any
order and any split into batches gives the same table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a bucket that are written together.
PART_ROWS = 250_000


class KeyedTable:
    """``aggregates`` maps each column beside the key to the aggregate that combines the values of a key's rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                 aggregates: dict[str, Callable[[str], Column]], buckets: int = 64):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.aggregates, self.buckets = aggregates, buckets

    def _newest(self, before: int | None) -> dict[int, int]:
        """The newest finished version of each bucket, of those made before batch ``before``."""
        def found(pattern: str) -> list[str]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
            listed = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
            return [status.getPath().toString() for status in listed]

        finished = {int(re.search(r"version=(\d+)/_SUCCESS$", p)[1]) for p in found("version=*/_SUCCESS")}
        newest: dict[int, int] = {}
        for version, bucket in (map(int, re.search(r"version=(\d+)/bucket=(\d+)$", p).groups())
                                for p in found("version=*/bucket=*")):
            if version in finished and (before is None or version < before):
                newest[bucket] = max(version, newest.get(bucket, 0))
        return newest

    def _stored(self, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/version={version}/bucket={bucket}" for bucket, version in versions.items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The table after the last finished batch."""
        return self._stored(self._newest(None))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine ``rows`` with what the table holds for their keys."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        touched = dict(rows.groupBy(bucket).count().collect())  # at most one row per bucket
        stored = self._stored({b: v for b, v in self._newest(batch_id).items() if b in touched})
        all_parts = -(-(sum(touched.values()) + stored.count()) // PART_ROWS)
        part = F.pmod(F.hash(*self.key), F.lit(max(1, -(-all_parts // max(1, len(touched))))))
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), all_parts)
        merged = rows.select(*self.schema.names).unionByName(stored).groupBy(*self.key).agg(
            *[combine(name).alias(name) for name, combine in self.aggregates.items()])
        # A repeated batch replaces its whole version, so that nothing of a stopped attempt stays.
        merged.select(*self.schema.names, bucket.alias("bucket")).repartition(tasks, "bucket", part).write.mode(
            "overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(
            f"{self.path}/version={batch_id}")
