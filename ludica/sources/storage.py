"""Work tables: where jobs write their outputs and lineage cuts.

Jobs write intermediate and result tables as Parquet under the shared folder named by the session's
``spark.checkpoint.dir``. A written table ends the lineage of everything before it, so a lost executor
only recomputes from the last written table, and later stages scan compact columnar files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs never fall back to a local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete each other's files."""
    return f"{checkpoint_root(spark)}/ludica/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Materialise ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, cutting its lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
