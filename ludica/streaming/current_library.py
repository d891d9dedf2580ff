"""Libraries as they are now: one row per user and owned item, kept current while exports stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ludica.plans.reviews import digits_to_long
from ludica.sources.feeds import LIBRARY_EXPORT
from ludica.streaming.keyed_table import KeyedTable

# The smallest of an item's exports counts: the latest, then the longest played, then the first name; nulls last.
EXPORT = T.StructType([
    T.StructField("before", T.LongType()),
    T.StructField("unplayed", T.BooleanType()),
    T.StructField("less_played", T.LongType()),
    T.StructField("unnamed", T.BooleanType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])
ROWS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("id", T.LongType()),
                     T.StructField("export", EXPORT)])


def _table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, path, ROWS, ["user_id", "id"], {"export": F.min}, buckets)


def exported_items(exports: DataFrame) -> DataFrame:
    """Key and ordered export of every row that names an item."""
    return exports.select("user_id", digits_to_long(F.col("item_id")).alias("id"), F.struct(
        (-F.unix_micros("exported_at")).alias("before"),
        F.col("playtime_forever").isNull().alias("unplayed"), (-F.col("playtime_forever")).alias("less_played"),
        F.col("item_name").isNull().alias("unnamed"), "item_name", "exported_at").alias("export")).where("id is not null")


def start_current_library_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``table_dir`` current with the export files that land in ``landing_dir``.

    The export with the latest time wins, whenever it arrives; ties go to the larger playtime, then to the smaller
    name. An item that is missing from a later export stays.
    """
    reader = spark.readStream.schema(LIBRARY_EXPORT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = _table(spark, table_dir)
    writer = exported_items(reader.parquet(landing_dir)).writeStream.option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_library(spark: SparkSession, table_dir: str) -> DataFrame:
    """user_id, id, item_name, playtime_forever and exported_at of every owned item."""
    return _table(spark, table_dir).read().select("user_id", "id", "export.item_name", (-F.col("export.less_played")).alias(
        "playtime_forever"), "export.exported_at")
