"""Library export rows appended to the user_items table as export files land."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludica.plans.library import clean_user_items
from ludica.sources.feeds import LIBRARY_EXPORT


def start_user_items_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream export files from ``landing_dir`` into the Parquet table at ``table_dir``.

    The file sink commits each micro-batch in its metadata log together with the source offsets in
    ``checkpoint_dir``, so a restarted query resumes after the last committed batch: every landed row is
    written exactly once, and repeated rows in the export stay repeated.
    """
    reader = spark.readStream.schema(LIBRARY_EXPORT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = clean_user_items(reader.parquet(landing_dir))
    writer = rows.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_dir)
