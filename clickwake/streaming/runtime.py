"""Shared streaming helpers: file sources with an explicit schema, triggers and micro-batch processing.

Every job stores its checkpoint in its output folder, so it resumes on restart. With an ``interval``
such as ``"1 minute"`` it runs until stopped; without one it processes all available data and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwake.schemas import TABLES


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the named table's schema."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
    """Start a query with a processing-time trigger, or an available-now trigger if no interval is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return start(writer.foreachBatch(process_batch), interval)
