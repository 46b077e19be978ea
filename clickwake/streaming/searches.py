"""Saved-search alerts on the click stream and recent-search tracking on the request stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickwake.operators.batch_search import match_searches
from clickwake.operators.columns import filter_not_null
from clickwake.operators.ordering import get_top_n
from clickwake.operators.recency import CACHE_SIZE
from clickwake.sources.keyed_table import KeyedTable
from clickwake.streaming.runtime import start, start_foreach_batch

_ALERT_SCHEMA = "search_id string, row_id string, visit_time string, log_date date"
_RECENT_SCHEMA = (
    "pos int, search_id string, last_seq bigint, last_requested_at timestamp_ntz"
)


def record_alerts(
    clicks: DataFrame, searches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append every pair of saved search and matching click to ``<output>/alerts`` exactly once.

    The searches are read when the query starts.
    """
    matches_df = match_searches(clicks, searches).select(
        *StructType.fromDDL(_ALERT_SCHEMA).names
    )
    writer = matches_df.writeStream.format("parquet").partitionBy("log_date")
    return start(
        writer.options(
            path=f"{output}/alerts", checkpointLocation=f"{output}/checkpoint"
        ),
        interval,
    )


def read_daily_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the alert count (``hits``) and the first and last visit time per search and day."""
    alerts_df = spark.read.schema(_ALERT_SCHEMA).parquet(f"{output}/alerts")
    return alerts_df.groupBy("search_id", "log_date").agg(
        count("*").alias("hits"),
        F.min("visit_time").alias("first_time"),
        F.max("visit_time").alias("last_time"),
    )


def track_recent_searches(
    requests: DataFrame, output: str, n: int = CACHE_SIZE, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the ``n`` most recently used searches.

    No other state is needed: an evicted search can only re-enter the table through a newer request.
    """
    schema = StructType.fromDDL(_RECENT_SCHEMA)
    table = KeyedTable.open_or_create(requests.sparkSession, output, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = (
            batch_df.union(
                table.read().select("search_id", "last_seq", "last_requested_at")
            )
            .groupBy("search_id")
            .agg(
                F.max("seq").alias("last_seq"),
                max_by("requested_at", "seq").alias("last_requested_at"),
            )
        )
        table.replace(batch_id, get_top_n(latest_df, [desc("last_seq")], n))

    valid_requests_df = filter_not_null(requests, "search_id").select(
        "search_id", "seq", "requested_at"
    )
    return start_foreach_batch(valid_requests_df, process_batch, output, interval)
