"""Running counts on the click stream. There is no watermark, so late clicks are always counted.

Each micro-batch is aggregated independently and merged into the table, so the streaming query is stateless.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    sequence,
    size,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from clickwake.functions.clock import (
    HOUR,
    MINUTE,
    epoch_seconds_to_timestamp,
    floor_to_interval,
)
from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.operators.columns import (
    row_count,
    filter_timed_clicks,
    filter_not_null,
    with_site,
)
from clickwake.sources.keyed_table import BUCKETS, KeyedTable
from clickwake.streaming.runtime import start_foreach_batch

_QUARTER_HOUR = 15 * MINUTE


def track_site_traffic(
    clicks: DataFrame,
    output: str,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain visit counts per ``hour_start`` and site. Each micro-batch rewrites only affected date partitions."""

    def count_visits(batch_df: DataFrame) -> DataFrame:
        visits_df = filter_timed_clicks(
            with_site(filter_not_null(batch_df, "url"), suffixes)
        )
        counts_df = visits_df.groupBy(
            floor_to_interval(col("moment"), HOUR).alias("hour"), "site"
        ).agg(row_count())
        return counts_df.select(
            epoch_seconds_to_timestamp(col("hour")).alias("hour_start"), "site", "cnt"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            count_visits(batch_df),
            to_date("hour_start"),
            ["hour_start", "site"],
            {"cnt": F.sum("cnt")},
        )

    table = KeyedTable.open_or_create(
        clicks.sparkSession, output, count_visits(clicks).schema
    )
    return start_foreach_batch(
        clicks.select("log_date", "visit_time", "url"), process_batch, output, interval
    )


def track_hot_queries(
    clicks: DataFrame, output: str, min_clicks: int = 5, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of queries with at least ``min_clicks`` clicks in a one-hour window sliding every 15 minutes.

    Counts below the threshold are stored separately, since late clicks may still bring them up to it.
    """
    merge_keys = ["window_start", "query_word"]

    def count_query_clicks(batch_df: DataFrame) -> DataFrame:
        quarter_hour = floor_to_interval(col("moment"), _QUARTER_HOUR).alias("quarter")
        counts_df = (
            filter_timed_clicks(filter_not_null(batch_df, "query_word"))
            .groupBy(quarter_hour, "query_word")
            .agg(row_count())
        )
        window_starts = sequence(
            col("quarter") - (HOUR - _QUARTER_HOUR), "quarter", lit(_QUARTER_HOUR)
        )
        windows_df = counts_df.withColumn("start", explode(window_starts))
        return windows_df.select(
            epoch_seconds_to_timestamp(col("start")).alias("window_start"),
            "query_word",
            "cnt",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_hot = col("cnt") >= min_clicks
        table.merge(
            batch_id,
            count_query_clicks(batch_df),
            to_date("window_start"),
            merge_keys,
            {"cnt": F.sum("cnt")},
            listed=is_hot,
        )

    table = KeyedTable.open_or_create(
        clicks.sparkSession, output, count_query_clicks(clicks).schema
    )
    return start_foreach_batch(
        clicks.select("log_date", "visit_time", "query_word"),
        process_batch,
        output,
        interval,
    )


def track_user_totals(
    clicks: DataFrame, output: str, buckets: int = BUCKETS, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per user with the click count, first and last active date, and number of active days.

    Each micro-batch rewrites its users' hash buckets, so a table much larger than a batch needs many ``buckets``.
    """
    # The sets hold distinct dates, so they stay small regardless of a user's click volume.
    distinct_days = array_distinct(flatten(collect_list("_days")))
    aggregations = {
        "cnt": F.sum("cnt"),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
        "active_days": size(distinct_days),
        "_days": distinct_days,
    }

    def aggregate_by_user(batch_df: DataFrame) -> DataFrame:
        users_df = (
            filter_not_null(batch_df, "u_id")
            .groupBy("u_id")
            .agg(row_count(), collect_set("log_date").alias("_days"))
        )
        date_bounds = array_min("_days").alias("first_date"), array_max("_days").alias(
            "last_date"
        )
        return users_df.select(
            "u_id", "cnt", *date_bounds, size("_days").alias("active_days"), "_days"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            aggregate_by_user(batch_df),
            table.bucket_of("u_id"),
            ["u_id"],
            aggregations,
        )

    table = KeyedTable.open_or_create(
        clicks.sparkSession, output, aggregate_by_user(clicks).schema, buckets
    )
    return start_foreach_batch(
        clicks.select("log_date", "u_id"), process_batch, output, interval
    )
