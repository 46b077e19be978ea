"""Sessionization of the click stream.

Spark's session windows cannot reopen a session once it has been emitted, and they shuffle all of a user's clicks
to one task. This job uses the sessions table as its state instead: each micro-batch is aggregated into session
fragments, which are merged with stored sessions within the session gap. The table is partitioned by start and
end date, so a late click only requires reading the sessions around its own date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickwake.functions.clock import (
    epoch_seconds_to_timestamp,
    timestamp_to_epoch_seconds,
)
from clickwake.operators.sessions import (
    SESSION_GAP,
    build_session_fragments,
    with_session_no,
)
from clickwake.sources.keyed_table import KeyedTable
from clickwake.streaming.runtime import start_foreach_batch

_SCHEMA = "u_id string, started_at timestamp_ntz, ended_at timestamp_ntz, cnt bigint, end_date date"
_DATE_RANGE_SEPARATOR = "_"


def track_sessions(
    clicks: DataFrame, output: str, gap: int = SESSION_GAP, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per session, including open ones. Late clicks extend or merge sessions, with no watermark."""
    table = KeyedTable.open_or_create(
        clicks.sparkSession, output, StructType.fromDDL(_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments_df = build_session_fragments(batch_df, gap).drop("slot").persist()
        try:
            day_col = explode(
                sequence(
                    _moment_to_date(col("started") - gap),
                    _moment_to_date(col("ended") + gap),
                )
            ).alias("day")
            affected_days = (
                fragments_df.select(day_col)
                .agg(collect_set(col("day").cast("string")))
                .first()[0]
            )
            partitions = {
                partition
                for partition in table.parts()
                if _covers_any_day(partition, affected_days)
            }
            sessions_df = _merge_sessions(
                table.read_parts(partitions), fragments_df, gap
            )
            table.rewrite(
                batch_id,
                partitions,
                sessions_df,
                concat_ws(_DATE_RANGE_SEPARATOR, to_date("started_at"), "end_date"),
            )
        finally:
            fragments_df.unpersist()

    return start_foreach_batch(
        clicks.select("u_id", "log_date", "visit_time"), process_batch, output, interval
    )


def _covers_any_day(partition: str, days: list[str]) -> bool:
    start_date, end_date = partition.split(_DATE_RANGE_SEPARATOR)
    return any(start_date <= day <= end_date for day in days)


def _merge_sessions(
    sessions_df: DataFrame, fragments_df: DataFrame, gap: int
) -> DataFrame:
    existing_df = sessions_df.select(
        "u_id",
        timestamp_to_epoch_seconds(col("started_at")).alias("started"),
        timestamp_to_epoch_seconds(col("ended_at")).alias("ended"),
        "cnt",
    )
    return (
        with_session_no(existing_df.unionByName(fragments_df), gap)
        .groupBy("u_id", "session_no")
        .agg(
            epoch_seconds_to_timestamp(F.min("started")).alias("started_at"),
            epoch_seconds_to_timestamp(F.max("ended")).alias("ended_at"),
            F.sum("cnt").alias("cnt"),
            _moment_to_date(F.max("ended")).alias("end_date"),
        )
    )


def _moment_to_date(epoch_seconds: Column) -> Column:
    return epoch_seconds_to_timestamp(epoch_seconds).cast("date")
