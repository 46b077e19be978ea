"""Per-user clickstream analysis: sessionization, query reformulations and burst detection.

A shared gateway can skew the log heavily toward one user id, so no step sorts all of a user's clicks in one
task. Windows partitioned only by user run over time slot aggregates, whose count is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    max_by,
    min_by,
    struct,
    substring,
    when,
)

from clickwake.functions.clock import (
    HOUR,
    MINUTE,
    epoch_seconds_to_timestamp,
    floor_to_interval,
)
from clickwake.operators.columns import row_count, filter_timed_clicks, filter_not_null
from clickwake.operators.ordering import with_lag_and_lead
from clickwake.operators.skew import Salting, with_share
from clickwake.sources.scratch import materialize

# Inactivity timeout: a longer gap between two clicks ends the session.
SESSION_GAP = 30 * MINUTE

_CLICK_ORDER = ("moment", "ordinal", "row_id")


def build_session_fragments(
    log: DataFrame, gap: int = SESSION_GAP, *aggregates: Column
) -> DataFrame:
    """Aggregate clicks per user and time ``slot`` into ``started``, ``ended``, ``cnt`` and any extra aggregates.

    A slot is no longer than the gap, so its clicks always belong to one session.
    """
    return (
        _assign_time_slots(log, gap)
        .groupBy("u_id", "slot")
        .agg(
            F.min("moment").alias("started"),
            F.max("moment").alias("ended"),
            row_count(),
            *aggregates
        )
    )


def with_session_no(intervals: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add a 1-based ``session_no`` per user to activity intervals, which may overlap or be nested."""
    user_window = Window.partitionBy("u_id").orderBy("started")
    prev_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (col("started") - prev_max_end > gap)
    flagged = intervals.withColumn("session_no", is_new_session.cast("int"))
    return flagged.withColumn(
        "session_no", F.sum("session_no").over(user_window).cast("int")
    )


def build_user_sessions(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its start and end times, click and query counts, first query and last URL."""
    first_query = F.min(struct(*_CLICK_ORDER, "query_word"))["query_word"].alias(
        "first_query"
    )
    last_url = F.max(struct(*_CLICK_ORDER, "url"))["url"].alias("last_url")
    slots = _with_user_slot(
        materialize(
            with_session_no(
                build_session_fragments(log, gap, first_query, last_url), gap
            )
        )
    )
    session_keys = ["u_id", "session_no"]
    session_stats = slots.groupBy(*session_keys).agg(
        epoch_seconds_to_timestamp(F.min("started")).alias("started_at"),
        epoch_seconds_to_timestamp(F.max("ended")).alias("ended_at"),
        F.sum("cnt").alias("cnt"),
        min_by("first_query", "slot").alias("first_query"),
        max_by("last_url", "slot").alias("last_url"),
    )
    # Distinct counts are not additive across slots, so count queries after assigning slots to sessions.
    slot_queries = (
        _with_user_slot(_assign_time_slots(log, gap))
        .select("user_slot", "query_word")
        .distinct()
    )
    query_counts = (
        Salting.from_sizes(slots, "user_slot", "cnt")
        .join(slot_queries, slots.select("user_slot", *session_keys), "user_slot")
        .groupBy(*session_keys)
        .agg(count_distinct("query_word").alias("queries"))
    )
    return session_stats.join(query_counts, session_keys).select(
        *session_keys,
        "started_at",
        "ended_at",
        "cnt",
        "queries",
        "first_query",
        "last_url"
    )


def count_query_reformulations(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count occurrences and distinct users of each in-session transition from one query to a different one."""
    clicks = _assign_time_slots(filter_not_null(log, "query_word"), HOUR).select(
        "u_id", "slot", *_CLICK_ORDER, struct("moment", "query_word").alias("click")
    )
    clicks, chunk_cols = _split_hot_slots(clicks)
    adjacent_clicks = with_lag_and_lead(
        clicks, "click", ["u_id"], chunk_cols, _CLICK_ORDER
    )
    transitions = (
        adjacent_clicks.filter(col("next.moment") - col("moment") <= gap)
        .select(
            "u_id",
            col("click.query_word").alias("from_query"),
            col("next.query_word").alias("to_query"),
        )
        .filter(col("from_query") != col("to_query"))
    )
    counts = transitions.groupBy("from_query", "to_query").agg(
        row_count(), count_distinct("u_id").alias("users")
    )
    return with_share(materialize(counts), share="from_query")


def detect_click_bursts(
    log: DataFrame, min_clicks: int = 10, seconds: int = MINUTE
) -> DataFrame:
    """Return users with at least ``min_clicks`` clicks in a sliding window of ``seconds``, and their earliest peak."""
    per_second = (
        filter_timed_clicks(filter_not_null(log, "u_id"))
        .groupBy("u_id", "moment")
        .agg(row_count())
    )
    event_time = col("moment")
    block_length = 60 * seconds
    # Replicate the first seconds of each block into the previous block, whose last windows cross the boundary.
    current_block = floor_to_interval(event_time, block_length)
    blocks = array_distinct(
        array(
            current_block, floor_to_interval(event_time - (seconds - 1), block_length)
        )
    )
    sliding_window = (
        Window.partitionBy("u_id", "block")
        .orderBy("moment")
        .rangeBetween(0, seconds - 1)
    )
    bursts = (
        per_second.withColumn("block", explode(blocks))
        .withColumn("clicks", F.sum("cnt").over(sliding_window))
        .filter(col("block") == current_block)
    )
    return (
        bursts.groupBy("u_id")
        .agg(
            F.max("clicks").alias("peak_clicks"),
            epoch_seconds_to_timestamp(
                max_by(event_time, struct("clicks", -event_time))
            ).alias("peak_start"),
            F.sum("cnt").alias("cnt"),
        )
        .filter(col("peak_clicks") >= min_clicks)
    )


def _assign_time_slots(log: DataFrame, seconds: int) -> DataFrame:
    return filter_timed_clicks(filter_not_null(log, "u_id")).withColumn(
        "slot", floor_to_interval(col("moment"), seconds)
    )


def _with_user_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("user_slot", struct("u_id", "slot"))


def _split_hot_slots(clicks: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the clicks and the columns that partition each user's clicks into contiguous, task-sized chunks.

    Hot hours are split into minutes. A minute that is still hot, e.g. because of duplicate clicks, is split
    further on the remaining sort keys. Users without hot slots incur the cost of neither split.
    """
    slot = col("slot")
    keyed = _with_user_slot(clicks)
    salting = Salting.measure(keyed, "user_slot")
    if salting.hot:
        finer_slot = when(
            salting.is_hot("user_slot"), floor_to_interval(col("moment"), MINUTE)
        ).otherwise(slot)
        keyed = _with_user_slot(keyed.withColumn("slot", finer_slot))
        salting = Salting.measure(keyed, "user_slot")
    if not salting.hot:
        return keyed.drop("user_slot"), ["slot"]
    sub_slot = when(
        salting.is_hot("user_slot"),
        struct("moment", "ordinal", substring("row_id", 1, 2)),
    )
    return keyed.withColumn("sliver", sub_slot).drop("user_slot"), ["slot", "sliver"]
