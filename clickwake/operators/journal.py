"""Task journal analyses. Entries are ordered by ``line_no`` because timestamps can tie or be out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    length,
    percentile,
    struct,
    substr,
    when,
)

from clickwake.functions.conditions import parse_condition
from clickwake.functions.journal_entries import (
    CACHE_HIT,
    MATCHES,
    SEARCH_INPUT,
    extract_entry_text,
    extract_entry_timestamp,
    parse_entry,
)
from clickwake.functions.text import extract_after_prefix
from clickwake.operators.columns import row_count, filter_not_null, with_column_once
from clickwake.operators.ordering import with_lag_and_lead, with_running_max

# Number of consecutive journal lines sorted together in one window partition.
LINES_PER_CHUNK = 10_000


def parse_journal(lines: DataFrame) -> DataFrame:
    """Parse each line into an event with ``ts``, ``kind``, ``task`` and ``message``.

    Stack traces, truncated lines and lines with invalid dates are kept with the kind ``unparsed``.
    """
    line = col("line")
    timestamped = with_column_once(lines, "ts", extract_entry_timestamp(line))
    timestamped = timestamped.withColumn(
        "text", when(col("ts").isNotNull(), extract_entry_text(line))
    )
    return with_column_once(timestamped, "entry", parse_entry(col("text"))).select(
        "file_name",
        "line_no",
        when(col("entry.kind") != "unparsed", col("ts")).alias("ts"),
        "entry.*",
    )


def filter_task_entries(events: DataFrame) -> DataFrame:
    """Keep task start, end and failure events."""
    return events.filter(col("kind").isin("start", "end", "fail"))


def build_task_runs(events: DataFrame) -> DataFrame:
    """Return one row per task run with its ``status``, timestamps, duration in ``seconds`` and ``error``.

    The status depends on the entry after the start for the same task and journal: ``finished`` for an end,
    ``failed`` for a failure, otherwise ``unfinished``. A failure without a start counts as a separate run.
    """
    entry = struct("kind", "ts", "message").alias("entry")
    entries = _with_chunk(
        filter_task_entries(events).select("file_name", "line_no", "task", entry)
    )
    with_adjacent = with_lag_and_lead(
        entries, "entry", ["file_name", "task"], ["chunk"], ["line_no"]
    )
    is_start = col("entry.kind") == "start"
    is_orphan_failure = (col("entry.kind") == "fail") & ~col(
        "previous.kind"
    ).eqNullSafe("start")
    end_entry = when(~is_start, col("entry")).when(
        col("next.kind") != "start", col("next")
    )
    status = when(end_entry["kind"] == "end", "finished").when(
        end_entry["kind"] == "fail", "failed"
    )
    started_at = when(is_start, col("entry.ts"))
    return with_adjacent.filter(is_start | is_orphan_failure).select(
        "file_name",
        "line_no",
        "task",
        status.otherwise("unfinished").alias("status"),
        started_at.alias("started_at"),
        end_entry["ts"].alias("ended_at"),
        (end_entry["ts"] - started_at).cast("bigint").alias("seconds"),
        end_entry["message"].alias("error"),
    )


def find_unfinished_tasks(events: DataFrame) -> DataFrame:
    """Return the failed or unfinished runs, which need to be retried."""
    incomplete_runs = build_task_runs(events).filter(col("status") != "finished")
    return incomplete_runs.select(
        "file_name", "line_no", "task", "status", "started_at", "error"
    )


def compute_task_duration_stats(runs: DataFrame) -> DataFrame:
    """Compute each task's run counts by status and the exact median and maximum duration of its finished runs.

    The median uses a histogram with one-second buckets, whose size does not depend on the number of runs.
    """
    histogram = runs.groupBy("task", "status", "seconds").agg(row_count())
    duration = when(col("status") == "finished", col("seconds"))
    return histogram.groupBy("task").agg(
        *(
            F.sum(when(col("status") == status, col("cnt")).otherwise(0)).alias(status)
            for status in ("finished", "failed", "unfinished")
        ),
        percentile(duration, 0.5, col("cnt")).alias("median_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def extract_search_conditions(events: DataFrame) -> DataFrame:
    """Parse each logged search input into criteria columns, keyed by ``file_name`` and ``line_no``."""
    requests = events.filter(
        (col("kind") == "info") & col("message").startswith(SEARCH_INPUT)
    )
    criteria = parse_condition(extract_after_prefix(col("message"), SEARCH_INPUT))
    return requests.select("file_name", "line_no", inline(array(criteria)))


def audit_searches(events: DataFrame) -> DataFrame:
    """Count cached, computed and unanswered requests per search input, with the min and max reported totals.

    Each request is matched to the first response that follows it in the same journal, before the next request.
    """
    message = col("message")
    raw_total = coalesce(
        extract_after_prefix(message, CACHE_HIT), extract_after_prefix(message, MATCHES)
    )
    total = when(raw_total.rlike(r"\A[0-9]{1,18}\z"), raw_total.try_cast("bigint"))
    messages = events.filter(col("kind") == "info").select(
        "file_name",
        "line_no",
        extract_after_prefix(message, SEARCH_INPUT).alias("typed_input"),
        struct(
            total.alias("total"), message.startswith(CACHE_HIT).alias("from_cache")
        ).alias("answer"),
    )
    search_events = messages.filter(
        col("typed_input").isNotNull() | col("answer.total").isNotNull()
    )
    with_adjacent = with_lag_and_lead(
        _with_chunk(search_events), "answer", ["file_name"], ["chunk"], ["line_no"]
    )
    has_response = col("next.total").isNotNull()
    return (
        filter_not_null(with_adjacent, "typed_input")
        .groupBy("typed_input")
        .agg(
            count("*").alias("requests"),
            count_if(has_response & col("next.from_cache")).alias("cached"),
            count_if(has_response & ~col("next.from_cache")).alias("computed"),
            count_if(~has_response).alias("unanswered"),
            F.min("next.total").alias("min_total"),
            F.max("next.total").alias("max_total"),
        )
    )


def with_typed_input(
    runs: DataFrame, events: DataFrame, prefixes: list[str]
) -> DataFrame:
    """Add ``typed_input``: the latest input logged before each run in the same journal, or null.

    A run's ``input_prefix``, one of ``prefixes`` or empty, identifies the message type that holds its input.
    """
    message = col("message")
    matched_prefix = coalesce(
        *(when(message.startswith(prefix), prefix) for prefix in prefixes)
    )
    inputs = events.filter((col("kind") == "info") & matched_prefix.isNotNull()).select(
        "file_name",
        "line_no",
        matched_prefix.alias("input_prefix"),
        struct(
            "line_no", substr(message, length(matched_prefix) + 1).alias("text")
        ).alias("typed"),
    )
    timeline = _with_chunk(runs.unionByName(inputs, allowMissingColumns=True))
    keys = ["file_name", "input_prefix"]
    forward_filled = with_running_max(
        timeline, "latest", col("typed"), keys, "chunk", "line_no"
    )
    return forward_filled.filter(col("typed").isNull()).select(
        *runs.columns, col("latest.text").alias("typed_input")
    )


def _with_chunk(df: DataFrame) -> DataFrame:
    return df.withColumn("chunk", floor(col("line_no") / LINES_PER_CHUNK))
