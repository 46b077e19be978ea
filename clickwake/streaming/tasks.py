"""Track the current state of each task from a stream of journal lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.journal import parse_journal, filter_task_entries
from clickwake.sources.keyed_table import BUCKETS, KeyedTable
from clickwake.streaming.runtime import start_foreach_batch

_KEYS = ["file_name", "task"]


def track_tasks(
    journal_lines: DataFrame,
    output: str,
    buckets: int = BUCKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the state (``running``, ``finished`` or ``failed``) and run counts per journal and task.

    The entry with the highest line number determines the state, even if lines arrive out of order. Each micro-batch
    rewrites only the hash buckets of journals with new entries.
    """
    kind = col("kind")
    entries_df = filter_task_entries(parse_journal(journal_lines)).select(
        *_KEYS,
        when(kind == "start", "running")
        .when(kind == "end", "finished")
        .otherwise("failed")
        .alias("state"),
        col("line_no").alias("last_line_no"),
        col("ts").alias("last_at"),
        (kind == "start").cast("bigint").alias("starts"),
        (kind == "fail").cast("bigint").alias("failures"),
    )
    aggregations = {
        "state": max_by("state", "last_line_no"),
        "last_line_no": F.max("last_line_no"),
        "last_at": max_by("last_at", "last_line_no"),
        "starts": F.sum("starts"),
        "failures": F.sum("failures"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy(*_KEYS).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        table.merge(
            batch_id, updates_df, table.bucket_of("file_name"), _KEYS, aggregations
        )

    table = KeyedTable.open_or_create(
        entries_df.sparkSession, output, entries_df.schema, buckets
    )
    return start_foreach_batch(entries_df, process_batch, output, interval)
