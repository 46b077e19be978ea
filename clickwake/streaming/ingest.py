"""Streaming ingestion of log files."""

from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.parsing import parse_lines
from clickwake.sources.raw_logs import stream_log_files
from clickwake.sources.store import ClickStore
from clickwake.streaming.runtime import start_foreach_batch


def load_continuously(
    input_folder: str,
    store: ClickStore,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Validate log files as they arrive. Every line is stored or quarantined exactly once, across restarts."""
    lines = stream_log_files(store.spark, input_folder, files_per_batch)
    return start_foreach_batch(
        parse_lines(lines, strict=True), store.append_batch, store.path, interval
    )
