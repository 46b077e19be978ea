"""Jobs that load raw log files into the click store. Loads do not deduplicate: identical lines are separate clicks.

A load's ``source`` is either an input path, which needs a ``log_date`` unless it is partitioned by date, or a DataFrame
of dated lines. Every load logs its arguments to the journal, so a load from a path can be rerun exactly.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import batched
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, count_distinct, count_if, lit

from clickwake.functions.clock import timestamp_ntz_literal
from clickwake.jobs import tasks
from clickwake.operators.journal import parse_journal
from clickwake.operators.parsing import generate_row_id, parse_lines, split_rejects
from clickwake.schemas import CLICK_COLUMNS
from clickwake.sources import files
from clickwake.sources.journal import Journal, read_journal_files
from clickwake.sources.raw_logs import list_log_files, read_log_files
from clickwake.sources.store import ClickStore, LoadSummary

LoadSource = str | DataFrame


def load_replace(
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str = "single",
    log_date: date | None = None,
) -> DataFrame:
    """Overwrite the store with the source data, generating new row IDs, and return the stored clicks."""
    with journalled_load(tasks.LOAD, source, store, journal, rule, log_date) as lines:
        log_load_summary(store.replace(parse_lines(lines, rule)), journal)
    return store.clicks()


def load_append(
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str = "collapsed",
    log_date: date | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append the source data to the store and return all stored clicks. Appending it again duplicates its rows.

    The load timestamp defaults to the current time. Pass ``loaded_at`` when several calls make up one scheduled load.
    """
    with journalled_load(
        tasks.APPEND, source, store, journal, rule, log_date, loaded_at=loaded_at
    ) as lines:
        timestamped_lines = (
            lines.withColumn("loaded_at", timestamp_ntz_literal(loaded_at))
            if loaded_at
            else lines
        )
        log_load_summary(store.append(parse_lines(timestamped_lines, rule)), journal)
    return store.clicks()


def load_catalog_table(
    lines: DataFrame,
    table: str,
    mode: Literal["overwrite", "append", "ignore"],
    journal: Journal,
    rule: str = "collapsed",
    table_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Load into a catalog table instead of a store, in any format that the session has a connector for.

    ``ignore`` leaves an existing table unchanged. Catalog tables have no quarantine, so rejected lines are returned.
    """
    clicks, rejects = split_rejects(parse_lines(lines, rule))
    with journal.task(f"{tasks.LOAD} {table}"):
        clicks_with_ids = clicks.withColumn("row_id", generate_row_id()).select(
            *CLICK_COLUMNS
        )
        clicks_with_ids.write.saveAsTable(
            table, table_format, mode, "log_date", **options
        )
    return rejects


def load_validated(
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str = "collapsed",
    log_date: date | None = None,
) -> DataFrame:
    """Overwrite the store with the lines that pass strict validation, and return the quarantined lines.

    The job fails unless the stored and quarantined row counts add up to the input row count.
    """
    with journalled_load(
        tasks.VALIDATE, source, store, journal, rule, log_date
    ) as lines:
        log_load_summary(store.replace(parse_lines(lines, rule, strict=True)), journal)
        output_count = store.clicks().count() + store.quarantine().count()
        input_count = lines.count()
        if output_count != input_count:
            raise RuntimeError(
                f"{input_count} lines were received, but {output_count} were stored or quarantined"
            )
    return store.quarantine()


def load_resumably(
    source: str,
    store: ClickStore,
    journal: Journal,
    rule: str = "collapsed",
    log_date: date | None = None,
    files_per_wave: int = 2000,
) -> DataFrame:
    """Load the files whose task has no end entry in the journal directory, and return the store's counts per file.

    Files are loaded in batches of one Spark job each, so an interruption loses at most one batch. Each file has
    its own partitions, so reloading it overwrites the partial output of an interrupted attempt. The journal
    directory must not be shared with the resumable loads of another store.
    """
    progress_dir = files.to_absolute_path(store.spark, journal.folder)
    with journalled_load(
        tasks.RESUME, source, store, journal, rule, log_date, progress=progress_dir
    ) as lines:
        source_files = list_log_files(store.spark, source, log_date)
        for batch in batched(_unfinished_files(source_files, journal), files_per_wave):
            with journal.task(*(file.task for file in batch)):
                log_load_summary(
                    store.replace_files(
                        parse_lines(_filter_lines_for_batch(batch, lines), rule)
                    ),
                    journal,
                )

    stored = store.clicks("file_name").select(
        "file_name", "u_id", lit(True).alias("stored")
    )
    rejected = store.quarantine().select("file_name", lit(None), lit(False))
    return (
        stored.union(rejected)
        .groupBy("file_name")
        .agg(
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("rejected_lines"),
            count_distinct("u_id").alias("users"),
        )
    )


@contextmanager
def journalled_load(
    task: str,
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str,
    log_date: date | None,
    **more: Any,
) -> Iterator[DataFrame]:
    """Yield a load's input lines, logging its arguments, start, and completion or failure to the journal."""
    is_path = isinstance(source, str)
    path = files.to_absolute_path(store.spark, source) if is_path else None
    arguments = store_arguments(store) | {
        "revision": store.revision(),
        "rule": rule,
        "log_date": log_date,
    }
    with journal.call(task, source=path, **arguments, **more):
        yield read_log_files(store.spark, source, log_date) if is_path else source


def store_arguments(store: ClickStore) -> dict[str, str]:
    """Return a store's path and format for the journal. Options are omitted because they may contain credentials."""
    return {
        "store": files.to_absolute_path(store.spark, store.path),
        "file_format": store.file_format,
    }


def log_load_summary(summary: LoadSummary, journal: Journal) -> None:
    """Log a load's stored row count and quarantined line count to the journal."""
    journal.info(
        f"stored rows: {summary.stored_rows}",
        f"rejected lines: {summary.rejected_lines}",
    )


def _unfinished_files(source_files: DataFrame, journal: Journal) -> Iterator[Row]:
    completed = parse_journal(
        read_journal_files(source_files.sparkSession, journal.folder)
    ).filter(col("kind") == "end")
    pending = source_files.withColumn("task", _file_task_name()).join(
        completed.select("task").distinct(), "task", "left_anti"
    )
    return pending.orderBy("task").toLocalIterator()


def _filter_lines_for_batch(batch: Sequence[Row], lines: DataFrame) -> DataFrame:
    # The first two predicates enable file pruning; the third distinguishes same-named files from different dates.
    return lines.filter(
        col("log_date").isin({file.log_date for file in batch})
        & col("file_name").isin({file.file_name for file in batch})
        & _file_task_name().isin({file.task for file in batch})
    )


def _file_task_name() -> Column:
    return concat(lit(tasks.LOAD_FILE), col("log_date"), lit("/"), col("file_name"))
