"""Retry the loads, searches and reports that the journals show as failed or unfinished."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get_json_object, lit, struct, when
from pyspark.sql.types import StructType

from clickwake.functions.journal_entries import ARGUMENTS, PERIOD_INPUT, SEARCH_INPUT
from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.jobs import tasks
from clickwake.jobs.console_tasks import RUN_KEY, ConsoleTasks
from clickwake.jobs.replay import JobReplayer
from clickwake.operators.journal import (
    parse_journal,
    build_task_runs,
    find_unfinished_tasks,
    with_typed_input,
)
from clickwake.operators.skew import Salting
from clickwake.schemas import create_empty_table
from clickwake.sources import files
from clickwake.sources.journal import Journal
from clickwake.sources.scratch import materialize
from clickwake.sources.store import ClickStore

_LEDGER_SCHEMA = (
    "file_name string, line_no bigint, task string, status string, typed_input string, outcome string, total bigint, "
    "work string"
)
_TERMINAL_OUTCOMES = ("redone", "superseded")


@dataclass(frozen=True)
class RedoTargets:
    """Fallback data sources for tasks that did not journal their own.

    Stored searches read ``log``, or the store if ``log`` is None. Raw files are read from ``source``.
    """

    source: str
    store: ClickStore
    log: DataFrame | None = None
    suffixes: Sequence[str] = DEFAULT_SUFFIXES

    def clicks(self) -> DataFrame:
        """Return ``log`` if set, otherwise the clicks currently in the store."""
        return self.store.clicks() if self.log is None else self.log


def list_runs_to_retry(journal_lines: DataFrame, output: str) -> DataFrame:
    """Write the failed and unfinished runs to a new directory under ``<output>/to_redo``, and return them."""
    runs = find_unfinished_tasks(parse_journal(journal_lines))
    path = f"{output}/to_redo/{files.generate_run_name()}"
    runs.write.parquet(path)
    return runs.sparkSession.read.schema(runs.schema).parquet(path)


def retry_unfinished_runs(
    journal_lines: DataFrame,
    targets: RedoTargets,
    output: str,
    journal: Journal,
    arguments: DataFrame | None = None,
) -> DataFrame:
    """Retry failed and unfinished runs that have no terminal outcome in ``<output>/ledger``.

    This library's jobs are replayed with the exact arguments they journalled (:class:`JobReplayer`). Tasks from
    other consoles run in bulk (:class:`ConsoleTasks`) using their rows in ``arguments``. If ``arguments`` is None,
    searches and reports use the last input entered on their console, and load arguments are never inferred.

    The terminal outcomes are ``redone`` and ``superseded`` (retrying would undo a later load). Runs with
    ``no_input``, ``invalid_input``, ``missing_input``, ``unknown_task`` or ``failed_again`` remain pending.
    Identical runs share one execution, whose results are written under ``<output>/results`` with the id ``work``.

    Returns the ``outcome`` of every failed or unfinished run, including those already in the ledger. ``total`` counts
    the clicks after a load, the matches of a search, the searches in a period or the entries in a report.
    """
    spark = journal_lines.sparkSession
    ledger_path = f"{output}/ledger"
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    results_path = f"{output}/results/{files.generate_run_name()}"
    resolved_runs = (
        spark.read.schema(schema).parquet(ledger_path)
        if files.exists(spark, ledger_path)
        else create_empty_table(spark, schema)
    )

    is_input = col("message").rlike(rf"\A({ARGUMENTS}|{SEARCH_INPUT}|{PERIOD_INPUT})")
    events = materialize(
        parse_journal(journal_lines).filter(col("task").isNotNull() | is_input)
    )
    runs = materialize(
        build_task_runs(events).join(
            resolved_runs.select(*RUN_KEY, "outcome"), RUN_KEY, "left"
        )
    )
    completed = runs.filter("status = 'finished' OR outcome = 'redone'")
    pending = materialize(
        _with_call_arguments(
            runs.filter("status != 'finished' AND outcome IS NULL"), events
        )
    )

    def update_ledger(outcomes: DataFrame) -> DataFrame:
        outcomes = materialize(outcomes.select(schema.names))
        outcomes.filter(col("outcome").isin(*_TERMINAL_OUTCOMES)).write.parquet(
            ledger_path, "append"
        )
        return outcomes

    outcomes = [resolved_runs]
    library_runs = pending.filter("call IS NOT NULL")
    console_runs = pending.filter("call IS NULL").select(*RUN_KEY, "task", "status")
    if not library_runs.isEmpty():
        outcomes.append(
            update_ledger(
                _replay_runs(
                    library_runs,
                    JobReplayer(spark, targets.clicks, results_path, journal),
                )
            )
        )
    if not console_runs.isEmpty():
        console_tasks = ConsoleTasks(
            targets.source,
            targets.clicks(),
            targets.suffixes,
            output,
            results_path,
            journal,
        )
        arguments = (
            console_tasks.typed_arguments(console_runs, events)
            if arguments is None
            else arguments
        )
        outcomes.append(
            update_ledger(console_tasks.redo(console_runs, completed, arguments))
        )
    return reduce(DataFrame.union, outcomes)


def _with_call_arguments(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``call`` column with the job's journalled arguments, if any. Per-file tasks use their resumable load's."""
    prefixed_runs = runs.select(
        *RUN_KEY, "task", "status", "started_at", lit(ARGUMENTS).alias("input_prefix")
    )
    job = when(col("task").startswith(tasks.LOAD_FILE), tasks.RESUME).otherwise(
        col("task")
    )
    call = when(get_json_object("typed_input", "$.task") == job, col("typed_input"))
    return (
        with_typed_input(prefixed_runs, events, [ARGUMENTS])
        .withColumn("call", call)
        .drop("typed_input", "input_prefix")
    )


def _replay_runs(runs: DataFrame, replayer: JobReplayer) -> DataFrame:
    """Replay each distinct call as a separate job from the driver, ordered by its latest attempt."""
    latest_attempts = runs.groupBy("call").agg(
        F.max(struct("started_at", *RUN_KEY)).alias("made")
    )
    outcomes = replayer.run(
        [row.call for row in latest_attempts.orderBy("made").collect()]
    )
    user_input = coalesce(
        *(get_json_object("call", f"$.{name}") for name in ("condition", "period"))
    )
    return (
        Salting.measure(runs, "call")
        .join(runs, outcomes, "call")
        .withColumn("typed_input", user_input)
    )
