"""Analyses of the console task journals in ``journal_lines``."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.redo import list_runs_to_retry
from clickwake.operators import journal
from clickwake.plans.sql_parts import EVENTS_SQL, RUNS_SQL, criteria_sql
from clickwake.sources.scratch import generate_scratch_path
from clickwake.sources.tables import read_table


def parse_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse journal lines into structured start, end, failure and info events."""
    return journal.parse_journal(read_table(spark, data_dir, "journal_lines"))


JOURNAL_EVENTS_SQL = (
    f"WITH {EVENTS_SQL} SELECT file_name, line_no, ts, kind, task, message FROM events"
)


def task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task run with its status and duration."""
    return journal.build_task_runs(parse_journal(spark, data_dir)).drop("error")


TASK_RUNS_SQL = f"WITH {RUNS_SQL} SELECT * EXCLUDE (error) FROM runs"


def unfinished_tasks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of failed or unfinished runs under ``output``, and return it."""
    return list_runs_to_retry(
        read_table(spark, data_dir, "journal_lines"),
        output or generate_scratch_path(spark, "redo"),
    )


UNFINISHED_TASKS_SQL = f"""
WITH {RUNS_SQL} SELECT file_name, line_no, task, status, started_at, error FROM runs WHERE status <> 'finished'
"""


def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts and duration statistics per task across all journals."""
    return journal.compute_task_duration_stats(task_runs(spark, data_dir))


TASK_DURATION_STATS_SQL = f"""
WITH {RUNS_SQL}
SELECT task, count(*) FILTER (status = 'finished') AS finished, count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'unfinished') AS unfinished,
    median(seconds) FILTER (status = 'finished') AS median_seconds,
    max(seconds) FILTER (status = 'finished') AS max_seconds
FROM runs GROUP BY task
"""


def parse_search_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the search inputs recorded in the journals into a table of search criteria."""
    return journal.extract_search_conditions(parse_journal(spark, data_dir))


SEARCH_CONDITIONS_SQL = f"""
WITH {EVENTS_SQL},
requests AS (
    SELECT file_name, line_no, string_split(substr(message, 15), '+') AS slots
    FROM events WHERE kind = 'info' AND message LIKE 'search input: %'
)
SELECT file_name, line_no, true AS valid, {criteria_sql("slots")} FROM requests WHERE len(slots) <= 4
UNION ALL BY NAME SELECT file_name, line_no, false AS valid FROM requests WHERE len(slots) > 4
"""


def journal_search_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cache hits for each search input and check its match totals for consistency."""
    return journal.audit_searches(parse_journal(spark, data_dir))


SEARCH_AUDIT_SQL = f"""
WITH {EVENTS_SQL},
dialogue AS (
    SELECT message, lead(message) OVER (PARTITION BY file_name ORDER BY line_no) AS reply,
        CASE WHEN reply NOT LIKE 'search input: %' THEN split_part(reply, ': ', 2)::BIGINT END AS total
    FROM events WHERE kind = 'info'
        AND (message LIKE 'search input: %' OR regexp_full_match(message, '(cache hit|matches): [0-9]{{1,18}}'))
)
SELECT substr(message, 15) AS typed_input, count(*) AS requests,
    count(*) FILTER (reply LIKE 'cache hit: %') AS cached, count(*) FILTER (reply LIKE 'matches: %') AS computed,
    requests - cached - computed AS unanswered, min(total) AS min_total, max(total) AS max_total
FROM dialogue WHERE message LIKE 'search input: %' GROUP BY typed_input
"""
