"""Audits, derived tables and exports for ``click_log``."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickwake.jobs import query_counts, reports
from clickwake.operators import audits
from clickwake.plans.folders import resolve_output_and_journal
from clickwake.plans.sql_parts import TIMED_CLICKS_SQL, VALID_TIME_SQL
from clickwake.sources.scratch import generate_scratch_path
from clickwake.sources.tables import read_clicks, read_table


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values by day and field."""
    return audits.profile_data_quality(read_clicks(spark, data_dir))


QUALITY_PROFILE_SQL = f"""
WITH checked AS (
    SELECT log_date,
        unnest(['visit_time', 'u_id', 'query_word', 'result_rank', 'ordinal', 'url']) AS field,
        unnest([{VALID_TIME_SQL}, regexp_full_match(u_id, '[0-9]+'), query_word LIKE '[%]',
            result_rank >= 1, ordinal >= 1, regexp_matches(url, '^[^/]*[.]')]) AS well_formed
    FROM click_log
)
SELECT log_date, field, count(*) AS cnt, count(*) - count(well_formed) AS missing,
    count(*) FILTER (NOT well_formed) AS malformed
FROM checked GROUP BY ALL
"""


def double_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks in each load that duplicate records from an earlier load."""
    return audits.double_loads(read_table(spark, data_dir, "click_log"))


DUPLICATE_LOADS_SQL = """
WITH marked AS (
    SELECT loaded_at, loaded_at > min(loaded_at) OVER record AS seen, row_number() OVER record = 1 AS is_first
    FROM click_log
    WINDOW record AS (
        PARTITION BY log_date, visit_time, u_id, query_word, result_rank, ordinal, url ORDER BY loaded_at
    )
)
SELECT loaded_at, count(*) AS cnt, count(*) FILTER (seen) AS already_stored,
    count(*) FILTER (is_first) AS new_records, already_stored / cnt AS repeated_share
FROM marked GROUP BY loaded_at
"""


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, distinct users, distinct queries and previously loaded clicks per day and load."""
    return audits.daily_loads(read_table(spark, data_dir, "click_log"))


DAILY_LOADS_SQL = """
SELECT log_date, loaded_at, count(*) AS cnt, count(DISTINCT u_id) AS users, count(DISTINCT query_word) AS queries,
    count(*) FILTER (loaded_at > first_load) AS already_stored
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY log_date, visit_time, u_id, query_word, result_rank, ordinal, url)
        AS first_load
    FROM click_log
)
GROUP BY log_date, loaded_at
"""


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's distribution of ingestion latency in hours."""
    return audits.compute_load_delays(read_table(spark, data_dir, "click_log"))


LOAD_DELAYS_SQL = f"""
WITH {TIMED_CLICKS_SQL},
delays AS (SELECT log_date, floor(date_diff('second', moment, loaded_at) / 3600)::BIGINT AS hours_late FROM timed)
SELECT log_date, hours_late, count(*) AS cnt,
    sum(cnt) OVER (PARTITION BY log_date ORDER BY hours_late) / sum(cnt) OVER (PARTITION BY log_date) AS loaded_share
FROM delays GROUP BY log_date, hours_late
"""


def export_report_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export daily query counts as JSON Lines under ``output``, then read back and return the exported data."""
    output, journal = resolve_output_and_journal(spark, output, "export")
    return reports.export_query_counts(read_clicks(spark, data_dir), output, journal)


DAILY_QUERY_COUNTS_SQL = """
SELECT log_date, query_word, count(*) AS cnt FROM click_log WHERE query_word IS NOT NULL GROUP BY ALL
"""


def merge_query_counts(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2024-03-11", "2024-03-15"),
    output: str | None = None,
) -> DataFrame:
    """Backfill the daily query counts table in batches split at the given load-time cutoffs, and return it."""
    output = output or generate_scratch_path(spark, "query-counts")
    clicks = read_table(spark, data_dir, "click_log")
    for since, until in pairwise([None, *cutoffs, None]):
        batch = clicks
        if since:
            batch = batch.filter(col("loaded_at") >= lit(since).cast("timestamp_ntz"))
        if until:
            batch = batch.filter(col("loaded_at") < lit(until).cast("timestamp_ntz"))
        counts = query_counts.merge_query_counts(
            batch, f"{since or ''}..{until or ''}", output
        )
    return counts


MERGED_QUERY_COUNTS_SQL = """
SELECT log_date, query_word, count(*) AS cnt, max(loaded_at) AS last_loaded_at,
    count(DISTINCT (loaded_at < '2024-03-11', loaded_at < '2024-03-15'))::INTEGER AS batches
FROM click_log WHERE query_word IS NOT NULL GROUP BY ALL
"""
