"""Parsing and auditing of the raw lines in ``log_lines``."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.tokens import SPLIT_RULES
from clickwake.jobs.load import load_validated
from clickwake.operators import audits
from clickwake.operators.parsing import parse_lines, split_rejects
from clickwake.plans.folders import resolve_output_and_journal
from clickwake.plans.sql_parts import parsed_sql
from clickwake.sources.store import ClickStore
from clickwake.sources.tables import read_table

_PARSED_COLUMNS_SQL = "file_name, line_no, log_date, visit_time, u_id, query_word, result_rank, ordinal, url"


def parse_tab_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tab-separated lines into typed click records in strict mode, preserving spaces in queries."""
    clicks, _ = split_rejects(
        parse_lines(read_table(spark, data_dir, "log_lines"), "tab", strict=True)
    )
    return clicks


TAB_CLICKS_SQL = f"WITH {parsed_sql('tab')} SELECT {_PARSED_COLUMNS_SQL} FROM parsed WHERE outcome = 'ok'"


def parse_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks that an overwrite load would store, with their source file and line number."""
    clicks, _ = split_rejects(
        parse_lines(read_table(spark, data_dir, "log_lines"), "single")
    )
    return clicks


SINGLE_CLICKS_SQL = f"WITH {parsed_sql('single')} SELECT {_PARSED_COLUMNS_SQL} FROM parsed WHERE len(split) >= 6"


def parse_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks that an append load would store, with their source file and line number."""
    clicks, _ = split_rejects(
        parse_lines(read_table(spark, data_dir, "log_lines"), "collapsed")
    )
    return clicks


COLLAPSED_CLICKS_SQL = f"""
WITH {parsed_sql("collapsed")} SELECT {_PARSED_COLUMNS_SQL} FROM parsed WHERE len(split) >= 6
"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load lines that pass strict validation into a store under ``output``, and return the rejects with reasons."""
    output, journal = resolve_output_and_journal(spark, output, "validation")
    store = ClickStore(spark, f"{output}/store")
    return load_validated(
        read_table(spark, data_dir, "log_lines"), store, journal
    ).drop("log_date")


BAD_LINES_SQL = f"""
WITH {parsed_sql("collapsed")}
SELECT file_name, line_no, line, len(split)::INTEGER AS tokens, outcome AS reason FROM parsed WHERE outcome <> 'ok'
"""


def split_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines and rejections by reason for each file and split rule."""
    return audits.count_split_rule_outcomes(read_table(spark, data_dir, "log_lines"))


SPLIT_RULE_OUTCOMES_SQL = " UNION ALL ".join(
    f"""(WITH {parsed_sql(rule)}
    SELECT file_name, '{rule}' AS split_rule, outcome, count(*) AS cnt FROM parsed GROUP BY ALL)"""
    for rule in SPLIT_RULES
)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files redelivered under a different name, which would create duplicate rows if appended."""
    return audits.find_duplicate_files(read_table(spark, data_dir, "log_lines"))


DUPLICATE_FILES_SQL = """
WITH files AS (
    SELECT file_name, count(*) AS line_count, list_sort(list(log_date || ' ' || line)) AS content
    FROM log_lines GROUP BY file_name
)
SELECT file_name, line_count, min(file_name) OVER delivery AS first_copy, count(*) OVER delivery AS copies
FROM files WINDOW delivery AS (PARTITION BY content)
"""
