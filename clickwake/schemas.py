"""Schemas of the library's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# The six fields of a log line, in the order they appear.
CLICK_FIELDS = ("visit_time", "u_id", "query_word", "result_rank", "ordinal", "url")

# Deduplication key: clicks that match on these columns are duplicates.
RECORD_COLUMNS = ("log_date", *CLICK_FIELDS)

CLICK_COLUMNS = ("row_id", *RECORD_COLUMNS)

CLICK_SCHEMA = (
    "row_id string, log_date date, visit_time string, u_id string, query_word string, "
    "result_rank int, ordinal int, url string"
)

TABLES = {
    "click_log": f"{CLICK_SCHEMA}, loaded_at timestamp_ntz",
    "log_lines": "file_name string, line_no bigint, log_date date, line string",
    "journal_lines": "file_name string, line_no bigint, line string",
    "task_arguments": (
        "file_name string, line_no bigint, typed_input string, input_files array<string>, replaces boolean"
    ),
    "saved_searches": (
        "search_id string, start_time string, end_time string, "
        "user_ids array<string>, keywords array<string>, urls array<string>"
    ),
    "search_history": "seq bigint, search_id string, requested_at timestamp_ntz",
    "menu_commands": "command_id bigint, menu_choice int, typed_input string",
    "site_suffixes": "suffix string",
    "query_labels": "label_id bigint, query_word string, topic string, held_out boolean",
    "user_labels": "u_id string, is_robot boolean, held_out boolean",
}


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
