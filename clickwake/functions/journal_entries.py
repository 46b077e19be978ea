"""Parsing of task journal entries: ``[yyyy-MM-dd HH:mm:ss] `` followed by a marker and a task name or message."""

from pyspark.sql import Column
from pyspark.sql.functions import left, lit, locate, struct, substr, substring, when

from clickwake.functions.clock import TIME_PATTERN
from clickwake.functions.text import extract_after_prefix

# Markers for the four entry kinds, and the separator between a failed task's name and its error.
STARTED = "Task Started: "
ENDED = "Task Ended: "
FAILED = "ERROR: Task Failed: "
INFO = "INFO: "
ERROR_SEPARATOR = " - "

# Prefixes of the INFO messages that record a task's input and outcome.
ARGUMENTS = "arguments: "
SEARCH_INPUT = "search input: "
PERIOD_INPUT = "period: "
CACHE_HIT = "cache hit: "
CACHE_MISS = "cache miss"
MATCHES = "matches: "
SHOWN = "shown: "

_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_TIMESTAMP_PREFIX_PATTERN = (
    rf"\A\[(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {TIME_PATTERN}\] "
)


def extract_entry_timestamp(line: Column) -> Column:
    """Extract a line's leading timestamp, or null if it is malformed or not a valid date and time."""
    return when(
        line.rlike(_TIMESTAMP_PREFIX_PATTERN),
        substring(line, 2, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )


def extract_entry_text(line: Column) -> Column:
    """Extract the text after the timestamp of a well-formed line."""
    return substr(line, lit(_TIMESTAMP_LENGTH + len("[] ") + 1))


def parse_entry(text: Column) -> Column:
    """Parse an entry's text into a struct of ``kind``, ``task`` and ``message``.

    The kind is ``start``, ``end``, ``fail``, ``info`` or, for anything else, ``unparsed``.
    """
    started, ended, failure, info = (
        extract_after_prefix(text, marker) for marker in (STARTED, ENDED, FAILED, INFO)
    )
    # Search from the second character to get the shortest non-empty task name.
    separator_pos = locate(ERROR_SEPARATOR, failure, 2)
    failed_task = left(failure, separator_pos - 1)
    error = substr(failure, separator_pos + len(ERROR_SEPARATOR))
    null_string = lit(None).cast("string")

    def build_entry(
        kind: str, task: Column = null_string, message: Column = null_string
    ) -> Column:
        return struct(
            lit(kind).alias("kind"), task.alias("task"), message.alias("message")
        )

    return (
        when(info.isNotNull(), build_entry("info", message=info))
        .when(started != "", build_entry("start", started))
        .when(ended != "", build_entry("end", ended))
        .when(separator_pos > 0, build_entry("fail", failed_task, error))
        .otherwise(build_entry("unparsed"))
    )
