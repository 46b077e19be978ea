"""Text helpers. Patterns end in ``\\z`` because ``$`` also matches before a final line separator."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
    when,
)

ASCII_SPACE = " \t\n\x0b\x0c\r"


def blank_to_null(text: Column) -> Column:
    """Replace strings that are empty or contain only ASCII whitespace with null."""
    return when(text.rlike(r"\S"), text)


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null on invalid input or overflow.

    A plain cast would also accept surrounding spaces and control characters.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def extract_after_prefix(text: Column, prefix: str) -> Column:
    """Return the substring after ``prefix``, or null if the text does not start with it."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1)))


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded file name or path as reported by Spark."""
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def format_array(values: Column) -> Column:
    """Format an array of strings for console output: ``[a, b, null]``."""
    return concat(lit("["), array_join(values, ", ", "null"), lit("]"))


def query_rank_key(query: Column, rank: Column) -> Column:
    """Build the ``query=>rank`` key used by the access behaviour report."""
    return concat(query, lit("=>"), rank.cast("string"))


def normalize_query(query: Column) -> Column:
    """Lowercase a logged query such as ``[Spark+SQL]`` and strip its enclosing brackets."""
    return lower(regexp_replace(query, r"\A\[|\]\z", ""))


def extract_query_terms(query: Column) -> Column:
    """Tokenize a logged query into distinct lowercase terms."""
    return array_distinct(
        array_remove(split(normalize_query(query), r"[+\s\u3000]"), "")
    )
