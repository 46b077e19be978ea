"""Derived columns and row filters shared across analyses."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode

from clickwake.functions.clock import is_valid_time, to_epoch_seconds
from clickwake.functions.urls import (
    DEFAULT_SUFFIXES,
    extract_first_match_site,
    extract_host,
    extract_raw_host,
    extract_site,
)

SITE_RULES = ("suffix", "first_match")


def row_count() -> Column:
    """Return a row count aggregate aliased as ``cnt``."""
    return count("*").alias("cnt")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(reduce(and_, (col(column).isNotNull() for column in columns)))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if downstream filters reference it repeatedly.

    Predicate pushdown inlines a projected expression at every reference in a filter. Spark cannot inline
    the output of a generator, so wrapping the expression in ``explode`` prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def with_site(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES, rule: str = "suffix"
) -> DataFrame:
    """Add the ``host`` and ``site`` of each URL using one of :data:`SITE_RULES`. Both are null for a null URL."""
    url = col("url")
    if rule == "suffix":
        return with_column_once(log, "host", extract_host(url)).withColumn(
            "site", extract_site(col("host"), suffixes)
        )
    if rule == "first_match":
        return log.withColumns(
            {
                "host": extract_raw_host(url),
                "site": extract_first_match_site(url, suffixes),
            }
        )
    raise ValueError(f"unknown site rule {rule!r}; choose from {', '.join(SITE_RULES)}")


def filter_timed_clicks(log: DataFrame) -> DataFrame:
    """Keep clicks with a valid time of day and add ``moment``, the event time in epoch seconds."""
    visit_time = col("visit_time")
    return with_column_once(
        log.filter(is_valid_time(visit_time)),
        "moment",
        to_epoch_seconds(col("log_date"), visit_time),
    )


def filter_linked_clicks(log: DataFrame) -> DataFrame:
    """Keep clicks whose query and URL are both non-null and non-empty."""
    return log.filter((col("query_word") != "") & (col("url") != ""))
