"""Column expressions that parse and evaluate user-entered search conditions.

A condition has the format ``start|end+users+keywords+urls``, with ``|`` between alternatives. Trailing slots are
optional, and ``#`` in the URL slot means no URL terms.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    expr,
    get,
    lit,
    size,
    split,
    struct,
    when,
)

from clickwake.functions.text import blank_to_null

CONDITION_SLOTS = 4
NO_URLS = "#"

# Maps each list of search terms to the click column it is matched against.
TERM_FIELDS = {"user_ids": "u_id", "keywords": "query_word", "urls": "url"}

CRITERIA_COLUMNS = ("start_time", "end_time", *TERM_FIELDS)


def clean_terms(terms: Column) -> Column:
    """Deduplicate terms and drop null or empty ones, preserving order. A null array becomes an empty array."""
    terms_or_empty = coalesce(terms, array().cast("array<string>"))
    return array_except(terms_or_empty, array(lit(""), lit(None)))


def parse_period(typed: Column) -> Column:
    """Parse a ``start|end`` string into the same struct as :func:`parse_condition`, with empty term lists."""
    return _build_criteria_struct(lit(True), typed, [lit("")] * len(TERM_FIELDS))


def parse_condition(typed: Column) -> Column:
    """Parse a condition string into a struct of ``valid`` and the criteria columns.

    A condition with too many slots is invalid and has null criteria. Null input is treated as an empty condition.
    """
    slots = split(coalesce(typed, lit("")), r"\+")
    period, users, keywords, urls = (
        get(slots, index) for index in range(CONDITION_SLOTS)
    )
    term_slots = [users, keywords, when(urls != NO_URLS, urls)]
    return _build_criteria_struct(size(slots) <= CONDITION_SLOTS, period, term_slots)


def is_within_time_range() -> Column:
    """Check whether ``visit_time`` is between ``start_time`` and ``end_time``, inclusive. Null bounds are ignored."""
    time = col("visit_time")
    start = col("start_time")
    end = col("end_time")
    return (start.isNull() | (time >= start)) & (end.isNull() | (time <= end))


def meets_criteria() -> Column:
    """Check whether a click matches the parsed criteria columns in the same row."""
    predicate = is_within_time_range()
    for terms_col, field in TERM_FIELDS.items():
        predicate &= (size(terms_col) == 0) | expr(
            f"exists({terms_col}, term -> contains({field}, term))"
        )
    return predicate


def _build_criteria_struct(
    is_valid: Column, period: Column, term_slots: list[Column]
) -> Column:
    bounds = [blank_to_null(get(split(period, r"\|"), index)) for index in range(2)]
    terms = [clean_terms(split(slot, r"\|")) for slot in term_slots]
    values = [
        when(is_valid, value).alias(name)
        for name, value in zip(CRITERIA_COLUMNS, bounds + terms)
    ]
    return struct(is_valid.alias("valid"), *values)
