"""Three tokenization rules for raw log lines, and validation of the resulting tokens.

Logs are nominally tab-separated, but some producers put a space between rank and ordinal and some queries
contain spaces, so no single rule can parse every input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    get,
    lit,
    rtrim,
    size,
    split,
    when,
)

from clickwake.functions.text import ASCII_SPACE, parse_strict_int
from clickwake.schemas import CLICK_FIELDS

NUMERIC_FIELDS = ("result_rank", "ordinal")

_CONTROL_AND_SPACE = "".join(map(chr, range(0x21)))


def split_single(line: Column) -> Column:
    """Split on every ASCII whitespace character and drop trailing empty tokens."""
    return split(rtrim(line, lit(ASCII_SPACE)), r"\s")


def split_collapsed(line: Column) -> Column:
    """Trim spaces and control characters, then split on runs of ASCII whitespace."""
    return split(btrim(line, lit(_CONTROL_AND_SPACE)), r"\s+")


def split_tab(line: Column) -> Column:
    """Split on tabs only, preserving spaces inside a query and all empty tokens."""
    return split(line, "\t")


SPLIT_RULES: dict[str, Callable[[Column], Column]] = {
    "single": split_single,
    "collapsed": split_collapsed,
    "tab": split_tab,
}


def get_field_token(tokens: Column, field: str) -> Column:
    """Return the token for a click field, or null if the line has too few tokens."""
    return get(tokens, CLICK_FIELDS.index(field))


def reject_reason(tokens: Column, strict: bool) -> Column:
    """Return why the tokens fail validation, or null if they pass. Non-strict mode only checks for too few tokens."""
    reason = when(size(tokens) < len(CLICK_FIELDS), "too_few")
    if not strict:
        return reason
    rank, ordinal = (
        parse_strict_int(get_field_token(tokens, field)) for field in NUMERIC_FIELDS
    )
    return (
        reason.when(size(tokens) > len(CLICK_FIELDS), "too_many")
        .when(array_contains(tokens, ""), "empty_field")
        .when(rank.isNull() | ordinal.isNull(), "bad_integer")
    )
