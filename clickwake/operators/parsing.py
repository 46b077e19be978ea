"""Parse raw log lines into clicks. The input must have a ``line`` column; other columns are passed through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size

from clickwake.functions.text import format_array, parse_strict_int
from clickwake.functions.tokens import (
    NUMERIC_FIELDS,
    SPLIT_RULES,
    get_field_token,
    reject_reason,
)
from clickwake.operators.columns import with_column_once
from clickwake.schemas import CLICK_FIELDS


def parse_lines(
    lines: DataFrame, rule: str = "collapsed", strict: bool = False
) -> DataFrame:
    """Add the six typed fields, the token count ``tokens`` and a rejection ``reason`` that is null for valid lines.

    Lenient mode rejects only lines with fewer than six tokens: it ignores extra tokens and parses invalid numbers
    as null. Strict mode also rejects extra tokens, empty tokens and invalid numbers.
    """
    tokens = col("split")
    fields = {name: get_field_token(tokens, name) for name in CLICK_FIELDS}
    fields |= {name: parse_strict_int(fields[name]) for name in NUMERIC_FIELDS}
    validation_cols = {"tokens": size(tokens), "reason": reject_reason(tokens, strict)}
    return _with_split(lines, rule).withColumns(fields | validation_cols).drop("split")


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid clicks and rejected lines. Every line appears in exactly one output."""
    is_valid = col("reason").isNull()
    return parsed.filter(is_valid).drop("line", "tokens", "reason"), parsed.filter(
        ~is_valid
    ).drop(*CLICK_FIELDS)


def parse_raw_clicks(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the six fields as raw strings, for searches and reports that run on files without ingesting them.

    Lines with fewer than six tokens are skipped. ``rendered`` holds all of a line's tokens, formatted for display.
    """
    tokens = col("split")
    fields = [get_field_token(tokens, name).alias(name) for name in CLICK_FIELDS]
    valid_lines = _with_split(lines, "single").filter(
        reject_reason(tokens, strict=False).isNull()
    )
    return valid_lines.select(
        *passthrough_cols, *fields, format_array(tokens).alias("rendered")
    )


def generate_row_id() -> Column:
    """Generate a random 32-digit hex surrogate key. Duplicate lines are distinct clicks, so no natural key exists."""
    return expr("replace(uuid(), '-', '')")


def _with_split(lines: DataFrame, rule: str) -> DataFrame:
    if rule not in SPLIT_RULES:
        raise ValueError(
            f"unknown split rule {rule!r}; choose from {', '.join(SPLIT_RULES)}"
        )
    return with_column_once(lines, "split", SPLIT_RULES[rule](col("line")))
