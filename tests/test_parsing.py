import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clickwake.functions.text import parse_strict_int
from clickwake.functions.tokens import SPLIT_RULES
from clickwake.operators.parsing import parse_lines, parse_raw_clicks, split_rejects
from clickwake.schemas import CLICK_FIELDS
from tests.samples import rows_of, table

# Synthetic lines, mostly malformed, mapped to (token count, reject reason) for the single, collapsed and tab rules.
EXPECTED_PARSE_RESULTS = {
    "00:00:00\t1\t[a]\t1\t1\tx.com": [(6, None), (6, None), (6, None)],
    "00:00:00\t1\t[a]\t1 1\tx.com": [(6, None), (6, None), (5, "too_few")],
    "00:00:00\t1\t[a b]\t1\t1\tx.com": [(7, "too_many"), (7, "too_many"), (6, None)],
    "00:00:00\t1\t[a\u3000b]\t1\t1\tx.com": [(6, None), (6, None), (6, None)],
    "00:00:00\t\t1\t[a]\t1\t1\tx.com": [(7, "too_many"), (6, None), (7, "too_many")],
    "\t00:00:00\t1\t[a]\t1\t1\tx.com": [(7, "too_many"), (6, None), (7, "too_many")],
    "00:00:00\t1\t[a]\t1\t1": [(5, "too_few"), (5, "too_few"), (5, "too_few")],
    "00:00:00\t1\t[a]\t1\t1\t": [(5, "too_few"), (5, "too_few"), (6, "empty_field")],
    "00:00:00\t1\t[a]\tx\t1\tx.com": [
        (6, "bad_integer"),
        (6, "bad_integer"),
        (6, "bad_integer"),
    ],
    "00:00:00\t1\t[a]\t1\t1\tx.com\textra": [
        (7, "too_many"),
        (7, "too_many"),
        (7, "too_many"),
    ],
    "": [(1, "too_few"), (1, "too_few"), (1, "too_few")],
}


def make_lines_df(spark, lines):
    return table(spark, "line string", [(line,) for line in lines])


@pytest.mark.parametrize("place, rule", list(enumerate(["single", "collapsed", "tab"])))
def test_strict_parse_reports_token_count_and_reject_reason(spark, place, rule):
    parsed_df = parse_lines(
        make_lines_df(spark, EXPECTED_PARSE_RESULTS), rule, strict=True
    )
    assert {row.line: (row.tokens, row.reason) for row in parsed_df.collect()} == {
        line: expected[place] for line, expected in EXPECTED_PARSE_RESULTS.items()
    }
    clicks_df, rejects_df = split_rejects(parsed_df)
    assert clicks_df.count() + rejects_df.count() == len(EXPECTED_PARSE_RESULTS)


def test_lenient_parse_keeps_first_six_tokens_and_nulls_invalid_integers(spark):
    clicks_df, rejects_df = split_rejects(
        parse_lines(make_lines_df(spark, ["t 007 [a] x +2 u extra", "t 1 [a] 1 1"]))
    )
    assert rows_of(clicks_df, *CLICK_FIELDS) == [("t", "007", "[a]", None, 2, "u")]
    assert rows_of(rejects_df) == [("t 1 [a] 1 1", 5, "too_few")]


def test_parse_raw_clicks_preserves_original_tokens(spark):
    clicks_df = parse_raw_clicks(
        make_lines_df(spark, ["t  [a] 07 1 u extra \t", "too short"])
    )
    assert rows_of(clicks_df) == [
        ("t", "", "[a]", "07", "1", "u", "[t, , [a], 07, 1, u, extra]")
    ]


def test_parse_strict_int_accepts_only_ascii_int32(spark):
    valid = {
        "7": 7,
        "+07": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
    }
    invalid = [
        "",
        "+",
        " 1",
        "1 ",
        "1\x1a",
        "1\n",
        "1.0",
        "1e3",
        "0x1",
        "１",
        "2147483648",
        "--1",
    ]
    parsed_df = make_lines_df(spark, [*valid, *invalid]).select(
        "line", parse_strict_int(col("line"))
    )
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(invalid)


def test_unknown_split_rule_raises(spark):
    with pytest.raises(ValueError, match="unknown split rule"):
        parse_lines(make_lines_df(spark, []), "comma")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("a天 \t\x0b\x0c\x00\x1f\x85\xa0 \u3000", max_size=12),
        min_size=30,
        max_size=60,
    )
)
def test_split_rules_match_python_reference(spark, lines):
    tokens_df = make_lines_df(spark, lines).select(
        "line", *(split(col("line")) for split in SPLIT_RULES.values())
    )
    for line, single, collapsed, tab in tokens_df.collect():
        assert single == re.split("[\t-\r ]", line.rstrip(" \t\x0b\x0c"))
        assert collapsed == re.split("[\t-\r ]+", line.strip(" \t\x0b\x0c\x00\x1f"))
        assert tab == line.split("\t")
