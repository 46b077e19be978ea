import pytest
from pyspark.sql.functions import col

from clickwake.functions.conditions import parse_condition
from clickwake.jobs.search import search_raw_files, search_stored_log
from clickwake.operators.search import Criteria, count_matches, search
from tests.samples import (
    SAMPLE_LINES,
    click_log,
    write_delivery_file,
    read_journal_entries,
    collect_row_ids,
    rows_of,
    table,
)


@pytest.mark.parametrize(
    "criteria, expected",
    [
        (Criteria(), [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        (Criteria("00:00:00", "00:00:01"), [1, 2, 3, 4]),
        (Criteria("00:00:03", " "), [7, 8, 9]),
        (Criteria("", "00:00:00"), [1, 2]),
        (Criteria(end_time="00:00:01+++"), [1, 2, 3, 4]),
        (Criteria("23:00:00", "01:00:00"), []),
        (Criteria(user_ids=["7001"]), [1, 3, 4]),
        (Criteria(user_ids=["007001", "90"], exact_users=True), [1, 3]),
        (Criteria(keywords=["spark"]), [4]),
        (Criteria(keywords=["sPark"], ignore_case=True), [3, 4]),
        (Criteria(keywords=["天气", "火车"]), [1, 2, 5, 6, 7, 9]),
        (Criteria(keywords=["spark", "", None]), [4]),
        (Criteria(keywords=["%_"]), [8]),
        (Criteria(keywords=["."]), [8]),
        (Criteria(urls=["example"]), [1, 2]),
        (Criteria(urls=["example"], ignore_case=True), [1, 2, 9]),
        (Criteria(None, "00:00:03", ["7002"], ["天气"], ["example"]), [2]),
        (Criteria(min_rank=2, max_rank=10), [2, 4, 5, 6, 7, 9]),
        (Criteria(max_rank=0), []),
        (Criteria(min_ordinal=2, max_ordinal=2), [3, 7, 9]),
        (Criteria(user_ids=["900", *(f"x{i}" for i in range(1500))]), [5, 6]),
    ],
)
def test_search_filters_by_criteria(log, criteria, expected):
    assert collect_row_ids(search(log, criteria)) == expected


def test_null_field_fails_only_its_own_filter(spark):
    clicks_df = click_log(spark, [{"visit_time": None}, {"url": None}])
    assert collect_row_ids(search(clicks_df, Criteria(end_time="23:00:00"))) == [2]
    assert collect_row_ids(search(clicks_df, Criteria(urls=["a"]))) == [1]


def test_criteria_rejects_string_instead_of_list():
    with pytest.raises(TypeError):
        Criteria(keywords="spark")


def test_equivalent_conditions_have_same_fingerprint():
    fingerprints = [
        Criteria.from_condition(text).fingerprint()
        for text in ("++a|b", "| ++b||a|b+#", "+a|b")
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_python_and_column_condition_parsers_agree(spark):
    conditions = [
        "",
        "a",
        "|b|c",
        " |\t+1|1||2",
        "+++#",
        "+++#|x",
        "++#",
        "a|b+c+d+e",
        "\u3000",
    ]
    parsed_df = table(spark, "typed string", [(text,) for text in conditions]).select(
        "typed", parse_condition(col("typed"))
    )
    for text, (is_valid, *criteria) in parsed_df.collect():
        assert is_valid and Criteria(*criteria) == Criteria.from_condition(text)


@pytest.mark.parametrize(
    "matches, shown, truncated", [(0, 0, False), (100, 100, False), (101, 100, True)]
)
def test_results_are_truncated_only_above_page_size(spark, matches, shown, truncated):
    assert rows_of(count_matches(spark.range(matches))) == [(matches, shown, truncated)]


def test_stored_log_search_returns_sorted_page_and_writes_journal(spark, journal):
    clicks_df = click_log(
        spark,
        [{"result_rank": rank} for rank in (10, 2, None)] + [{"query_word": "[x]"}],
    )
    assert rows_of(search_stored_log(clicks_df, "++q", journal, n=2)) == [
        (1, "[10:00:00, 1, [q], null, 1, a.com]", 3, True),
        (2, "[10:00:00, 1, [q], 2, 1, a.com]", 3, True),
    ]
    assert read_journal_entries(journal) == [
        "INFO: search input: ++q",
        "Task Started: scan",
        "INFO: matches: 3",
        "INFO: shown: 2",
        "Task Ended: scan",
    ]


def test_condition_with_too_many_slots_raises_and_logs_failure(log, journal):
    with pytest.raises(ValueError, match="at most 4 slots"):
        search_stored_log(log, "++c++", journal)
    assert read_journal_entries(journal)[-1].startswith(
        "ERROR: Task Failed: scan - ValueError"
    )


@pytest.mark.parametrize("condition", ["", "|00:00:02+00+天气|火车+.com", "++nothing"])
def test_raw_file_search_matches_stored_log_search(
    spark, log, journal, tmp_path, condition
):
    write_delivery_file(tmp_path, SAMPLE_LINES[:5] + ["torn 天气 00 .com"], "a.log")
    delivery_dir = write_delivery_file(tmp_path, SAMPLE_LINES[5:], "b.log")
    raw_results_df = search_raw_files(spark, delivery_dir, condition, journal)
    assert rows_of(raw_results_df) == rows_of(
        search_stored_log(log, condition, journal)
    )
