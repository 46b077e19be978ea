"""Check analyses against hand-calculated results on a small synthetic dataset with nulls and ties."""

from datetime import date, datetime
from math import log2

import pytest

from clickwake.plans import (
    click_graph,
    deliveries,
    journals,
    query_stats,
    ranks,
    saved_searches,
    stored_log,
    traffic,
    users,
)
from tests import odd_tables
from tests.duck import assert_same_rows

MON, TUE = date(2024, 3, 4), date(2024, 3, 5)
FIRST_LOAD = datetime(2024, 3, 4, 11)
SECOND_LOAD = datetime(2024, 3, 5, 11)

# The first two rows are legitimate repeat clicks; the third is a duplicate from a second load.
CLICKS = [
    (MON, "10:00:00", "1", "[A+b]", 1, 1, "www.x.com/p", FIRST_LOAD),
    (MON, "10:00:00", "1", "[A+b]", 1, 1, "www.x.com/p", FIRST_LOAD),
    (MON, "10:00:00", "1", "[A+b]", 1, 1, "www.x.com/p", SECOND_LOAD),
    (MON, "10:14:59", "01", "[a]", 2, 1, "www.ccy.com", FIRST_LOAD),
    (MON, "10:15:00", "2", "[a]", 20, 2, "www.x.com/p", FIRST_LOAD),
    (MON, "10:15:30", None, None, None, None, None, FIRST_LOAD),
    (TUE, "9:00:00", "1", "b", 0, 2, "", SECOND_LOAD),
    (TUE, "10:30:00", "", "[c c]", None, 1, "www.ccy.com", SECOND_LOAD),
]
GOOD_LINE = "t\tu\tq\t1\t1\turl"
SPACED_LINE = "t\tu\tq\t1  1\turl"
FILES = {"a": [GOOD_LINE, SPACED_LINE], "b": [SPACED_LINE, GOOD_LINE], "c": [GOOD_LINE]}
JOURNAL = [
    ("10:00:00", "Task Started: load"),
    ("10:00:04", "Task Ended: load"),
    ("10:00:10", "Task Started: load"),
    ("10:00:09", "Task Ended: load"),
    ("10:00:20", "Task Started: load"),
    ("10:00:21", "ERROR: Task Failed: scan - down"),
]
TABLES = {
    "click_log": [(str(row_id), *click) for row_id, click in enumerate(CLICKS)],
    "log_lines": [
        (name, line_no, MON, line)
        for name, lines in FILES.items()
        for line_no, line in enumerate(lines, 1)
    ],
    "journal_lines": [
        ("j", line_no, f"[{MON} {time}] {entry}")
        for line_no, (time, entry) in enumerate(JOURNAL, 1)
    ],
    "site_suffixes": [("cc",), ("com",)],
    "saved_searches": [
        ("s1", None, " ", None, ["a", "c"], []),
        ("s2", "", None, [""], ["c", None, "a", "a"], None),
        ("s3", None, None, None, ["nothing"], None),
    ],
    "search_history": [
        (seq, name, None)
        for seq, name in enumerate(["s1", "s1", None, "s2", "gone", "s1"])
    ],
}

EXPECTED = {
    stored_log.log_quality_profile: [
        (MON, "visit_time", 6, 0, 0),
        *(
            (MON, field, 6, 1, 0)
            for field in ("u_id", "query_word", "result_rank", "ordinal", "url")
        ),
        *(
            (TUE, field, 2, 0, 1)
            for field in ("visit_time", "u_id", "query_word", "url")
        ),
        (TUE, "result_rank", 2, 1, 1),
        (TUE, "ordinal", 2, 0, 0),
    ],
    stored_log.double_load_audit: [
        (FIRST_LOAD, 5, 0, 4, 0.0),
        (SECOND_LOAD, 3, 1, 2, 1 / 3),
    ],
    stored_log.daily_load_report: [
        (MON, FIRST_LOAD, 5, 3, 2, 0),
        (MON, SECOND_LOAD, 1, 1, 1, 1),
        (TUE, SECOND_LOAD, 2, 2, 2, 0),
    ],
    stored_log.load_delay_profile: [
        (MON, 0, 3, 3 / 6),
        (MON, 1, 2, 5 / 6),
        (MON, 25, 1, 1.0),
        (TUE, 0, 1, 1.0),
    ],
    deliveries.resent_files: [("a", 2, "a", 2), ("b", 2, "a", 2), ("c", 1, "c", 1)],
    deliveries.split_rule_comparison: [
        *((name, rule, "ok", 1) for name in "abc" for rule in ("single", "tab")),
        *((name, "single", "too_many", 1) for name in "ab"),
        *((name, "tab", "too_few", 1) for name in "ab"),
        *((name, "collapsed", "ok", 2) for name in "ab"),
        ("c", "collapsed", "ok", 1),
    ],
    query_stats.top_queries_per_hour: [
        (MON, 10, 1, "[a]", 2, 2),
        (MON, 10, 2, "[A+b]", 1, 3),
        (TUE, 10, 1, "[c c]", 1, 1),
    ],
    query_stats.top_urls_per_query: [
        ("[A+b]", 1, "www.x.com/p", 3, 1.0, 1),
        ("[a]", 1, "www.ccy.com", 1, 0.5, 2),
        ("[a]", 2, "www.x.com/p", 1, 0.5, 20),
        ("b", 1, "", 1, 1.0, 0),
        ("[c c]", 1, "www.ccy.com", 1, 1.0, None),
    ],
    query_stats.trending_queries: [
        (TUE, 1, "[c c]", 1, 0, 2.0),
        (TUE, 2, "b", 1, 0, 2.0),
    ],
    query_stats.query_term_counts: [("a", 5, 2, 3), ("b", 4, 2, 1), ("c", 1, 1, 1)],
    query_stats.query_click_quality: [
        ("[A+b]", 3, 1.0, 1.0, 1.0, 0.0),
        ("[a]", 2, 0.0, 0.5, 0.275, log2(2)),
    ],
    query_stats.suggest_query_completions: [("a", 1, "a", 2, 2)],
    ranks.rank_by_ordinal: [
        (1, 1, 3, 0.75, 1.0),
        (1, 2, 1, 0.25, 1.0),
        (2, 20, 1, 0.5, 1.0),
        (2, 0, 1, 0.5, 1.0),
    ],
    users.user_daily_counts: [
        (MON, "1", 3, 1),
        (MON, "01", 1, 1),
        (MON, "2", 1, 1),
        (TUE, "1", 1, 1),
        (TUE, "", 1, 1),
    ],
    users.user_frequency_distribution: [
        (MON, 1, 2, 1.0, 1.0),
        (MON, 3, 1, 1 / 3, 3 / 5),
        (TUE, 1, 2, 1.0, 1.0),
    ],
    users.user_retention: [
        (MON, 0, 3, 3, 1.0),
        (MON, 1, 1, 3, 1 / 3),
        (TUE, 0, 1, 1, 1.0),
    ],
    traffic.traffic_report_top: [
        (MON, "searchCount", 1, "[A+b]", 3, 0.6),
        (MON, "searchCount", 2, "[a]", 2, 0.4),
        (MON, "visitCount", 1, "x.com", 4, 0.8),
        (MON, "visitCount", 2, "ccy.com", 1, 0.2),
        (TUE, "searchCount", 1, "[c c]", 1, 0.5),
        (TUE, "searchCount", 2, "b", 1, 0.5),
        (TUE, "visitCount", 1, "", 1, 0.5),
        (TUE, "visitCount", 2, "ccy.com", 1, 0.5),
    ],
    traffic.total_searches: [(7,)],
    traffic.count_by_query: [("[A+b]", 3), ("[a]", 2), ("[c c]", 1)],
    traffic.count_by_site: [("ccy.com", 2, 1), ("x.com", 4, 1)],
    traffic.traffic_report_page: [
        ("search", 1, None, 7),
        ("searchCount", 1, "[A+b]", 3),
        ("searchCount", 2, "[a]", 2),
        ("searchCount", 3, "[c c]", 1),
        ("visitCount", 1, "ccy.com", 2),
        ("visitCount", 2, "x.com", 4),
    ],
    traffic.traffic_rollup: [
        ("all", None, None, None, 8, 4),
        ("day", MON, None, None, 6, 3),
        ("day", TUE, None, None, 2, 2),
        ("hour", MON, 10, None, 6, 3),
        ("hour", TUE, None, None, 1, 1),
        ("hour", TUE, 10, None, 1, 1),
        ("site", MON, 10, "x.com", 4, 2),
        ("site", MON, 10, "ccy.com", 1, 1),
        ("site", MON, 10, None, 1, 0),
        ("site", TUE, None, "", 1, 1),
        ("site", TUE, 10, "ccy.com", 1, 1),
    ],
    traffic.site_rule_comparison: [("ccy.com", "www.cc", 2)],
    saved_searches.equivalent_searches: [
        ("s1", "s1", 2, 4),
        ("s2", "s1", 2, 4),
        ("s3", "s3", 1, 0),
    ],
    saved_searches.search_site_breakdown: [
        (name, *site)
        for name in ("s1", "s2")
        for site in ((1, "ccy.com", 2, 2 / 3), (2, "x.com", 1, 1 / 3))
    ],
    saved_searches.cache_size_curve: [
        (1, 1, 0.25),
        *((size, 2, 0.5) for size in range(2, 101)),
    ],
    journals.task_duration_stats: [
        ("load", 2, 0, 1, 1.5, 4),
        ("scan", 0, 1, 0, None, None),
    ],
    click_graph.site_authority: [("ccy.com", 0.5, 2), ("x.com", 0.5, 2)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("analysis", EXPECTED)
def test_analysis_returns_expected_rows(spark, data_dir, analysis):
    assert_same_rows(analysis(spark, data_dir).collect(), EXPECTED[analysis])


def test_traffic_per_minute_returns_expected_counts(spark, data_dir):
    counts_by_minute = {
        row[:2]: row[2:]
        for row in traffic.traffic_per_minute(spark, data_dir).collect()
    }
    assert len(counts_by_minute) == 2 * 1440
    assert [counts_by_minute[MON, minute] for minute in (599, 600, 614, 615, 630)] == [
        (0, 0, 0, 0),
        (3, 1, 3, 3),
        (1, 1, 4, 4),
        (2, 1, 3, 6),
        (0, 0, 0, 6),
    ]
    assert counts_by_minute[TUE, 1439] == (0, 0, 0, 1)
