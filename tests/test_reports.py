import json
from collections import defaultdict
from datetime import date

import pytest

from clickwake.jobs import reports
from clickwake.operators import ranks, traffic
from clickwake.sources.json_reports import export_json
from clickwake.sources.store import ClickStore
from clickwake.sources.versions import Versions
from tests.samples import (
    DAY,
    SAMPLE_LINES,
    click_log,
    write_delivery_file,
    read_journal_entries,
    rows_of,
    table,
)

NEXT_DAY = date(2024, 3, 11)


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in directory.rglob("part-*.json")
        for line in file.read_bytes().splitlines()
    ]


def test_traffic_report_writes_all_rows_to_json_and_logs_summary(
    spark, journal, tmp_path
):
    report_df = reports.traffic_report(
        spark,
        write_delivery_file(tmp_path, SAMPLE_LINES),
        "00:00:00|00:00:02",
        str(tmp_path),
        journal,
    )
    assert rows_of(report_df) == [
        ("search", None, 6),
        ("searchCount", "[Spark教程]", 1),
        ("searchCount", "[spark+sql]", 1),
        ("searchCount", "[天气预报]", 2),
        ("searchCount", "[火车票]", 2),
        ("visitCount", "demo.com.cn", 2),
        ("visitCount", "example.com", 2),
        ("visitCount", "sample.org", 2),
    ]
    assert {
        tuple(record.values()) for record in read_json_lines(tmp_path / "traffic")
    } == set(rows_of(report_df))
    assert read_journal_entries(journal) == [
        "INFO: period: 00:00:00|00:00:02",
        "Task Started: traffic_report",
        "INFO: searches: 6",
        "INFO: queries: 4",
        "INFO: sites: 3",
        "Task Ended: traffic_report",
    ]


def test_empty_period_reports_zero_total(spark, journal, tmp_path):
    report_df = reports.traffic_report(
        spark,
        write_delivery_file(tmp_path, SAMPLE_LINES),
        "05:00:00|04:00:00",
        str(tmp_path),
        journal,
    )
    assert rows_of(report_df) == [("search", None, 0)]


def test_count_by_site_with_default_and_first_match_rules(log):
    assert rows_of(traffic.count_by_site(log)) == [
        ("192.0.2.1", 1, 1),
        ("ccdemo.com", 1, 1),
        ("demo.com.cn", 2, 1),
        ("example.com", 3, 2),
        ("sample.org", 2, 2),
    ]
    assert dict(
        rows_of(traffic.count_by_site(log, rule="first_match"), "site", "cnt")
    ) == {
        "192.0.2.1:8080": 1,
        "Example.COM": 1,
        "demo.com.cn": 2,
        "example.com": 2,
        "sample.org": 2,
        "www.cc": 1,
    }


def test_distinct_counts_and_clicks_per_rank(log):
    assert rows_of(traffic.compute_distinct_counts(log)) == [(9, 6, 5, 5, 8)]
    assert rows_of(
        ranks.count_by_rank(log), "result_rank", "cnt", "cumulative_share"
    ) == [
        (1, 3, 3 / 9),
        (2, 2, 5 / 9),
        (3, 2, 7 / 9),
        (10, 2, 1.0),
    ]


def test_summarises_more_periods_than_fit_in_one_bitmask(spark, log):
    expected_by_end_time = {
        "00:00:00": (2, 1, 1),
        "00:00:02": (6, 4, 3),
        "0": (0, 0, 0),
    }
    periods = [
        (period_id, None, end)
        for period_id, end in enumerate(["00:00:00", *expected_by_end_time] * 17)
    ]
    schema = "period_id int, start_time string, end_time string"
    summaries_df = traffic.summarise_periods(log, table(spark, schema, periods))
    assert rows_of(summaries_df) == [
        (period_id, *expected_by_end_time[end]) for period_id, _, end in periods
    ]


def test_user_report_exports_first_n_users_in_lexicographic_order(
    spark, journal, tmp_path
):
    counts_df = reports.user_frequency_report(
        spark, write_delivery_file(tmp_path, SAMPLE_LINES), str(tmp_path), journal, n=3
    )
    assert rows_of(counts_df) == [
        ("007001", 2, True),
        ("007002", 2, True),
        ("17001", 1, True),
        ("42", 2, False),
        ("900", 2, False),
    ]
    exported = json.loads((tmp_path / "users.json").read_text("utf-8"))
    assert list(exported.items()) == [("007001", 2), ("007002", 2), ("17001", 1)]
    assert "INFO: groups: 5" in read_journal_entries(journal)


def test_ranks_in_report_keys_sort_lexicographically(spark, journal, tmp_path):
    reports.access_behaviour_report(
        spark, write_delivery_file(tmp_path, SAMPLE_LINES), str(tmp_path), journal
    )
    exported = json.loads((tmp_path / "ranks.json").read_text("utf-8"))
    assert list(exported)[-4:] == [
        "[天气预报]=>1",
        "[天气预报]=>10",
        "[天气预报]=>2",
        "[火车票]=>3",
    ]
    assert sum(exported.values()) == 9


def test_export_handles_edge_case_strings_and_overwrites_previous_export(
    spark, journal, log, tmp_path
):
    queries = ["", " ", '["a"\\b]', "[😀]", "[a\nb ]", "\x00", "长" * 20_000]
    reports.export_query_counts(log, str(tmp_path), journal)
    edge_case_df = click_log(
        spark,
        [{"log_date": NEXT_DAY, "query_word": query} for query in [*queries, None]],
    )
    exported_df = reports.export_query_counts(edge_case_df, str(tmp_path), journal)
    assert rows_of(exported_df) == [(NEXT_DAY, query, 1) for query in sorted(queries)]
    (partition_dir,) = (tmp_path / "query_counts").rglob("log_date=*")
    assert partition_dir.name == f"log_date={NEXT_DAY}"
    assert sorted(
        record["query_word"] for record in read_json_lines(partition_dir)
    ) == sorted(queries)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_json(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broken"):
        export_json(
            spark.range(2).filter("raise_error(concat('broken ', id)) IS NULL"),
            str(tmp_path),
            "numbers",
        )
    (dir_name,) = Versions(spark, f"{tmp_path}/numbers").folders
    assert sorted(
        record["id"]
        for record in read_json_lines(tmp_path / "numbers" / "data" / dir_name)
    ) == [0, 1]


def test_export_from_previous_process_is_expired_not_deleted(
    spark, tmp_path, monkeypatch
):
    export_json(spark.range(2), str(tmp_path), "numbers")
    (old_dir,) = (tmp_path / "numbers" / "data").iterdir()
    monkeypatch.setattr(
        "clickwake.sources.versions._written_in_this_run", defaultdict(set)
    )
    assert rows_of(export_json(spark.range(5, 6), str(tmp_path), "numbers")) == [(5,)]
    assert (
        len(read_json_lines(old_dir)) == 2
        and str(old_dir) in Versions(spark, f"{tmp_path}/numbers").expired()
    )


def test_export_does_not_overwrite_unrelated_files(journal, log, tmp_path):
    unrelated_file = tmp_path / "query_counts" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(ValueError, match="other than an earlier export"):
        reports.export_query_counts(log, str(tmp_path), journal)
    assert unrelated_file.exists()


def test_republishing_overwrites_only_delivered_days(spark, journal, tmp_path):
    output_dir = str(tmp_path / "out")
    write_delivery_file(tmp_path / "first", [*SAMPLE_LINES, "torn"])
    reports.publish_daily_reports(
        spark,
        write_delivery_file(tmp_path / "first", ["torn"], day=NEXT_DAY),
        output_dir,
        journal,
    )
    published_df = reports.publish_daily_reports(
        spark,
        write_delivery_file(tmp_path / "second", SAMPLE_LINES[4:6]),
        output_dir,
        journal,
    )
    assert rows_of(published_df) == [
        (DAY, "query", "[火车票]", 2),
        (DAY, "rank", "3", 2),
        (DAY, "site", "demo.com.cn", 2),
        (DAY, "total", None, 2),
        (DAY, "user", "900", 2),
        (NEXT_DAY, "rejected", None, 1),
    ]


def test_republishing_day_removes_stale_rows(spark, journal, tmp_path):
    output_dir = str(tmp_path / "out")
    reports.publish_daily_reports(
        spark,
        write_delivery_file(tmp_path, [*SAMPLE_LINES, "torn"]),
        output_dir,
        journal,
    )
    all_rejected_df = reports.publish_daily_reports(
        spark, write_delivery_file(tmp_path, ["torn", "too"]), output_dir, journal
    )
    assert rows_of(all_rejected_df) == [(DAY, "rejected", None, 2)]
    reports.publish_daily_reports(
        spark, write_delivery_file(tmp_path, SAMPLE_LINES), output_dir, journal
    )
    assert ClickStore(spark, f"{output_dir}/store").quarantine().isEmpty()


def test_completions_are_ranked_by_distinct_users_and_overwrite_previous_table(
    spark, log, tmp_path
):
    reports.publish_completions(log, str(tmp_path))
    users_by_query = {
        "[Ab]": "12",
        "ab": "3",
        "[a😀]": "122",
        "[ac]": "12",
        "[aa": "12",
        "[alone]": "11",
        "[]": "12",
    }
    clicks_df = click_log(
        spark,
        [
            {"query_word": query, "u_id": user}
            for query in users_by_query
            for user in users_by_query[query]
        ],
    )
    assert rows_of(
        reports.publish_completions(clicks_df, str(tmp_path)),
        "typed_text",
        "pos",
        "completion",
    ) == [
        *(
            ("a", pos, completion)
            for pos, completion in enumerate(("ab", "a😀", "aa", "ac"), 1)
        ),
        *((completion, 1, completion) for completion in ("aa", "ab", "ac", "a😀")),
    ]
