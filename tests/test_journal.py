from datetime import datetime

import pytest

from clickwake.operators.journal import (
    parse_journal,
    audit_searches,
    build_task_runs,
    find_unfinished_tasks,
)
from clickwake.sources.journal import read_journal_files
from tests.samples import journal_lines, rows_of

LINES = [
    "[2024-03-10 01:59:58] Task Started: load",
    "[2024-03-10 02:00:02] Task Ended: load",
    "[2024-03-10 10:01:00] INFO: 查询",
    "[2024-03-10 10:01:00] Task Started: scan",
    "[2024-03-10 10:02:00] Task Started: scan",
    "[2024-03-10 10:02:00] Task Ended: scan",
    "[2024-03-10 10:03:00] Task Started: report",
    "[2024-03-10 10:02:59] ERROR: Task Failed: report - no input - at all",
    "[2024-03-10 10:04:00] Task Started: load",
    "[2024-03-10 10:05:00] ERROR: Task Failed: export - ",
    "[2024-03-10 10:06:00] Task Ended: export",
    "[2024-02-30 10:07:00] Task Ended: load",
]


def test_run_status_is_determined_by_next_event_for_same_task(spark):
    runs = build_task_runs(parse_journal(journal_lines(spark, LINES)))
    assert rows_of(runs, "line_no", "task", "status", "seconds", "error") == [
        (1, "load", "finished", 4, None),
        (4, "scan", "unfinished", None, None),
        (5, "scan", "finished", 0, None),
        (7, "report", "failed", -1, "no input - at all"),
        (9, "load", "unfinished", None, None),
        (10, "export", "failed", None, ""),
    ]


def test_finds_failed_and_unfinished_runs(spark):
    unfinished_runs = find_unfinished_tasks(parse_journal(journal_lines(spark, LINES)))
    assert rows_of(unfinished_runs, "line_no", "started_at") == [
        (4, datetime(2024, 3, 10, 10, 1)),
        (7, datetime(2024, 3, 10, 10, 3)),
        (9, datetime(2024, 3, 10, 10, 4)),
        (10, None),
    ]


def test_run_can_span_multiple_chunks(spark, tiny_pieces):
    runs = build_task_runs(
        parse_journal(journal_lines(spark, [LINES[0], *[LINES[2]] * 50, LINES[1]]))
    )
    assert rows_of(runs, "line_no", "status", "seconds") == [(1, "finished", 4)]


def test_search_audit_counts_only_first_response_per_request(spark):
    messages = [
        "matches: 9",
        "search input: a",
        "cache miss",
        "matches: 3",
        "matches: 4",
        "search input: a",
    ]
    messages += ["search input: a", "matches: x", "cache hit: 5"]
    lines = journal_lines(
        spark, [f"[2024-03-10 10:00:00] INFO: {message}" for message in messages]
    )
    assert rows_of(audit_searches(parse_journal(lines))) == [("a", 3, 1, 1, 1, 3, 5)]


def test_task_runs_round_trip_through_journal(spark, journal):
    with journal.task("load"):
        journal.info("two\nlines")
    with pytest.raises(KeyError), journal.task("scan"):
        raise KeyError("gone")
    journal.started("report")

    events = parse_journal(read_journal_files(spark, journal.folder))
    assert events.select("file_name").distinct().count() == 1
    assert rows_of(build_task_runs(events), "line_no", "task", "status", "error") == [
        (1, "load", "finished", None),
        (4, "scan", "failed", "KeyError: 'gone'"),
        (6, "report", "unfinished", None),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 500)]
    file_names = ["east/console.txt", "west wing/console.txt"]
    for name in file_names:
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ]
    assert rows_of(read_journal_files(small_split_session, str(tmp_path))) == expected
