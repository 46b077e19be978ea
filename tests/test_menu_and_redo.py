from datetime import date

import pytest

from clickwake.jobs.load import (
    load_append,
    load_replace,
    load_resumably,
    load_validated,
)
from clickwake.jobs.menu import run_commands
from clickwake.jobs.merge import reload_days
from clickwake.jobs.redo import RedoTargets, retry_unfinished_runs
from clickwake.jobs.reports import traffic_report
from clickwake.jobs.search import search_raw_files
from clickwake.operators.journal import parse_journal, build_task_runs
from clickwake.sources.journal import Journal, read_journal_files
from clickwake.sources.keyed_table import KeyedTable
from tests.samples import (
    DAY,
    SAMPLE_LINES,
    write_delivery_file,
    read_journal_entries,
    journal_lines,
    rows_of,
    table,
)

NEXT_DAY = date(2024, 3, 11)


@pytest.fixture
def redo(spark, store, journal, tmp_path):
    """Return a function that retries the journal's unfinished runs, with an unrelated delivery as the default input."""

    def run_retries():
        targets = RedoTargets(
            write_delivery_file(tmp_path / "unrelated", SAMPLE_LINES[:1]), store
        )
        lines_df = read_journal_files(spark, journal.folder)
        outcomes_df = retry_unfinished_runs(
            lines_df, targets, str(tmp_path / "out"), Journal(spark, journal.folder)
        )
        return rows_of(outcomes_df, "task", "outcome", "total")

    return run_retries


def test_invalid_command_does_not_stop_other_commands(spark, log, journal):
    commands = [
        (2, "++天气"),
        (3, "++++"),
        (3, None),
        (4, "|00:00:01+++"),
        (5, "++++"),
        (6, None),
        (1, ""),
        (None, "x"),
    ]
    commands_df = table(
        spark,
        "menu_commands",
        [(seq, *command) for seq, command in enumerate(commands, 1)],
    )
    assert rows_of(run_commands(commands_df, log, journal)) == [
        (1, "ok", 4),
        (2, "invalid", None),
        (3, "ok", 9),
        (4, "ok", 4),
        (5, "ok", 5),
        (6, "ok", 8),
        (7, "skipped", None),
        (8, "skipped", None),
    ]
    assert dict(
        rows_of(
            build_task_runs(parse_journal(read_journal_files(spark, journal.folder))),
            "task",
            "status",
        )
    ) == {
        "scan #1": "finished",
        "raw_search #2": "failed",
        "raw_search #3": "finished",
        "traffic_report #4": "finished",
        "user_report #5": "finished",
        "rank_report #6": "finished",
    }
    assert {"INFO: search input: ++++", "INFO: period: |00:00:01+++"} <= set(
        read_journal_entries(journal)
    )


def test_unfinished_runs_are_retried_once_with_preceding_input(
    spark, log, store, journal, tmp_path, tiny_pieces
):
    console_entries = [
        "Task Started: scan",
        "INFO: search input: ++天气",
        "Task Started: scan",
        "INFO: search input: ++火车",
        *["INFO: waiting"] * 20,
        "Task Started: raw_search #7",
        "INFO: search input: ++++",
        "ERROR: Task Failed: raw_search - too many slots",
        "Task Started: traffic_report",
        "INFO: period: 00:00:00|00:00:01",
        "Task Started: traffic_report",
        "Task Started: user_report",
        "Task Started: rank_report",
        "Task Ended: rank_report",
        "Task Started: backup",
        "ERROR: Task Failed: load - disk full",
    ]
    lines_df = journal_lines(
        spark, [f"[2024-03-10 10:00:00] {entry}" for entry in console_entries]
    )
    store.append(log)
    targets = RedoTargets(write_delivery_file(tmp_path, SAMPLE_LINES), store)
    output_dir = tmp_path / "out"
    expected = [
        (1, None, "no_input", None),
        (3, "++天气", "redone", 4),
        (25, "++火车", "redone", 2),
        (27, "++++", "invalid_input", None),
        (28, None, "redone", 9),
        (30, "00:00:00|00:00:01", "redone", 4),
        (31, None, "redone", 5),
        (34, None, "unknown_task", None),
        (35, None, "no_input", None),
    ]
    columns = ("line_no", "typed_input", "outcome", "total")
    assert (
        rows_of(
            retry_unfinished_runs(lines_df, targets, str(output_dir), journal), *columns
        )
        == expected
    )
    (results_dir,) = (output_dir / "results").iterdir()
    assert spark.read.parquet(str(results_dir / "scan")).count() == 4
    assert (results_dir / "user_report").exists() and not (
        results_dir / "rank_report"
    ).exists()

    entries_before_rerun = read_journal_entries(journal)
    assert (
        rows_of(
            retry_unfinished_runs(lines_df, targets, str(output_dir), journal), *columns
        )
        == expected
    )
    assert read_journal_entries(journal) == entries_before_rerun


def test_console_tasks_are_retried_with_recorded_arguments(
    spark, log, store, journal, tmp_path
):
    write_delivery_file(tmp_path, SAMPLE_LINES[:4], "a.log")
    targets = RedoTargets(
        write_delivery_file(tmp_path, SAMPLE_LINES[4:], "b.log"), store, log
    )
    runs = {
        ("one", 1): ("load", None, ["a.log"], True, "superseded", None),
        ("one", 2): ("load", None, ["a.log", "a.log"], None, "redone", 4),
        ("one", 5): ("raw_search", "++天气", ["b.log"], None, "redone", 2),
        ("one", 6): (
            "traffic_report",
            "|00:00:02",
            ["b.log", "a.log"],
            None,
            "redone",
            6,
        ),
        ("one", 7): ("rank_report", None, ["late.log"], None, "missing_input", None),
        ("two", 1): ("load", None, ["a.log"], False, "superseded", None),
        ("two", 2): ("load", None, ["b.log"], True, "redone", 5),
        ("two", 3): ("user_report", None, [], None, "no_input", None),
        ("two", 4): ("scan", "+900", None, None, "redone", 2),
        ("two", 5): ("export json", None, None, None, "redone", 6),
    }
    entries = [(*key, f"Task Started: {run[0]}") for key, run in runs.items()]
    entries += [("one", 3, "Task Started: load"), ("one", 4, "Task Ended: load")]
    lines_df = table(
        spark,
        "journal_lines",
        [(*key, f"[2024-03-10 10:00:00] {entry}") for *key, entry in entries],
    )
    arguments_df = table(
        spark, "task_arguments", [(*key, *run[1:4]) for key, run in runs.items()]
    )

    def run_retries():
        rows = retry_unfinished_runs(
            lines_df, targets, str(tmp_path / "out"), journal, arguments_df
        ).collect()
        return {(row.file_name, row.line_no): (row.outcome, row.total) for row in rows}

    expected = {key: run[4:] for key, run in runs.items()}
    assert run_retries() == expected
    write_delivery_file(tmp_path, SAMPLE_LINES[:2], "late.log")
    assert run_retries() == expected | {("one", 7): ("redone", 2)}
    stores_df = KeyedTable(spark, str(tmp_path / "out" / "console_stores")).read()
    assert rows_of(stores_df.groupBy("console").count()) == [("one", 4), ("two", 5)]


def test_failed_jobs_are_retried_with_all_journalled_arguments(
    spark, journal, redo, tmp_path
):
    with pytest.raises(FileNotFoundError):
        traffic_report(
            spark, str(tmp_path / "in"), "12:00:00|", str(tmp_path / "out"), journal
        )
    with pytest.raises(FileNotFoundError):
        search_raw_files(spark, str(tmp_path / "in"), "++天气", journal, max_rank=2)
    write_delivery_file(tmp_path, SAMPLE_LINES)
    assert redo() == [("raw_search", "redone", 3), ("traffic_report", "redone", 2)]


def test_superseded_replace_does_not_overwrite_later_loads(
    store, journal, redo, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_replace(str(tmp_path / "mistyped" / "in"), store, journal)
    load_replace(
        write_delivery_file(tmp_path / "first", SAMPLE_LINES[:5]), store, journal
    )
    load_append(
        write_delivery_file(tmp_path / "second", SAMPLE_LINES[5:8]), store, journal
    )
    write_delivery_file(tmp_path / "mistyped", SAMPLE_LINES[:2])
    assert redo() == [("load", "superseded", None)] and store.clicks().count() == 8


def test_loads_are_retried_in_order_once_input_exists(store, journal, redo, tmp_path):
    for load_fn, dir_name in (
        (load_validated, "a"),
        (load_resumably, "b"),
        (load_append, "c"),
    ):
        with pytest.raises(FileNotFoundError):
            load_fn(str(tmp_path / dir_name / "in"), store, journal)
    write_delivery_file(tmp_path / "a", SAMPLE_LINES[:2])
    write_delivery_file(tmp_path / "b", SAMPLE_LINES[2:5])
    assert redo() == [
        ("append", "failed_again", None),
        ("resume", "redone", 5),
        ("validate", "redone", 2),
    ]
    write_delivery_file(tmp_path / "c", SAMPLE_LINES[6:])
    assert {outcome for _, outcome, _ in redo()} == {
        "redone"
    } and store.clicks().count() == 8


def test_retried_reload_preserves_days_loaded_after_failure(
    store, journal, redo, tmp_path
):
    with pytest.raises(FileNotFoundError):
        reload_days(str(tmp_path / "old" / "in"), store, journal)
    reload_days(write_delivery_file(tmp_path / "new", SAMPLE_LINES), store, journal)
    for day in (DAY, NEXT_DAY):
        write_delivery_file(tmp_path / "old", SAMPLE_LINES[:2], day=day)
    assert redo() == [("reload_days", "redone", 11)]
