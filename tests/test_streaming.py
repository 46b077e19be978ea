"""Streaming tests that restart each job between deliveries and include late-arriving rows in later deliveries."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickwake.schemas import CLICK_FIELDS, TABLES
from clickwake.sources.keyed_table import KeyedTable
from clickwake.streaming.ingest import load_continuously
from clickwake.streaming.runtime import stream_table
from clickwake.streaming.searches import (
    read_daily_alerts,
    record_alerts,
    track_recent_searches,
)
from clickwake.streaming.sessions import track_sessions
from clickwake.streaming.tasks import track_tasks
from clickwake.streaming.traffic import (
    track_hot_queries,
    track_site_traffic,
    track_user_totals,
)
from tests.samples import (
    DAY,
    SAMPLE_LINES,
    NINE_RECORDS,
    make_arrow_table,
    make_click_rows,
    write_delivery_file,
    rows_of,
    table,
)

OLD_DATE = date(2020, 1, 1)


class StreamingJobRunner:
    """Writes input rows for a streaming job and runs it until all available data is processed."""

    def __init__(self, spark, base_dir: Path, job, table_name="click_log", **arguments):
        self.spark = spark
        self.job = job
        self.table_name = table_name
        self.arguments = arguments
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()

    def send(self, rows):
        if self.table_name == "click_log":
            rows = [(*row, datetime(2024, 3, 11)) for row in make_click_rows(rows)]
        pq.write_table(
            make_arrow_table(TABLES[self.table_name], rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}",
        )
        self.run()

    def run(self):
        stream_df = stream_table(self.spark, str(self.inbox), self.table_name)
        self.job(stream_df, output=self.output, **self.arguments).awaitTermination()

    def rows(self):
        return rows_of(KeyedTable(self.spark, self.output).read())


def at(hour, minute=0):
    return datetime(2024, 3, 10, hour, minute)


def test_lines_are_ingested_exactly_once_across_restarts(store, tmp_path):
    (tmp_path / "in").mkdir()
    load_continuously(str(tmp_path / "in"), store).awaitTermination()
    write_delivery_file(tmp_path, SAMPLE_LINES[:3], "a.log")
    delivery_dir = write_delivery_file(
        tmp_path, [*SAMPLE_LINES[3:5], "torn"], "b.log", OLD_DATE
    )
    load_continuously(delivery_dir, store, files_per_batch=1).awaitTermination()
    write_delivery_file(tmp_path, SAMPLE_LINES[5:], "c.log")
    for _ in range(2):
        load_continuously(delivery_dir, store).awaitTermination()
    assert rows_of(store.clicks(), *CLICK_FIELDS) == sorted(NINE_RECORDS)
    assert rows_of(store.quarantine(), "log_date", "file_name", "reason") == [
        (OLD_DATE, "b.log", "too_few")
    ]


def test_running_stream_ingests_new_files_in_initially_empty_directory(store, tmp_path):
    (tmp_path / "in").mkdir()
    query = load_continuously(str(tmp_path / "in"), store, interval="100 milliseconds")
    try:
        partition_dir = f"log_date={DAY}"
        Path(
            write_delivery_file(tmp_path / "ready", SAMPLE_LINES), partition_dir
        ).rename(tmp_path / "in" / partition_dir)
        # The first call may return based on a directory listing that started before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(store.clicks(), "log_date") == [(DAY,)] * 9


def test_late_visit_is_counted_in_its_event_time_hour(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, track_site_traffic)
    runner.send([{"visit_time": "02:59:59"}, {"url": None}, {"visit_time": "24:00:00"}])
    runner.send(
        [{"visit_time": "02:00:00", "url": "WWW.A.COM/x"}, {"log_date": OLD_DATE}]
    )
    assert runner.rows() == [
        (datetime(2020, 1, 1, 10), "a.com", 1),
        (at(2), "a.com", 2),
    ]


def test_stream_is_stateless_and_does_not_rewrite_unaffected_partitions(
    spark, tmp_path
):
    runner = StreamingJobRunner(spark, tmp_path, track_site_traffic)
    runner.send([{"log_date": OLD_DATE}, {}])
    old_files = set(Path(runner.output).glob(f"data/*/part={OLD_DATE}/*/*.parquet"))
    runner.send([{}])
    assert old_files and old_files == set(
        Path(runner.output).glob(f"data/*/part={OLD_DATE}/*/*.parquet")
    )
    assert not Path(runner.output, "checkpoint", "state").exists()


def test_late_click_counts_toward_hot_query_threshold(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, track_hot_queries)
    runner.send([{"visit_time": "00:29:59"}] * 4)
    assert runner.rows() == []
    runner.send([{"log_date": date(2024, 3, 9), "visit_time": "23:30:00"}])
    assert runner.rows() == [(datetime(2024, 3, 9, 23, 30), "[q]", 5)]
    runner.send([{"log_date": OLD_DATE}] * 5)
    assert len(runner.rows()) == 5


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    runner = StreamingJobRunner(spark, tmp_path, track_user_totals)
    original_rewrite = KeyedTable.rewrite

    def rewrite_then_crash(*arguments):
        original_rewrite(*arguments)
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "rewrite", rewrite_then_crash)
        runner.send([{}, {}, {"u_id": ""}, {"u_id": None}])
    runner.run()
    runner.send([{"log_date": OLD_DATE}, {}])
    assert runner.rows() == [("", 1, DAY, DAY, 1), ("1", 4, OLD_DATE, DAY, 2)]


def test_late_click_merges_two_sessions(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, track_sessions)
    runner.send(
        [{"visit_time": time} for time in ("02:00:00", "03:00:00", "09:00:00")]
        + [{"u_id": "2"}]
    )
    runner.send([{"visit_time": None}])
    assert len(runner.rows()) == 4
    runner.send([{"visit_time": "02:30:00"}, {"visit_time": "09:00:00"}])
    assert runner.rows() == [
        ("1", at(2), at(3), 3, DAY),
        ("1", at(9), at(9), 2, DAY),
        ("2", at(10), at(10), 1, DAY),
    ]


def test_session_update_for_late_click_prunes_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    runner = StreamingJobRunner(spark, tmp_path, track_sessions)
    read_parts = KeyedTable.read_parts
    parts_read = set()
    prev_day = date(2024, 3, 9)
    unaffected_day = date(2024, 3, 15)
    today = date(2024, 3, 20)
    runner.send(
        [
            {"log_date": prev_day, "visit_time": "23:35:00"},
            {"visit_time": "00:30:00"},
            {"log_date": unaffected_day},
        ]
    )
    monkeypatch.setattr(
        KeyedTable,
        "read_parts",
        lambda self, parts: parts_read.update(parts) or read_parts(self, parts),
    )
    runner.send([{"visit_time": "00:05:00"}, {"log_date": today}])
    assert parts_read == {f"{prev_day}_{prev_day}", f"{DAY}_{DAY}"}
    runner.send([{"log_date": prev_day, "visit_time": "23:10:00"}])
    assert (
        runner.rows()[0] == ("1", datetime(2024, 3, 9, 23, 10), at(0, 30), 4, DAY)
        and len(runner.rows()) == 3
    )


def test_saved_search_matches_are_recorded_exactly_once(spark, tmp_path):
    searches_df = table(
        spark,
        "saved_searches",
        [("all", *[None] * 5), ("rain", None, None, None, ["雨"], None)],
    )
    runner = StreamingJobRunner(spark, tmp_path, record_alerts, searches=searches_df)
    runner.send([{}, {"query_word": "[雨雨]", "visit_time": None}])
    runner.send([{"visit_time": "08:00:00"}])
    runner.run()
    assert rows_of(read_daily_alerts(spark, runner.output)) == [
        ("all", DAY, 3, "08:00:00", "10:00:00"),
        ("rain", DAY, 1, None, None),
    ]


def test_late_journal_line_does_not_overwrite_task_state(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, track_tasks, "journal_lines")
    runner.send(
        [("c", 9, "[2024-03-10 02:30:00] Task Started: load"), ("c", 10, "noise")]
    )
    runner.send([("c", 2, "[2024-03-10 11:00:00] ERROR: Task Failed: load - full")])
    assert runner.rows() == [("c", "load", "running", 9, at(2, 30), 1, 1)]


def test_recent_searches_restore_evicted_search_and_ignore_stale_requests(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark, tmp_path, track_recent_searches, "search_history", n=2
    )
    runner.send(
        [(10, "a", at(1)), (20, "b", at(2)), (30, "c", at(3)), (99, None, at(4))]
    )
    runner.send([(40, "a", None), (5, "c", at(9)), (6, "d", at(9))])
    assert runner.rows() == [(1, "a", 40, None), (2, "c", 30, at(3))]
