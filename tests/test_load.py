import re
from datetime import date, datetime
from hashlib import md5
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from clickwake.jobs.load import (
    load_append,
    load_catalog_table,
    load_replace,
    load_resumably,
    load_validated,
)
from clickwake.jobs.merge import load_if_absent, load_missing_rows, reload_days
from clickwake.jobs.repair import repair_duplicate_loads
from clickwake.schemas import CLICK_FIELDS
from clickwake.session import defaults
from clickwake.sources.journal import Journal
from clickwake.sources.store import ClickStore
from clickwake.streaming.ingest import load_continuously
from tests.samples import (
    DAY,
    SAMPLE_LINES,
    NINE_RECORDS,
    make_click_rows,
    write_delivery_file,
    read_journal_entries,
    log_lines,
    rows_of,
    table,
)

NEXT_DAY = date(2024, 3, 11)
THIRD_DAY = date(2024, 3, 12)

# A synthetic log line truncated mid-record.
TRUNCATED_LINE = " 10:00:00\t1\t[cut"


def list_parquet_files(store, pattern="*"):
    return {
        path
        for path in Path(store.path).rglob("*.parquet")
        if path.parent.match(pattern)
    }


def test_append_duplicates_rows_and_replace_overwrites(store, journal, tmp_path):
    input_path = write_delivery_file(tmp_path, SAMPLE_LINES)
    counts = [
        load(input_path, store, journal).count()
        for load in (load_replace, load_append, load_replace)
    ]
    assert counts == [9, 18, 9]
    assert rows_of(store.clicks(), *CLICK_FIELDS) == sorted(NINE_RECORDS)


def test_row_ids_are_unique_across_loads(store, journal, tmp_path):
    input_path = write_delivery_file(tmp_path, SAMPLE_LINES)
    load_append(input_path, store, journal)
    row_ids = {
        click.row_id for click in load_append(input_path, store, journal).collect()
    }
    assert len(row_ids) == 18 and all(
        re.fullmatch("[0-9a-f]{32}", row_id) for row_id in row_ids
    )


def test_rejected_lines_are_quarantined_verbatim_and_journalled(
    store, journal, tmp_path
):
    load_replace(
        write_delivery_file(tmp_path, [SAMPLE_LINES[0], TRUNCATED_LINE]), store, journal
    )
    assert rows_of(store.quarantine(), "log_date", "file_name", "line", "reason") == [
        (DAY, "clicks.log", TRUNCATED_LINE, "too_few")
    ]
    assert read_journal_entries(journal) == [
        "Task Started: load",
        "INFO: stored rows: 1",
        "INFO: rejected lines: 1",
        "Task Ended: load",
    ]


def test_missing_input_raises_and_leaves_store_unchanged(store, journal, log, tmp_path):
    store.append(log)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        load_replace(str(tmp_path / "nowhere"), store, journal)
    assert read_journal_entries(journal)[-1].startswith(
        "ERROR: Task Failed: load - FileNotFoundError"
    )
    assert store.clicks().count() == 9


def test_unpartitioned_input_without_log_date_is_rejected(store, journal, tmp_path):
    (tmp_path / "flat").mkdir()
    (tmp_path / "flat" / "clicks.log").write_text(SAMPLE_LINES[0], encoding="utf-8")
    with pytest.raises(ValueError, match="log_date=yyyy-MM-dd"):
        load_append(str(tmp_path / "flat"), store, journal)


def test_unpartitioned_input_loads_with_explicit_log_date(store, journal, tmp_path):
    (tmp_path / "flat").mkdir()
    (tmp_path / "flat" / "clicks.log").write_text(SAMPLE_LINES[0], encoding="utf-8")
    loaded_at = datetime(2024, 3, 10, 2, 30)
    load_append(
        str(tmp_path / "flat" / "clicks.log"),
        store,
        journal,
        log_date=DAY,
        loaded_at=loaded_at,
    )
    load_resumably(str(tmp_path / "flat"), store, journal, log_date=NEXT_DAY)
    (day, first_loaded_at), (next_day, second_loaded_at) = rows_of(
        store.clicks("loaded_at"), "log_date", "loaded_at"
    )
    assert (day, next_day, first_loaded_at) == (
        DAY,
        NEXT_DAY,
        loaded_at,
    ) and second_loaded_at > loaded_at
    with pytest.raises(ValueError, match="takes no log date"):
        load_append(
            write_delivery_file(tmp_path, SAMPLE_LINES),
            store,
            journal,
            log_date=NEXT_DAY,
        )


def test_failed_replace_leaves_store_unchanged(store, log):
    store.append(log)
    with pytest.raises(Exception, match="broken"):
        store.replace(log.withColumn("url", raise_error("broken").cast("string")))
    assert rows_of(store.clicks()) == rows_of(log)


def test_replace_rejects_non_store_directory(store, log):
    unrelated_file = Path(store.path) / "rows" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(ValueError, match="does not belong to a click store"):
        store.replace(log)
    assert unrelated_file.exists()


@pytest.mark.parametrize(
    "file_format, options", [("orc", {"compression": "zlib"}), ("json", {})]
)
def test_other_file_formats_round_trip(spark, log, tmp_path, file_format, options):
    store = ClickStore(spark, str(tmp_path), file_format, options)
    store.append(log)
    assert rows_of(store.clicks()) == rows_of(log)


def test_catalog_table_load_respects_save_mode(spark, journal, tmp_path):
    spark.sql(f"CREATE DATABASE loads LOCATION '{tmp_path}/warehouse'")
    lines = log_lines(spark, {DAY: [*SAMPLE_LINES, TRUNCATED_LINE]})
    counts = []
    for mode in ("overwrite", "append", "ignore", "overwrite"):
        rejected_df = load_catalog_table(lines, "loads.clicks", mode, journal)
        counts.append(spark.table("loads.clicks").count())
    assert counts == [9, 18, 18, 9]
    assert rows_of(rejected_df, "line") == [(TRUNCATED_LINE,)]


def test_revision_changes_only_on_write(store, log):
    store.append(log)
    revision = store.revision()
    assert store.revision() == revision
    store.replace(log)
    assert store.revision() != revision


def test_validation_either_stores_or_quarantines_each_line(spark, store, journal):
    lines = log_lines(
        spark,
        {
            DAY: [
                SAMPLE_LINES[0],
                TRUNCATED_LINE,
                SAMPLE_LINES[1] + "\textra",
                "t u q x 1 url",
            ]
        },
    )
    quarantine = load_validated(lines, store, journal)
    assert rows_of(quarantine, "line_no", "reason") == [
        (2, "too_few"),
        (3, "too_many"),
        (4, "bad_integer"),
    ]
    assert rows_of(store.clicks("line_no"), "line_no") == [(1,)]


class CrashingJournal(Journal):
    """Journal that simulates a process crash just before ``fatal_file`` is marked complete."""

    fatal_file = ""

    def ended(self, *tasks):
        if any(task.endswith(self.fatal_file) for task in tasks):
            raise KeyboardInterrupt
        super().ended(*tasks)


@pytest.mark.parametrize("fatal_file", ["a.log", "b.log", "c d.log"])
def test_resumed_load_stores_each_line_exactly_once(
    spark, store, journal, tmp_path, fatal_file
):
    write_delivery_file(tmp_path, SAMPLE_LINES[:4], "a.log")
    write_delivery_file(tmp_path, [*SAMPLE_LINES[4:], TRUNCATED_LINE], "b.log")
    input_path = write_delivery_file(tmp_path, [TRUNCATED_LINE], "c d.log")
    crashing_journal = CrashingJournal(spark, journal.folder)
    crashing_journal.fatal_file = fatal_file
    with pytest.raises(KeyboardInterrupt):
        load_resumably(input_path, store, crashing_journal, files_per_wave=1)
    interrupted_files = list_parquet_files(
        store, f"part=file-{md5(fatal_file.encode()).hexdigest()}"
    )
    completed_files = list_parquet_files(store) - interrupted_files

    counts = load_resumably(input_path, store, journal)
    assert rows_of(counts) == [
        ("a.log", 4, 0, 3),
        ("b.log", 5, 1, 3),
        ("c d.log", 0, 1, 0),
    ]
    assert interrupted_files and not interrupted_files & list_parquet_files(store)
    assert completed_files <= list_parquet_files(store)


def test_rerun_of_completed_resumable_load_ingests_only_new_files(
    spark, store, journal, tmp_path
):
    input_path = write_delivery_file(tmp_path, SAMPLE_LINES)
    load_resumably(input_path, store, journal)
    files_before = list_parquet_files(store)
    load_resumably(input_path, store, Journal(spark, journal.folder))
    assert list_parquet_files(store) == files_before

    write_delivery_file(tmp_path, SAMPLE_LINES[:2], day=NEXT_DAY)
    assert rows_of(
        load_resumably(input_path, store, Journal(spark, journal.folder))
    ) == [("clicks.log", 11, 0, 5)]
    assert files_before < list_parquet_files(store)


def test_numeric_file_names_remain_distinct(store, journal, tmp_path):
    for file_name, lines in (("007", SAMPLE_LINES[:2]), ("7", SAMPLE_LINES[:1])):
        partition_dir = tmp_path / "in" / f"log_date={DAY}" / f"file_name={file_name}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part").write_text("\n".join(lines), encoding="utf-8")
    assert rows_of(load_resumably(str(tmp_path / "in"), store, journal)) == [
        ("007", 2, 0, 2),
        ("7", 1, 0, 1),
    ]


def test_store_supports_mixed_load_modes(spark, store, journal, tmp_path):
    input_path = write_delivery_file(tmp_path, [*SAMPLE_LINES, TRUNCATED_LINE])
    counts = []
    load_continuously(input_path, store).awaitTermination()
    for load in (
        load_resumably,
        load_append,
        load_missing_rows,
        load_if_absent,
        reload_days,
    ):
        load(input_path, store, journal)
        counts.append((store.clicks().count(), store.quarantine().count()))
    assert counts == [(18, 2), (27, 3), (27, 3), (27, 3), (9, 1)]


def test_load_if_absent_skips_existing_partitions(spark, store, journal, log):
    store.append(log)
    files_before = list_parquet_files(store)
    lines = log_lines(
        spark,
        {
            DAY: SAMPLE_LINES[:1],
            NEXT_DAY: SAMPLE_LINES[:2],
            THIRD_DAY: [TRUNCATED_LINE],
        },
    )
    assert rows_of(load_if_absent(lines, store, journal)) == [
        (DAY, 9, 5, 6, 33, False),
        (NEXT_DAY, 2, 2, 1, 3, True),
    ]
    assert files_before < list_parquet_files(store)

    stored_rows = rows_of(store.clicks())
    assert rows_of(load_if_absent(lines, store, journal), "created") == [
        (False,),
        (False,),
    ]
    assert rows_of(store.clicks()) == stored_rows and store.quarantine().count() == 1


def test_reload_days_overwrites_only_partitions_in_input(spark, store, journal):
    reload_days(
        log_lines(
            spark, {DAY: [*SAMPLE_LINES, TRUNCATED_LINE], NEXT_DAY: SAMPLE_LINES}
        ),
        store,
        journal,
    )
    next_day_files = list_parquet_files(store, f"section=clicks/log_date={NEXT_DAY}/*")
    lines = log_lines(
        spark,
        {
            DAY: SAMPLE_LINES[:2],
            NEXT_DAY: [TRUNCATED_LINE],
            THIRD_DAY: SAMPLE_LINES[:1],
        },
    )
    assert rows_of(reload_days(lines, store, journal), "log_date", "cnt", "action") == [
        (DAY, 2, "replaced"),
        (NEXT_DAY, 9, "kept"),
        (THIRD_DAY, 1, "added"),
    ]
    assert next_day_files and next_day_files <= list_parquet_files(store)
    reload_days(lines, store, journal)
    assert store.clicks().count() == 12
    assert rows_of(store.quarantine(), "log_date") == [(NEXT_DAY,)]


def test_load_missing_rows_inserts_only_missing_occurrences(
    spark, store, journal, tiny_pieces
):
    invalid_rank_line = "10:00:00 1 [q] x 1 a.com"
    reload_days(
        log_lines(spark, {DAY: [*SAMPLE_LINES, invalid_rank_line]}), store, journal
    )
    rows_before = set(rows_of(store.clicks()))
    lines = log_lines(
        spark,
        {
            DAY: [SAMPLE_LINES[4], *[invalid_rank_line] * 6, TRUNCATED_LINE],
            NEXT_DAY: [SAMPLE_LINES[4]],
        },
    )

    merge_summary = load_missing_rows(lines, store, journal)
    assert rows_of(merge_summary, "delivered", "stored_before", "stored_after") == [
        (1, 0, 1),
        (1, 2, 2),
        (6, 1, 6),
    ]
    rows_after = set(rows_of(store.clicks()))
    assert rows_before < rows_after and len(rows_after) == 16
    load_missing_rows(lines, store, journal)
    assert set(rows_of(store.clicks())) == rows_after


def test_repair_removes_only_duplicates_from_later_load(
    spark, store, journal, tiny_pieces
):
    invalid_rank_line = "10:00:00 1 [q] x 1 a.com"
    late_line = "11:00:00 2 [late] 1 1 a.com"
    first_loaded_at = datetime(2024, 3, 12)
    second_loaded_at = datetime(2024, 3, 13)
    load_append(
        log_lines(
            spark, {DAY: [*SAMPLE_LINES, invalid_rank_line], NEXT_DAY: SAMPLE_LINES}
        ),
        store,
        journal,
        loaded_at=first_loaded_at,
    )
    original_rows = rows_of(store.clicks("loaded_at"))
    next_day_files = list_parquet_files(store, f"log_date={NEXT_DAY}/*")
    load_append(
        log_lines(
            spark, {DAY: [*SAMPLE_LINES, invalid_rank_line, late_line, TRUNCATED_LINE]}
        ),
        store,
        journal,
        loaded_at=second_loaded_at,
    )

    repaired_df = repair_duplicate_loads(store, journal)
    assert (
        rows_of(repaired_df.filter("u_id != '2'")) == original_rows
        and repaired_df.count() == len(original_rows) + 1
    )
    assert rows_of(store.removed(), "loaded_at") == [
        (second_loaded_at,)
    ] * 10 and "INFO: removed rows: 10" in read_journal_entries(journal)
    assert (
        next_day_files
        and next_day_files <= list_parquet_files(store)
        and store.quarantine().count() == 1
    )
    revision = store.revision()
    repair_duplicate_loads(store, journal)
    assert store.revision() == revision


def test_repair_finds_duplicates_and_affected_partitions_in_one_pass(
    spark, store, journal
):
    load_append(
        log_lines(spark, {DAY: SAMPLE_LINES, NEXT_DAY: SAMPLE_LINES}), store, journal
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", store.path)
    try:
        repair_duplicate_loads(store, journal)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Expect one Spark job before the shuffle on the record key and one after it.
    assert len(sc.statusTracker().getJobIdsForGroup(store.path)) == 2


def test_repair_prunes_partitions_and_shuffles_each_field_once(
    spark, store, journal, monkeypatch, capsys
):
    for day in (12, 13):
        load_append(
            log_lines(spark, {DAY: SAMPLE_LINES}),
            store,
            journal,
            loaded_at=datetime(2024, 3, day),
        )
    monkeypatch.setattr(store, "set_aside", mock_set_aside := Mock())
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repair_duplicate_loads(store, journal)
        mock_set_aside.call_args.args[0].explain("formatted")
    plan = capsys.readouterr().out
    shuffled_columns = re.search(r"Exchange\nInput .*: (.*row_id.*)", plan)[1]
    assert "record#" in shuffled_columns and not any(
        f"{field}#" in shuffled_columns for field in CLICK_FIELDS
    )
    assert f"= {DAY}" in re.search("PartitionFilters: (.*)", plan)[1]


def test_repair_handles_empty_store_null_fields_and_duplicate_ids(
    spark, store, journal
):
    store.append(table(spark, "click_log", []))
    assert repair_duplicate_loads(store, journal).isEmpty()

    all_null = dict.fromkeys(CLICK_FIELDS)
    null_row, empty_url_row, next_day_row = make_click_rows(
        [all_null, all_null | {"url": ""}, all_null | {"log_date": NEXT_DAY}]
    )
    first_ts = datetime(2024, 3, 12)
    second_ts = datetime(2024, 3, 13)
    expected = [
        (*null_row, first_ts),
        (*null_row, first_ts),
        (*null_row, None),
        (*empty_url_row, second_ts),
        (*next_day_row, second_ts),
    ]
    store.append(
        table(
            spark,
            "click_log",
            [*expected, (*null_row, second_ts), (*null_row, second_ts)],
        )
    )
    assert rows_of(repair_duplicate_loads(store, journal)) == rows_of(
        table(spark, "click_log", expected)
    )
    assert (
        store.removed().count() == 2
        and "INFO: rewritten days: 1" in read_journal_entries(journal)
    )
