from datetime import date

from clickwake.jobs.load import load_append
from clickwake.sources.store import LINEAGE_COLUMNS, StoreChanges
from tests.samples import DAY, SAMPLE_LINES, click_log, write_delivery_file, rows_of

NEXT_DAY = date(2024, 3, 11)


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, store, journal, tmp_path
):
    for _ in range(3):
        load_append(
            write_delivery_file(tmp_path / "often", [*SAMPLE_LINES, "torn"]),
            store,
            journal,
        )
    load_append(
        write_delivery_file(tmp_path / "once", SAMPLE_LINES, day=NEXT_DAY),
        store,
        journal,
    )
    rows_before = rows_of(store.clicks(*LINEAGE_COLUMNS)), rows_of(store.quarantine())
    next_day_files = {
        path for path in store.clicks().inputFiles() if str(NEXT_DAY) in path
    }

    assert store.compact() == 6
    assert (
        rows_of(store.clicks(*LINEAGE_COLUMNS)),
        rows_of(store.quarantine()),
    ) == rows_before
    assert (
        next_day_files < set(store.clicks().inputFiles())
        and len(store.clicks().inputFiles()) == len(next_day_files) + 1
    )
    revision = store.revision()
    assert store.compact() == 0 and store.revision() == revision


def test_compaction_is_not_counted_as_load_and_preserves_batch_idempotency(
    spark, store
):
    batch_df = click_log(spark, [{"log_date": DAY}])
    assert store.compact() == 0
    store.append_batch(batch_df, 0)
    first_revision = store.revision()
    store.append_batch(batch_df, 1)
    second_revision = store.revision()

    assert store.compact() == 2
    assert store.changes_since(first_revision) == StoreChanges(
        1, False, frozenset({DAY})
    )
    assert store.changes_since(second_revision) == StoreChanges(0, False, frozenset())
    store.append_batch(batch_df, 1)
    assert store.clicks().count() == 2
