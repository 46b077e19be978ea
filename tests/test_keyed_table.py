from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from clickwake.jobs.query_counts import merge_query_counts
from clickwake.sources.keyed_table import KeyedTable
from tests.samples import DAY, make_click_rows, rows_of, table

SCHEMA = "key string, value bigint"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable.open_or_create(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), buckets=64
    )


def add(keyed, batch_id, df):
    keyed.merge(
        batch_id,
        df,
        keyed.bucket_of("key"),
        ["key"],
        {"value": F.sum("value")},
        listed=col("value") != 0,
    )


def test_merge_aggregates_by_key_and_is_idempotent_per_batch(spark, keyed, tmp_path):
    add(keyed, "first", table(spark, SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    add(keyed, "second", table(spark, SCHEMA, [(None, 1), ("b", -1)]))
    reopened = KeyedTable(spark, str(tmp_path))
    add(reopened, "first", table(spark, SCHEMA, [("a", 9)]))
    assert rows_of(reopened.read()) == [(None, 2), ("a", 1)]


def test_merges_rewrite_only_affected_buckets_and_delete_stale_files(
    spark, keyed, tmp_path, capsys
):
    add(keyed, 0, table(spark, SCHEMA, [("quiet", 7)]))
    initial_files = set(tmp_path.rglob("*.parquet"))
    for batch_id in range(1, 41):
        add(keyed, batch_id, spark.sql("SELECT 'busy' AS key, 1L AS value"))
    assert rows_of(keyed.read()) == [("busy", 40), ("quiet", 7)]
    assert (
        initial_files < set(tmp_path.rglob("*.parquet"))
        and len(list(tmp_path.rglob("*.parquet"))) == 3
    )
    assert (
        len(list(tmp_path.glob("manifests/[0-9]*"))) == 2
        and len(list(tmp_path.glob("data/*"))) == 3
    )
    keyed.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_failed_batch_leaves_table_unchanged_and_can_be_retried(spark, keyed):
    batch_df = table(spark, SCHEMA, [("a", 1)])
    with pytest.raises(Exception, match="broken"):
        add(
            keyed, 0, batch_df.withColumn("value", raise_error("broken").cast("bigint"))
        )
    assert rows_of(keyed.read()) == []
    add(keyed, 0, batch_df)
    assert rows_of(keyed.read()) == [("a", 1)]


def test_merge_detects_concurrent_write(spark, keyed, tmp_path):
    add(KeyedTable(spark, str(tmp_path)), "theirs", table(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        add(keyed, "ours", table(spark, SCHEMA, [("a", 2)]))


def test_query_counts_include_late_rows_and_ignore_replayed_batch(spark, tmp_path):
    first_loaded_at = datetime(2024, 3, 10, 2, 5)
    second_loaded_at = datetime(2024, 3, 11, 2, 5)
    next_day = date(2024, 3, 11)
    first_batch = table(
        spark,
        "click_log",
        [
            (*row, first_loaded_at)
            for row in make_click_rows([{}, {}, {"query_word": None}])
        ],
    )
    second_batch = table(
        spark,
        "click_log",
        [
            (*row, second_loaded_at)
            for row in make_click_rows([{}, {"log_date": next_day}])
        ],
    )
    for batch_id, clicks in (
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ):
        counts = merge_query_counts(clicks, batch_id, str(tmp_path))
    assert rows_of(counts) == [
        (DAY, "[q]", 3, second_loaded_at, 2),
        (next_day, "[q]", 1, second_loaded_at, 1),
    ]
