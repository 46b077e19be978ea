"""Test the physical plan properties that affect job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from clickwake.functions.clock import epoch_seconds_to_timestamp
from clickwake.operators.ordering import with_running_sum
from clickwake.operators.parsing import parse_lines
from clickwake.operators.search import Criteria, search
from clickwake.operators.skew import MAX_SALTS, Salting
from clickwake.plans import (
    deliveries,
    estimates,
    journals,
    query_stats,
    saved_searches,
    searches,
    traffic,
)
from clickwake.sources.files import exists
from clickwake.sources.keyed_table import KeyedTable
from clickwake.sources.scratch import materialize, get_shared_folder, short_lived_tables
from clickwake.sources.store import ClickStore
from tests.samples import DAY, SAMPLE_LINES, log_lines, rows_of, table


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan tree and operator details."""

    def execute_and_explain(df):
        df.collect()
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return tree.partition("== Initial Plan ==")[0], details

    return execute_and_explain


def test_filters_on_all_six_fields_are_pushed_down(spark, data_dirs, final_plan):
    tree, details = final_plan(searches.search_six_fields(spark, data_dirs["sf0.001"]))
    pushed_filters = re.search("PushedFilters: (.*)", details)[1]
    for predicate in (
        "GreaterThanOrEqual(visit_time",
        "LessThanOrEqual(result_rank",
        "LessThanOrEqual(ordinal",
    ):
        assert predicate in pushed_filters
    assert all(
        f"StringContains({field}" in pushed_filters
        for field in ("u_id", "query_word", "url")
    )
    assert "Exchange" not in tree


def test_single_day_search_prunes_partitions(spark, store, final_plan):
    store.append(parse_lines(log_lines(spark, {DAY: [*SAMPLE_LINES, "torn"]})))
    _, details = final_plan(
        search(store.clicks(), Criteria("12:00:00", first_day=DAY, last_day=DAY))
    )
    partition_filters = re.search("PartitionFilters: (.*)", details)[1]
    assert f"= {DAY}" in partition_filters and all(
        "section=clicks" in file for file in store.clicks().inputFiles()
    )


@pytest.mark.parametrize("write", [ClickStore.append, ClickStore.replace_files])
def test_stored_files_are_sorted_by_time(spark, store, write):
    write(store, parse_lines(log_lines(spark, {DAY: SAMPLE_LINES[::-1] * 5})))
    files = list(Path(store.path).rglob("*.parquet"))
    times_per_file = [
        pq.ParquetFile(file).read()["visit_time"].to_pylist() for file in files
    ]
    assert files and all(times == sorted(times) for times in times_per_file)


def test_session_end_date_filter_is_pushed_down(spark, tmp_path, final_plan):
    sessions_df = table(spark, "end_date date, u_id string", [(DAY, "1")])
    sessions_table = KeyedTable.open_or_create(spark, str(tmp_path), sessions_df.schema)
    for batch_id in range(2):
        sessions_table.replace(batch_id, sessions_df)
    _, details = final_plan(
        sessions_table.read().filter(
            col("end_date") >= epoch_seconds_to_timestamp(lit(0)).cast("date")
        )
    )
    assert (
        details.count("GreaterThanOrEqual(end_date,1970-01-01)")
        == details.count("Scan parquet")
        == 1
    )


def test_each_line_is_split_once(spark, data_dirs, final_plan):
    _, details = final_plan(deliveries.parse_tab_lines(spark, data_dirs["sf0.001"]))
    assert details.count("split(") == 1


@pytest.mark.parametrize(
    "analysis, columns",
    [
        (traffic.count_by_site, "visit_time,url"),
        (traffic.traffic_report_page, "visit_time,query_word,url"),
        (traffic.traffic_report_top, "log_date,query_word,url"),
        (query_stats.top_urls_per_query, "query_word,result_rank,url"),
        (saved_searches.search_site_breakdown, "visit_time,u_id,query_word,url"),
        (estimates.approx_heavy_queries, "query_word"),
        (journals.task_runs, "file_name,line_no,line"),
        (journals.task_duration_stats, "file_name,line_no,line"),
        (journals.journal_search_audit, "file_name,line_no,line"),
    ],
)
def test_input_is_scanned_once_with_column_pruning(
    spark, data_dirs, final_plan, analysis, columns
):
    tree, details = final_plan(analysis(spark, data_dirs["sf0.001"]))
    assert tree.count("Scan parquet") == 1
    assert (
        re.sub(r":\w+", "", re.search("ReadSchema: struct<(.*)>", details)[1])
        == columns
    )


@pytest.mark.parametrize(
    "analysis",
    [
        saved_searches.search_batch,
        query_stats.top_urls_per_query,
        query_stats.top_queries_per_hour,
    ],
)
def test_partial_top_n_is_applied_before_shuffle(
    spark, data_dirs, final_plan, analysis
):
    tree, details = final_plan(analysis(spark, data_dirs["sf0.001"]))
    assert re.search(r"row_number\(\), \d+, Partial", details)
    assert "Join" not in tree and "Cartesian" not in tree


def test_salting_distributes_hot_key_without_changing_join_result(spark, tiny_pieces):
    df = table(
        spark,
        "key string, n int",
        [("hot", n) for n in range(90)] + [("cold", 0), (None, 0)],
    )
    lookup_df = table(
        spark,
        "key string, label string",
        [("hot", "h"), ("cold", "c"), ("unused", "u")],
    )
    salting = Salting.measure(df, "key")
    assert (
        max(
            row["count"]
            for row in salting.scatter(df, "key")
            .groupBy("key", "salt")
            .count()
            .collect()
        )
        < 12
    )
    assert rows_of(salting.join(df, lookup_df, "key", "left")) == rows_of(
        df.join(lookup_df, "key", "left")
    )


def test_salt_replication_is_bounded_with_many_hot_keys(spark):
    sizes_df = spark.range(1, 50_000).select("id", (10**12 / col("id")).alias("size"))
    salting = Salting.from_sizes(sizes_df, "id", "size")
    assert (
        0
        < salting.replicate(sizes_df, "id").count() - sizes_df.count()
        <= 2 * MAX_SALTS
    )


def test_running_sum_spans_chunks_and_resets_per_key(spark):
    df = table(
        spark,
        "key string, chunk int, n int",
        [(key, n // 3, n) for key in "ab" for n in range(10)],
    )
    totals_df = with_running_sum(df, "total", col("n"), ["key"], "chunk", "n")
    assert rows_of(totals_df, "key", "total") == [
        (key, n * (n + 1) // 2) for key in "ab" for n in range(10)
    ]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_file = materialize(spark.range(3)).inputFiles()[0]
    with short_lived_tables(spark):
        inner_file = materialize(spark.range(3)).inputFiles()[0]
    assert exists(spark, outer_file) and not exists(spark, inner_file)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
