import random
import shutil

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from clickwake.jobs.saved_results import SavedResults
from clickwake.jobs.search import search_raw_files, search_stored_log
from clickwake.operators.recency import flag_cache_hits, recent_searches
from clickwake.operators.search import Criteria, search, search_several
from clickwake.sources.tables import read_clicks
from clickwake.sources.versions import Versions
from tests.samples import (
    SAMPLE_LINES,
    write_delivery_file,
    read_journal_entries,
    rows_of,
    table,
)


def make_search_history(spark, search_ids):
    return table(
        spark,
        "search_history",
        [(seq, search_id, None) for seq, search_id in enumerate(search_ids)],
    )


def fail_on_read(df):
    return df.filter(raise_error(concat(lit("read click "), "row_id")).isNull())


@pytest.fixture
def searches(spark):
    keywords = {"a": "火车", "b": "spark", "c": "nothing", "d": "教程"}
    return table(
        spark,
        "saved_searches",
        [(name, None, None, None, [word], None) for name, word in keywords.items()],
    )


def test_repeated_search_updates_recency(spark):
    recent_df = recent_searches(make_search_history(spark, [*"abcad", None]), n=3)
    assert rows_of(recent_df) == [(1, "d", 4, 1), (2, "a", 3, 2), (3, "c", 2, 1)]


@pytest.mark.parametrize("capacity", [1, 3, 8])
def test_cache_hits_match_sequential_lru_simulation(spark, monkeypatch, capacity):
    monkeypatch.setattr("clickwake.operators.recency.CHUNK_BITS", 3)
    requested_ids = ["z", *random.Random(capacity).choices("aaaaabbcdefg", k=300), "z"]
    cached_ids, expected = [], []
    for seq, search_id in enumerate(requested_ids):
        expected.append((seq, search_id, search_id in cached_ids))
        cached_ids = [
            search_id,
            *(cached_id for cached_id in cached_ids if cached_id != search_id),
        ][:capacity]
    assert (
        rows_of(flag_cache_hits(make_search_history(spark, requested_ids), capacity))
        == expected
    )


def test_refresh_retains_computes_and_evicts_results(spark, log, searches, tmp_path):
    cache = SavedResults(spark, str(tmp_path), capacity=3)
    cache.refresh(log, searches, make_search_history(spark, "abc"))
    # The second input excludes the retained search's matches, so recomputing that search would lose them.
    cache.refresh(
        log.filter("u_id != '900'"),
        searches,
        make_search_history(spark, [*"abcad", "deleted"]),
    )
    assert rows_of(cache.read(), "search_id", "row_id", "origin") == [
        ("a", "5", "kept"),
        ("a", "6", "kept"),
        ("d", "3", "computed"),
    ]
    on_disk_df = spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True)
    assert rows_of(on_disk_df, "search_id") == [("a",), ("a",), ("d",)]


def test_failed_refresh_leaves_table_unchanged(spark, log, searches, tmp_path):
    SavedResults(spark, str(tmp_path), capacity=1).refresh(
        log, searches, make_search_history(spark, "b")
    )
    with pytest.raises(Exception, match="read click"):
        SavedResults(spark, str(tmp_path), capacity=1).refresh(
            fail_on_read(log), searches, make_search_history(spark, "ba")
        )
    assert rows_of(
        SavedResults(spark, str(tmp_path)).read(), "search_id", "row_id"
    ) == [("b", "4")]


def test_results_on_disk_do_not_exceed_cache_capacity(spark, tmp_path):
    for i in range(25):
        SavedResults(spark, str(tmp_path)).fetch(
            str(i), spark.range(1, numPartitions=1)
        )
    assert (
        len(list(tmp_path.glob("data/*"))) == 20
        and len(list(tmp_path.glob("manifests/[0-9]*"))) == 1
    )


def test_evicted_results_from_previous_run_are_expired_not_deleted(
    spark, log, searches, tmp_path
):
    SavedResults(spark, str(tmp_path / "earlier"), capacity=2).refresh(
        log, searches, make_search_history(spark, "ab")
    )
    # Copy the table to simulate one written by a previous run.
    cache_dir = shutil.copytree(tmp_path / "earlier", tmp_path / "cache")
    old_files = set(cache_dir.rglob("*.parquet"))
    cache = SavedResults(spark, str(cache_dir), capacity=2)
    cache.refresh(log, searches, make_search_history(spark, "abd"))
    assert rows_of(cache.read(), "search_id") == [("b",), ("d",)]
    assert old_files < set(cache_dir.rglob("*.parquet"))
    evicted_dir, old_manifest = Versions(spark, str(cache_dir)).expired()
    assert rows_of(spark.read.parquet(evicted_dir), "search_id") == [
        ("a",),
        ("a",),
    ] and old_manifest.endswith("01.json")


def test_uncached_searches_are_pushed_down_to_one_scan_without_python_udfs(
    spark, data_dirs, capsys
):
    criteria_by_id = {"a": Criteria(keywords=["火车"]), "b": Criteria("23:00:00")}
    search_several(read_clicks(spark, data_dirs["sf0.001"]), criteria_by_id).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "PushedFilters: [Or(StringContains(query_word,火车),GreaterThanOrEqual(visit_time,23:00:00))]"
        in plan
    )
    assert "Python" not in plan


def test_repeated_search_hits_cache_without_scanning_log(spark, log, journal, tmp_path):
    cache_dir = str(tmp_path / "cache")
    first_df = search_stored_log(
        log, "+++sample|x", journal, SavedResults(spark, cache_dir)
    )
    cached_df = search_stored_log(
        fail_on_read(log), "|+++x|sample", journal, SavedResults(spark, cache_dir)
    )
    assert rows_of(cached_df) == rows_of(first_df)
    cache_messages = [
        entry for entry in read_journal_entries(journal) if "cache" in entry
    ]
    assert cache_messages == ["INFO: cache miss", "INFO: cache hit: 5"]


def test_raw_search_uses_shared_cache_until_input_file_changes(
    spark, log, journal, tmp_path
):
    cache = SavedResults(spark, str(tmp_path / "cache"))
    input_path = write_delivery_file(tmp_path, SAMPLE_LINES[:5])
    search_raw_files(spark, input_path, "+900", journal, cache)
    search_stored_log(log, "+900", journal, cache)
    cached_df = search_raw_files(spark, input_path, "+900", journal, cache)
    assert rows_of(cached_df) == [
        (1, "[00:00:02, 900, [火车票], 3, 1, shop.demo.com.cn/t?id=1]", 1, False)
    ]
    write_delivery_file(tmp_path, SAMPLE_LINES * 2)
    search_raw_files(spark, input_path, "+900", journal, cache)
    result_messages = [
        entry
        for entry in read_journal_entries(journal)
        if "matches" in entry or "hit" in entry
    ]
    assert result_messages == [
        "INFO: matches: 1",
        "INFO: matches: 2",
        "INFO: cache hit: 1",
        "INFO: matches: 4",
    ]


def test_cache_evicts_lru_entry_and_misses_on_new_revision(spark, log, tmp_path):
    def fetch_hit_flag(keyword, revision="1"):
        matches_df = search(log, Criteria(keywords=[keyword]))
        return SavedResults(spark, str(tmp_path), capacity=2).fetch(
            keyword, matches_df, revision
        )[1]

    assert [
        fetch_hit_flag(word)
        for word in ("none", "火车", "none", "教程", "none", "火车")
    ] == [0, 0, 1, 0, 1, 0]
    assert not fetch_hit_flag("火车", revision="2")
