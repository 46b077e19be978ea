"""Analyses of ``saved_searches`` and their requests in ``search_history``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickwake.jobs.saved_results import SavedResults, process_search_requests
from clickwake.operators import batch_search, recency
from clickwake.plans.sql_parts import CLICK_COLUMNS_SQL, hits_sql, suffix_site_sql
from clickwake.sources.scratch import generate_scratch_path
from clickwake.sources.tables import read_clicks, read_suffixes, read_table

_LRU_POSITIONS_SQL = """
requests AS (
    SELECT seq, search_id, lag(seq) OVER (PARTITION BY search_id ORDER BY seq) AS last_use
    FROM search_history SEMI JOIN saved_searches USING (search_id)
),
places AS (
    SELECT own.seq, own.search_id, nullif(count(DISTINCT other.search_id), 0) AS place
    FROM requests AS own LEFT JOIN requests AS other ON other.seq >= own.last_use AND other.seq < own.seq
    GROUP BY own.seq, own.search_id
)"""


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 hits for each saved search."""
    return batch_search.get_first_hits_per_search(
        read_clicks(spark, data_dir), _read_saved_searches(spark, data_dir)
    )


FIRST_HITS_PER_SEARCH_SQL = f"""
WITH {hits_sql()}
SELECT search_id, row_number() OVER (
    PARTITION BY search_id
    ORDER BY visit_time NULLS FIRST, u_id NULLS FIRST, query_word NULLS FIRST, result_rank NULLS FIRST,
        ordinal NULLS FIRST, url NULLS FIRST, row_id
)::INTEGER AS pos, {CLICK_COLUMNS_SQL}
FROM hits QUALIFY pos <= 100
"""


def search_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and displayed hit counts and a truncation flag for each saved search."""
    return batch_search.count_hits_per_search(
        read_clicks(spark, data_dir), _read_saved_searches(spark, data_dir)
    )


HIT_COUNTS_SQL = f"""
WITH {hits_sql()}
SELECT search_id, count(row_id) AS total, least(total, 100) AS shown, total > 100 AS truncated
FROM saved_searches LEFT JOIN hits USING (search_id) GROUP BY search_id
"""


def search_site_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sites by hit count for each saved search."""
    clicks = read_clicks(spark, data_dir)
    suffixes = read_suffixes(spark, data_dir)
    return batch_search.get_top_sites_per_search(
        clicks, _read_saved_searches(spark, data_dir), suffixes
    )


TOP_SITES_PER_SEARCH_SQL = f"""
WITH {suffix_site_sql()}, {hits_sql("sited")},
counts AS (SELECT search_id, site, count(*) AS cnt FROM hits WHERE url IS NOT NULL GROUP BY ALL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY cnt DESC, site)::INTEGER AS pos, site, cnt,
    cnt / sum(cnt) OVER (PARTITION BY search_id) AS share
FROM counts QUALIFY pos <= 5
"""


def equivalent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group saved searches with identical normalized criteria, and count the requests per group."""
    return batch_search.group_equivalent_searches(
        _read_saved_searches(spark, data_dir), _read_search_history(spark, data_dir)
    )


EQUIVALENT_SEARCHES_SQL = f"""
WITH {hits_sql()},
requests AS (SELECT search_id, count(*) AS cnt FROM search_history GROUP BY search_id)
SELECT search_id, min(search_id) OVER same AS canonical_id, count(*) OVER same AS group_size,
    coalesce(sum(cnt) OVER same, 0)::BIGINT AS group_requests
FROM criteria LEFT JOIN requests USING (search_id)
WINDOW same AS (PARTITION BY low, high, list_sort(user_ids), list_sort(keywords), list_sort(urls))
"""


def recent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently used distinct searches."""
    return recency.recent_searches(_read_search_history(spark, data_dir))


RECENT_SEARCHES_SQL = """
SELECT row_number() OVER (ORDER BY max(seq) DESC)::INTEGER AS pos, search_id, max(seq) AS last_seq,
    count(*) AS requests
FROM search_history WHERE search_id IS NOT NULL GROUP BY search_id QUALIFY pos <= 20
"""


def search_with_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's match count and whether it is served from a 20-entry LRU cache."""
    return process_search_requests(
        read_clicks(spark, data_dir),
        _read_saved_searches(spark, data_dir),
        _read_search_history(spark, data_dir),
    )


ANSWERED_REQUESTS_SQL = f"""
WITH {_LRU_POSITIONS_SQL}
SELECT seq, search_id, coalesce(place <= 20, false) AS from_cache, total
FROM places JOIN ({HIT_COUNTS_SQL}) USING (search_id)
"""


def cache_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate LRU hit rates for cache sizes from 1 to 100 searches, to help size the result cache."""
    requests = _read_search_history(spark, data_dir).join(
        _read_saved_searches(spark, data_dir), "search_id", "left_semi"
    )
    return recency.compute_hit_rate_by_cache_size(requests)


CACHE_SIZE_CURVE_SQL = f"""
WITH {_LRU_POSITIONS_SQL}
SELECT cache_size::INTEGER AS cache_size, count(place) AS hits,
    hits / nullif((SELECT count(*) FROM places), 0) AS hit_rate
FROM range(1, 101) AS sizes(cache_size) LEFT JOIN places ON place <= cache_size GROUP BY cache_size
"""


def refresh_saved_results(
    spark: SparkSession,
    data_dir: str,
    catch_up: Sequence[str] = ("2024-03-11",),
    output: str | None = None,
) -> DataFrame:
    """Refresh the saved results under ``output`` from the full search history, and return them.

    One backfill refresh runs first for each cutoff in ``catch_up``, using only the requests before that cutoff.
    """
    store = SavedResults(spark, output or generate_scratch_path(spark, "saved-results"))
    clicks = read_clicks(spark, data_dir)
    searches = _read_saved_searches(spark, data_dir)
    history = _read_search_history(spark, data_dir)
    for cutoff in catch_up:
        store.refresh(
            clicks,
            searches,
            history.filter(col("requested_at") < lit(cutoff).cast("timestamp_ntz")),
        )
    store.refresh(clicks, searches, history)
    return store.read().drop("log_date")


SAVED_RESULTS_SQL = f"""
WITH {hits_sql()},
requests AS (SELECT * FROM search_history SEMI JOIN saved_searches USING (search_id)),
earlier AS (
    SELECT search_id FROM requests WHERE requested_at < '2024-03-11'
    GROUP BY search_id ORDER BY max(seq) DESC LIMIT 20
),
latest AS (SELECT search_id FROM requests GROUP BY search_id ORDER BY max(seq) DESC LIMIT 20)
SELECT search_id, row_id, visit_time, u_id, query_word, result_rank, ordinal, url,
    CASE WHEN search_id IN (FROM earlier) THEN 'kept' ELSE 'computed' END AS origin
FROM hits SEMI JOIN latest USING (search_id)
"""


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def _read_search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_history")
