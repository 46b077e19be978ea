"""Query statistics for ``click_log``: popularity, trends, keywords and result quality."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs import reports
from clickwake.operators import queries
from clickwake.plans.sql_parts import TIMED_CLICKS_SQL
from clickwake.sources.scratch import generate_scratch_path
from clickwake.sources.tables import read_clicks


def top_queries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten queries per hour by distinct user count."""
    return queries.get_top_queries_per_hour(read_clicks(spark, data_dir))


TOP_QUERIES_PER_HOUR_SQL = f"""
WITH {TIMED_CLICKS_SQL},
counts AS (
    SELECT log_date, hour(moment)::INTEGER AS hour_of_day, query_word, count(DISTINCT u_id) AS users,
        count(*) AS cnt
    FROM timed WHERE query_word IS NOT NULL GROUP BY ALL
)
SELECT log_date, hour_of_day,
    row_number() OVER (PARTITION BY log_date, hour_of_day ORDER BY users DESC, cnt DESC, query_word)::INTEGER AS pos,
    query_word, users, cnt
FROM counts QUALIFY pos <= 10
"""


def top_urls_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-clicked URLs per query, each with its best clicked rank."""
    return queries.get_top_urls_per_query(read_clicks(spark, data_dir))


TOP_URLS_PER_QUERY_SQL = """
SELECT query_word, row_number() OVER (PARTITION BY query_word ORDER BY count(*) DESC, url)::INTEGER AS pos, url,
    count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY query_word) AS share, min(result_rank) AS best_rank
FROM click_log WHERE query_word IS NOT NULL AND url IS NOT NULL GROUP BY query_word, url QUALIFY pos <= 3
"""


def trending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 queries per day by day-over-day traffic growth."""
    return queries.find_trending_queries(read_clicks(spark, data_dir))


TRENDING_QUERIES_SQL = """
WITH counts AS (
    SELECT log_date, query_word, count(*) AS cnt FROM click_log WHERE query_word IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(eve.cnt, 0) AS previous_cnt, (today.cnt + 1) / (previous_cnt + 1) AS growth
    FROM counts AS today
    LEFT JOIN counts AS eve ON eve.query_word = today.query_word AND eve.log_date = today.log_date - 1
    WHERE today.log_date - 1 IN (SELECT log_date FROM click_log)
)
SELECT log_date,
    row_number() OVER (PARTITION BY log_date ORDER BY growth DESC, cnt DESC, query_word)::INTEGER AS pos,
    query_word, cnt, previous_cnt, growth
FROM compared WHERE cnt > previous_cnt QUALIFY pos <= 20
"""


def query_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, distinct queries and distinct users for each query term."""
    return queries.count_query_terms(read_clicks(spark, data_dir))


TERM_COUNTS_SQL = r"""
WITH terms AS (
    SELECT row_id, query_word, u_id, unnest(
        regexp_split_to_array(lower(regexp_replace(query_word, '^\[|\]$', '', 'g')), '[+\t-\r \x{3000}]')
    ) AS term
    FROM click_log
)
SELECT term, count(DISTINCT row_id) AS cnt, count(DISTINCT query_word) AS queries, count(DISTINCT u_id) AS users
FROM terms WHERE term <> '' GROUP BY term
"""


def query_click_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 and top-10 click shares, mean reciprocal rank and URL entropy per query."""
    return queries.compute_query_click_quality(read_clicks(spark, data_dir))


CLICK_QUALITY_SQL = """
WITH clicks AS (
    SELECT *, count(*) OVER (PARTITION BY query_word) / count(*) OVER (PARTITION BY query_word, url) AS rarity
    FROM click_log WHERE query_word IS NOT NULL AND url IS NOT NULL AND result_rank >= 1
)
SELECT query_word, count(*) AS cnt, avg((result_rank = 1)::INTEGER) AS top1_share,
    avg((result_rank <= 10)::INTEGER) AS top10_share, avg(1 / result_rank) AS mean_reciprocal_rank,
    avg(log2(rarity)) AS url_entropy
FROM clicks GROUP BY query_word
"""


def suggest_query_completions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return an autocomplete table of the top ten queries per prefix by distinct user count."""
    return reports.publish_completions(
        read_clicks(spark, data_dir),
        output or generate_scratch_path(spark, "completions"),
    )


COMPLETIONS_SQL = r"""
WITH offered AS (
    SELECT lower(regexp_replace(query_word, '^\[|\]$', '', 'g')) AS completion, count(DISTINCT u_id) AS users,
        count(*) AS cnt
    FROM click_log WHERE query_word IS NOT NULL AND u_id IS NOT NULL GROUP BY ALL HAVING users >= 2
),
prefixes AS (SELECT *, left(completion, unnest(generate_series(1, length(completion)))) AS typed_text FROM offered)
SELECT typed_text,
    row_number() OVER (PARTITION BY typed_text ORDER BY users DESC, cnt DESC, completion)::INTEGER AS pos,
    completion, users, cnt
FROM prefixes QUALIFY pos <= 10
"""
