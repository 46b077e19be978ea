"""Analyses of the bipartite graph of queries and clicked results in ``click_log``."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.operators import click_graph, related
from clickwake.plans.sql_parts import suffix_site_sql
from clickwake.sources.tables import read_clicks, read_suffixes

_LINKS_SQL = """
links AS (
    SELECT query_word, url, count(*) AS cnt FROM click_log WHERE query_word <> '' AND url <> '' GROUP BY ALL
)"""


def related_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query pairs with at least two shared clicked URLs and a Jaccard similarity of at least 0.25."""
    return related.find_related_queries(read_clicks(spark, data_dir))


RELATED_QUERIES_SQL = f"""
WITH {_LINKS_SQL},
sized AS (SELECT *, count(*) OVER (PARTITION BY query_word) AS size FROM links)
SELECT a.query_word AS query_a, b.query_word AS query_b, count(*) AS shared_urls,
    shared_urls / (a.size + b.size - shared_urls) AS similarity
FROM sized AS a JOIN sized AS b ON a.url = b.url AND a.query_word < b.query_word
GROUP BY query_a, query_b, a.size, b.size HAVING shared_urls >= 2 AND similarity >= 0.25
"""


def click_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of queries linked by commonly clicked results."""
    return click_graph.find_query_components(read_clicks(spark, data_dir))


def site_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site authority scores with ten HITS iterations over the query-site graph."""
    return click_graph.compute_site_authority(
        read_clicks(spark, data_dir), read_suffixes(spark, data_dir)
    )


_AUTHORITY_ITERATION_SQL = """,
sites_{next} AS MATERIALIZED (
    SELECT site, sum(score) / sum(sum(score)) OVER () AS authority, count(*) AS queries
    FROM links JOIN (
        SELECT query_word, sum(authority) AS score FROM links JOIN sites_{last} USING (site) GROUP BY query_word
    ) USING (query_word) GROUP BY site
)"""

SITE_AUTHORITY_SQL = f"""
WITH {suffix_site_sql()},
links AS MATERIALIZED (SELECT DISTINCT query_word, site FROM sited WHERE query_word <> '' AND url <> ''),
sites_0 AS (SELECT DISTINCT site, 1::DOUBLE AS authority FROM links)
{"".join(_AUTHORITY_ITERATION_SQL.format(last=step, next=step + 1) for step in range(10))}
SELECT * FROM sites_10
"""


def expand_search_keyword(
    spark: SparkSession, data_dir: str, keyword: str = "天气"
) -> DataFrame:
    """Expand a keyword to related queries using a random walk with restart from the queries that contain it."""
    return click_graph.expand_keyword(read_clicks(spark, data_dir), keyword)


_WALK_ITERATION_SQL = """,
scores_{next} AS MATERIALIZED (
    SELECT query_word, 0.85 * sum(received * of_url) + 0.15 * any_value(scores_0.score) AS score
    FROM shares JOIN scores_0 USING (query_word) JOIN (
        SELECT url, sum(score * of_query) AS received
        FROM shares JOIN scores_{last} USING (query_word) GROUP BY url
    ) USING (url) GROUP BY query_word
)"""

KEYWORD_WALK_SQL = f"""
WITH {_LINKS_SQL},
shares AS MATERIALIZED (
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY query_word) AS of_query,
        cnt / sum(cnt) OVER (PARTITION BY url) AS of_url
    FROM links
),
starts AS (SELECT DISTINCT query_word, contains(query_word, '天气') AS has_keyword FROM links),
scores_0 AS MATERIALIZED (
    SELECT query_word, CASE WHEN has_keyword THEN 1 / count(*) FILTER (has_keyword) OVER () ELSE 0 END AS score
    FROM starts
)
{"".join(_WALK_ITERATION_SQL.format(last=step, next=step + 1) for step in range(5))}
SELECT query_word, score, has_keyword FROM scores_5 JOIN starts USING (query_word) WHERE score > 0
"""
