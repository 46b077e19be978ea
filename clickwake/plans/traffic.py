"""Traffic aggregations over ``click_log`` by query, site and time."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.menu import get_report_periods
from clickwake.operators import traffic
from clickwake.operators.search import Criteria, search
from clickwake.plans.sql_parts import (
    TIMED_CLICKS_SQL,
    VALID_TIME_SQL,
    first_match_site_sql,
    period_sql,
    suffix_site_sql,
)
from clickwake.sources.tables import read_clicks, read_suffixes, read_table

OFFICE_HOURS = "09:00:00|17:00:00"
_OFFICE_HOURS_SQL = "visit_time BETWEEN '09:00:00' AND '17:00:00'"


def total_searches(
    spark: SparkSession, data_dir: str, period: str = OFFICE_HOURS
) -> DataFrame:
    """Count searches in a ``start|end`` period across all days."""
    return traffic.total_searches(_read_clicks_in_period(spark, data_dir, period))


TOTAL_SEARCHES_SQL = f"SELECT count(*) AS cnt FROM click_log WHERE {_OFFICE_HOURS_SQL}"


def count_by_query(
    spark: SparkSession, data_dir: str, period: str = OFFICE_HOURS
) -> DataFrame:
    """Count searches per query in a period."""
    return traffic.count_by_query(_read_clicks_in_period(spark, data_dir, period))


QUERY_COUNTS_SQL = f"""
SELECT query_word, count(*) AS cnt FROM click_log WHERE query_word IS NOT NULL AND {_OFFICE_HOURS_SQL} GROUP BY ALL
"""


def count_by_site(
    spark: SparkSession, data_dir: str, period: str = OFFICE_HOURS
) -> DataFrame:
    """Count visits per site in a period, grouping subdomains under their site."""
    return traffic.count_by_site(
        _read_clicks_in_period(spark, data_dir, period), read_suffixes(spark, data_dir)
    )


SITE_COUNTS_SQL = f"""
WITH {suffix_site_sql()}
SELECT site, count(*) AS cnt, count(DISTINCT host) AS hosts
FROM sited WHERE url IS NOT NULL AND {_OFFICE_HOURS_SQL} GROUP BY site
"""


def traffic_report_page(
    spark: SparkSession, data_dir: str, period: str = OFFICE_HOURS
) -> DataFrame:
    """Return the console page of a period's traffic report: the first 100 keys per metric in ascending order."""
    report = traffic.count_traffic(
        _read_clicks_in_period(spark, data_dir, period), read_suffixes(spark, data_dir)
    )
    return traffic.get_report_page(report)


TRAFFIC_REPORT_PAGE_SQL = f"""
WITH {suffix_site_sql()},
clicks AS (SELECT * FROM sited WHERE {_OFFICE_HOURS_SQL}),
report AS (
    SELECT 'search' AS metric, NULL AS report_key, count(*) AS cnt FROM clicks
    UNION ALL SELECT 'searchCount', query_word, count(*) FROM clicks WHERE query_word IS NOT NULL GROUP BY query_word
    UNION ALL SELECT 'visitCount', site, count(*) FROM clicks WHERE url IS NOT NULL GROUP BY site
)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY report_key NULLS FIRST)::INTEGER AS pos,
    report_key, cnt
FROM report QUALIFY pos <= 100
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of queries, sites, users and query-rank pairs."""
    return traffic.compute_distinct_counts(
        read_clicks(spark, data_dir), read_suffixes(spark, data_dir)
    )


DISTINCT_COUNTS_SQL = f"""
WITH {suffix_site_sql()}
SELECT count(*) AS cnt, count(DISTINCT query_word) AS queries, count(DISTINCT site) AS sites,
    count(DISTINCT u_id) AS users, count(DISTINCT result_rank || ' ' || query_word) AS query_rank_pairs
FROM sited
"""


def traffic_report_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 queries and top 100 sites per day with their traffic shares."""
    return traffic.get_busiest_per_day(
        read_clicks(spark, data_dir), read_suffixes(spark, data_dir)
    )


BUSIEST_PER_DAY_SQL = f"""
WITH {suffix_site_sql()},
counts AS (
    SELECT log_date, 'searchCount' AS metric, query_word AS report_key, count(*) AS cnt FROM sited GROUP BY ALL
    UNION ALL SELECT log_date, 'visitCount', site, count(*) FROM sited GROUP BY ALL
)
SELECT log_date, metric,
    row_number() OVER (PARTITION BY log_date, metric ORDER BY cnt DESC, report_key)::INTEGER AS pos,
    report_key, cnt, cnt / sum(cnt) OVER (PARTITION BY log_date, metric) AS share
FROM counts WHERE report_key IS NOT NULL QUALIFY pos <= 100
"""


def traffic_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, distinct queries and distinct sites for each traffic report in ``menu_commands``."""
    periods = get_report_periods(read_table(spark, data_dir, "menu_commands"))
    summaries = traffic.summarise_periods(
        read_clicks(spark, data_dir), periods, read_suffixes(spark, data_dir)
    )
    return summaries.withColumnRenamed("period_id", "command_id")


PERIOD_SUMMARIES_SQL = f"""
WITH {suffix_site_sql()},
periods AS (SELECT command_id, {period_sql("typed_input")} FROM menu_commands WHERE menu_choice = 4)
SELECT command_id, count(row_id) AS total, count(DISTINCT query_word) AS queries, count(DISTINCT site) AS sites
FROM periods LEFT JOIN sited
    ON (start_time IS NULL OR visit_time >= start_time) AND (end_time IS NULL OR visit_time <= end_time)
GROUP BY command_id
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clicks and distinct users overall, by day, by hour and by site within each hour."""
    return traffic.build_traffic_rollup(
        read_clicks(spark, data_dir), read_suffixes(spark, data_dir)
    )


TRAFFIC_ROLLUP_SQL = f"""
WITH {suffix_site_sql()},
clicks AS (SELECT *, CASE WHEN {VALID_TIME_SQL} THEN left(visit_time, 2)::INTEGER END AS hour_of_day FROM sited)
SELECT CASE grouping(log_date, hour_of_day, site) WHEN 0 THEN 'site' WHEN 1 THEN 'hour' WHEN 3 THEN 'day'
        ELSE 'all' END AS grain,
    log_date, hour_of_day, site, count(*) AS cnt, count(DISTINCT u_id) AS users
FROM clicks GROUP BY ROLLUP (log_date, hour_of_day, site)
"""


def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled per-minute traffic for each day, with a rolling 15-minute total."""
    return traffic.count_traffic_per_minute(read_clicks(spark, data_dir))


TRAFFIC_PER_MINUTE_SQL = f"""
WITH {TIMED_CLICKS_SQL},
curve AS (
    SELECT log_date, minute_of_day::INTEGER AS minute_of_day, count(row_id) AS cnt, count(DISTINCT u_id) AS users
    FROM (SELECT log_date, unnest(range(1440)) AS minute_of_day FROM (SELECT DISTINCT log_date FROM click_log))
    LEFT JOIN (SELECT *, hour(moment) * 60 + minute(moment) AS minute_of_day FROM timed)
        USING (log_date, minute_of_day)
    GROUP BY ALL
)
SELECT *, sum(cnt) OVER (PARTITION BY log_date ORDER BY minute_of_day ROWS 14 PRECEDING)::BIGINT AS cnt_15,
    sum(cnt) OVER (PARTITION BY log_date ORDER BY minute_of_day)::BIGINT AS cnt_so_far
FROM curve
"""


def site_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits that the first-match rule and the suffix rule attribute to different sites."""
    return traffic.compare_site_rules(
        read_clicks(spark, data_dir), read_suffixes(spark, data_dir)
    )


SITE_RULE_DIFFERENCES_SQL = f"""
WITH {suffix_site_sql()}, {first_match_site_sql("sited")}
SELECT site, first_match_site, count(*) AS cnt FROM first_matched WHERE site <> first_match_site GROUP BY ALL
"""


def _read_clicks_in_period(
    spark: SparkSession, data_dir: str, period: str
) -> DataFrame:
    return search(read_clicks(spark, data_dir), Criteria.from_period(period))
