"""User analyses over ``click_log``: frequency, retention, sessions and click bursts."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.operators import sessions, users
from clickwake.plans.sql_parts import TIMED_CLICKS_SQL
from clickwake.sources.tables import read_clicks

_CLICK_ORDER_SQL = "PARTITION BY u_id ORDER BY moment, ordinal NULLS FIRST, row_id"


def count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per user over the whole log."""
    return users.count_by_user(read_clicks(spark, data_dir))


USER_COUNTS_SQL = (
    "SELECT u_id, count(*) AS cnt FROM click_log WHERE u_id IS NOT NULL GROUP BY u_id"
)


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and distinct queries per user per day."""
    return users.count_by_user_day(read_clicks(spark, data_dir))


USER_DAILY_COUNTS_SQL = """
SELECT log_date, u_id, count(*) AS cnt, count(DISTINCT query_word) AS queries
FROM click_log WHERE u_id IS NOT NULL GROUP BY ALL
"""


def user_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of searches per user, with the user and click shares at or above each count."""
    return users.compute_user_frequency_distribution(read_clicks(spark, data_dir))


FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT log_date, cnt AS searches, count(*) AS users,
    sum(users) OVER at_least / sum(users) OVER whole_day AS user_share_at_least,
    sum(users * cnt) OVER at_least / sum(users * cnt) OVER whole_day AS click_share_at_least
FROM ({USER_DAILY_COUNTS_SQL}) GROUP BY log_date, cnt
WINDOW whole_day AS (PARTITION BY log_date), at_least AS (PARTITION BY log_date ORDER BY cnt DESC)
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first search date."""
    return users.compute_user_retention(read_clicks(spark, data_dir))


RETENTION_SQL = """
WITH cohorts AS (
    SELECT u_id, min(log_date) AS cohort_date, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM click_log WHERE u_id IS NOT NULL GROUP BY u_id
)
SELECT cohort_date, (log_date - cohort_date)::INTEGER AS days_after, count(DISTINCT u_id) AS users, cohort_size,
    users / cohort_size AS retention
FROM click_log JOIN cohorts USING (u_id) GROUP BY cohort_date, days_after, cohort_size
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks, ending a session after more than 30 minutes of inactivity."""
    return sessions.build_user_sessions(read_clicks(spark, data_dir))


SESSIONS_SQL = f"""
WITH {TIMED_CLICKS_SQL},
ordered AS (
    SELECT *, row_number() OVER clicks AS place,
        coalesce(date_diff('second', lag(moment) OVER clicks, moment) > 1800, true) AS opens
    FROM timed WHERE u_id IS NOT NULL WINDOW clicks AS ({_CLICK_ORDER_SQL})
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER ({_CLICK_ORDER_SQL})::INTEGER AS session_no FROM ordered)
SELECT u_id, session_no, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS cnt,
    count(DISTINCT query_word) AS queries, first(query_word ORDER BY place) AS first_query,
    last(url ORDER BY place) AS last_url
FROM numbered GROUP BY u_id, session_no
"""


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from one query to a different query within a session."""
    return sessions.count_query_reformulations(read_clicks(spark, data_dir))


REFORMULATIONS_SQL = f"""
WITH {TIMED_CLICKS_SQL},
steps AS (
    SELECT u_id, query_word AS from_query, lead(query_word) OVER clicks AS to_query,
        date_diff('second', moment, lead(moment) OVER clicks) AS pause
    FROM timed WHERE u_id IS NOT NULL AND query_word IS NOT NULL WINDOW clicks AS ({_CLICK_ORDER_SQL})
)
SELECT from_query, to_query, count(*) AS cnt, count(DISTINCT u_id) AS users,
    cnt / sum(cnt) OVER (PARTITION BY from_query) AS share
FROM steps WHERE from_query <> to_query AND pause <= 1800 GROUP BY from_query, to_query
"""


def user_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with ten or more clicks within a minute, a sign of automated traffic."""
    return sessions.detect_click_bursts(read_clicks(spark, data_dir))


CLICK_BURSTS_SQL = f"""
WITH {TIMED_CLICKS_SQL},
bursts AS (
    SELECT u_id, moment, count(*) OVER (
        PARTITION BY u_id ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING
    ) AS clicks
    FROM timed WHERE u_id IS NOT NULL
)
SELECT u_id, max(clicks) AS peak_clicks, first(moment ORDER BY clicks DESC, moment) AS peak_start, count(*) AS cnt
FROM bursts GROUP BY u_id HAVING peak_clicks >= 10
"""


def sample_user_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clicks for a deterministic 10% sample of users, for trying out searches and reports."""
    return users.sample_users(read_clicks(spark, data_dir))
