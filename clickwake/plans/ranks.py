"""Result rank distributions and position bias in ``click_log``."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.models import position_bias
from clickwake.operators import ranks
from clickwake.sources.tables import read_clicks


def count_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per result rank."""
    return ranks.count_by_rank(read_clicks(spark, data_dir))


RANK_COUNTS_SQL = """
SELECT result_rank, count(*) AS cnt, cnt / sum(cnt) OVER () AS share,
    sum(cnt) OVER (ORDER BY result_rank) / sum(cnt) OVER () AS cumulative_share
FROM click_log WHERE result_rank IS NOT NULL GROUP BY result_rank
"""


def count_by_query_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per query and result rank."""
    return ranks.count_by_query_rank(read_clicks(spark, data_dir))


QUERY_RANK_COUNTS_SQL = """
SELECT query_word, result_rank, count(*) AS cnt
FROM click_log WHERE query_word IS NOT NULL AND result_rank IS NOT NULL GROUP BY ALL
"""


def rank_by_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ordinal (a user's first click, second click and so on) and result rank."""
    return ranks.count_by_ordinal_rank(read_clicks(spark, data_dir))


RANK_BY_ORDINAL_SQL = """
SELECT ordinal, result_rank, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY ordinal) AS ordinal_share,
    cnt / sum(cnt) OVER (PARTITION BY result_rank) AS rank_share
FROM click_log WHERE ordinal IS NOT NULL AND result_rank IS NOT NULL GROUP BY ordinal, result_rank
"""


def fit_rank_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each day's click counts by result rank."""
    return position_bias.rank_decay(read_clicks(spark, data_dir))


RANK_DECAY_SQL = """
WITH points AS (
    SELECT log_date, ln(result_rank) AS x, ln(count(*)) AS y
    FROM click_log WHERE result_rank BETWEEN 1 AND 1000 GROUP BY log_date, result_rank
)
SELECT log_date, count(*) AS ranks, CASE WHEN ranks > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN ranks > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY log_date
"""


def debias_click_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each result's relevance to its query, corrected for position bias."""
    return position_bias.compute_debiased_relevance(read_clicks(spark, data_dir))
