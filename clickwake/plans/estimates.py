"""Approximate aggregations over ``click_log``."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.reports import update_site_reach
from clickwake.operators import sketches
from clickwake.sources.scratch import generate_scratch_path
from clickwake.sources.tables import read_clicks, read_suffixes


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, query and URL counts per day and overall."""
    return sketches.approx_distinct_counts(read_clicks(spark, data_dir))


def approx_site_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per site over the last seven days from daily sketches stored under ``output``."""
    output = output or generate_scratch_path(spark, "site-reach")
    return update_site_reach(
        read_clicks(spark, data_dir), output, read_suffixes(spark, data_dir)
    )


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter queries (at least 0.1% of all traffic) with their estimated counts."""
    return sketches.approx_heavy_queries(read_clicks(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the clicked result rank for each site."""
    return sketches.approx_rank_quantiles(
        read_clicks(spark, data_dir), read_suffixes(spark, data_dir)
    )
