"""Models trained on ``click_log`` and the label tables."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs import training
from clickwake.models import forecast, segments
from clickwake.sources.scratch import generate_scratch_path
from clickwake.sources.tables import read_clicks, read_table


def classify_query_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on ``query_labels`` and predict each query's topic, writing holdout accuracy to ``output``."""
    clicks = read_clicks(spark, data_dir)
    labels = read_table(spark, data_dir, "query_labels")
    return training.classify_query_topics(
        clicks, labels, output or generate_scratch_path(spark, "topics")
    )


def detect_robot_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on ``user_labels`` and predict each user's bot score, writing holdout metrics to ``output``."""
    clicks = read_clicks(spark, data_dir)
    labels = read_table(spark, data_dir, "user_labels")
    return training.detect_robot_users(
        clicks, labels, output or generate_scratch_path(spark, "robots")
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly traffic forecast on the last three days, returning predicted and actual traffic."""
    return forecast.backtest_hourly_traffic(read_clicks(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by click volume, regularity and clicked result rank."""
    return segments.segment_users(read_clicks(spark, data_dir))
