"""User search frequency and retention. User ids are strings, so leading zeros are significant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    pmod,
    xxhash64,
)

from clickwake.operators.columns import row_count, filter_not_null


def count_by_user(log: DataFrame) -> DataFrame:
    """Count searches per user over the whole log."""
    return filter_not_null(log, "u_id").groupBy("u_id").agg(row_count())


def count_by_user_day(log: DataFrame) -> DataFrame:
    """Count searches and distinct queries per day and user."""
    by_user_day = filter_not_null(log, "u_id").groupBy("log_date", "u_id")
    return by_user_day.agg(row_count(), count_distinct("query_word").alias("queries"))


def compute_user_frequency_distribution(log: DataFrame) -> DataFrame:
    """Build a daily histogram of searches per user, with the share of users and clicks at or above each count."""
    per_user = (
        filter_not_null(log, "u_id")
        .groupBy("log_date", "u_id")
        .agg(count("*").alias("searches"))
    )
    # n clicks produce at most sqrt(2n) distinct counts, so the daily histogram stays small at any scale.
    histogram = per_user.groupBy("log_date", "searches").agg(count("*").alias("users"))
    day_window = Window.partitionBy("log_date")
    cumulative_window = day_window.orderBy(desc("searches"))
    users = F.sum("users")
    clicks = F.sum(col("users") * col("searches"))
    return histogram.withColumns(
        {
            "user_share_at_least": users.over(cumulative_window)
            / users.over(day_window),
            "click_share_at_least": clicks.over(cumulative_window)
            / clicks.over(day_window),
        }
    )


def compute_user_retention(log: DataFrame) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first-seen date."""
    active_days = filter_not_null(log, "u_id").select("u_id", "log_date").distinct()
    cohort_activity = (
        active_days.withColumn(
            "cohort_date", F.min("log_date").over(Window.partitionBy("u_id"))
        )
        .groupBy("cohort_date", datediff("log_date", "cohort_date").alias("days_after"))
        .agg(count("*").alias("users"))
    )
    cohorts = cohort_activity.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy("cohort_date"))
    )
    return cohorts.withColumn("retention", col("users") / col("cohort_size"))


def sample_users(log: DataFrame, one_in: int = 10, panel: str = "panel") -> DataFrame:
    """Return all clicks for a deterministic sample of about 1 / ``one_in`` of users.

    Sampling hashes only the user id and panel name, so panel membership is stable as the log grows.
    """
    return filter_not_null(log, "u_id").filter(
        pmod(xxhash64(lit(panel), "u_id"), lit(one_in)) == 0
    )
