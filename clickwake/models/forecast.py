"""Seasonal forecast of hourly traffic: the weekday or weekend level times the hour's share of daily traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    weekday,
    zeroifnull,
)

from clickwake.functions.clock import hour_of_day
from clickwake.operators.columns import filter_not_null
from clickwake.sources.scratch import materialize

# Half-life of the exponential decay applied to past days, so that the forecast tracks drift.
HALF_LIFE_DAYS = 14


def backtest_hourly_traffic(log: DataFrame, test_days: int = 3) -> DataFrame:
    """Forecast each hour of the log's last ``test_days`` days from earlier days, alongside the ``actual`` count."""
    hourly_counts = materialize(
        log.groupBy(
            "log_date", hour_of_day(col("visit_time")).alias("hour_of_day")
        ).agg(count("*").alias("actual"))
    )
    first_test_day = hourly_counts.agg(
        date_sub(F.max("log_date"), test_days - 1).alias("day")
    )
    history = (
        filter_not_null(hourly_counts, "hour_of_day")
        .withColumn("age", datediff(first_test_day.scalar(), "log_date"))
        .filter("age > 0")
        .withColumn("weight", F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    )
    test_hours = (
        filter_not_null(first_test_day, "day")
        .select("day", explode(sequence(lit(0), lit(24 * test_days - 1))).alias("hour"))
        .select(
            date_add("day", (col("hour") / 24).cast("int")).alias("log_date"),
            (col("hour") % 24).alias("hour_of_day"),
        )
        .join(hourly_counts, ["log_date", "hour_of_day"], "left")
    )
    return _with_forecast(test_hours, history).select(
        "log_date", "hour_of_day", zeroifnull("actual").alias("actual"), "forecast"
    )


def _with_forecast(hours: DataFrame, history: DataFrame) -> DataFrame:
    is_weekend = (weekday("log_date") >= 5).alias("weekend")
    weighted_clicks = F.sum(col("actual") * col("weight"))
    daily_totals = history.groupBy("log_date", "weight").agg(
        F.sum("actual").alias("actual")
    )
    daily_level = try_divide(weighted_clicks, F.sum("weight"))
    overall_stats = daily_totals.agg(
        struct(daily_level.alias("level"), weighted_clicks.alias("clicks"))
    ).scalar()
    level = coalesce("level", "overall.level")
    return (
        hours.select("*", is_weekend, overall_stats.alias("overall"))
        .join(
            daily_totals.groupBy(is_weekend).agg(daily_level.alias("level")),
            "weekend",
            "left",
        )
        .join(
            history.groupBy("hour_of_day").agg(weighted_clicks.alias("in_hour")),
            "hour_of_day",
            "left",
        )
        .withColumn(
            "forecast", zeroifnull(level * try_divide("in_hour", "overall.clicks"))
        )
    )
