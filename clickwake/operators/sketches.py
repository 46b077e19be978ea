"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.operators.columns import row_count, filter_not_null, with_site

# HyperLogLog sketches with 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_BITS = 14

# The frequent-items sketch overestimates a count by less than 3.5 / TRACKED_QUERIES of all clicks.
TRACKED_QUERIES = 10_000

# Per-partition sketches are merged into this many buckets before the final single-task merge.
_MERGE_BUCKETS = 256


def approx_distinct_counts(log: DataFrame) -> DataFrame:
    """Estimate distinct users, queries and URLs per day and for the whole log (period ``all``)."""
    fields = {"users": "u_id", "queries": "query_word", "urls": "url"}
    daily = log.groupBy("log_date").agg(
        row_count(),
        *(_build_hll_sketch(field).alias(name) for name, field in fields.items()),
    )
    periods = daily.withColumn(
        "period", explode(array(col("log_date").cast("string"), lit("all")))
    )
    placeholder_row = log.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    return (
        periods.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zeroifnull(F.sum("cnt")).alias("cnt"),
            *(_estimate_cardinality(name).alias(name) for name in fields),
        )
    )


def build_daily_site_sketches(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Compute the click count and an HLL sketch of ``users`` per site and day."""
    clicks = with_site(filter_not_null(log, "url", "u_id"), suffixes)
    return clicks.groupBy("site", "log_date").agg(
        row_count(), _build_hll_sketch("u_id").alias("users")
    )


def estimate_weekly_site_reach(sketches: DataFrame) -> DataFrame:
    """Estimate trailing seven-day distinct users for each row of :func:`build_daily_site_sketches`."""
    day_offset = explode(sequence(lit(0), lit(6))).alias("days_later")
    same_day_clicks = F.sum(when(col("days_later") == 0, col("cnt")))
    weekly = (
        sketches.select("*", day_offset)
        .groupBy("site", date_add("log_date", "days_later").alias("log_date"))
        .agg(
            same_day_clicks.alias("cnt"),
            _estimate_cardinality("users").alias("users_7d"),
        )
    )
    return filter_not_null(weekly, "cnt")


def approx_heavy_queries(log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return heavy-hitter queries (at least 1 / ``one_in`` of clicks) with estimated counts and the exact total.

    Estimates are upper bounds, so there are no false negatives, but queries just below the threshold may appear.
    """
    max_items = max(TRACKED_QUERIES, 10 * one_in)
    partial_sketches = (
        filter_not_null(log, "query_word")
        .groupBy((spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .agg(
            row_count(),
            expr(f"approx_top_k_accumulate(query_word, {max_items})").alias("sketch"),
        )
    )
    # Group by a constant to exclude empty partitions from the merge, which fails on an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("cnt").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    candidates = merged.select(
        "total", inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    )
    heavy_hitters = candidates.filter(col("count") * one_in >= col("total"))
    return heavy_hitters.select(
        col("item").alias("query_word"), col("count").alias("estimate"), "total"
    )


def approx_rank_quantiles(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 of the clicked rank per site, with a relative error of 1 / ``accuracy``."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "result_rank", [percent / 100 for percent in percents], accuracy
    )
    return (
        with_site(filter_not_null(log, "url", "result_rank"), suffixes)
        .groupBy("site")
        .agg(
            row_count(),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def _build_hll_sketch(field: str) -> Column:
    # Hash values first: the sketch ignores empty strings, which are valid values here.
    return hll_sketch_agg(when(col(field).isNotNull(), xxhash64(field)), HLL_BITS)


def _estimate_cardinality(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))
