"""Query popularity and result quality metrics. Queries are compared by exact match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    left,
    length,
    lit,
    log2,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from clickwake.functions.clock import hour_of_day, is_valid_time
from clickwake.functions.text import normalize_query, extract_query_terms
from clickwake.operators.columns import row_count, filter_not_null
from clickwake.operators.ordering import get_top_n_per_key, get_top_n_with_share
from clickwake.operators.traffic import count_by_query


def get_top_queries_per_hour(log: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` queries per hour, ranked by distinct users so that a single bot cannot dominate."""
    visit_time = col("visit_time")
    counts = (
        filter_not_null(log, "query_word")
        .filter(is_valid_time(visit_time))
        .groupBy("log_date", hour_of_day(visit_time).alias("hour_of_day"), "query_word")
        .agg(count_distinct("u_id").alias("users"), row_count())
    )
    hour_keys = ["log_date", "hour_of_day"]
    top_n = get_top_n_per_key(
        counts, hour_keys, [desc("users"), desc("cnt"), "query_word"], n
    )
    return top_n.select(*hour_keys, "pos", "query_word", "users", "cnt")


def get_top_urls_per_query(log: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most clicked URLs per query, with their click share and best rank."""
    clicks = filter_not_null(log, "query_word", "url")
    return get_top_n_with_share(
        clicks, ["query_word"], "url", n, best_rank=F.min("result_rank")
    )


def find_trending_queries(log: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top ``n`` queries by day-over-day growth, skipping days with no previous-day data.

    Growth is ``(cnt + 1) / (previous_cnt + 1)``; add-one smoothing allows new queries to be ranked too.
    """
    previous_day_window = (
        Window.partitionBy("query_word")
        .orderBy(unix_date("log_date"))
        .rangeBetween(-1, -1)
    )
    comparable_days = log.select(date_add("log_date", 1).alias("log_date")).distinct()
    trending = (
        count_by_query(log, ["log_date"])
        .withColumn("previous_cnt", zeroifnull(F.sum("cnt").over(previous_day_window)))
        .filter(col("cnt") > col("previous_cnt"))
        .withColumn("growth", (col("cnt") + 1) / (col("previous_cnt") + 1))
    )
    top_n = get_top_n_per_key(
        trending, ["log_date"], [desc("growth"), desc("cnt"), "query_word"], n
    )
    return top_n.join(comparable_days, "log_date", "left_semi").select(
        "log_date", "pos", "query_word", "cnt", "previous_cnt", "growth"
    )


def count_query_terms(log: DataFrame) -> DataFrame:
    """Count clicks, distinct queries and distinct users per query term."""
    terms = log.select(
        explode(extract_query_terms(col("query_word"))).alias("term"),
        "query_word",
        "u_id",
    )
    return terms.groupBy("term").agg(
        row_count(),
        count_distinct("query_word").alias("queries"),
        count_distinct("u_id").alias("users"),
    )


def build_query_completions(
    log: DataFrame, n: int = 10, min_users: int = 2
) -> DataFrame:
    """Return the top ``n`` completions by distinct users for each query prefix ``typed_text``, ignoring case.

    Queries with fewer than ``min_users`` users are excluded to avoid exposing an individual's searches.
    """
    candidates = (
        filter_not_null(log, "query_word", "u_id")
        .groupBy(normalize_query(col("query_word")).alias("completion"))
        .agg(count_distinct("u_id").alias("users"), row_count())
        .filter((col("users") >= min_users) & (col("completion") != ""))
    )
    prefix_lengths = candidates.withColumn(
        "typed", explode(sequence(lit(1), length("completion")))
    )
    prefixes = prefix_lengths.withColumn("typed_text", left("completion", "typed"))
    top_n = get_top_n_per_key(
        prefixes, ["typed_text"], [desc("users"), desc("cnt"), "completion"], n
    )
    return top_n.select("typed_text", "pos", *candidates.columns)


def compute_query_click_quality(log: DataFrame) -> DataFrame:
    """Compute the top-1 and top-10 click shares, mean reciprocal rank and URL click entropy per query."""
    rank = col("result_rank")
    url_stats = (
        filter_not_null(log, "query_word", "url")
        .filter(rank >= 1)
        .groupBy("query_word", "url")
        .agg(
            count("*").alias("clicks"),
            count_if(rank == 1).alias("top1"),
            count_if(rank <= 10).alias("top10"),
            F.sum(1 / rank).alias("reciprocal_ranks"),
        )
    )
    total_clicks = F.sum("clicks")
    # Using -sum(p log p) = log(N) - sum(c log c) / N avoids joining query totals back to the per-URL rows.
    entropy = log2(total_clicks) - F.sum(col("clicks") * log2("clicks")) / total_clicks
    return url_stats.groupBy("query_word").agg(
        total_clicks.alias("cnt"),
        (F.sum("top1") / total_clicks).alias("top1_share"),
        (F.sum("top10") / total_clicks).alias("top10_share"),
        (F.sum("reciprocal_ranks") / total_clicks).alias("mean_reciprocal_rank"),
        when(count("*") > 1, entropy).otherwise(0.0).alias("url_entropy"),
    )
