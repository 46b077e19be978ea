"""Traffic aggregations by query, site and time. Search counts are click counts, including duplicates."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    get,
    grouping_id,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from clickwake.functions.clock import DAY, MINUTE, hour_of_day, minute_of_day
from clickwake.functions.urls import DEFAULT_SUFFIXES, extract_first_match_site
from clickwake.operators.columns import (
    row_count,
    filter_not_null,
    with_column_once,
    with_site,
)
from clickwake.operators.ordering import get_top_n_per_key, get_top_n_with_share
from clickwake.operators.search import PAGE_SIZE, Criteria

# Traffic report metrics: total searches, searches per query and visits per site.
TOTAL_METRIC = "search"
QUERY_METRIC = "searchCount"
SITE_METRIC = "visitCount"

# Maximum number of periods per scan of the log: one for each bit of a positive bigint bitmask.
PERIODS_PER_PASS = 63


def count_by_metric_keys(
    df: DataFrame, keys: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by several keys in one scan, returning ``metric``, ``report_key`` and ``cnt``."""
    return (
        _unpivot_metrics(df, keys, by)
        .groupBy(*by, "metric", "report_key")
        .agg(row_count())
    )


def total_searches(log: DataFrame) -> DataFrame:
    """Return one row with the total search count."""
    return log.agg(row_count())


def count_by_query(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count searches per exact query, optionally grouped by extra columns such as ``log_date``."""
    return (
        filter_not_null(log, "query_word").groupBy(*by, "query_word").agg(row_count())
    )


def count_by_site(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES, rule: str = "suffix"
) -> DataFrame:
    """Count visits and distinct ``hosts`` per site."""
    host_counts = (
        with_site(filter_not_null(log, "url"), suffixes, rule)
        .groupBy("site", "host")
        .agg(row_count())
    )
    return host_counts.groupBy("site").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("hosts")
    )


def count_traffic(
    log: DataFrame,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    rule: str = "suffix",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the three traffic report metrics. Without ``by``, the total row is returned even if it is 0.

    A click with a null query or URL counts toward the total but not toward the corresponding query or site metric.
    """
    null_key = lit(None).cast("string")
    keys = {
        TOTAL_METRIC: null_key,
        QUERY_METRIC: col("query_word"),
        SITE_METRIC: col("site"),
    }
    is_counted = col("report_key").isNotNull() | (col("metric") == TOTAL_METRIC)
    weighted = (
        _unpivot_metrics(with_site(log, suffixes, rule), keys, by)
        .filter(is_counted)
        .withColumn("cnt", lit(1))
    )
    if not by:
        zero_row = log.sparkSession.range(1, numPartitions=1).select(
            lit(TOTAL_METRIC), null_key, lit(0)
        )
        weighted = weighted.union(zero_row)
    return weighted.groupBy(*by, "metric", "report_key").agg(F.sum("cnt").alias("cnt"))


def get_report_page(report: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the report page shown in the console: the first ``n`` keys per metric in ascending order."""
    return get_top_n_per_key(report, ["metric"], ["report_key"], n).select(
        "metric", "pos", "report_key", "cnt"
    )


def get_busiest_per_day(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``n`` queries and top ``n`` sites per day, with their shares of that day's traffic."""
    keys = {QUERY_METRIC: col("query_word"), SITE_METRIC: col("site")}
    unpivoted = filter_not_null(
        _unpivot_metrics(with_site(log, suffixes), keys, ["log_date"]), "report_key"
    )
    return get_top_n_with_share(unpivoted, ["log_date", "metric"], "report_key", n)


def compute_distinct_counts(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Return one row with the click count and exact distinct counts of queries, sites, users and query-rank pairs."""
    return with_site(log, suffixes).agg(
        row_count(),
        count_distinct("query_word").alias("queries"),
        count_distinct("site").alias("sites"),
        count_distinct("u_id").alias("users"),
        count_distinct("query_word", "result_rank").alias("query_rank_pairs"),
    )


def count_by_period(log: DataFrame, periods: Mapping[int, Criteria]) -> DataFrame:
    """Count ``total`` searches per ``period_id`` in one scan. Duplicate periods are evaluated only once."""
    indices = {
        period: idx for idx, period in enumerate(dict.fromkeys(periods.values()))
    }
    totals = log.agg(
        array(*(count_if(period.predicate()) for period in indices)).alias("totals")
    )
    mapping = json.dumps(
        [
            {"period_id": period_id, "place": indices[period]}
            for period_id, period in periods.items()
        ]
    )
    exploded = totals.select(
        "totals",
        inline(from_json(lit(mapping), "array<struct<period_id: bigint, place: int>>")),
    )
    return exploded.select("period_id", get("totals", "place").alias("total"))


def summarise_periods(
    log: DataFrame, periods: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Count ``total`` searches and distinct ``queries`` and ``sites`` for many overlapping periods.

    ``periods`` has ``period_id``, ``start_time`` and ``end_time``. Each query and site is shuffled once,
    with a bitmask of the periods it occurs in, rather than once per period.
    """
    clicks = with_site(log, suffixes)
    metrics = ("total", "queries", "sites")
    zero_rows = periods.select("period_id", *(lit(0).alias(name) for name in metrics))
    batch_results = [
        _summarise(clicks, batch)
        for batch in batched(periods.toLocalIterator(), PERIODS_PER_PASS)
    ]
    partial_counts = reduce(DataFrame.unionByName, batch_results, zero_rows)
    return partial_counts.groupBy("period_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def build_traffic_rollup(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Roll up clicks and distinct users at the ``all``, ``day``, ``hour`` and ``site`` (per hour) grains."""
    dimensions = ["log_date", "hour_of_day", "site"]
    hour = hour_of_day(col("visit_time"))
    clicks = with_site(log, suffixes).withColumns(
        {"hour_of_day": hour, "is_click": lit(True)}
    )
    grain = get(lit(["site", "hour", "day", "all"]), bit_count(grouping_id()))
    # Spark's rollup emits no grand total for empty input, so add a placeholder row that does not affect the counts.
    placeholder_row = log.sparkSession.range(1, numPartitions=1).select()
    groups = (
        clicks.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            count("is_click").alias("cnt"),
            count_distinct("u_id").alias("users"),
        )
    )
    return groups.filter("cnt > 0 OR grain = 'all'").select(
        "grain", *dimensions, "cnt", "users"
    )


def count_traffic_per_minute(log: DataFrame) -> DataFrame:
    """Count clicks and users for all 1,440 minutes of each day, with 15-minute rolling and cumulative click totals."""
    minute_counts = log.groupBy(
        "log_date", minute_of_day(col("visit_time")).alias("minute_of_day")
    ).agg(row_count(), count_distinct("u_id").alias("users"))
    minutes = explode(sequence(lit(0), lit(DAY // MINUTE - 1))).alias("minute_of_day")
    time_series = (
        log.select("log_date")
        .distinct()
        .select("log_date", minutes)
        .join(minute_counts, ["log_date", "minute_of_day"], "left")
        .fillna(0, ["cnt", "users"])
    )
    day_window = Window.partitionBy("log_date").orderBy("minute_of_day")
    return time_series.withColumns(
        {
            "cnt_15": F.sum("cnt").over(day_window.rowsBetween(-14, 0)),
            "cnt_so_far": F.sum("cnt").over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def compare_site_rules(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Count visits that the first-match and suffix rules attribute to different sites."""
    clicks = with_site(filter_not_null(log, "url"), suffixes)
    site_pair = struct(
        "site", extract_first_match_site(col("url"), suffixes).alias("first_match_site")
    )
    pairs = with_column_once(clicks, "both", site_pair).select("both.*")
    return (
        pairs.filter(col("site") != col("first_match_site"))
        .groupBy(*pairs.columns)
        .agg(row_count())
    )


def _unpivot_metrics(
    df: DataFrame, keys: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    wide = df.select(
        *by, *(key.cast("string").alias(metric) for metric, key in keys.items())
    )
    return wide.unpivot(list(by), list(keys), "metric", "report_key")


def _summarise(clicks: DataFrame, periods: Sequence[Row]) -> DataFrame:
    period_bits = [
        when(
            Criteria(period.start_time, period.end_time).predicate(), 1 << bit
        ).otherwise(0)
        for bit, period in enumerate(periods)
    ]
    flagged = with_column_once(
        clicks, "periods", reduce(add, period_bits).cast("bigint")
    ).filter("periods != 0")
    keys = {"total": col("periods"), "queries": col("query_word"), "sites": col("site")}
    key_bitmasks = (
        filter_not_null(_unpivot_metrics(flagged, keys, ["periods"]), "report_key")
        .groupBy("metric", "report_key")
        .agg(bit_or("periods").alias("periods"), row_count())
    )
    bitmask_counts = key_bitmasks.groupBy("periods").agg(
        F.sum(when(col("metric") == "total", col("cnt"))).alias("total"),
        *(count_if(col("metric") == name).alias(name) for name in ("queries", "sites")),
    )
    period_ids = posexplode(lit([period.period_id for period in periods])).alias(
        "bit", "period_id"
    )
    return (
        bitmask_counts.select("*", period_ids)
        .filter("getbit(periods, bit) = 1")
        .drop("periods", "bit")
    )
