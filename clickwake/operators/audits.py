"""Data quality audits for input files and the stored log. Loads never deduplicate, so duplicates are detected here."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    rank,
    row_number,
    sha2,
    struct,
    substring,
    when,
    zeroifnull,
)

from clickwake.functions.clock import HOUR, is_valid_time, timestamp_to_epoch_seconds
from clickwake.functions.tokens import SPLIT_RULES, reject_reason
from clickwake.functions.urls import extract_raw_host
from clickwake.operators.columns import row_count, filter_timed_clicks
from clickwake.operators.skew import Salting
from clickwake.schemas import RECORD_COLUMNS
from clickwake.sources.scratch import materialize


def compute_daily_control_totals(log: DataFrame) -> DataFrame:
    """Compute daily control totals (rows, users, queries and rank sum) for reconciling a store with its source."""
    return log.groupBy("log_date").agg(
        row_count(),
        count_distinct("u_id").alias("users"),
        count_distinct("query_word").alias("queries"),
        zeroifnull(F.sum("result_rank")).alias("rank_sum"),
    )


def profile_data_quality(log: DataFrame) -> DataFrame:
    """Count ``missing`` and ``malformed`` values per day and field."""
    field_metrics = [
        struct(
            lit(field).alias("field"),
            row_count(),
            count_if(col(field).isNull()).alias("missing"),
            count_if(~is_valid).alias("malformed"),
        )
        for field, is_valid in _build_format_checks().items()
    ]
    return (
        log.groupBy("log_date")
        .agg(array(*field_metrics).alias("fields"))
        .select("log_date", inline("fields"))
    )


def double_loads(log: DataFrame) -> DataFrame:
    """Count the rows in each load, identified by ``loaded_at``, that an earlier load had already stored.

    Duplicates within a record's first load are treated as genuine repeated clicks.
    """
    is_new = col("first_in_load") & (col("already_stored") == 0)
    loads = _count_copies_per_load(log).groupBy("loaded_at")
    return loads.agg(
        F.sum("cnt").alias("cnt"),
        F.sum("already_stored").alias("already_stored"),
        count_if(is_new).alias("new_records"),
        (F.sum("already_stored") / F.sum("cnt")).alias("repeated_share"),
    )


def daily_loads(log: DataFrame) -> DataFrame:
    """Count rows, distinct users, distinct queries and ``already_stored`` rows per day and load."""
    loads = _count_copies_per_load(log).groupBy("log_date", "loaded_at")
    return loads.agg(
        F.sum("cnt").alias("cnt"),
        count_distinct("u_id").alias("users"),
        count_distinct("query_word").alias("queries"),
        F.sum("already_stored").alias("already_stored"),
    )


def compute_load_delays(log: DataFrame) -> DataFrame:
    """Count each day's timestamped clicks by load delay in whole hours, with the cumulative share loaded.

    This shows how long to wait for late-arriving data before a day's reports are final.
    """
    hours_late = floor(
        (timestamp_to_epoch_seconds(col("loaded_at")) - col("moment")) / HOUR
    ).alias("hours_late")
    histogram = (
        filter_timed_clicks(log).groupBy("log_date", hours_late).agg(row_count())
    )
    day_window = Window.partitionBy("log_date")
    return histogram.withColumn(
        "loaded_share",
        F.sum("cnt").over(day_window.orderBy("hours_late"))
        / F.sum("cnt").over(day_window),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """For each file, count the files with the same dated lines in any order, and return the first of them by name.

    A file's fingerprint sums 240 bits of each line's SHA-256 digest. Sums are order-independent, account for duplicate
    lines and support partial aggregation, so the lines themselves are never shuffled or collected.
    """
    digests = lines.select(
        "file_name", sha2(concat_ws("\t", "log_date", "line"), 256).alias("digest")
    )
    digest_chunks = [
        conv(substring("digest", 1 + 15 * i, 15), 16, 10).cast("decimal(19)")
        for i in range(4)
    ]
    fingerprint = struct(row_count(), *(F.sum(chunk) for chunk in digest_chunks)).alias(
        "content"
    )
    files = materialize(digests.groupBy("file_name").agg(fingerprint))
    fingerprint_groups = files.groupBy("content").agg(
        F.min("file_name").alias("first_copy"), count("*").alias("copies")
    )
    matched = Salting.measure(files, "content").join(
        files, fingerprint_groups, "content"
    )
    return matched.select(
        "file_name", col("content.cnt").alias("line_count"), "first_copy", "copies"
    )


def count_split_rule_outcomes(lines: DataFrame) -> DataFrame:
    """Count the lines that are ``ok`` or rejected for each reason, per file and split rule."""
    split_results = [
        struct(lit(rule).alias("split_rule"), split(col("line")).alias("split"))
        for rule, split in SPLIT_RULES.items()
    ]
    outcome = coalesce(reject_reason(col("split"), strict=True), lit("ok")).alias(
        "outcome"
    )
    split_lines = lines.select("file_name", inline(array(*split_results)))
    return split_lines.groupBy("file_name", "split_rule", outcome).agg(row_count())


def _count_copies_per_load(log: DataFrame) -> DataFrame:
    """Return rows that each represent ``cnt`` copies of a record in a load.

    One row per record and load is flagged as ``first_in_load``.
    """
    record_window = Window.partitionBy(*RECORD_COLUMNS).orderBy("loaded_at")
    first_loaded_at = F.min("loaded_at").over(
        record_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _preaggregate_hot_seconds(log).withColumns(
        {
            "already_stored": when(
                col("loaded_at") > first_loaded_at, col("cnt")
            ).otherwise(0),
            "first_in_load": row_number().over(record_window)
            == rank().over(record_window),
        }
    )


def _preaggregate_hot_seconds(log: DataFrame) -> DataFrame:
    """Return records with ``loaded_at`` and ``cnt``, pre-aggregated so that none has too many rows for one task.

    Aggregating duplicates requires a shuffle and barely reduces ordinary clicks, so only hot seconds are aggregated.
    Any heavily duplicated record must fall in a hot second, and detecting those needs only two small columns.
    """
    second_key = struct("log_date", "visit_time")
    second_counts = (
        log.groupBy("log_date", "visit_time")
        .agg(row_count())
        .withColumn("second", second_key)
    )
    salting = Salting.from_sizes(second_counts, "second", "cnt")
    clicks = log.select(*RECORD_COLUMNS, "loaded_at", lit(1).alias("cnt"))
    if not salting.hot:
        return clicks
    keyed_clicks = clicks.withColumn("second", second_key)
    is_hot = salting.is_hot("second")
    hot_counts = (
        keyed_clicks.filter(is_hot)
        .groupBy(*RECORD_COLUMNS, "loaded_at")
        .agg(row_count())
    )
    return keyed_clicks.filter(~is_hot).drop("second").unionByName(hot_counts)


def _build_format_checks() -> dict[str, Column]:
    query = col("query_word")
    return {
        "visit_time": is_valid_time(col("visit_time")),
        "u_id": col("u_id").rlike(r"\A[0-9]+\z"),
        "query_word": query.startswith("[") & query.endswith("]"),
        "result_rank": col("result_rank") >= 1,
        "ordinal": col("ordinal") >= 1,
        "url": extract_raw_host(col("url")).contains("."),
    }
