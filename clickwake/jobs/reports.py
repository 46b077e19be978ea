"""Jobs that write reports for downstream tools."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from clickwake.functions.journal_entries import PERIOD_INPUT
from clickwake.functions.text import query_rank_key
from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.jobs import tasks
from clickwake.jobs.load import journalled_load, log_load_summary, store_arguments
from clickwake.operators import queries, sketches, traffic
from clickwake.operators.columns import row_count, with_site
from clickwake.operators.parsing import parse_lines, parse_raw_clicks
from clickwake.operators.search import PAGE_SIZE, Criteria, search
from clickwake.operators.users import count_by_user
from clickwake.sources import files
from clickwake.sources.journal import Journal
from clickwake.sources.json_reports import export_first_counts, export_json
from clickwake.sources.keyed_table import KeyedTable
from clickwake.sources.raw_logs import read_lines
from clickwake.sources.scratch import materialize
from clickwake.sources.store import ClickStore
from clickwake.sources.versions import Versions, parse_partition_value


def traffic_report(
    spark: SparkSession,
    source: str,
    period: str,
    output: str,
    journal: Journal,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    site_rule: str = "first_match",
) -> DataFrame:
    """Report total searches, searches per query and visits per site in ``source`` for a ``start|end`` period.

    Writes the full report to ``<output>/traffic`` as JSON Lines and returns it as read back from there.
    """
    journal.info(PERIOD_INPUT + period)
    settings = {"period": period, "suffixes": suffixes, "site_rule": site_rule}
    with journal.call(
        tasks.TRAFFIC_REPORT, source=files.to_absolute_path(spark, source), **settings
    ):
        clicks = search(
            parse_raw_clicks(read_lines(spark, source)), Criteria.from_period(period)
        )
        report = export_json(
            traffic.count_traffic(clicks, suffixes, site_rule), output, "traffic"
        )
        metric = col("metric")
        search_count, query_count, site_count = report.agg(
            F.max(when(metric == traffic.TOTAL_METRIC, col("cnt"))),
            count_if(metric == traffic.QUERY_METRIC),
            count_if(metric == traffic.SITE_METRIC),
        ).first()
        journal.info(
            f"searches: {search_count}",
            f"queries: {query_count}",
            f"sites: {site_count}",
        )
    return report


def user_frequency_report(
    spark: SparkSession, source: str, output: str, journal: Journal, n: int = PAGE_SIZE
) -> DataFrame:
    """Count searches per user. Write the first ``n`` rows to ``<output>/users.json`` and flag them as ``shown``."""
    with journal.call(tasks.USER_REPORT, source=files.to_absolute_path(spark, source)):
        counts = count_by_user(parse_raw_clicks(read_lines(spark, source)))
        return _write_first_n(counts, "u_id", f"{output}/users.json", journal, n)


def access_behaviour_report(
    spark: SparkSession, source: str, output: str, journal: Journal, n: int = PAGE_SIZE
) -> DataFrame:
    """Count clicks per ``query=>rank``. Write the first ``n`` to ``<output>/ranks.json`` and flag them as ``shown``."""
    with journal.call(tasks.RANK_REPORT, source=files.to_absolute_path(spark, source)):
        key = query_rank_key(col("query_word"), col("result_rank")).alias("report_key")
        counts = (
            parse_raw_clicks(read_lines(spark, source)).groupBy(key).agg(row_count())
        )
        return _write_first_n(counts, "report_key", f"{output}/ranks.json", journal, n)


def export_query_counts(
    log: DataFrame | ClickStore, output: str, journal: Journal
) -> DataFrame:
    """Export all daily query counts to ``<output>/query_counts`` and return them as read back from there."""
    is_store = isinstance(log, ClickStore)
    with journal.call(tasks.EXPORT, **(store_arguments(log) if is_store else {})):
        counts = traffic.count_by_query(log.clicks() if is_store else log, ["log_date"])
        return export_json(counts, output, "query_counts", "log_date")


def publish_completions(log: DataFrame, output: str) -> DataFrame:
    """Rebuild and return the lookup table ``<output>/completions``. Readers see the old version until the commit."""
    completions = queries.build_query_completions(log)
    table = KeyedTable.open_or_create(
        log.sparkSession, f"{output}/completions", completions.schema
    )
    table.replace(files.generate_run_name(), completions)
    return table.read()


def publish_daily_reports(
    spark: SparkSession,
    source: str,
    output: str,
    journal: Journal,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    log_date: date | None = None,
    keep_days: Collection[date] = (),
) -> DataFrame:
    """Validate and load ``source`` into ``<output>/store``, then publish its daily reports to ``<output>/reports``.

    The reports count valid lines in ``total`` and by ``query``, ``user``, ``site`` and ``rank``, as well as
    ``rejected`` lines. Each day in the source is fully overwritten, even if it has no valid lines, and other days
    are unchanged. Reports for ``keep_days`` are built from the data already stored. Returns all published reports.
    """
    store = ClickStore(spark, f"{output}/store")
    settings = {
        "output": files.to_absolute_path(spark, output),
        "suffixes": suffixes,
        "keep_days": sorted(keep_days),
    }
    with journalled_load(
        tasks.PUBLISH, source, store, journal, "collapsed", log_date, **settings
    ) as lines:
        lines_to_load = lines.filter(~col("log_date").isin(*keep_days))
        summary = store.replace_days(
            parse_lines(lines_to_load, strict=True), even_if_all_rejected=True
        )
        log_load_summary(summary, journal)
        is_report_day = col("log_date").isin(
            *summary.stored_days, *summary.rejected_days, *keep_days
        )
        metric_keys = {
            "total": lit(None),
            "query": col("query_word"),
            "user": col("u_id"),
            "site": col("site"),
            "rank": col("result_rank"),
        }
        valid_counts = traffic.count_by_metric_keys(
            with_site(store.clicks().filter(is_report_day), suffixes),
            metric_keys,
            ["log_date"],
        )
        rejected_counts = traffic.count_by_metric_keys(
            store.quarantine().filter(is_report_day),
            {"rejected": lit(None)},
            ["log_date"],
        )
        return _overwrite_day_partitions(
            valid_counts.union(rejected_counts).withColumnRenamed("metric", "report"),
            f"{output}/reports",
        )


def update_site_reach(
    log: DataFrame, output: str, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Store user sketches for the days in ``log``, and return the estimated weekly reach over all stored days.

    A daily run passes only the days that changed, each with all of its clicks, because reach is computed
    entirely from ``<output>/site_sketches``.
    """
    stored_sketches = _overwrite_day_partitions(
        sketches.build_daily_site_sketches(log, suffixes), f"{output}/site_sketches"
    )
    return sketches.estimate_weekly_site_reach(stored_sketches)


def _write_first_n(
    counts: DataFrame, key: str, path: str, journal: Journal, n: int
) -> DataFrame:
    counts = materialize(counts)
    exported_keys = export_first_counts(counts, key, path, n)
    journal.info(f"groups: {counts.count()}")
    return counts.withColumn(
        "shown", col(key) <= max(exported_keys) if exported_keys else lit(False)
    )


def _overwrite_day_partitions(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the ``log_date`` partitions present in ``df``, and return the full table."""
    versions = Versions(df.sparkSession, path)
    new_partitions = versions.write(df.hint("rebalance", "log_date"), ["log_date"])
    days = {parse_partition_value(folder, "log_date") for folder in new_partitions}
    unchanged_partitions = [
        folder
        for folder in versions.folders
        if parse_partition_value(folder, "log_date") not in days
    ]
    versions.publish(unchanged_partitions + new_partitions)
    return versions.read(versions.folders, df.schema)
