"""Idempotent loads that merge source data with the data already in the store."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from clickwake.jobs import tasks
from clickwake.jobs.load import LoadSource, journalled_load, log_load_summary
from clickwake.operators.audits import compute_daily_control_totals
from clickwake.operators.parsing import parse_lines
from clickwake.schemas import RECORD_COLUMNS
from clickwake.sources.journal import Journal
from clickwake.sources.scratch import materialize
from clickwake.sources.store import ClickStore

# If a record is missing more copies than this, they are split into chunks written by several tasks.
COPIES_PER_PIECE = 10_000


def load_if_absent(
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str = "collapsed",
    log_date: date | None = None,
) -> DataFrame:
    """Load only the days missing from the store, and return daily control totals with a ``created`` flag."""
    with journalled_load(
        tasks.LOAD_IF_ABSENT, source, store, journal, rule, log_date
    ) as lines:
        summary = store.add_days(parse_lines(lines, rule))
        log_load_summary(summary, journal)
    return compute_daily_control_totals(store.clicks()).withColumn(
        "created", col("log_date").isin(*summary.stored_days)
    )


def reload_days(
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str = "collapsed",
    log_date: date | None = None,
    keep_days: Collection[date] = (),
) -> DataFrame:
    """Overwrite or add the clicks and quarantined lines of each day in the source, except ``keep_days``.

    Returns daily control totals with the ``action`` taken for each day.
    """
    keep_days = sorted(keep_days)
    with journalled_load(
        tasks.RELOAD_DAYS, source, store, journal, rule, log_date, keep_days=keep_days
    ) as lines:
        existing_days = store.days()
        summary = store.replace_days(
            parse_lines(lines.filter(~col("log_date").isin(*keep_days)), rule)
        )
        log_load_summary(summary, journal)
    day = col("log_date")
    action = when(~day.isin(*summary.stored_days), "kept").when(
        day.isin(*existing_days), "replaced"
    )
    return compute_daily_control_totals(store.clicks()).withColumn(
        "action", action.otherwise("added")
    )


def load_missing_rows(
    source: LoadSource,
    store: ClickStore,
    journal: Journal,
    rule: str = "collapsed",
    log_date: date | None = None,
) -> DataFrame:
    """Append missing copies of each record, up to its count in the source, without modifying existing rows.

    Returns the records with their ``delivered``, ``stored_before`` and ``stored_after`` counts. Rejected
    lines are only counted, since the partial load being completed may have quarantined them already.
    """
    with journalled_load(
        tasks.LOAD_MISSING_ROWS, source, store, journal, rule, log_date
    ) as lines:
        # A struct join key compares its fields null-safely. All rejected lines are grouped under a null record.
        record = when(col("reason").isNull(), struct(*RECORD_COLUMNS)).alias("record")
        source_counts = materialize(
            parse_lines(lines, rule).groupBy(record).agg(count("*").alias("delivered"))
        )
        is_rejected = col("record").isNull()
        days, rejected_count = source_counts.agg(
            collect_set("record.log_date"),
            zeroifnull(F.sum(when(is_rejected, col("delivered")))),
        ).first()

        def with_stored_count(records: DataFrame, count_col: str) -> DataFrame:
            clicks = store.clicks().filter(col("log_date").isin(days))
            stored_counts = clicks.groupBy(struct(*RECORD_COLUMNS).alias("record")).agg(
                count("*").alias(count_col)
            )
            return records.join(stored_counts, "record", "left").fillna(0, [count_col])

        record_counts = materialize(
            with_stored_count(source_counts.filter(~is_rejected), "stored_before")
        )
        summary = store.append(_generate_missing_rows(record_counts))
        journal.info(
            f"stored rows: {summary.stored_rows}", f"rejected lines: {rejected_count}"
        )
    return with_stored_count(record_counts, "stored_after").select(
        "record.*", "delivered", "stored_before", "stored_after"
    )


def _generate_missing_rows(record_counts: DataFrame) -> DataFrame:
    missing_count = col("delivered") - col("stored_before")
    chunks = record_counts.filter(missing_count > 0).select(
        "record",
        explode(sequence(missing_count, lit(1), lit(-COPIES_PER_PIECE))).alias("left"),
    )
    copies = array_repeat("record", least("left", lit(COPIES_PER_PIECE)).cast("int"))
    return chunks.repartition("record", "left").select(inline(copies))
