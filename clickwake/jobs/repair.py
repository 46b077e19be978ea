"""Remove duplicate clicks caused by repeated loads."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from clickwake.jobs import tasks
from clickwake.jobs.load import store_arguments
from clickwake.operators.columns import row_count
from clickwake.operators.skew import Salting
from clickwake.schemas import RECORD_COLUMNS
from clickwake.sources.journal import Journal
from clickwake.sources.scratch import materialize
from clickwake.sources.store import LINEAGE_COLUMNS, ClickStore


def repair_duplicate_loads(store: ClickStore, journal: Journal) -> DataFrame:
    """Remove clicks that duplicate a record from an earlier load, and return the remaining clicks.

    Duplicates within a record's first load are genuine repeated clicks and are kept. Removed rows are counted in the
    journal and retained in ``store.removed()``. Only affected days are rewritten, and a failed repair changes nothing.
    """
    with journal.call(tasks.REPAIR, **store_arguments(store)):
        # A struct join key compares its fields null-safely.
        clicks = store.clicks(*LINEAGE_COLUMNS).withColumn(
            "record", struct(*RECORD_COLUMNS)
        )
        load_stats = clicks.groupBy("record").agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            row_count(),
        )
        observation = Observation()
        days_expr = collect_set("record.log_date").alias("days")
        duplicates = materialize(
            load_stats.filter("first_load < last_load").observe(observation, days_expr)
        )
        removed_rows = 0
        if affected_days := observation.get["days"]:
            # Drop the record columns so they are shuffled only once, inside the join key.
            affected_clicks = clicks.filter(col("log_date").isin(affected_days)).drop(
                *RECORD_COLUMNS
            )
            joined = Salting.from_sizes(duplicates, "record", "cnt").join(
                affected_clicks, duplicates, "record", "left"
            )
            flattened = joined.select("*", "record.*")
            removed_rows = store.set_aside(
                flattened, col("loaded_at") > col("first_load")
            ).removed_rows
        journal.info(
            f"removed rows: {removed_rows}", f"rewritten days: {len(affected_days)}"
        )
    return store.clicks("loaded_at")
