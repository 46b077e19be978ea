"""Incrementally update a table of daily query counts without rescanning the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickwake.operators.columns import row_count, filter_not_null
from clickwake.sources.keyed_table import KeyedTable

_KEYS = ["log_date", "query_word"]


def merge_query_counts(clicks: DataFrame, batch_id: str, path: str) -> DataFrame:
    """Merge the query counts of a batch of newly loaded clicks into the table at ``path``, and return the table.

    Late-arriving clicks update their own day, and no other day is read. An already recorded ``batch_id`` is skipped.
    """
    counts = (
        filter_not_null(clicks, "query_word")
        .groupBy(*_KEYS)
        .agg(
            row_count(),
            F.max("loaded_at").alias("last_loaded_at"),
            lit(1).alias("batches"),
        )
    )
    agg_exprs = {
        "cnt": F.sum("cnt"),
        "last_loaded_at": F.max("last_loaded_at"),
        "batches": F.sum("batches").cast("int"),
    }
    table = KeyedTable.open_or_create(clicks.sparkSession, path, counts.schema)
    table.merge(batch_id, counts, col("log_date"), _KEYS, agg_exprs)
    return table.read()
