"""Readers for the tables in a data folder. Any click log analysis also accepts a click store as its data folder."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.schemas import CLICK_COLUMNS, TABLES
from clickwake.sources.store import ClickStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, or ``click_log`` from a click store."""
    if name == "click_log" and (store := ClickStore(spark, data_dir)).exists():
        return store.clicks("loaded_at")
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click log without the ``loaded_at`` column."""
    return read_table(spark, data_dir, "click_log").select(*CLICK_COLUMNS)


def read_suffixes(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the domain suffixes that define a site, or the defaults for a click store.

    The list does not grow with the log, so it is safe to collect to the driver.
    """
    if ClickStore(spark, data_dir).exists():
        return sorted(DEFAULT_SUFFIXES)
    return sorted(
        row.suffix for row in read_table(spark, data_dir, "site_suffixes").collect()
    )
