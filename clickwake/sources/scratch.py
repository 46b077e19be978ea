"""Scratch folders on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clickwake.session import defaults
from clickwake.sources import files

# Shuffle files are not reused once the table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_tables: ContextVar[list[str]] = ContextVar("tables_of_block")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickwake-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/clickwake-{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a scratch table, deleted when the application or a :func:`short_lived_tables` block exits.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = generate_scratch_path(spark, "step")
    with defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(scratch_path)
    file_system, hadoop_path = files.get_filesystem_and_path(spark, scratch_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_tables.get([]).append(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block on exit. Results must be written out before then."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for scratch_path in scratch_paths:
            file_system, hadoop_path = files.get_filesystem_and_path(
                spark, scratch_path
            )
            file_system.delete(hadoop_path, True)
