"""Output directory resolution for analyses that write data."""

from pyspark.sql import SparkSession

from clickwake.sources.journal import Journal
from clickwake.sources.scratch import generate_scratch_path


def resolve_output_and_journal(
    spark: SparkSession, output: str | None, purpose: str
) -> tuple[str, Journal]:
    """Return the output directory and a journal inside it, defaulting to a new scratch path on shared storage."""
    output_dir = output or generate_scratch_path(spark, purpose)
    return output_dir, Journal(spark, f"{output_dir}/journal")
