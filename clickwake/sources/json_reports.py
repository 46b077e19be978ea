"""Export reports as JSON for downstream tools."""

import json

from pyspark.sql import DataFrame

from clickwake.sources import files
from clickwake.sources.versions import Versions


def export_json(
    report: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Export a report of any size to ``<output_dir>/<name>`` and return a DataFrame over the exported files.

    The files are UTF-8 JSON Lines. They replace a previous export of the same name only after the write completes:
    the latest file in ``manifests`` lists the folders under ``data`` that make up the current export.
    """
    folder = f"{output_dir}/{name}"
    if set(files.list_names(report.sparkSession, folder)) - {"data", "manifests"}:
        raise ValueError(f"{folder} holds something other than an earlier export")
    versions = Versions(report.sparkSession, folder)
    output_df = report.hint("rebalance", *partition_by) if partition_by else report
    versions.publish(
        versions.write(output_df, partition_by, format="json", ignoreNullFields="false")
    )
    return versions.read(
        versions.folders, report.schema, format="json", mode="FAILFAST"
    )


def export_first_counts(
    counts: DataFrame, key: str, path: str, n: int
) -> dict[str, int]:
    """Write the ``n`` smallest keys and their ``cnt`` as one JSON object in key order, and return it."""
    counts_by_key = dict(counts.select(key, "cnt").orderBy(key).limit(n).collect())
    files.write_text(
        counts.sparkSession,
        path,
        json.dumps(counts_by_key, ensure_ascii=False, indent=2) + "\n",
    )
    return counts_by_key
