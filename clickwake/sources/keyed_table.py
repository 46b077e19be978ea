"""A partitioned Parquet table with one row per key and idempotent batch upserts."""

from collections.abc import Collection, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clickwake.sources.versions import Versions, parse_partition_value

# Number of hash buckets for a new table that is not partitioned by date.
BUCKETS = 16

BatchId = str | int


class KeyedTable:
    """A copy-on-write table: batches rewrite only affected partitions (e.g. days or buckets); reads are plain scans.

    A batch ID is a name or an increasing number, such as a streaming batch ID. State needed only by later batches is
    stored but hidden from :meth:`read`: underscore-prefixed columns, and rows that are not ``listed``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = Versions(spark, path)
        if "schema" not in self._versions.current:
            raise FileNotFoundError(f"there is no table at {path}")
        self._schema = StructType.fromJson(self._versions.current["schema"])

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, schema: StructType, buckets: int = 1
    ) -> Self:
        """Open the table at ``path``, creating an empty one if needed. ``buckets`` is fixed at creation."""
        versions = Versions(spark, path)
        if not versions.current:
            versions.publish(
                [], schema=schema.jsonValue(), buckets=buckets, names=[], last_number=-1
            )
        return cls(spark, path)

    def bucket_of(self, key: str) -> Column:
        """Return the hash bucket of ``key``, used to partition rows that have no date."""
        return pmod(xxhash64(key), lit(self._versions.current["buckets"]))

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether a batch has already been applied."""
        manifest = self._versions.current
        return (
            batch_id <= manifest["last_number"]
            if isinstance(batch_id, int)
            else batch_id in manifest["names"]
        )

    def parts(self) -> set[str]:
        """Return the non-empty partitions."""
        return {
            parse_partition_value(folder, "part") for folder in self._versions.folders
        }

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding hidden rows and columns."""
        folders = [
            folder
            for folder in self._versions.folders
            if parse_partition_value(folder, "listed") == "true"
        ]
        visible_columns = [
            name for name in self._schema.names if not name.startswith("_")
        ]
        return self._versions.read(folders, self._schema).select(visible_columns)

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, including hidden rows and columns."""
        folders = [
            folder
            for folder in self._versions.folders
            if parse_partition_value(folder, "part") in partitions
        ]
        return self._versions.read(folders, self._schema)

    def merge(
        self,
        batch_id: BatchId,
        updates_df: DataFrame,
        partition: Column,
        keys: Sequence[str],
        aggregates: Mapping[str, Column],
        listed: Column | bool = True,
    ) -> None:
        """Upsert a batch, combining rows per key with ``aggregates``. ``partition`` must depend only on ``keys``."""
        if self.has_applied(batch_id):
            return
        updates_df.persist()
        try:
            affected_partitions = set(
                updates_df.agg(collect_set(partition.cast("string"))).first()[0]
            )
            combined_df = self.read_parts(affected_partitions).unionByName(updates_df)
            merged_df = combined_df.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            self.rewrite(batch_id, affected_partitions, merged_df, partition, listed)
        finally:
            updates_df.unpersist()

    def replace(self, batch_id: BatchId, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(batch_id, self.parts(), df, lit(0))

    def rewrite(
        self,
        batch_id: BatchId,
        partitions: Collection[str],
        df: DataFrame,
        partition: Column,
        listed: Column | bool = True,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of all other partitions untouched."""
        if self.has_applied(batch_id):
            return
        output_df = df.select(
            *self._schema.names, partition.alias("part"), lit(listed).alias("listed")
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across several.
        new_folders = self._versions.write(
            output_df.hint("rebalance", "part"), ["part", "listed"]
        )
        retained_folders = [
            folder
            for folder in self._versions.folders
            if parse_partition_value(folder, "part") not in partitions
        ]
        batch_names = self._versions.current["names"]
        metadata = (
            {"last_number": batch_id}
            if isinstance(batch_id, int)
            else {"names": [*batch_names, batch_id]}
        )
        self._versions.publish(
            retained_folders + new_folders, spare_readers=True, **metadata
        )
