"""Atomic updates for a table that Spark writes as partition folders."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickwake.schemas import create_empty_table
from clickwake.sources import files

# Folders and manifests written by this process, keyed by table path. Cleanup never deletes anything else.
_written_in_this_run: defaultdict[str, set[str]] = defaultdict(set)


class Versions:
    """A log of versioned manifests, where the latest manifest lists the table's current folders.

    An update writes its data folders before its manifest, so a failed update is never visible to readers.
    Only one writer per table is supported; a concurrent writer fails when it publishes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self.number = self._last_number()
        self.current = self._manifest(self.number)

    @property
    def folders(self) -> list[str]:
        """The folders of the current version."""
        return self.current.get("folders", [])

    def write(
        self, df: DataFrame, partition_by: Sequence[str], **options: str
    ) -> list[str]:
        """Stage rows in new partition folders and return the folder names. They stay invisible until published."""
        batch_folder = f"write={self.number + 1}-{uuid4().hex}"
        df.write.format("parquet").save(
            self._location(batch_folder), partitionBy=list(partition_by), **options
        )
        folders = self._leaves(batch_folder, len(partition_by))
        _written_in_this_run[self._path].update(
            map(self._location, [batch_folder, *folders])
        )
        return folders

    def read(
        self, folders: Iterable[str], schema: StructType, **options: str
    ) -> DataFrame:
        """Read the given folders in a single Parquet scan."""
        paths = list(map(self._location, folders))
        if not paths:
            return create_empty_table(self._spark, schema)
        reader = self._spark.read.format("parquet").option(
            "basePath", f"{self._path}/data"
        )
        return reader.load(paths, schema=schema, **options).select(*schema.names)

    def publish(
        self, folders: Iterable[str], spare_readers: bool = False, **metadata: Any
    ) -> None:
        """Commit a new version with these folders and metadata updates, then delete this run's unreferenced files.

        ``spare_readers`` retains the previous version for queries that are still reading it.
        """
        manifest = (
            self.current | metadata | {"folders": list(folders), "token": uuid4().hex}
        )
        if self._last_number() != self.number:
            raise FileExistsError(f"another writer has changed {self._path}")
        files.write_text_atomically(
            self._spark, self._manifest_file(self.number + 1), json.dumps(manifest)
        )
        reader_paths = self._paths_in_use() if spare_readers else set()
        self.number, self.current = self.number + 1, manifest

        written_paths = _written_in_this_run[self._path]
        retained_paths = self._paths_in_use() | reader_paths
        written_paths.add(self._manifest_file(self.number))
        for stale_path in (
            written_paths - retained_paths - _get_ancestor_paths(retained_paths)
        ):
            file_system, hadoop_path = files.get_filesystem_and_path(
                self._spark, stale_path
            )
            file_system.delete(hadoop_path, True)
            written_paths.remove(stale_path)

    def expired(self) -> list[str]:
        """List unreferenced folders and manifests. They are safe to delete when no job is using the table."""
        active_paths = self._paths_in_use()
        ancestor_paths = _get_ancestor_paths(active_paths)
        expired_paths = []
        pending_dirs = (
            [f"{self._path}/data", f"{self._path}/manifests"] if self.current else []
        )
        for parent in pending_dirs:
            for child in (
                f"{parent}/{name}" for name in files.list_names(self._spark, parent)
            ):
                if child not in active_paths:
                    (pending_dirs if child in ancestor_paths else expired_paths).append(
                        child
                    )
        return sorted(expired_paths)

    def _paths_in_use(self) -> set[str]:
        return {self._manifest_file(self.number), *map(self._location, self.folders)}

    def _leaves(self, batch_folder: str, depth: int) -> list[str]:
        file_system, pattern = files.get_filesystem_and_path(
            self._spark, self._location(batch_folder) + "/*=*" * depth
        )
        matched_paths = (
            status.getPath().toString() for status in file_system.globStatus(pattern)
        )
        return [path[path.rindex(batch_folder) :] for path in matched_paths]

    def _last_number(self) -> int:
        names = files.list_names(self._spark, f"{self._path}/manifests")
        return int(names[-1].removesuffix(".json")) if names else 0

    def _manifest(self, version: int) -> dict[str, Any]:
        return (
            json.loads(files.read_text(self._spark, self._manifest_file(version)))
            if version
            else {}
        )

    def _manifest_file(self, version: int) -> str:
        return f"{self._path}/manifests/{version:012d}.json"

    def _location(self, folder: str) -> str:
        return f"{self._path}/data/{folder}"


def parse_partition_value(folder: str, column: str) -> str:
    """Extract a partition column's value from a folder path."""
    return dict(segment.split("=") for segment in folder.split("/"))[column]


def parse_folder_version(folder: str) -> int:
    """Return the table version that a folder was written for."""
    return int(parse_partition_value(folder, "write").partition("-")[0])


def _get_ancestor_paths(paths: Iterable[str]) -> set[str]:
    return {
        path.rsplit("/", levels)[0]
        for path in paths
        for levels in range(1, path.count("/"))
    }
