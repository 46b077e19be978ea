"""The click store: typed clicks partitioned by day, alongside quarantined raw lines.

Every load, regardless of write mode, writes its own partition folders and then commits them to a manifest::

    <path>/data/write=<load>/section=clicks/log_date=2024-03-17/part=all/
    <path>/data/write=<load>/section=quarantine/log_date=2024-03-17/part=all/

A load therefore reads its input once, needs no shuffle, and is atomic. Files are sorted by
``visit_time`` so that time-range searches can skip most of the data.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    md5,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from clickwake.functions.clock import timestamp_ntz_literal
from clickwake.operators.parsing import generate_row_id
from clickwake.schemas import CLICK_COLUMNS, CLICK_FIELDS, TABLES
from clickwake.sources import files
from clickwake.sources.versions import (
    Versions,
    parse_partition_value,
    parse_folder_version,
)

_CLICKS = "clicks"
_QUARANTINE = "quarantine"
_REMOVED = "removed"
_PARTITION_COLUMNS = ("section", "log_date", "part")
_QUARANTINE_COLUMNS = ("log_date", "file_name", "line_no", "line", "tokens", "reason")
_SCHEMA = f"{TABLES['click_log']}, file_name string, line_no bigint, line string, tokens int, reason string"

# Lineage metadata stored with each click, in addition to its key, date and six log fields.
LINEAGE_COLUMNS = ("loaded_at", "file_name", "line_no")


@dataclass(frozen=True)
class LoadSummary:
    """Row counts and affected days for a single write."""

    stored_rows: int
    rejected_lines: int
    removed_rows: int
    stored_days: frozenset[date]
    rejected_days: frozenset[date]


@dataclass(frozen=True)
class StoreChanges:
    """The number of committed loads, whether any was a full overwrite, and the days they wrote."""

    loads: int
    replaced: bool
    days: frozenset[date]


class ClickStore:
    """A file-based click store, in Parquet format by default.

    Write methods accept plain clicks, or parsed lines where a non-null ``reason`` marks a rejected line. Missing
    ``row_id`` and ``loaded_at`` columns default to generated keys and the current UTC time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._options = {**(options or {}), "format": file_format}

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return files.exists(self.spark, f"{self.path}/manifests")

    def clicks(self, *extra_columns: str) -> DataFrame:
        """Read the stored clicks, optionally including any of the :data:`LINEAGE_COLUMNS`."""
        return self._section(_CLICKS).select(*CLICK_COLUMNS, *extra_columns)

    def quarantine(self) -> DataFrame:
        """Read the rejected raw lines with their token count and rejection reason."""
        return self._section(_QUARANTINE).select(*_QUARANTINE_COLUMNS)

    def removed(self) -> DataFrame:
        """Read the clicks removed by repairs, with their lineage columns."""
        return self._section(_REMOVED).select(*CLICK_COLUMNS, *LINEAGE_COLUMNS)

    def revision(self) -> str:
        """Return a revision token that changes with every load."""
        versions = self._versions()
        return f"{versions.number}-{versions.current.get('token', '')}"

    def changes_since(self, revision: str) -> StoreChanges:
        """Summarize the changes committed since ``revision``."""
        versions = self._versions()
        base_version = int(revision.partition("-")[0])
        days = frozenset(
            _parse_log_date(folder)
            for folder in versions.folders
            if _get_load_version(versions, folder) > base_version
        )
        compactions = sum(
            version > base_version
            for version in versions.current.get("compactions", ())
        )
        return StoreChanges(
            versions.number - base_version - compactions,
            versions.current.get("replaced_in", 0) > base_version,
            days,
        )

    def days(self) -> frozenset[date]:
        """Return the days that have clicks, reading only the manifest."""
        return _days(self._versions().folders, _CLICKS)

    def append(self, df: DataFrame) -> LoadSummary:
        """Append rows without modifying existing data."""
        return self._write(df, lambda existing, new: existing)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch, skipping it if it was already committed before a restart."""
        if batch_id > self._versions().current.get("last_batch", -1):
            self._write(df, lambda existing, new: existing, last_batch=batch_id)

    def replace(self, df: DataFrame) -> LoadSummary:
        """Overwrite the entire store with ``df``."""
        return self._write(
            df, lambda existing, new: [], replaced_in=self._versions().number + 1
        )

    def replace_days(
        self, df: DataFrame, even_if_all_rejected: bool = False
    ) -> LoadSummary:
        """Overwrite the click and quarantine partitions for each day in the input.

        A day whose lines were all rejected keeps its existing clicks unless ``even_if_all_rejected`` is set.
        """

        def get_retained_folders(existing: list[str], new: list[str]) -> list[str]:
            input_days = _days(new, _CLICKS) | _days(new, _QUARANTINE)
            replaced_days = {
                _CLICKS: input_days if even_if_all_rejected else _days(new, _CLICKS),
                _QUARANTINE: input_days,
            }
            return [
                folder
                for folder in existing
                if _parse_log_date(folder)
                not in replaced_days.get(_section(folder), ())
            ]

        return self._write(df, get_retained_folders)

    def add_days(self, df: DataFrame) -> LoadSummary:
        """Write only the days that have no clicks yet. Input partitions for other days are pruned."""
        return self.replace_days(df.filter(~col("log_date").isin(*self.days())))

    def replace_files(self, df: DataFrame) -> LoadSummary:
        """Overwrite the rows that previous calls to this method loaded from the same source files."""

        def get_retained_folders(existing: list[str], new: list[str]) -> list[str]:
            input_partitions = {
                (_parse_log_date(folder), parse_partition_value(folder, "part"))
                for folder in new
            }
            return [
                folder
                for folder in existing
                if (_parse_log_date(folder), parse_partition_value(folder, "part"))
                not in input_partitions
            ]

        return self._write(
            df, get_retained_folders, part=concat(lit("file-"), md5("file_name"))
        )

    def set_aside(self, clicks: DataFrame, removed: Column) -> LoadSummary:
        """Soft-delete matching clicks by moving them to :meth:`removed`. ``clicks`` must contain complete days."""

        def get_retained_folders(existing: list[str], new: list[str]) -> list[str]:
            rewritten_days = set(map(_parse_log_date, new))
            return [
                folder
                for folder in existing
                if _section(folder) != _CLICKS
                or _parse_log_date(folder) not in rewritten_days
            ]

        return self._write(clicks, get_retained_folders, removed=removed)

    def compact(self) -> int:
        """Compact partitions fragmented across multiple loads and return the number of folders merged.

        Rows are unchanged, single-folder partitions are not read, and :meth:`changes_since` ignores compactions.
        """
        versions = self._versions()
        folders_by_partition = defaultdict(list)
        for folder in versions.folders:
            folders_by_partition[_parse_partition_values(folder)].append(folder)
        folders_to_compact = [
            folder
            for folders in folders_by_partition.values()
            if len(folders) > 1
            for folder in folders
        ]
        if not folders_to_compact:
            return 0
        df = versions.read(
            folders_to_compact,
            StructType.fromDDL(f"{_SCHEMA}, section string, part string"),
            **self._options,
        )
        compacted_df = df.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
            *_PARTITION_COLUMNS, "visit_time"
        )
        folders = [
            group[0] for group in folders_by_partition.values() if len(group) == 1
        ]
        folders += versions.write(compacted_df, _PARTITION_COLUMNS, **self._options)
        load_versions = {
            folder: max(
                _get_load_version(versions, source)
                for source in folders_by_partition[_parse_partition_values(folder)]
            )
            for folder in folders
        }
        compactions = [*versions.current.get("compactions", ()), versions.number + 1]
        versions.publish(
            folders,
            spare_readers=True,
            loaded_in=load_versions,
            compactions=compactions,
        )
        return len(folders_to_compact)

    def _versions(self) -> Versions:
        return Versions(self.spark, self.path)

    def _section(self, name: str) -> DataFrame:
        versions = self._versions()
        folders = [folder for folder in versions.folders if _section(folder) == name]
        return versions.read(folders, StructType.fromDDL(_SCHEMA), **self._options)

    def _write(
        self,
        df: DataFrame,
        get_retained_folders: Callable[[list[str], list[str]], list[str]],
        part: Column | str = "all",
        removed: Column | bool = False,
        **metadata: Any,
    ) -> LoadSummary:
        """Write ``df`` and commit it together with the existing folders selected by ``get_retained_folders``."""
        versions = self._versions()
        if not versions.current and set(files.list_names(self.spark, self.path)) - {
            "data",
            "manifests",
            "checkpoint",
        }:
            raise ValueError(f"what {self.path} holds does not belong to a click store")
        observation = Observation()
        sections = (_CLICKS, _QUARANTINE, _REMOVED)
        count_exprs = [
            count_if(col("section") == name).alias(name) for name in sections
        ]
        output_df = _conform_to_store_schema(df, lit(part), lit(removed)).observe(
            observation, *count_exprs
        )
        new_folders = versions.write(
            output_df.sortWithinPartitions(*_PARTITION_COLUMNS, "visit_time"),
            _PARTITION_COLUMNS,
            **self._options,
        )
        versions.publish(
            get_retained_folders(versions.folders, new_folders) + new_folders,
            **metadata,
        )
        row_counts = [observation.get[name] if new_folders else 0 for name in sections]
        return LoadSummary(
            *row_counts, _days(new_folders, _CLICKS), _days(new_folders, _QUARANTINE)
        )


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(parse_partition_value(folder, column) for column in _PARTITION_COLUMNS)


def _get_load_version(versions: Versions, folder: str) -> int:
    """Return the version that loaded the folder's most recent rows."""
    return versions.current.get("loaded_in", {}).get(
        folder, parse_folder_version(folder)
    )


def _section(folder: str) -> str:
    return parse_partition_value(folder, "section")


def _parse_log_date(folder: str) -> date:
    return date.fromisoformat(parse_partition_value(folder, "log_date"))


def _days(folders: Iterable[str], section: str) -> frozenset[date]:
    return frozenset(
        _parse_log_date(folder) for folder in folders if _section(folder) == section
    )


def _conform_to_store_schema(df: DataFrame, part: Column, removed: Column) -> DataFrame:
    """Conform ``df`` to the store schema, setting columns that do not apply to a row's section to null."""
    columns = {
        field.name: lit(None).cast(field.dataType)
        for field in StructType.fromDDL(_SCHEMA)
    }
    columns |= {
        "row_id": generate_row_id(),
        "loaded_at": timestamp_ntz_literal(datetime.now(UTC)),
    }
    columns |= {name: col(name) for name in df.columns if name in columns}
    is_click = columns["reason"].isNull()
    columns |= {
        name: when(is_click, columns[name]) for name in ("row_id", *CLICK_FIELDS)
    }
    columns |= {name: when(~is_click, columns[name]) for name in ("line", "tokens")}
    columns |= {
        "section": when(~is_click, _QUARANTINE)
        .when(removed, _REMOVED)
        .otherwise(_CLICKS),
        "part": part,
    }
    columns["log_date"] = coalesce(
        columns["log_date"], raise_error("a row without log_date cannot be stored")
    )
    return df.select(*(expr.alias(name) for name, expr in columns.items()))
