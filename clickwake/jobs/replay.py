"""Replay this library's jobs from their journalled arguments."""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from clickwake.jobs import load, merge, repair, reports, search, tasks
from clickwake.operators.traffic import TOTAL_METRIC
from clickwake.sources.journal import Journal
from clickwake.sources.store import ClickStore, StoreChanges

_LOADS = {
    tasks.LOAD: load.load_replace,
    tasks.VALIDATE: load.load_validated,
    tasks.APPEND: load.load_append,
    tasks.RESUME: load.load_resumably,
    tasks.LOAD_IF_ABSENT: merge.load_if_absent,
    tasks.RELOAD_DAYS: merge.reload_days,
    tasks.LOAD_MISSING_ROWS: merge.load_missing_rows,
}
_OUTCOME_SCHEMA = pa.schema(
    {
        "call": pa.string(),
        "work": pa.string(),
        "outcome": pa.string(),
        "total": pa.int64(),
    }
)

Call = dict[str, Any]


@dataclass(frozen=True)
class JobReplayer:
    """Replays journalled job calls.

    Loads write to their original store and never undo a later load. Other results are written under ``folder``.
    ``stored_clicks`` supplies the input for searches and exports that were given a DataFrame rather than a store.
    """

    spark: SparkSession
    stored_clicks: Callable[[], DataFrame]
    folder: str
    journal: Journal

    def run(self, serialized_calls: Sequence[str]) -> DataFrame:
        """Replay each ``call`` and return its ``work`` id, ``outcome`` and ``total``. Calls sharing an id run once."""
        work_ids = {
            call_json: _work_id(json.loads(call_json)) for call_json in serialized_calls
        }
        last_attempts: dict[str, Call] = {}
        for call_json, work_id in work_ids.items():
            last_attempts.pop(work_id, None)
            last_attempts[work_id] = json.loads(call_json)
        # Fetch store changes up front so that one replayed load does not supersede the next.
        changes = {
            work_id: self._store(call).changes_since(call["revision"])
            for work_id, call in last_attempts.items()
            if "revision" in call
        }
        results = {
            work_id: self._attempt(call, changes.get(work_id), work_id)
            for work_id, call in last_attempts.items()
        }
        rows = [
            dict(
                zip(
                    _OUTCOME_SCHEMA.names,
                    (call_json, work_id, *results[work_id]),
                    strict=True,
                )
            )
            for call_json, work_id in work_ids.items()
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, _OUTCOME_SCHEMA))

    def _attempt(
        self, call: Call, changes: StoreChanges | None, work_id: str
    ) -> tuple[str, int | None]:
        try:
            if call["task"] in _LOADS:
                return self._load(call, changes)
            return "redone", self._other_job(call, changes, f"{self.folder}/{work_id}")
        except (OSError, ValueError, RuntimeError, PySparkException, Py4JJavaError):
            # The job has already journalled the error, so continue with the remaining jobs.
            return "failed_again", None

    def _load(self, call: Call, changes: StoreChanges) -> tuple[str, int | None]:
        task = call["task"]
        store = self._store(call)
        journal = self.journal
        load_kwargs = {}
        if changes.replaced or (changes.loads and task in (tasks.LOAD, tasks.VALIDATE)):
            return "superseded", None
        if not call["source"]:
            return "no_input", None
        if task == tasks.APPEND and changes.loads:
            # One of those loads may be this same append, so load only the missing rows to avoid duplicates.
            task = tasks.LOAD_MISSING_ROWS
        elif task == tasks.APPEND and call["loaded_at"]:
            load_kwargs["loaded_at"] = datetime.fromisoformat(call["loaded_at"])
        elif task == tasks.RELOAD_DAYS:
            load_kwargs["keep_days"] = _days_to_keep(call, changes)
        elif task == tasks.RESUME:
            journal = Journal(self.spark, call["progress"])
        _LOADS[task](
            call["source"],
            store,
            journal,
            call["rule"],
            _parse_log_date(call),
            **load_kwargs,
        )
        return "redone", store.clicks().count()

    def _other_job(self, call: Call, changes: StoreChanges | None, output: str) -> int:
        spark = self.spark
        source = call.get("source")
        journal = self.journal
        match call["task"]:
            case tasks.STORED_SEARCH:
                page = search.search_stored_log(
                    self._log(call), call["condition"], journal, **call["further"]
                )
                return _save_search_page(page, output)
            case tasks.RAW_SEARCH:
                page = search.search_raw_files(
                    spark, source, call["condition"], journal, **call["further"]
                )
                return _save_search_page(page, output)
            case tasks.TRAFFIC_REPORT:
                settings = call["suffixes"], call["site_rule"]
                report = reports.traffic_report(
                    spark, source, call["period"], output, journal, *settings
                )
                return report.filter(col("metric") == TOTAL_METRIC).first().cnt
            case tasks.USER_REPORT:
                return reports.user_frequency_report(
                    spark, source, output, journal
                ).count()
            case tasks.RANK_REPORT:
                return reports.access_behaviour_report(
                    spark, source, output, journal
                ).count()
            case tasks.EXPORT:
                return reports.export_query_counts(
                    self._log(call), output, journal
                ).count()
            case tasks.PUBLISH:
                settings = (
                    call["suffixes"],
                    _parse_log_date(call),
                    _days_to_keep(call, changes),
                )
                return reports.publish_daily_reports(
                    spark, source, call["output"], journal, *settings
                ).count()
            case tasks.REPAIR:
                return repair.repair_duplicate_loads(self._store(call), journal).count()
        raise ValueError(f"no job is called {call['task']!r}")

    def _store(self, call: Call) -> ClickStore:
        return ClickStore(self.spark, call["store"], call["file_format"])

    def _log(self, call: Call) -> ClickStore | DataFrame:
        return self._store(call) if "store" in call else self.stored_clicks()


def _work_id(call: Call) -> str:
    return hashlib.sha256(json.dumps(call | {"revision": None}).encode()).hexdigest()[
        :32
    ]


def _parse_log_date(call: Call) -> date | None:
    return call["log_date"] and date.fromisoformat(call["log_date"])


def _days_to_keep(call: Call, changes: StoreChanges) -> frozenset[date]:
    return changes.days.union(map(date.fromisoformat, call["keep_days"]))


def _save_search_page(page: DataFrame, output: str) -> int:
    """Write a page of search results to Parquet and return the total match count."""
    page.write.parquet(output)
    return page.agg(zeroifnull(F.max("total"))).first()[0]
