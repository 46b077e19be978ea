"""An LRU cache of full search results, stored as typed rows so that repeated searches are not recomputed."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when
from pyspark.sql.types import StructType

from clickwake.functions.conditions import CRITERIA_COLUMNS
from clickwake.operators.batch_search import count_hits_per_search
from clickwake.operators.recency import CACHE_SIZE, flag_cache_hits, recent_searches
from clickwake.operators.search import Criteria, search_several
from clickwake.schemas import CLICK_COLUMNS, CLICK_SCHEMA
from clickwake.sources.scratch import materialize
from clickwake.sources.versions import Versions, parse_partition_value


class _ManifestEntry(NamedTuple):
    """The data revision that a search ran on, and its result folder (None if it had no hits)."""

    revision: str
    folder: str | None


class SavedResults:
    """A table partitioned by search, with a manifest that lists the searches most recently used first.

    Cached results are neither recomputed nor rewritten, and a failed update leaves the table unchanged.
    A ``revision`` is any token that changes with the searched data. A revision mismatch counts as a cache miss.
    """

    def __init__(
        self, spark: SparkSession, path: str, capacity: int = CACHE_SIZE
    ) -> None:
        self._spark = spark
        self._versions = Versions(spark, path)
        self._capacity = capacity

    def read(self) -> DataFrame:
        """Return the cached clicks by ``search_id``. ``origin`` shows whether the last update kept or computed them."""
        is_retained = col("search_id").isin(self._versions.current.get("kept", []))
        hits = self._versions.read(
            self._versions.folders,
            StructType.fromDDL(f"search_id string, {CLICK_SCHEMA}"),
        )
        return hits.withColumn(
            "origin", when(is_retained, "kept").otherwise("computed")
        )

    def refresh(
        self,
        log: DataFrame,
        searches: DataFrame,
        history: DataFrame,
        revision: str = "",
    ) -> None:
        """Cache exactly the most recently requested searches, computing the missing ones in a single pass."""
        recent_rows = (
            recent_searches(history, self._capacity, among=searches)
            .join(searches, "search_id")
            .collect()
        )
        rows_by_recency = sorted(recent_rows, key=lambda row: row.pos)
        cache_misses = {
            row.search_id: Criteria(**{name: row[name] for name in CRITERIA_COLUMNS})
            for row in rows_by_recency
            if not self._holds(row.search_id, revision)
        }
        new_entries = {}
        if cache_misses:
            new_entries = self._write(
                search_several(log.select(*CLICK_COLUMNS), cache_misses),
                list(cache_misses),
                revision,
            )
        self._update([row.search_id for row in rows_by_recency], new_entries)

    def fetch(
        self, search_id: str, hits: DataFrame, revision: str = ""
    ) -> tuple[DataFrame, bool]:
        """Return a search's results and whether they were already cached. Only a miss evaluates and caches ``hits``.

        ``hits`` may have any schema. The search is marked as most recently used.
        """
        is_cached = self._holds(search_id, revision)
        hits_with_id = hits.withColumn("search_id", lit(search_id))
        search_ids = list(dict.fromkeys([search_id, *self._entries()]))[
            : self._capacity
        ]
        self._update(
            search_ids,
            {} if is_cached else self._write(hits_with_id, [search_id], revision),
        )
        return (
            self._versions.read(
                _get_result_folders([self._entries()[search_id]]), hits.schema
            ),
            is_cached,
        )

    def _entries(self) -> dict[str, _ManifestEntry]:
        return {
            search_id: _ManifestEntry(*entry)
            for search_id, entry in self._versions.current.get("searches", [])
        }

    def _holds(self, search_id: str, revision: str) -> bool:
        entry = self._entries().get(search_id)
        return entry is not None and entry.revision == revision

    def _write(
        self, hits: DataFrame, search_ids: list[str], revision: str
    ) -> dict[str, _ManifestEntry]:
        # Partition by a numeric index because a search id can be arbitrary text.
        indexed_hits = hits.withColumn(
            "search", array_position(lit(search_ids), col("search_id"))
        )
        # Rebalancing writes a small result set to one file and splits a large one across many.
        partitions = self._versions.write(
            indexed_hits.hint("rebalance", "search"), ["search"]
        )
        folders = {
            int(parse_partition_value(folder, "search")): folder
            for folder in partitions
        }
        return {
            search_id: _ManifestEntry(revision, folders.get(index))
            for index, search_id in enumerate(search_ids, start=1)
        }

    def _update(
        self, search_ids: Sequence[str], new_entries: Mapping[str, _ManifestEntry]
    ) -> None:
        entries = {**self._entries(), **new_entries}
        self._versions.publish(
            _get_result_folders(entries[search_id] for search_id in search_ids),
            searches=[(search_id, entries[search_id]) for search_id in search_ids],
            kept=[
                search_id for search_id in search_ids if search_id not in new_entries
            ],
        )


def _get_result_folders(entries: Iterable[_ManifestEntry]) -> list[str]:
    return [entry.folder for entry in entries if entry.folder]


def process_search_requests(
    log: DataFrame, searches: DataFrame, history: DataFrame, capacity: int = CACHE_SIZE
) -> DataFrame:
    """Return the match ``total`` and a ``from_cache`` flag for each request in ``history``.

    Each distinct search runs once, all in a single pass, and repeated requests reuse its result. Requests
    for unknown searches are ignored and do not count towards the cache capacity.
    """
    requests = history.join(searches, "search_id", "left_semi")
    requested_searches = searches.join(
        history.select("search_id").distinct(), "search_id", "left_semi"
    )
    # Materialize the totals so Spark knows their size and can broadcast them instead of shuffling by search.
    totals = materialize(count_hits_per_search(log, requested_searches))
    return (
        flag_cache_hits(requests, capacity)
        .join(totals, "search_id")
        .select("seq", "search_id", "from_cache", "total")
    )
