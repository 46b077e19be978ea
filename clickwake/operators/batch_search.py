"""Batch execution of a table of searches against the click log in a single pass.

The searches table has a ``search_id`` and the criteria columns defined by
:class:`clickwake.operators.search.Criteria`. Matching is map-side and never shuffles the log.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from clickwake.functions.conditions import CRITERIA_COLUMNS, TERM_FIELDS, clean_terms
from clickwake.functions.text import blank_to_null
from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.operators.columns import row_count, filter_not_null, with_site
from clickwake.operators.ordering import get_top_n_per_key, get_top_n_with_share
from clickwake.operators.search import PAGE_SIZE, build_page_count_columns
from clickwake.operators.search_index import (
    TopNPruner,
    PeriodIndex,
    TermIndex,
    find_hits,
    group_searches_by_row,
)
from clickwake.schemas import CLICK_FIELDS
from clickwake.sources.scratch import materialize

# Maximum number of searches a task holds in memory. Larger tables take one pass per batch of this size.
SEARCHES_PER_PASS = 4096

HIT_ORDER = (*CLICK_FIELDS, "row_id")

# Spread the top-N of a search that matches every row over this many tasks before the final merge.
_NUM_SALTS = 64


def normalize_searches(searches: DataFrame) -> DataFrame:
    """Convert blank time bounds to null, and deduplicate and sort each term list."""
    return searches.select(
        "search_id",
        *(blank_to_null(col(name)).alias(name) for name in ("start_time", "end_time")),
        *(sort_array(clean_terms(col(name))).alias(name) for name in TERM_FIELDS),
    )


def match_searches(log: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_id`` and the click columns for each matching search-click pair. Supports streaming logs."""
    return _run_in_passes(searches, lambda group: group.hits(log))


def get_first_hits_per_search(
    log: DataFrame,
    searches: DataFrame,
    n: int = PAGE_SIZE,
    order_by: Sequence[str] = HIT_ORDER,
) -> DataFrame:
    """Return the first ``n`` hits per search, numbered by ``pos``. The first sort column must be a string column."""

    def get_first_hits(group: _SearchGroup) -> DataFrame:
        hits = group.leading_hits(log, order_by[0], n).withColumn(
            "lane", spark_partition_id() % _NUM_SALTS
        )
        top_per_salt = get_top_n_per_key(hits, ["search_id", "lane"], order_by, n)
        return get_top_n_per_key(top_per_salt, ["search_id"], order_by, n).select(
            "search_id", "pos", *log.columns
        )

    return _run_in_passes(searches, get_first_hits)


def count_hits_per_search(
    log: DataFrame, searches: DataFrame, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``total`` and ``shown`` hit counts and a ``truncated`` flag for each search."""
    counts = _run_in_passes(searches, lambda group: group.hit_counts(log))
    searches_with_counts = searches.select("search_id").join(
        counts, "search_id", "left"
    )
    return searches_with_counts.select(
        "search_id", *build_page_count_columns(zeroifnull("cnt"), n)
    )


def get_top_sites_per_search(
    log: DataFrame,
    searches: DataFrame,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` most visited sites per search, with each site's share of that search's hits."""
    visits = with_site(filter_not_null(log, "url"), suffixes)
    return _run_in_passes(
        searches,
        lambda group: get_top_n_with_share(
            group.hits(visits), ["search_id"], "site", n
        ),
    )


def group_equivalent_searches(searches: DataFrame, history: DataFrame) -> DataFrame:
    """Group searches with identical normalized criteria so that each group can share one result."""
    request_counts = history.groupBy("search_id").agg(row_count())
    normalized = normalize_searches(searches).select(
        "search_id", struct(*CRITERIA_COLUMNS).alias("criteria")
    )
    groups = (
        normalized.join(request_counts, "search_id", "left")
        .groupBy("criteria")
        .agg(
            F.min("search_id").alias("canonical_id"),
            count("*").alias("group_size"),
            zeroifnull(F.sum("cnt")).alias("group_requests"),
        )
    )
    return normalized.join(groups, "criteria").drop("criteria")


class _SearchGroup:
    """A batch of searches for one pass, indexed to match a click against all of them at once.

    Python workers identify searches by position in the group; positions are mapped back to IDs in the JVM.
    """

    _FIELDS = ("visit_time", *TERM_FIELDS.values())

    def __init__(self, searches: Sequence[Row], id_type: DataType) -> None:
        self._size = len(searches)
        self._ids = from_json(
            lit(json.dumps([search.search_id for search in searches])),
            ArrayType(id_type),
        )
        self._indexes = [
            PeriodIndex([(search.start_time, search.end_time) for search in searches]),
            *(TermIndex([search[name] for search in searches]) for name in TERM_FIELDS),
        ]

    def hits(self, log: DataFrame) -> DataFrame:
        """Return one row per search and matching click."""
        indexes = self._indexes

        @arrow_udf("array<int>")
        def find_matching_searches(*fields: pa.Array) -> pa.Array:
            return group_searches_by_row(*find_hits(indexes, fields), len(fields[0]))

        return self._exploded(log, find_matching_searches(*self._FIELDS))

    def leading_hits(self, log: DataFrame, sort_key: str, n: int) -> DataFrame:
        """Return candidates for each search's first ``n`` hits, pruned within each task without sorting."""
        num_searches, indexes = self._size, self._indexes

        @arrow_udf("array<int>")
        def find_candidate_searches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            pruner = TopNPruner(num_searches, n)
            for sort_keys, *fields in batches:
                row_indices, search_indices = find_hits(indexes, fields)
                is_candidate = pruner.admit(sort_keys, row_indices, search_indices)
                yield group_searches_by_row(
                    row_indices[is_candidate],
                    search_indices[is_candidate],
                    len(sort_keys),
                )

        return self._exploded(
            log, find_candidate_searches.asNondeterministic()(sort_key, *self._FIELDS)
        )

    def hit_counts(self, log: DataFrame) -> DataFrame:
        """Return the hit count ``cnt`` per search, pre-aggregating in each task to avoid emitting a row per hit."""
        num_searches, indexes = self._size, self._indexes

        def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_searches, np.int64)
            for batch in batches:
                counts += np.bincount(
                    find_hits(indexes, batch.columns)[1], minlength=num_searches
                )
            yield pa.record_batch(
                {"position": np.arange(num_searches, dtype=np.int32), "cnt": counts}
            )

        task_counts = log.select(*self._FIELDS).mapInArrow(
            count_hits, "position int, cnt bigint"
        )
        return task_counts.groupBy(get(self._ids, "position").alias("search_id")).agg(
            F.sum("cnt").alias("cnt")
        )

    def _exploded(self, log: DataFrame, positions: Column) -> DataFrame:
        hits = log.withColumn("search_id", explode(positions))
        return hits.select(get(self._ids, "search_id").alias("search_id"), *log.columns)


def _run_in_passes(
    searches: DataFrame, run_pass: Callable[[_SearchGroup], DataFrame]
) -> DataFrame:
    """Union the results of all search batches. Non-streaming results are materialized before the next pass."""
    id_type = searches.schema["search_id"].dataType
    results: list[DataFrame] = []
    for batch in batched(
        normalize_searches(searches).toLocalIterator(), SEARCHES_PER_PASS
    ):
        if results and not results[-1].isStreaming:
            results[-1] = materialize(results[-1])
        results.append(run_pass(_SearchGroup(batch, id_type)))
    return reduce(
        DataFrame.unionByName, results or [run_pass(_SearchGroup([], id_type))]
    )
