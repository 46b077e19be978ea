"""Console searches that journal the request and return the first page of hits with the total count.

A search takes :class:`Criteria` or a condition string. Pass fields the string cannot express as ``further`` arguments.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from clickwake.functions.journal_entries import (
    CACHE_HIT,
    CACHE_MISS,
    MATCHES,
    SEARCH_INPUT,
    SHOWN,
)
from clickwake.jobs import tasks
from clickwake.jobs.load import store_arguments
from clickwake.jobs.saved_results import SavedResults
from clickwake.operators.search import (
    PAGE_SIZE,
    Criteria,
    build_page_count_columns,
    search,
    search_lines,
    with_rendering,
)
from clickwake.schemas import CLICK_FIELDS
from clickwake.sources import files
from clickwake.sources.journal import Journal
from clickwake.sources.raw_logs import compute_delivery_revision, read_lines
from clickwake.sources.scratch import materialize
from clickwake.sources.store import ClickStore


def search_stored_log(
    log: DataFrame | ClickStore,
    condition: str | Criteria,
    journal: Journal,
    cache: SavedResults | None = None,
    revision: str = "",
    n: int = PAGE_SIZE,
    **further: Any,
) -> DataFrame:
    """Return the first ``n`` matching stored clicks as ``pos``, ``rendered``, ``total`` and ``truncated``.

    With a ``cache``, a recent search with the same criteria and ``revision`` is served without scanning the log.
    If ``log`` is a store, its own revision is used instead of ``revision``.
    """
    is_store = isinstance(log, ClickStore)
    request = _serialize_request(condition, further, journal)
    with journal.call(
        tasks.STORED_SEARCH, **(store_arguments(log) if is_store else {}), **request
    ):
        criteria = build_search_criteria(**request)
        hits, is_cached = search(log.clicks() if is_store else log, criteria), None
        if cache:
            revision = log.revision() if is_store else revision
            hits, is_cached = cache.fetch(
                f"stored {criteria.fingerprint()}", hits, revision
            )
        return _build_result_page(hits, CLICK_FIELDS, n, is_cached, journal)


def search_raw_files(
    spark: SparkSession,
    source: str,
    condition: str | Criteria,
    journal: Journal,
    cache: SavedResults | None = None,
    n: int = PAGE_SIZE,
    **further: Any,
) -> DataFrame:
    """Search a raw file or directory like :func:`search_stored_log`, sorting the results by rendered line.

    Raw and stored searches can share a cache. Changing the source files invalidates their cached results.
    """
    request = _serialize_request(condition, further, journal)
    with journal.call(
        tasks.RAW_SEARCH, source=files.to_absolute_path(spark, source), **request
    ):
        criteria = build_search_criteria(**request)
        hits, is_cached = (
            search_lines(read_lines(spark, source), criteria).select("rendered"),
            None,
        )
        if cache:
            hits, is_cached = cache.fetch(
                f"raw {criteria.fingerprint()}",
                hits,
                compute_delivery_revision(spark, source),
            )
        return _build_result_page(hits, ["rendered"], n, is_cached, journal)


def extract_from_raw_files(
    spark: SparkSession,
    source: str,
    condition: str | Criteria,
    journal: Journal,
    n: int = PAGE_SIZE,
    **further: Any,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching lines as six typed fields, plus the :func:`search_raw_files` page, from a single scan."""
    request = _serialize_request(condition, further, journal)
    with journal.call(
        tasks.RAW_SEARCH, source=files.to_absolute_path(spark, source), **request
    ):
        hits = materialize(
            search_lines(read_lines(spark, source), build_search_criteria(**request))
        )
        return hits.select(*CLICK_FIELDS), _build_result_page(
            hits.select("rendered"), ["rendered"], n, None, journal
        )


def build_search_criteria(condition: str, further: dict[str, Any]) -> Criteria:
    """Parse a condition string into criteria and apply the field overrides in ``further``."""
    return replace(Criteria.from_condition(condition), **further)


def _serialize_request(
    condition: str | Criteria, further: dict[str, Any], journal: Journal
) -> dict[str, Any]:
    """Return the request as a dict that can be journalled before validation. Also journal a condition string."""
    if isinstance(condition, Criteria):
        return {"condition": "", "further": asdict(condition) | further}
    journal.info(SEARCH_INPUT + condition)
    return {"condition": condition, "further": further}


def _build_result_page(
    hits: DataFrame,
    sort_cols: Sequence[str],
    n: int,
    is_cached: bool | None,
    journal: Journal,
) -> DataFrame:
    """Build the page and count the hits in one scan, and journal the counts. ``is_cached`` is None without a cache."""
    observation = Observation()
    top_hits = (
        hits.observe(observation, count("*").alias("total"))
        .orderBy(*sort_cols)
        .limit(n)
    )
    page_lines = [
        hit.rendered
        for hit in (
            top_hits if "rendered" in top_hits.columns else with_rendering(top_hits)
        ).collect()
    ]
    total = len(page_lines) if len(page_lines) < n else observation.get["total"]
    if is_cached:
        journal.info(f"{CACHE_HIT}{total}")
    else:
        journal.info(
            *([] if is_cached is None else [CACHE_MISS]),
            f"{MATCHES}{total}",
            f"{SHOWN}{len(page_lines)}",
        )
    page = pa.table(
        {
            "pos": pa.array(range(1, len(page_lines) + 1), pa.int32()),
            "rendered": pa.array(page_lines, pa.string()),
        }
    )
    count_cols = build_page_count_columns(lit(total).cast("bigint"), n)
    return (
        hits.sparkSession.createDataFrame(page).select("*", *count_cols).drop("shown")
    )
