"""Search recency and LRU cache simulation based on stack distance."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    lit,
    monotonically_increasing_id,
    reverse,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickwake.operators.columns import filter_not_null
from clickwake.operators.ordering import get_top_n
from clickwake.sources.scratch import materialize

# Number of searches whose results are cached.
CACHE_SIZE = 20

# Each history chunk holds up to 2**CHUNK_BITS requests or lower-level chunks.
CHUNK_BITS = 5


def recent_searches(
    history: DataFrame, n: int = CACHE_SIZE, among: DataFrame | None = None
) -> DataFrame:
    """Return the ``n`` most recently used distinct searches, ranked by their latest ``seq``.

    ``among`` restricts the result to the search IDs in that DataFrame, such as searches that are still saved.
    """
    searches = (
        filter_not_null(history, "search_id")
        .groupBy("search_id")
        .agg(F.max("seq").alias("last_seq"), count("*").alias("requests"))
    )
    if among is not None:
        searches = searches.join(among, "search_id", "left_semi")
    return get_top_n(searches, [desc("last_seq")], n).select(
        "pos", "search_id", "last_seq", "requests"
    )


def flag_cache_hits(requests: DataFrame, capacity: int = CACHE_SIZE) -> DataFrame:
    """Flag whether each request would hit an LRU cache of size ``capacity``."""
    return compute_lru_positions(requests, capacity).select(
        "seq", "search_id", (col("place") > 0).alias("from_cache")
    )


def compute_hit_rate_by_cache_size(
    requests: DataFrame, max_size: int = 100
) -> DataFrame:
    """Compute the LRU hit rate for each cache size up to ``max_size``.

    This is the cumulative distribution of LRU positions: a request hits if its position is 1 to ``cache_size``.
    """
    lru_positions = compute_lru_positions(requests, max_size).select(
        "place", lit(1).alias("requests")
    )
    cache_sizes = requests.sparkSession.range(1, max_size + 1).select(
        col("id").cast("int"), lit(0)
    )
    histogram = (
        lru_positions.union(cache_sizes)
        .groupBy("place")
        .agg(F.sum("requests").alias("requests"))
    )
    hits = F.sum(when(col("place") > 0, col("requests"))).over(Window.orderBy("place"))
    hit_rate = try_divide(hits, F.sum("requests").over(Window.partitionBy()))
    curve = histogram.select(
        col("place").alias("cache_size"), hits.alias("hits"), hit_rate.alias("hit_rate")
    )
    return curve.filter("cache_size > 0")


def compute_lru_positions(requests: DataFrame, capacity: int) -> DataFrame:
    """Return each request's 1-based position ``place`` in an LRU cache of size ``capacity``, or 0 on a miss."""
    # Sequence numbers can have arbitrary gaps, so renumber the requests within sorted range partitions.
    ordered = requests.select("seq", "search_id").orderBy("seq")
    row_in_partition = monotonically_increasing_id() % 2**33
    indexed = materialize(
        ordered.withColumns({"range": spark_partition_id(), "row": row_in_partition})
    )
    max_partition, max_row = indexed.agg(
        zeroifnull(F.max("range")), zeroifnull(F.max("row"))
    ).first()
    position = col("range").cast("bigint") * (max_row + 1) + col("row")
    accesses = indexed.select(
        "seq", "search_id", position.alias("position"), array("search_id").alias("used")
    )
    accesses = _with_prior_lru_state(
        accesses, capacity, (max_partition + 1) * (max_row + 1)
    )
    return accesses.select(
        "seq",
        "search_id",
        array_position("before", col("search_id")).cast("int").alias("place"),
    )


def _with_prior_lru_state(
    accesses: DataFrame, capacity: int, num_positions: int
) -> DataFrame:
    """Add ``before``: the LRU state built from earlier rows' ``used``. Positions must be below ``num_positions``.

    Each window covers one chunk. A chunk's initial state is computed recursively, treating each chunk as one row.
    """

    def build_lru_state(latest_first: Column) -> Column:
        return F.slice(array_distinct(latest_first), 1, capacity)

    def collect_prior_accesses(window: WindowSpec) -> Column:
        preceding_window = window.orderBy("position").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return flatten(reverse(collect_list("used").over(preceding_window)))

    if not num_positions >> CHUNK_BITS:
        return accesses.withColumn(
            "before", build_lru_state(collect_prior_accesses(Window.partitionBy()))
        )
    chunked = accesses.withColumn("chunk", shiftright("position", CHUNK_BITS))
    chunk_accesses = flatten(
        sort_array(collect_list(struct("position", "used")), asc=False)["used"]
    )
    chunks = (
        chunked.groupBy("chunk")
        .agg(build_lru_state(chunk_accesses))
        .toDF("position", "used")
    )
    initial_states = _with_prior_lru_state(
        chunks, capacity, num_positions >> CHUNK_BITS
    ).select("position", "before")
    joined = chunked.join(initial_states.toDF("chunk", "inherited"), "chunk")
    prior_state = build_lru_state(
        concat(collect_prior_accesses(Window.partitionBy("chunk")), "inherited")
    )
    return joined.select(*accesses.columns, prior_state.alias("before"))
