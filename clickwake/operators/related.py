"""Find query pairs with similar sets of clicked URLs using an exact Jaccard similarity join.

A self-join on URL is quadratic in the popularity of that URL. Prefix filtering (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008) avoids this with no false negatives: with URLs sorted
rarest first, two similar queries must share a URL early enough in both lists to reach the required
overlap. A query's most popular URLs are therefore excluded from candidate generation, but still count
during verification. Prefix filtering prunes little for queries with few URLs, so two such queries are
joined on URL pairs instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from clickwake.operators import skew
from clickwake.operators.columns import filter_linked_clicks, row_count
from clickwake.sources.scratch import materialize

# Target number of queries per block. One task compares a block with the other queries for the same URL.
QUERIES_PER_BLOCK = 500

# Queries with at most this many URLs are joined on URL pairs.
SHORT_QUERY = 12

# Floating-point tolerance, so rounding never makes a filter stricter than the threshold it is derived from.
_EPSILON = 1e-9


def find_related_queries(
    log: DataFrame, min_similarity: float = 0.25, min_shared: int = 2
) -> DataFrame:
    """Return all query pairs that meet the ``shared_urls`` and Jaccard ``similarity`` thresholds."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    links = build_ordered_links(log)
    pairs = _with_overlap(
        materialize(generate_candidate_pairs(links, min_similarity, min_shared)), links
    )
    overlap = col("shared_urls")
    return pairs.select(
        least("small", "large").alias("query_a"),
        greatest("small", "large").alias("query_b"),
        overlap,
        (overlap / (col("small_size") + col("large_size") - overlap)).alias(
            "similarity"
        ),
    ).filter((overlap >= min_shared) & (col("similarity") >= min_similarity))


def build_ordered_links(log: DataFrame) -> DataFrame:
    """Return the query-URL links for shared URLs, with the counts needed for prefix filtering.

    ``size`` is the query's URL count, and ``left`` is the number of its URLs from the current one onward.
    URLs are ordered by tier: popularity bucket, then hash bucket. Windowing over tiers instead of URLs bounds
    each query's window partition regardless of its URL count, and can only overestimate ``left``.
    """
    links = materialize(
        filter_linked_clicks(log).select("query_word", "url").distinct()
    )
    popularity = links.groupBy("url").agg(count("*").alias("popularity"))
    tier = floor(4 * log2("popularity")) * 1024 + pmod(xxhash64("url"), lit(1024))
    tiered = materialize(
        skew.Salting.measure(links, "url")
        .join(links, popularity, "url")
        .withColumn("tier", tier)
    )
    query_window = Window.partitionBy("query_word")
    tier_counts = (
        tiered.groupBy("query_word", "tier")
        .agg(row_count())
        .select(
            "query_word",
            "tier",
            F.sum("cnt").over(query_window).alias("size"),
            F.sum("cnt").over(query_window.orderBy(desc("tier"))).alias("left"),
        )
    )
    return materialize(
        tiered.filter("popularity > 1")
        .join(tier_counts, ["query_word", "tier"])
        .drop("tier")
    )


def generate_candidate_pairs(
    links: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Generate candidate (``small``, ``large``) query pairs and their sizes from :func:`build_ordered_links`."""
    threshold = min_similarity - _EPSILON
    url_keys = links.select(
        "query_word", "size", "left", xxhash64("url").alias("key"), "popularity"
    )
    if min_shared < 2:
        return _join_candidates(url_keys, url_keys, threshold, min_shared).distinct()
    is_short = col("size") <= SHORT_QUERY
    pair_keys = _generate_url_pairs(links.filter(is_short), threshold)
    # Matching a long query requires several shared URLs, so a query's last few URLs cannot yield candidates.
    prefix_keys = url_keys.filter(col("left") > threshold * SHORT_QUERY)
    smaller = pair_keys.unionByName(prefix_keys)
    larger = pair_keys.unionByName(url_keys.filter(~is_short))
    return _join_candidates(smaller, larger, threshold, min_shared).distinct()


def _generate_url_pairs(links: DataFrame, threshold: float) -> DataFrame:
    """Build join keys for shared URL pairs, with ``left`` computed as if the pair were the first two shared URLs."""
    entry = struct("left", xxhash64("url").alias("hash"))
    urls = links.groupBy("query_word", "size").agg(
        sort_array(collect_list(entry)).alias("urls")
    )
    exploded = urls.select("*", posexplode("urls").alias("place", "rarer"))
    pairs = exploded.select(
        "query_word",
        "size",
        "rarer",
        explode(F.slice("urls", 1, col("place"))).alias("other"),
    )
    pair_keys = pairs.select(
        "query_word",
        "size",
        least("rarer.left", col("other.left") + 1).alias("left"),
        col("rarer.hash").bitwiseXOR(col("other.hash")).alias("key"),
    ).filter(col("left") >= threshold * col("size"))
    shared_keys = materialize(
        pair_keys.groupBy("key")
        .agg(count("*").alias("popularity"))
        .filter("popularity > 1")
    )
    return skew.Salting.from_sizes(shared_keys, "key", "popularity").join(
        pair_keys, shared_keys, "key"
    )


def _join_candidates(
    smaller: DataFrame, larger: DataFrame, threshold: float, min_shared: int
) -> DataFrame:
    """Join queries on ``key``, keeping pairs with enough remaining URLs to reach the required overlap."""
    # Sets of sizes a and b meet the threshold if their overlap is at least this fraction of a + b.
    overlap_ratio = threshold / (1 + threshold)
    remaining, size = col("left"), col("size")
    num_blocks = _num_salts(col("popularity"), QUERIES_PER_BLOCK)
    small_side = smaller.filter(
        (remaining >= min_shared) & (remaining >= 2 * overlap_ratio * size)
    ).select(
        "key",
        pmod(xxhash64("query_word"), num_blocks).alias("block"),
        *_alias_for_role("small"),
    )
    large_side = larger.filter(
        (remaining >= min_shared) & (remaining >= threshold * size)
    ).select(
        "key", _explode_salts(num_blocks).alias("block"), *_alias_for_role("large")
    )
    min_overlap = overlap_ratio * (col("small_size") + col("large_size"))
    same_size = col("small_size") == col("large_size")
    is_ordered = (col("small_size") < col("large_size")) | (
        same_size & (col("small") < col("large"))
    )
    return (
        small_side.join(large_side.hint("merge"), ["key", "block"])
        .filter((least("small_left", "large_left") >= min_overlap) & is_ordered)
        .select("small", "small_size", "large", "large_size")
    )


def _with_overlap(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count the URLs shared by each candidate pair as ``shared_urls``.

    To limit skew, queries with many URLs are split into buckets and queries with many candidates are salted.
    """
    salting = skew.Salting.measure(
        pairs.select(explode(array("small", "large")).alias("query")), "query"
    )

    def salted_join(
        df: DataFrame, urls: DataFrame, role: str, extra_key: str, how: str
    ) -> DataFrame:
        join_keys = [*salting.join_keys(role), extra_key]
        return (
            salting.scatter(df, role)
            .join(salting.replicate(urls, role), join_keys, how)
            .drop("salt")
        )

    pair_buckets = pairs.withColumn(
        "piece", _explode_salts(_num_salts(col("small_size"), skew.ROWS_PER_PIECE))
    )
    small_urls = links.select(
        col("query_word").alias("small"),
        pmod(xxhash64("url"), _num_salts(col("size"), skew.ROWS_PER_PIECE)).alias(
            "piece"
        ),
        "url",
    )
    large_urls = links.select(col("query_word").alias("large"), "url")
    candidate_urls = salted_join(pair_buckets, small_urls, "small", "piece", "inner")
    shared_urls = salted_join(candidate_urls, large_urls, "large", "url", "left_semi")
    return shared_urls.groupBy(*pairs.columns).agg(count("*").alias("shared_urls"))


def _alias_for_role(role: str) -> list[Column]:
    return [
        col("query_word").alias(role),
        *(col(name).alias(f"{role}_{name}") for name in ("size", "left")),
    ]


def _num_salts(size: Column, rows_per_salt: int) -> Column:
    return least(ceil(size / rows_per_salt), lit(skew.MAX_SALTS))


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
