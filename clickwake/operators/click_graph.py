"""Algorithms on the bipartite graph of queries and their clicked results."""

from collections.abc import Sequence
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.operators.columns import filter_linked_clicks, row_count, with_site
from clickwake.operators.components import connected_components
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize

# Iterations between score checkpoints. Bounds the plan size and the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 3

LINKS_PER_PARTITION = 2_000_000


def find_query_components(log: DataFrame) -> DataFrame:
    """Assign each query to a connected component, where queries are linked by shared clicked URLs.

    ``component`` is the component's minimum query; ``queries`` and ``urls`` count its queries and URLs.
    """
    links = materialize(
        filter_linked_clicks(log).select("query_word", "url").distinct()
    )
    # Linking a URL's queries to one anchor query gives the same connectivity as generating all pairs.
    anchors = materialize(
        links.groupBy("url").agg(F.min("query_word").alias("anchor"), row_count())
    )
    anchored = Salting.from_sizes(anchors, "url", "cnt").join(
        links, anchors.filter("cnt > 1"), "url"
    )
    labels = connected_components(
        anchored.select(col("query_word").alias("a"), col("anchor").alias("b"))
    )

    urls_per_query = (
        links.select("query_word", lit(0).alias("urls"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy("query_word")
        .agg(F.sum("urls").alias("urls"))
    )
    labelled = urls_per_query.join(
        labels.withColumnRenamed("node", "query_word"), "query_word", "left"
    )
    members = materialize(labelled.withColumn("label", coalesce("label", "query_word")))
    components = members.groupBy("label").agg(
        F.min("query_word").alias("component"),
        count("*").alias("queries"),
        F.sum("urls").alias("urls"),
    )
    return (
        Salting.measure(members, "label")
        .join(members.drop("urls"), components, "label")
        .drop("label")
    )


def compute_site_authority(
    log: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES, iterations: int = 10
) -> DataFrame:
    """Compute site authority scores with Kleinberg's HITS algorithm, normalized to sum to 1.

    A query's hub score is the sum of its sites' authority scores, and vice versa.
    """
    links = materialize(
        with_site(filter_linked_clicks(log), suffixes)
        .select("query_word", "site")
        .distinct()
    )
    query_count = count("*").alias("queries")
    sites = links.groupBy("site").agg(lit(1.0).alias("authority"), query_count)
    with _PartitionedLinks(links, "site") as by_site, _PartitionedLinks(
        links, "query_word"
    ) as by_query:
        for iteration in range(1, iterations + 1):
            hubs = (
                by_site.join(sites)
                .groupBy("query_word")
                .agg(F.sum("authority").alias("score"))
            )
            sites = (
                by_query.join(hubs)
                .groupBy("site")
                .agg(F.sum("score").alias("authority"), query_count)
            )
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                sites = _normalize_scores(sites)
        return _normalize_scores(sites)


def expand_keyword(
    log: DataFrame, keyword: str, iterations: int = 5, restart: float = 0.15
) -> DataFrame:
    """Score related queries by random walk with restart, seeded with the queries containing ``keyword``.

    Each iteration propagates scores from queries to URLs and back, weighted by click count in both
    directions. ``restart`` is the probability of returning to the seed queries. Scores sum to 1.
    """
    links = materialize(
        filter_linked_clicks(log).groupBy("query_word", "url").agg(row_count())
    )
    has_keyword = col("query_word").contains(keyword)
    # Initialize each seed to 1. The update is linear, so dividing by the seed count can be deferred.
    seed_score = has_keyword.cast("double")
    clicks = F.sum("cnt").alias("clicks")
    incoming_score = F.sum(col("score") * col("cnt") / col("clicks"))
    score = ((1 - restart) * incoming_score + restart * seed_score).alias("score")
    # Only visited queries have a row. They never drop out, because their own URLs propagate score back to them.
    query_scores = (
        links.filter(has_keyword)
        .select("query_word", seed_score.alias("score"))
        .distinct()
    )
    with _PartitionedLinks(links, "query_word", clicks) as by_query, _PartitionedLinks(
        links, "url", clicks
    ) as by_url:
        for iteration in range(1, iterations + 1):
            url_scores = (
                by_query.join(query_scores)
                .groupBy("url")
                .agg(incoming_score.alias("score"))
            )
            query_scores = by_url.join(url_scores).groupBy("query_word").agg(score)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                query_scores = materialize(query_scores)
    seed_count = query_scores.agg(count_if(has_keyword)).scalar()
    return query_scores.filter("score > 0").select(
        "query_word",
        (col("score") / seed_count).alias("score"),
        has_keyword.alias("has_keyword"),
    )


def _normalize_scores(sites: DataFrame) -> DataFrame:
    """Materialize scores and scale them to sum to 1. Updates are linear, so scaling only at checkpoints suffices."""
    materialized = materialize(sites)
    return materialized.withColumn(
        "authority", col("authority") / materialized.agg(F.sum("authority")).scalar()
    )


class _PartitionedLinks:
    """Links salted, partitioned and sorted once by the endpoint column ``end``, so iterations shuffle only scores.

    ``total`` is an optional per-node aggregate that is joined onto each of the node's links.
    """

    def __init__(self, links: DataFrame, end: str, total: Column | None = None) -> None:
        self._end = end
        self._salting = Salting.measure(links, end)
        self._keys = self._salting.join_keys(end)
        # AQE does not resize cached partitions, so derive the partition count from the data size.
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        self._partitions = max(ceil(links.count() / LINKS_PER_PARTITION), parallelism)
        self._links = self._partitioned(
            self._salting.scatter(links, end)
        ).sortWithinPartitions(*self._keys)
        if total is not None:
            self._links = self.join(links.groupBy(end).agg(total))

    def __enter__(self) -> Self:
        self._links.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._links.unpersist()

    def join(self, nodes: DataFrame) -> DataFrame:
        """Join the links to ``nodes`` on the endpoint column using a salted sort-merge join."""
        replicated = self._partitioned(self._salting.replicate(nodes, self._end))
        return self._links.join(replicated.hint("merge"), self._keys)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, *self._keys)
