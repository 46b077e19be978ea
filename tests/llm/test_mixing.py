import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from clickwake.llm import mixing, queries
from clickwake.llm.rows import word_count
from clickwake.session import defaults
from tests.llm import corpus


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets, budget = (
        dict(zip(sorted_sources, cycle((3, 1, 2)))),
        {},
        1.5 * sum(sizes.values()),
    )
    while capped_sources := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def group_by_source(mixed_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def check_mix(mixed_df, docs) -> None:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(corpus.split_words(text))
    targets = compute_expected_targets(sizes)
    assert corpus.to_multiset(mixed_df, "doc_id", "size") == Counter(
        (doc[0], len(corpus.split_words(doc[1]))) for doc in docs
    )
    for source, rows in group_by_source(mixed_df).items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert (
            abs(sampled_size - targets[source]) <= max(row.size for row in rows) / 2 + 1
        )


def test_sample_sources_reach_targets_without_python_worker(spark, data_dirs):
    mixed_df = queries.source_mix(spark, data_dirs["sf0.01"])
    check_mix(mixed_df, corpus.read_sample_documents(data_dirs["sf0.01"]))
    for rows in group_by_source(mixed_df).values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.01)
    assert mixed_df.filter(
        "taken != copies * size"
    ).isEmpty() and not corpus.uses_python_worker(mixed_df)


def test_handles_edge_case_rows(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        (1, None, "only empty"),
        (2, "a b", "😀"),
        (3, "a b c", "￿"),
    ]
    docs = corpus.documents(
        spark, rows, [*corpus.COLLIDING_COLUMN_NAMES, "size", "Copies", "target"]
    )
    mixed_df = queries.mix_by_words(docs, word_count("text"))
    check_mix(mixed_df, rows)
    assert corpus.preserves_colliding_columns(mixed_df)


def test_empty_table(spark):
    assert queries.mix_by_words(
        corpus.documents(spark, []), word_count("text")
    ).isEmpty()


def test_sampling_is_deterministic_with_exponentially_tilted_rates(spark):
    rng = Random(3)
    target_ratios = {
        "thin": 0.02,
        "half": 0.5,
        "same": 1.0,
        "more": 1.3,
        "nearly all": 1.98,
        "too much": 5.0,
        "copies": 0.7,
    }
    rows = [
        (
            doc_id,
            source,
            40 if source == "copies" else math.ceil(rng.lognormvariate(5, 1.2)),
        )
        for doc_id, source in zip(range(1600), cycle([*target_ratios, "unwanted"]))
    ]
    totals = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in target_ratios
    }
    targets_df = spark.createDataFrame(
        [(name, target_ratios[name] * totals[name]) for name in target_ratios],
        ["source", "target"],
    )
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mixed_df, rerun_df = (
        mixing.balance_sources(df, targets_df, col("tokens"))
        for df in (docs, docs.repartition(5))
    )
    assert corpus.to_multiset(mixed_df) == corpus.to_multiset(rerun_df)

    rows_by_source = group_by_source(mixed_df)
    assert {row.copies for row in rows_by_source.pop("unwanted")} == {0}
    assert {row.copies for row in rows_by_source.pop("too much")} == {2}
    assert sum(row.copies for row in rows_by_source["copies"]) == 140
    for source, source_rows in rows_by_source.items():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target_ratios[source] * totals[source], abs=0.51
        )
        shortest = min(source_rows, key=lambda row: row.size)
        tilt = math.log(shortest.rate) / shortest.size
        assert all(
            row.rate == pytest.approx(math.exp(min(math.log(2), tilt * row.size)))
            for row in source_rows
        )


@pytest.mark.parametrize("doc_id", ["7", "NULL"])
def test_source_of_duplicate_rows_reaches_exact_target(spark, tiny_pieces, doc_id):
    docs = spark.range(900, numPartitions=7).selectExpr(
        f"if(id < 300, {doc_id}, id) AS doc_id",
        "if(id < 300, 'repeated', 'plain') AS source",
        "map('id', id) AS extra",
    )
    targets_df = spark.createDataFrame(
        [("repeated", 4130.0), ("plain", 2470.0)], ["source", "target"]
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_by_source = group_by_source(
            mixing.balance_sources(docs, targets_df, lit(10))
        )
    assert Counter(row.copies for row in rows_by_source["repeated"]) == {1: 187, 2: 113}
    assert Counter(row.copies for row in rows_by_source["plain"]) == {0: 353, 1: 247}
    assert sorted(
        row.extra["id"] for rows in rows_by_source.values() for row in rows
    ) == list(range(900))


def test_rounding_matches_sampling_rates_without_shuffle(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'only' AS source", "array(10, 100, 400)[id % 3] AS tokens"
    )
    targets_df = spark.createDataFrame([("only", 2_000_000.0)], ["source", "target"])
    mixed_df = mixing.balance_sources(docs, targets_df, col("tokens"))
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    size_stats = mixed_df.groupBy("size", "rate").avg("copies").collect()
    assert all(
        avg_copies == pytest.approx(rate, abs=0.02)
        for _, rate, avg_copies in size_stats
    )
    assert sum(
        size * avg_copies * 10_000 for size, _, avg_copies in size_stats
    ) == pytest.approx(2_000_000, abs=5)


def test_mixing_skewed_sources_counts_words_once(spark, data_dirs, tiny_pieces):
    mixed_df = queries.mix_by_words(
        queries.read_corpus_table(spark, data_dirs["sf0.001"]), word_count("text")
    )
    plan = mixed_df._jdf.queryExecution().optimizedPlan().toString()
    assert "salt" in plan and plan.count("regexp_extract_all") == 1


def test_repeats_rows_by_copy_count(spark):
    df = spark.createDataFrame(
        [("a", 0), ("b", 2), ("c", None), ("d", 1)], "row string, copies int"
    )
    assert corpus.to_multiset(mixing.repeat_rows(df)) == {("b", 2): 2, ("d", 1): 1}
