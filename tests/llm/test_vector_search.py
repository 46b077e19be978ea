import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from clickwake.llm import queries
from clickwake.llm.mtree import bulk_load
from clickwake.llm.vector_search import build_index, quantize, search_index
from tests.llm import corpus


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> Counter:
    hits = []
    for query_id in query_ids:
        scored = sorted(
            (
                -sum(x * y for x, y in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return Counter(hits)


@pytest.mark.parametrize(
    ("dimensions", "spread", "page_size"),
    [(1, 3, 2), (2, 2, 4), (3, 1000, 8), (32, 10**7, 16)],
)
def test_tree_search_matches_brute_force(dimensions, spread, page_size):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread, (400, dimensions)) * rng.integers(
        0, 4, (400, 1)
    )
    tree = bulk_load(np.arange(400), vectors, page_size)
    actual = [
        (query_id, rank, *hit)
        for query_id in range(40)
        for rank, hit in enumerate(tree.search(vectors[query_id], 7, query_id)[0], 1)
    ]
    assert Counter(actual) == brute_force_knn(
        dict(enumerate(vectors.tolist())), range(40), 7
    )
    assert max(len(page.targets) for page in tree.pages) <= page_size


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (
        np.repeat(centres, 100, axis=0) + rng.normal(scale=10, size=(4000, 16))
    ).astype(np.int64)
    tree = bulk_load(np.arange(4000), vectors, 64)
    assert np.mean([tree.search(query, 10)[1] for query in vectors[::100]]) < 800


def test_search_across_trees_and_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {
        vec_id: [9, 9, 9] if vec_id % 3 == 0 else rng.integers(-9, 9, 3).tolist()
        for vec_id in range(240)
    }
    df = spark.createDataFrame(vectors.items(), "vec_id long, vector array<long>")
    index = build_index(df, rows_per_tree=50, page_size=4)
    hits = search_index(index, df.filter("vec_id % 10 = 0"), queries_per_block=5)
    assert corpus.to_multiset(hits) == brute_force_knn(vectors, range(0, 240, 10), 10)
    assert corpus.to_multiset(
        index.filter("is_leaf").select(explode("targets"))
    ) == Counter((key,) for key in vectors)


def test_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 0.0, 7.0]),
        (-100, [-1.0, 2.0]),
        (4, [0.5, -0.0001]),
    ]
    ignored_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (100, [-math.inf]),
        (None, [1.0]),
        (8, [1e30]),
        valid_rows[1],
    ]
    df = spark.createDataFrame(
        valid_rows + ignored_rows, "vec_id long, embedding array<double>"
    )
    df = df.withColumns(
        {"vector": quantize("embedding")}
        | dict.fromkeys(("tree", "id", "score"), lit("x"))
    )
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in valid_rows
    }
    index = build_index(df, rows_per_tree=1)
    assert corpus.to_multiset(
        search_index(index, df, queries_per_block=1)
    ) == brute_force_knn(vectors, vectors, 10)
    assert search_index(index, df.limit(0)).isEmpty()
    assert search_index(build_index(df.limit(0)), df).isEmpty()


def test_sample_embeddings_have_full_recall(spark, data_dirs):
    rows = pq.read_table(f"{data_dirs['sf0.1']}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert (
        corpus.to_multiset(queries.nearest_embeddings(spark, data_dirs["sf0.1"]))
        == expected
    )
