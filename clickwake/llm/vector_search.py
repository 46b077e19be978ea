"""Exact top-k search by integer inner product, over a table of paged M-trees.

Vectors are hash-partitioned by id into trees of bounded size, and queries into blocks of bounded size. Each task runs a
best-first search of one tree for one block, and only ``k`` rows per query and tree are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from clickwake.llm.mtree import MTree, Page, bulk_load
from clickwake.operators.ordering import get_top_n_per_key
from clickwake.sources.scratch import materialize

# Below this squared norm, no inner product of two vectors can overflow 64 bits.
MAX_SQUARED_NORM = float(2**62)

_PAGE_SCHEMA = (
    "tree int, sphere long, page int, is_leaf boolean, targets array<long>, vectors array<long>, "
    "radii array<double>, parent_distances array<double>"
)
_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column | str, scale: float = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, computed in double precision. Non-finite values become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    rows_per_tree: int = 8192,
    page_size: int = 128,
) -> DataFrame:
    """Build an index of all valid integer vectors, with one row per page. It can be stored and searched later.

    A row is skipped if its id, its vector or a component is null, or if the vector's norm is so large that scores
    could overflow. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, whatever their names. Empty input produces an empty index.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")

    def build_tree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        return _serialize_tree(
            key[0].as_py(),
            bulk_load(
                group["id"].to_numpy(), _to_padded_matrix(group["vector"]), page_size
            ),
        )

    valid_vectors = _get_valid_vectors(df, id_column, vector_column)
    partitioned = valid_vectors.withColumn(
        "tree", _hash_partition_id(max(1, ceil(valid_vectors.count() / rows_per_tree)))
    )
    return materialize(
        partitioned.groupBy("tree").applyInArrow(build_tree, _PAGE_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_own_id: bool = True,
    queries_per_block: int = 1024,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``(query_id, rank, vec_id, score)``.

    Ranks start at 1 and ties go to the smaller id. Queries are validated, deduplicated and padded as in
    :func:`build_index`. The result is empty if the index is empty or there are no queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        tree, hits = _deserialize_tree(pages), []
        for query_id, query in zip(
            query_block["id"].to_pylist(),
            _to_padded_matrix(query_block["vector"]),
            strict=True,
        ):
            top_hits, _ = tree.search(query, k, query_id if exclude_own_id else None)
            hits += [(query_id, *hit) for hit in top_hits]
        return pa.table(list(np.array(hits, np.int64).reshape(-1, 3).T), _HIT_COLUMNS)

    valid_queries = _get_valid_vectors(queries, id_column, vector_column)
    num_blocks = max(1, ceil(valid_queries.count() / queries_per_block))
    max_tree_id = index.agg(F.max("tree")).first()[0]
    replicated_pages = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    tree_ids = explode(sequence(lit(0), lit(max_tree_id).cast("int")))
    replicated_queries = valid_queries.select(
        "id",
        "vector",
        _hash_partition_id(num_blocks).alias("block"),
        tree_ids.alias("tree"),
    )
    cogrouped = replicated_pages.groupBy("tree", "block").cogroup(
        replicated_queries.groupBy("tree", "block")
    )
    hits = cogrouped.applyInArrow(
        search_tree, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    ranked = get_top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("pos").alias("rank"), "vec_id", "score")


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _serialize_tree(tree_id: int, tree: MTree) -> pa.Table:
    columns = {
        "tree": pa.array([tree_id] * len(tree.pages), pa.int32()),
        "sphere": [tree.sphere] * len(tree.pages),
        "page": pa.array(range(len(tree.pages)), pa.int32()),
        "is_leaf": [page.is_leaf for page in tree.pages],
    }
    for name in ("targets", "vectors", "radii", "parent_distances"):
        columns[name] = [getattr(page, name).ravel() for page in tree.pages]
    return pa.table(columns)


def _deserialize_tree(table: pa.Table) -> MTree:
    """Rebuild a tree from its page rows. A partition with no vectors yields a tree with a single empty leaf."""
    if not table.num_rows:
        return MTree(
            [
                Page(
                    True,
                    np.zeros(0, np.int64),
                    np.zeros((0, 1), np.int64),
                    np.zeros(0),
                    np.zeros(0),
                )
            ],
            0,
        )
    pages = [
        Page(
            row.is_leaf,
            row.targets,
            row.vectors.reshape(len(row.targets), -1),
            row.radii,
            row.parent_distances,
        )
        for row in table.sort_by("page").to_pandas().itertuples()
    ]
    return MTree(pages, table["sphere"][0].as_py())
