"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020: each node is labelled with
the minimum-hash node among itself and its neighbours, and nodes with the same label are merged. The node count is
expected to shrink by a constant factor per step regardless of diameter, so even long chains take O(log n) steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from clickwake.operators import skew
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for every ``node`` linked to another node by an edge ``(a, b)``.

    The label is one of the component's nodes.
    """
    steps = []
    edges = _canonicalize_edges(edges)
    labels = edges.select(col("a").alias("node"), col("b").alias("label")).limit(0)
    while edge_count := edges.count():
        # Use each seed for two steps so that a hub, relabelled to its minimum-hash neighbour, merges with the rest.
        label_mapping = materialize(
            _compute_node_labels(edges, order_seed=len(steps) // 2)
        )
        may_be_skewed = edge_count > skew.ROWS_PER_PIECE
        salting = (
            Salting.from_sizes(label_mapping, "node", "degree")
            if may_be_skewed
            else Salting()
        )
        steps.append((label_mapping, salting))
        # Keep the original IDs until both endpoints are relabelled, because salting requires distinct rows.
        for endpoint in ("a", "b"):
            edges = _with_new_label(edges, endpoint, label_mapping, salting)
        edges = _canonicalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))

    # Only a node and its neighbours can take its ID as a label, so the backward pass has the same hot keys.
    for label_mapping, salting in reversed(steps):
        labels = _with_new_label(label_mapping, "label", labels, salting).select(
            "node", col("new_label").alias("label")
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _compute_node_labels(edges: DataFrame, order_seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(column, lit(order_seed)).alias("hash"),
                col(column).alias("name"),
            )
            for column in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("least")
    )
    return endpoints.groupBy("node").agg(
        F.min("least")["name"].alias("label"), count("*").alias("degree")
    )


def _with_new_label(
    df: DataFrame, column: str, label_mapping: DataFrame, salting: Salting
) -> DataFrame:
    """Add ``new_<column>`` with the node's mapped label, falling back to its original ID."""
    output_col = f"new_{column}"
    joined = salting.join(
        df,
        label_mapping.select("node", "label").toDF(column, output_col),
        column,
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, column))
