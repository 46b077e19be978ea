"""Skew-resistant ranking, lag/lead and running aggregates.

A plain window sorts all rows of a key in a single task, and one user or journal may account for a third of the
data. These helpers take a *chunk* column that splits each key's rows into contiguous ranges of bounded size.
They compute within each chunk first, then resolve chunk boundaries using one or two rows per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    zeroifnull,
)

from clickwake.operators.columns import row_count

Order = Sequence[Column | str]


def get_top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered by ``pos``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("pos", row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered by ``pos``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", position).filter(col("pos") <= n)


def get_top_n_with_share(
    df: DataFrame, keys: Sequence[str], item_col: str, n: int, **aggregates: Column
) -> DataFrame:
    """Return the ``n`` most frequent items per key with their ``cnt`` and ``share``, breaking ties by item.

    Each key's total is computed in the same scan and ranked as an extra first row, which is then dropped.
    """
    counts = df.groupingSets([[*keys, item_col], keys], *keys, item_col).agg(
        grouping(item_col).alias("is_total"),
        row_count(),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    top_n = get_top_n_per_key(
        counts, keys, [desc("is_total"), desc("cnt"), item_col], n + 1
    )
    share = col("cnt") / F.max("cnt").over(Window.partitionBy(*keys))
    ranked = top_n.withColumns({"pos": col("pos") - 1, "share": share}).filter(
        "pos > 0"
    )
    return ranked.select(*keys, "pos", item_col, "cnt", "share", *aggregates)


def with_lag_and_lead(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    chunk_cols: Sequence[str],
    order_by: Order,
) -> DataFrame:
    """Add ``previous`` and ``next``: the per-key lag and lead of ``value_col``, which must not contain nulls.

    ``chunk_cols`` are nested, coarsest first. Only the first and last row of a chunk are passed to the next level.
    """
    typed_null = lit(None).cast(df.schema[value_col].dataType)
    pending = df.withColumns({"previous": typed_null, "next": typed_null})
    is_boundary = col("previous").isNull() | col("next").isNull()
    resolved_dfs = []
    for depth in range(len(chunk_cols), -1, -1):
        window = Window.partitionBy(*keys, *chunk_cols[:depth]).orderBy(*order_by)
        pending = pending.withColumns(
            {
                "previous": coalesce("previous", lag(value_col).over(window)),
                "next": coalesce("next", lead(value_col).over(window)),
            }
        )
        if depth:
            resolved_dfs.append(pending.filter(~is_boundary))
            pending = pending.filter(is_boundary)
    for resolved_df in resolved_dfs:
        pending = pending.unionByName(resolved_df)
    return pending


def with_running_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    chunk_col: str,
    order_by: str,
) -> DataFrame:
    """Add the inclusive running sum of ``value`` per key. Key and chunk columns must not be null."""
    partials = _with_partial_running_aggregates(
        df, F.sum, value, keys, chunk_col, order_by
    )
    return partials.select(
        *df.columns, (col("in_chunk") + zeroifnull("before_chunk")).alias(name)
    )


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    chunk_col: str,
    order_by: str,
) -> DataFrame:
    """Add the inclusive running maximum of ``value`` per key. Key and chunk columns must not be null."""
    partials = _with_partial_running_aggregates(
        df, F.max, value, keys, chunk_col, order_by
    )
    return partials.select(
        *df.columns, greatest("in_chunk", "before_chunk").alias(name)
    )


def _with_partial_running_aggregates(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    chunk_col: str,
    order_by: str,
) -> DataFrame:
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = (
        df.groupBy(*keys, chunk_col)
        .agg(agg_func(value).alias("whole_chunk"))
        .select(
            *keys,
            chunk_col,
            agg_func(col("whole_chunk")).over(prior_chunks_window).alias("before_chunk")
        )
    )
    running_window = (
        Window.partitionBy(*keys, chunk_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("in_chunk", agg_func(value).over(running_window)).join(
        prior_aggs, [*keys, chunk_col]
    )
