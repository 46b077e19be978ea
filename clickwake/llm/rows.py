"""Column expressions and DataFrame helpers shared by the corpus operators.

An operator packs its input into a single struct column, ``row``, adds its intermediate columns alongside, and unpacks
the struct at the end. This prevents name collisions between input and intermediate columns.
"""

import json
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null text."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def encode_utf8(text: str) -> Column:
    """Encode a text column as UTF-8, mapping nulls to empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b""))


def document_key(id_column: str, text: str) -> Column:
    """Build a non-null join key that also distinguishes different texts with the same id or a null id."""
    return struct(col(id_column).alias("id"), xxhash64(text).alias("content"))


def pack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into the struct ``row`` and add ``extra_columns`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row_struct(df: DataFrame, *results: Column | str) -> DataFrame:
    """Expand ``row`` and append the result columns, replacing any input columns with the same names."""
    temp_column = f"results_{uuid4().hex}"
    expanded = df.select("row.*", struct(*results).alias(temp_column))
    return (
        expanded.drop(*expanded.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def collect_training_sample(
    df: DataFrame, total_rows: int, sample_size: int, seed: int = 0
) -> list[Row]:
    """Collect a deterministic sample of at most ``sample_size`` distinct rows out of ``total_rows``.

    Only about twice that many rows pass the scan filter, regardless of the number of tasks.
    """
    bucket = pmod(xxhash64(lit(seed), *df.columns), lit(max(total_rows, 1)))
    return (
        df.filter(bucket < 2 * sample_size)
        .distinct()
        .orderBy(bucket, *df.columns)
        .limit(sample_size)
        .collect()
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as one literal, adding a single expression to the plan regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a small model table in the query plan as a literal, so executors can read it without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
