"""Deterministic partitioning of training data."""

from math import ceil

from pyspark.sql import DataFrame

_EXAMPLES_PER_PARTITION = 200_000


def repartition_deterministically(
    examples: DataFrame, num_examples: int, *keys: str
) -> DataFrame:
    """Repartition and sort the examples by their unique keys, deriving the partition count from ``num_examples``.

    Seeded training draws random numbers row by row, so it is reproducible only if partitioning and row order are.
    """
    num_partitions = max(
        ceil(num_examples / _EXAMPLES_PER_PARTITION),
        examples.sparkSession.sparkContext.defaultMinPartitions,
    )
    return examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
