"""Sharding by jump consistent hashing, implemented with built-in Spark functions.

Based on Lamping and Veach, "A fast, minimal memory, consistent hash algorithm", 2014. Each key seeds a pseudorandom
sequence of increasing shard numbers and is assigned the last one below the shard count. There is no hash ring to
store, and adding a shard moves a proportional share of the keys to it without reassigning any others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from clickwake.llm.rows import pack_row_struct, unpack_row_struct
from clickwake.operators.ordering import with_running_sum

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# With 2**31 shards a key takes 22 jumps on average. The probability that any 64-bit key needs this many is under 1e-30.
MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return a 64-bit key's zero-based shard. Matches the published algorithm, treating negative keys as unsigned."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be positive and fit 31 bits")

    def jump(state: Column, _: Column) -> Column:
        next_shard = floor(
            (state["shard"] + 1)
            * (float(2**31) / (shiftrightunsigned(state["random"], 33) + 1))
        )
        next_state = struct(
            _next_lcg_state(state["random"]).alias("random"), next_shard.alias("shard")
        )
        return when(next_shard < num_shards, next_state).otherwise(state)

    initial = struct(
        _next_lcg_state(key).alias("random"), lit(0).cast("long").alias("shard")
    )
    return aggregate(
        array_repeat(lit(0), min(num_shards - 1, MAX_JUMPS)), initial, jump
    )["shard"].cast("int")


def with_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a shard column that depends only on the key and the shard count. Requires no shuffle.

    Keys of any type are hashed to 64 bits, and integers hash the same regardless of width. Equal keys map to the same
    shard, as do all null keys. An existing column called ``name`` is replaced.
    """
    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return df.withColumn(
        name,
        jump_hash(xxhash64(col(key).cast("long") if is_integer else key), num_shards),
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    runs_per_shard: int = 4096,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    To avoid sorting a whole shard in one task, rows are numbered within ``runs_per_shard`` hash buckets and offset by
    the cumulative bucket sizes. For skewed keys, pass ``tie_breakers`` that distinguish a key's rows to spread them
    across buckets.

    Duplicate rows and null keys get slots like any other, and rows with equal keys and tie breakers are
    interchangeable. Other columns do not affect the assignment. Existing ``shard`` and ``slot`` columns are replaced.
    Empty input produces empty output.
    """
    key_columns = [key, *tie_breakers]
    order_hash = xxhash64(lit("slot"), *key_columns)
    packed = pack_row_struct(
        with_shard(df, num_shards, key),
        shard=col("shard"),
        run=pmod(order_hash, lit(runs_per_shard)),
        place=struct(order_hash, *key_columns),
    )
    numbered = with_running_sum(packed, "number", lit(1), ["shard"], "run", "place")
    return unpack_row_struct(numbered, "shard", (col("number") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_task: int = 100_000) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory partitioned by shard, each file sorted by slot."""
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_task))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2**64 by long multiplication, as ANSI mode raises on overflow."""
    bits = 22
    mask = 2**bits - 1
    limbs = [shiftrightunsigned(state, bits * i).bitwiseAND(mask) for i in range(3)]
    factors = [LCG_MULTIPLIER >> bits * i & mask for i in range(3)]
    low = limbs[0] * factors[0] + 1
    middle = limbs[0] * factors[1] + limbs[1] * factors[0] + shiftright(low, bits)
    high = (
        limbs[0] * factors[2]
        + limbs[1] * factors[1]
        + limbs[2] * factors[0]
        + shiftright(middle, bits)
    )
    upper = shiftleft(high, 2 * bits).bitwiseOR(
        shiftleft(middle.bitwiseAND(mask), bits)
    )
    return upper.bitwiseOR(low.bitwiseAND(mask))
