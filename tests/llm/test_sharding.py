import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from clickwake.llm import queries
from clickwake.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    with_shard,
    write_shards,
)
from tests.llm import corpus


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows) -> bool:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 9, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long").select(
        "key", jump_hash(col("key"), shards)
    )
    assert dict(df.collect()) == {key: reference_jump_hash(key, shards) for key in keys}


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    df = with_shard(with_shard(spark.range(18_000), 8, "id"), 9, "id", "grown")
    transition_counts = corpus.to_multiset(df, "shard", "grown")
    assert set(transition_counts) == {
        (shard, new_shard) for shard in range(8) for new_shard in (shard, 8)
    }
    assert all(
        transition_counts[shard, shard] == pytest.approx(2000, rel=0.1)
        for shard in range(8)
    )
    assert sum(transition_counts[shard, 8] for shard in range(8)) == pytest.approx(
        2000, rel=0.1
    )


def test_int_and_long_keys_map_to_same_shard(spark):
    df = with_shard(
        spark.range(100).withColumn("narrow", col("id").cast("int")), 8, "id"
    )
    assert with_shard(df, 8, "narrow", "other").filter("shard != other").isEmpty()


def test_edge_case_rows_get_contiguous_slots(spark):
    docs = corpus.documents(
        spark,
        corpus.make_edge_case_documents(),
        [*corpus.COLLIDING_COLUMN_NAMES, "shard", "SLOT"],
    )
    sharded = assign_shards(docs, 3, runs_per_shard=2)
    assert corpus.to_multiset(sharded, "doc_id", "text", "source") == Counter(
        corpus.make_edge_case_documents()
    )
    assert slots_are_contiguous(
        sharded.collect()
    ) and corpus.preserves_colliding_columns(sharded)
    assert len(corpus.to_multiset(sharded, "doc_id", "shard")) == len(
        corpus.to_multiset(sharded, "doc_id")
    )
    assert assign_shards(corpus.documents(spark, []), 3).isEmpty()


def test_slots_are_independent_of_input_order(spark):
    input_df = spark.range(500).withColumn("host", col("id") % 2)
    first, second = (
        assign_shards(df, 4, "host", ["id"])
        for df in (input_df, input_df.repartition(7))
    )
    assert corpus.to_multiset(first) == corpus.to_multiset(
        second
    ) and slots_are_contiguous(first.collect())


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded = assign_shards(spark.range(200), 4, "id")
    write_shards(sharded, str(tmp_path / "shards"), rows_per_task=20)
    assert corpus.to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *sharded.columns
    ) == corpus.to_multiset(sharded)


def test_sample_documents_are_sharded_without_python_workers(spark, data_dirs):
    sharded = queries.document_shards(spark, data_dirs["sf0.001"])
    texts = {
        doc_id: text.encode()
        for doc_id, text, _ in corpus.read_sample_documents(data_dirs["sf0.001"])
    }
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert (
        corpus.to_multiset(sharded, "doc_id", "size", "text_crc32", "law") == expected
    )
    rows = sharded.collect()
    assert slots_are_contiguous(rows) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )
    assert not corpus.uses_python_worker(sharded)
