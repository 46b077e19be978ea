"""Queries that run each corpus operator over a full table with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from clickwake.llm import (
    chunk_dedup,
    licenses,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    vector_search,
)
from clickwake.llm.rows import encode_utf8, word_count
from clickwake.sources.scratch import materialize

SHARDS = 8

# Every hundredth vector is used as a search query.
QUERY_INTERVAL = 100

# Source mix settings: round-robin weights, token budget as a multiple of corpus size, and maximum copies per document.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum, its shard and slot with eight shards, and its shard after resharding to nine."""
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.with_shard(
        sharding.assign_shards(doc_metadata, SHARDS), SHARDS + 1, name="grown_shard"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    scored = quality.score_document_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", *quality.BASE_STATISTICS, "base_failed", "kept", "anomaly_score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the top ten other embeddings by inner product, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_INTERVAL == 0)
    return vector_search.search_index(vector_search.build_index(vectors), queries, k=10)


def mix_by_words(docs: DataFrame, size: Column) -> DataFrame:
    """Add the number of ``copies`` of each document in the production mix."""

    def compute_targets(sources: DataFrame) -> DataFrame:
        return mixing.with_token_targets(
            mixing.with_round_robin_weights(sources, SOURCE_WEIGHTS),
            BUDGET_SHARE,
            MAX_COPIES,
        )

    return mixing.balance_sources(docs, compute_targets, size, MAX_COPIES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = mix_by_words(doc_sizes, col("size"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that occur earlier in the corpus, returning each document's remaining text and removed ranges."""
    deduplicated = chunk_dedup.remove_duplicate_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", *_removal_summary_columns(), "removed", "kept_text"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings, returning each document's removal counts and a digest of the remainder."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), 400
    )
    return deduplicated.select(
        "doc_id",
        *_removal_summary_columns(),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared licence and the lines that declare it."""
    model = licenses.train_license_model(licenses.create_training_examples(spark))
    return licenses.scan_licenses(read_corpus_table(spark, data_dir), model)


def pack_by_words(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in 2,048-word sequences, none of which contains duplicate texts."""
    placements = packing.pack_documents(docs)
    return placements.select(
        col("key.id").alias("doc_id"), *placements.drop("key").columns
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in training sequences of 2,048 words."""
    return pack_by_words(read_corpus_table(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-matched ones."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scanned = secret_scan.scan_secrets(docs, secret_scan.train_secret_tagger(docs))
    pattern_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.TAGGED
    )
    counts = [
        (F.size("secrets") - F.size(array_remove("secrets.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in secret_scan.PATTERNS
    ]
    digest = sha2(_format_secrets(pattern_matches), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, _format_secrets(col("secrets")).alias("spans")
    )


def _removal_summary_columns() -> list[Column]:
    total_bytes = length(encode_utf8("text")).cast("long")
    removed_bytes = total_bytes - length("kept_bytes")
    return [
        total_bytes.alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def _format_secrets(secrets: Column) -> Column:
    entries = transform(
        secrets,
        lambda secret: concat_ws(":", secret["kind"], secret["start"], secret["end"]),
    )
    return array_join(entries, ",")
