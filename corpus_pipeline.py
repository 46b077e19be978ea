"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. The first stage drops null and empty texts and the second drops duplicate rows, but
every stage accepts them, along with null IDs and sources, extra columns of any name and empty tables. See each
stage's operator for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from clickwake.llm import mixing, quality, queries, secret_scan, simhash
from clickwake.llm.rows import pack_row_struct, word_count
from clickwake.sources import files
from clickwake.sources.scratch import generate_scratch_path, short_lived_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers according to the labels in ``sf_dir``."""
    return quality.filter_documents_by_quality(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Documents without secrets are unchanged."""
    scanned_df = secret_scan.scan_secrets(
        pack_row_struct(docs, text=col("text")), secret_scan.train_secret_tagger(docs)
    )
    redacted_row = col("row").withField("text", col("redacted_text"))
    updated_row = redacted_row.withField(
        "n_chars", length("redacted_text").cast(docs.schema["n_chars"].dataType)
    )
    return scanned_df.select(
        when(size("secrets") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times and keeps its ID."""
    packed_df = pack_row_struct(docs, doc_id=col("doc_id"), source=col("source"))
    return mixing.repeat_rows(
        queries.mix_by_words(packed_df, word_count("row.text"))
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences. Copies never share a sequence, and rows without words get none."""
    return queries.pack_by_words(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage writes to ``<output>/<stage>`` for the next to read.

    ``output`` defaults to a new folder on shared storage. Pass an interrupted run's folder to skip completed stages.
    """
    output = output or generate_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{output}/{name}/finished.txt"
        if not files.exists(spark, marker_path):
            attempt_id = files.generate_run_name()
            with short_lived_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{name}/{attempt_id}"
                )
            files.write_text_atomically(spark, marker_path, attempt_id)
        docs = spark.read.parquet(
            f"{output}/{name}/{files.read_text(spark, marker_path)}"
        )
    return docs
