import re
from collections import Counter

import pytest

from clickwake.llm import queries
from clickwake.llm.chunk_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    chunk_documents,
    remove_duplicate_chunks,
)
from tests.llm import corpus


def reference_chunks(
    data: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> list[tuple[int, int]]:
    gear_table = GEAR_TABLE.tolist()
    chunks = []
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        at_boundary = (
            end - start >= chunking.min_size
            and rolling_hash >> 16 - chunking.mask_bits == 0
        )
        if at_boundary or end - start == chunking.max_size or end == len(data):
            chunks.append((start, end))
            start = end
    return chunks


def brute_force_dedup(docs, min_run_bytes: int = 96) -> Counter:
    first_doc_by_chunk, deduplicated = {}, []
    for doc_id, text, _ in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        data, seen_chunks = (text or "").encode(), set()
        duplicate_mask = bytearray(len(data))
        for start, end in reference_chunks(data):
            if (
                first_doc_by_chunk.setdefault(data[start:end], doc_id) != doc_id
                or data[start:end] in seen_chunks
            ):
                duplicate_mask[start:end] = b"x" * (end - start)
            seen_chunks.add(data[start:end])
        for run in reversed(
            list(re.finditer(b"x{%d,}" % min_run_bytes, duplicate_mask))
        ):
            data = data[: run.start()] + data[run.end() :]
        deduplicated.append((doc_id, data))
    return Counter(deduplicated)


@pytest.mark.parametrize("chunking", [ChunkingConfig(), ChunkingConfig(64, 7, 200)])
def test_chunks_match_reference_gear_hash(spark, chunking):
    rows = corpus.make_numbered_documents(
        [
            corpus.generate_prose(400, 1),
            "",
            "short",
            None,
            "a" * 1000,
            corpus.generate_prose(300, 2),
            "天气" * 200,
        ]
    )
    chunks_df = chunk_documents(corpus.documents(spark, rows).coalesce(1), chunking)
    expected = [
        (row[0], *chunk)
        for row in rows
        for chunk in reference_chunks((row[1] or "").encode(), chunking)
    ]
    assert corpus.to_multiset(chunks_df, "key.id", "start", "end") == Counter(expected)


def test_insertion_changes_only_nearby_chunks(spark):
    text = corpus.generate_prose(1000, 3)
    docs = corpus.documents(
        spark,
        corpus.make_numbered_documents(
            [text, "Hm. " + text[:3000] + " inserted " + text[3000:]]
        ),
    )
    original, edited = remove_duplicate_chunks(docs).orderBy("doc_id").collect()
    assert original.kept_text == text and not original.removed
    assert " inserted " in edited.kept_text and len(edited.kept_bytes) < 300


def test_deduplicates_fifty_word_passages_and_preserves_unique_documents(
    spark, tiny_pieces
):
    passages = [corpus.generate_prose(50, 500 + i % 20) for i in range(100)]
    texts_with_passages = [
        f"{corpus.generate_prose(40, n)} {passage} {corpus.generate_prose(40, 100 + n)}"
        for n, passage in enumerate(passages)
    ]
    docs = corpus.documents(
        spark,
        corpus.make_numbered_documents(
            texts_with_passages
            + [corpus.generate_prose(300, 200 + n) for n in range(100)]
        ),
    )
    assert {
        row.doc_id for row in remove_duplicate_chunks(docs).collect() if row.removed
    } == set(range(20, 100))


def test_handles_edge_case_rows(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        *corpus.make_numbered_documents(
            [
                corpus.generate_prose(120, 1009),
                corpus.generate_prose(80, 4) * 3,
                "z" * 900,
            ]
        ),
    ]
    deduplicated_df = remove_duplicate_chunks(
        corpus.documents(
            spark, rows, [*corpus.COLLIDING_COLUMN_NAMES, "removed", "digest"]
        )
    )
    assert corpus.to_multiset(
        deduplicated_df, "doc_id", "kept_bytes"
    ) == brute_force_dedup(rows)
    assert deduplicated_df.filter(
        "(text IS NULL) != (kept_text IS NULL)"
    ).isEmpty() and corpus.preserves_colliding_columns(deduplicated_df)
    assert remove_duplicate_chunks(corpus.documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force_dedup(spark, data_dirs):
    deduplicated_df = queries.chunk_deduplicated_texts(spark, data_dirs["sf0.001"])
    expected_docs = brute_force_dedup(
        corpus.read_sample_documents(data_dirs["sf0.001"])
    )
    actual = corpus.to_multiset(
        deduplicated_df.selectExpr("doc_id", "kept_text", "n_bytes - n_removed")
    )
    assert actual == Counter(
        (doc_id, data.decode(errors="ignore"), len(data))
        for doc_id, data in expected_docs
    )
