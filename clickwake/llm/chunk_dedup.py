"""Substring deduplication using content-defined chunking.

A gear rolling hash (Xia et al., "FastCDC", 2016) selects chunk boundaries from a small window of preceding bytes. A
passage is therefore chunked consistently regardless of its offset, and an insertion affects only nearby chunks. Chunks
are compared by 128-bit digests, so duplicate detection does not shuffle any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh3_128_digest, xxh32_intdigest

from clickwake.llm.rows import document_key, encode_utf8
from clickwake.llm.slabs import TextBuffer, iter_text_buffers
from clickwake.llm.spans import remove_spans
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize

# Each step shifts the hash left by one bit, so a 16-bit hash depends on the last 16 bytes.
HASH_WINDOW_SIZE = 16
GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size limits and boundary mask for content-defined chunking.

    A chunk ends where the top ``mask_bits`` of the hash are zero, giving an average size of ``min_size + 2**mask_bits``
    bytes. With the defaults, a 50-word passage contains several complete chunks.
    """

    min_size: int = 16
    mask_bits: int = 4
    max_size: int = 128

    def __post_init__(self) -> None:
        if not (
            HASH_WINDOW_SIZE <= self.min_size <= self.max_size
            and 0 < self.mask_bits < HASH_WINDOW_SIZE
        ):
            raise ValueError(
                f"need {HASH_WINDOW_SIZE} <= min_size <= max_size and 0 < mask_bits < {HASH_WINDOW_SIZE}"
            )

    def cuts(self, buffer: TextBuffer) -> Iterator[list[int]]:
        """Yield each text's chunk boundaries as buffer offsets: the text start, then the end of each chunk."""
        hashes = GEAR_TABLE.take(buffer.data)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        candidate_ends = np.append(
            np.flatnonzero(hashes < 1 << HASH_WINDOW_SIZE - self.mask_bits) + 1,
            len(hashes) + self.min_size,
        )
        next_end = memoryview(
            np.repeat(candidate_ends, np.diff(candidate_ends, prepend=-1))[
                self.min_size :
            ]
        )
        for position, end in pairwise(buffer.offsets.tolist()):
            boundaries = [position]
            while position < end:
                position = min(next_end[position], position + self.max_size, end)
                boundaries.append(position)
            yield boundaries


def chunk_documents(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk with its document ``key``, byte range ``[start, end)`` and ``digest``.

    ``again`` is true if the chunk occurred earlier in the same text. Null and empty texts produce no chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buffer in iter_text_buffers(batch["data"]):
                yield _chunk_buffer(buffer, batch["key"], config)

    keyed_df = docs.select(
        document_key(id_column, text_column).alias("key"),
        encode_utf8(text_column).alias("data"),
    )
    key_type = keyed_df.schema["key"].dataType.simpleString()
    return keyed_df.mapInArrow(
        chunk_batches,
        f"key {key_type}, start int, end int, digest binary, again boolean",
    )


def remove_duplicate_chunks(
    docs: DataFrame,
    min_run_bytes: int = 96,
    config: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence ordered by id and then position.

    Only runs of duplicate chunks of at least ``min_run_bytes`` are removed, which preserves common phrases. Adds
    ``removed``, ``kept_bytes`` and ``kept_text`` (see :func:`remove_spans`), overwriting columns with those names.

    Returns one row per input row, so empty input gives empty output. Texts are processed in full regardless of length.
    Null and empty texts are unchanged, and null ids sort last. Rows with the same id, including duplicate rows, are not
    deduplicated against each other.
    """
    # Recomputing the chunks is cheaper than materializing a row for every few dozen bytes.
    chunks_df = chunk_documents(docs, config, id_column, text_column)
    digest_counts_df = chunks_df.groupBy("digest").agg(
        count("*").alias("copies"), F.min("key.id").alias("first_id")
    )
    repeated_digests_df = materialize(digest_counts_df.filter("copies > 1"))
    occurrences_df = Salting.from_sizes(repeated_digests_df, "digest", "copies").join(
        chunks_df, repeated_digests_df.drop("copies"), "digest"
    )
    duplicates_df = occurrences_df.filter(
        col("again") | ~col("key.id").eqNullSafe(col("first_id"))
    )
    return remove_spans(
        docs,
        materialize(duplicates_df.select("key", "start", "end")),
        id_column,
        text_column,
        min_run_bytes,
    )


def _chunk_buffer(
    buffer: TextBuffer, keys: pa.Array, config: ChunkingConfig
) -> pa.RecordBatch:
    data = buffer.data.tobytes()
    starts, digests, first_seen_offsets = [], [], []
    for text_boundaries in config.cuts(buffer):
        text_digests = [
            xxh3_128_digest(data[start:end]) for start, end in pairwise(text_boundaries)
        ]
        first_seen_offsets += map({}.setdefault, text_digests, text_boundaries)
        starts += text_boundaries[:-1]
        digests += text_digests
    boundaries = np.array([*starts, len(data)])
    row_indices = buffer.rows_of(boundaries[:-1])
    return pa.record_batch(
        {
            "key": keys.take(row_indices + buffer.first_row),
            "start": pa.array(
                boundaries[:-1] - buffer.offsets[row_indices], pa.int32()
            ),
            "end": pa.array(boundaries[1:] - buffer.offsets[row_indices], pa.int32()),
            "digest": pa.array(digests, pa.binary()),
            "again": np.array(first_seen_offsets) < boundaries[:-1],
        }
    )
