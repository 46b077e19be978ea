"""Pack documents into training sequences using conflict-constrained best-fit decreasing.

Based on Ding et al., "Fewer truncations improve language modeling", 2024: only documents longer than a sequence are
split, and each chunk goes into the fullest sequence that has room. Two constraints are added here. A sequence never
holds two members of one duplicate cluster, which would teach a model to copy, and it mixes a limited number of sources.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    nvl2,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from clickwake.llm.rows import WORD_PATTERN, document_key, word_count
from clickwake.sources.scratch import materialize

# Maximum number of copies of a duplicate row that one task numbers.
_COPIES_PER_RUN = 4096


@dataclass(slots=True)
class Bin:
    """A sequence being filled, with bitmasks of the sources and duplicate clusters it contains."""

    sources: int = 0
    clusters: int = 0


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of ``capacity`` tokens from at most ``max_sources`` sources, optionally repeating a source."""

    capacity: int = 2048
    max_sources: int = 4
    repeat_sources: bool = True

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError(
                "a sequence needs room for at least one token and one source"
            )

    def accepts(self, candidate: Bin, source_bit: int, cluster_bit: int) -> bool:
        """Return whether a chunk with this source and cluster can be added to the bin."""
        if candidate.clusters & cluster_bit:
            return False
        if candidate.sources & source_bit:
            return self.repeat_sources
        return candidate.sources.bit_count() < self.max_sources

    def place(
        self, chunks: Iterable[tuple[int, int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield the best-fit bin and offset for each ``(size, source id, cluster id)``. Ties go to the oldest bin."""
        bins: list[Bin] = []
        by_residual: list[tuple[int, int]] = []
        prev_chunk, best_fit = None, (0, 0)
        for chunk in chunks:
            size = chunk[0]
            source_bit = 1 << chunk[1]
            cluster_bit = 1 << chunk[2]
            # Any bin that rejected or received a chunk rejects its duplicates, so resume the search where it stopped.
            index = bisect_left(
                by_residual, best_fit if chunk == prev_chunk else (size, 0)
            )
            while index < len(by_residual) and not self.accepts(
                bins[by_residual[index][1]], source_bit, cluster_bit
            ):
                index += 1
            if index == len(by_residual):
                by_residual.append((self.capacity, len(bins)))
                bins.append(Bin())
            prev_chunk = chunk
            best_fit = by_residual.pop(index)
            residual, bin_id = best_fit
            bins[bin_id].sources |= source_bit
            bins[bin_id].clusters |= cluster_bit
            if residual > size:
                insort(by_residual, (residual - size, bin_id))
            yield bin_id, self.capacity - residual


def pack_documents(
    docs: DataFrame,
    packer: SequencePacker = SequencePacker(),
    size: Column | None = None,
    cluster: Column | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    pieces_per_pool: int = 8192,
) -> DataFrame:
    """Assign every token of every row to a sequence. Returns one row per chunk, with these columns:

    ``key`` (the :func:`document_key`), ``copy`` (0-based among duplicate rows), ``source``, ``cluster``, ``start`` and
    ``n_tokens`` (the chunk's span in its document), ``sequence_id`` and ``offset`` (its position in the sequence).

    ``size`` defaults to the word count and ``cluster`` to a hash of the text, which is also the fallback for a null
    cluster. Chunks are hash-partitioned, without grouping by source or cluster, into pools of about ``pieces_per_pool``
    that are packed independently. The same hash breaks ties, so the result is deterministic.

    Null is treated as a regular source, and ids may be null. A row without tokens becomes one empty chunk with a null
    sequence. Other columns are ignored, whatever their names. Empty input produces empty output.
    """
    text_hash = xxhash64(text)
    doc_metadata = docs.select(
        document_key(id_column, text).alias("key"),
        col(source).alias("source"),
        (
            text_hash
            if cluster is None
            else nvl2(cluster, xxhash64(cluster), text_hash)
        ).alias("cluster"),
        greatest(
            (word_count(text) if size is None else size).cast("long"), lit(0)
        ).alias("size"),
    )
    chunks = materialize(_cut(_with_copy_index(doc_metadata), packer.capacity))
    non_empty = chunks.filter("n_tokens > 0")
    num_pools = max(1, ceil(non_empty.count() / pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = _sort_by_packing_priority(pool)
        sizes = pool["n_tokens"].to_pylist()
        placements = packer.place(
            zip(
                sizes,
                _dictionary_encode(pool["source"]),
                _dictionary_encode(pool["cluster"]),
                strict=True,
            )
        )
        bins, offsets = np.array(list(placements), np.int64).T
        packed = pool.append_column(
            "sequence_id", [bins * num_pools + pool["pool"].to_numpy()]
        )
        return packed.append_column("offset", [offsets]).drop(["shuffled", "pool"])

    null_long = lit(None).cast("long")
    empty = chunks.filter("n_tokens = 0").withColumns(
        {"sequence_id": null_long, "offset": null_long}
    )
    chunk_hash = xxhash64(*chunks.columns)
    pooled = non_empty.withColumns(
        {"shuffled": chunk_hash, "pool": pmod(chunk_hash, lit(num_pools))}
    )
    return (
        pooled.groupBy("pool").applyInArrow(pack_pool, empty.schema).unionByName(empty)
    )


def build_sequence_texts(
    docs: DataFrame,
    placements: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build one ``(sequence_id, n_tokens, pieces)`` row per sequence from documents packed by word count.

    ``pieces`` lists the chunks in order, each with its ``offset``, ``id``, ``copy``, ``start`` and ``text``. A chunk's
    text runs from its first word up to the document's next chunk, so whitespace between words is preserved.
    """
    non_empty = placements.filter("n_tokens > 0")
    spans = non_empty.groupBy("key").agg(
        collect_set(struct("start", "n_tokens")).alias("cuts")
    )
    texts = docs.select(
        document_key(id_column, text).alias("key"), col(text).alias("text")
    ).distinct()
    words = explode(
        array(regexp_extract_all("text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0))
    )

    def with_chunk_text(span: Column) -> Column:
        chunk_words = F.slice(
            "words", (span["start"] + 1).cast("int"), span["n_tokens"].cast("int")
        )
        return span.withField("text", array_join(chunk_words, ""))

    tokenized = texts.join(spans, "key").select("key", "cuts", words.alias("words"))
    chunk_texts = tokenized.select("key", inline(transform("cuts", with_chunk_text)))
    chunk = struct("offset", "key.id", "copy", "start", "text")
    sequences = non_empty.join(chunk_texts, ["key", "start", "n_tokens"]).groupBy(
        "sequence_id"
    )
    return sequences.agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )


def _with_copy_index(df: DataFrame) -> DataFrame:
    """Number duplicate rows by counting and then exploding them, so that no single task has to hold them all."""
    counted = df.groupBy(*df.columns).agg((count("*") - 1).alias("last"))
    batches = counted.withColumn(
        "first", explode(sequence(lit(0), "last", lit(_COPIES_PER_RUN)))
    )
    copy_indexes = sequence("first", least("last", col("first") + _COPIES_PER_RUN - 1))
    return batches.repartition("key", "first").select(
        *df.columns, explode(copy_indexes).alias("copy")
    )


def _cut(df: DataFrame, capacity: int) -> DataFrame:
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    length = least(col("size") - col("start"), lit(capacity)).alias("n_tokens")
    return df.withColumn("start", explode(starts)).select(
        "key", "copy", "source", "cluster", "start", length
    )


def _sort_by_packing_priority(pool: pa.Table) -> pa.Table:
    """Sort chunks by token count times cluster size, descending.

    Each cluster member needs its own bin, which later chunks can then fill.
    """
    clusters = _dictionary_encode(pool["cluster"])
    priority = pool["n_tokens"].to_numpy() * np.bincount(clusters)[clusters]
    sort_keys = [
        (name, "descending") for name in ("demand", "cluster", "source", "shuffled")
    ]
    return pool.append_column("demand", [priority]).sort_by(sort_keys).drop(["demand"])


def _dictionary_encode(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value, including null, as a small integer."""
    return values.combine_chunks().dictionary_encode("encode").indices.to_pylist()
