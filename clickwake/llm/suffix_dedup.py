"""Exact substring deduplication with suffix arrays.

Following Lee et al., "Deduplicating training data makes language models better", 2022, a substring of ``min_length``
bytes (a *window*) is a duplicate if its suffix shares a prefix of that length with a neighbour in the suffix array.
A single array over the corpus would shuffle many times the corpus size, so the suffixes are instead partitioned such
that identical windows are always co-located:

1. A window's *anchor* is its minimizer: the short substring with the smallest hash. Identical windows have identical
   anchors. Consecutive windows that share an anchor form a *segment*.
2. A segment with a unique anchor cannot contain a duplicate. Identical segments are shuffled once, with their count.
3. When too many distinct segments share an anchor, they are split into subsegments, which are partitioned by all the
   bytes that their windows have in common. This bounds the size of the groups that a task receives.
4. Each task sorts the suffixes of its segments bucket by bucket (:mod:`difference_cover`) and compares neighbours.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    md5,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh32_intdigest

from clickwake.llm.difference_cover import SuffixSorter
from clickwake.llm.rows import document_key, encode_utf8
from clickwake.llm.slabs import (
    TextBuffer,
    concat_ranges,
    iter_text_buffers,
    rebatch_by_key,
)
from clickwake.llm.spans import remove_spans
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize

# Approximate number of segments per suffix array.
STRETCHES_PER_ARRAY = 1024

# If more segments than this must be sorted together, they are split into subsegments.
MAX_GROUP = 128

# Windows per subsegment at each split level. At width 1, a group holds only identical segments, which are deduplicated.
SUBSEGMENT_WIDTHS = (16, 1)

_BYTE_HASHES = np.array(
    [xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never span
    documents. Adds ``removed``, ``kept_bytes`` and ``kept_text`` (see :func:`remove_spans`), replacing input columns
    of those names.

    Every row is returned once, whether its id is null, duplicated or unique, and texts are never truncated on read.
    Duplicate rows count as occurrences of each other. Nothing is removed from null, empty or short texts. Empty input
    produces empty output.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("key"),
        encode_utf8(text_column).alias("data"),
    )
    occurrences = _filter_shared_cores(
        materialize(_locate_segments(keyed_docs, min_length)).withColumn(
            "copies", lit(1)
        )
    )
    duplicate_ranges = _find_duplicate_ranges(
        _deduplicate_segments(keyed_docs, occurrences), min_length, SUBSEGMENT_WIDTHS
    )
    return remove_spans(
        docs,
        _map_ranges_to_occurrences(duplicate_ranges, occurrences),
        id_column,
        text_column,
    )


def _locate_segments(keyed_docs: DataFrame, window_size: int) -> DataFrame:
    """Return each segment's location and hashes of its bytes (``digest``) and its windows' common anchor (``core``)."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buffer in iter_text_buffers(batch["data"]):
                if len(buffer.data) >= window_size:
                    yield _extract_segments(buffer, batch["key"], window_size)

    key_type = keyed_docs.schema["key"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        segment_batches,
        f"key {key_type}, offset int, size int, anchor int, core long, digest binary",
    )


def _extract_segments(
    buffer: TextBuffer, keys: pa.Array, window_size: int
) -> pa.RecordBatch:
    anchor_size = 1 << (window_size // 4).bit_length() - 1
    anchors = _find_window_minimizers(buffer.data, window_size, anchor_size)
    starts = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
        buffer.offsets[buffer.offsets < len(anchors)],
    )
    rows = buffer.rows_of(starts)
    ends = np.minimum(
        np.append(starts[1:], len(anchors)) + window_size - 1, buffer.offsets[rows + 1]
    )
    has_full_window = ends - starts >= window_size
    starts, ends, rows = (
        starts[has_full_window],
        ends[has_full_window],
        rows[has_full_window],
    )
    data = buffer.data.tobytes()
    segment_bytes = (
        data[start:end]
        for start, end in zip(memoryview(starts), memoryview(ends), strict=True)
    )
    digests = pa.array(map(xxh3_128_digest, segment_bytes), pa.binary())
    keep_mask = _prune_periodic_segments(digests, rows, starts // window_size)
    starts, ends, rows = starts[keep_mask], ends[keep_mask], rows[keep_mask]
    core_hashes = [
        xxh3_64_intdigest(data[anchor : anchor + anchor_size])
        for anchor in anchors[starts].tolist()
    ]
    return pa.record_batch(
        {
            "key": keys.take(rows + buffer.first_row),
            "offset": pa.array(starts - buffer.offsets[rows], pa.int32()),
            "size": pa.array(ends - starts, pa.int32()),
            "anchor": pa.array(anchors[starts] - starts, pa.int32()),
            "core": np.array(core_hashes, np.uint64).view(np.int64),
            "digest": digests.filter(keep_mask),
        }
    )


def _prune_periodic_segments(
    digests: pa.Array, rows: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps the first, the last and one per region of each run of identical segments.

    Periodic text repeats a segment every few bytes, and this subset is enough to cover the whole run.
    """
    matches_next = pc.equal(digests[1:], digests[:-1]).to_numpy(False) & (
        rows[1:] == rows[:-1]
    )
    keep_mask = np.ones(len(rows), bool)
    keep_mask[1:-1] = ~(matches_next[:-1] & matches_next[1:]) | (
        regions[1:-1] != regions[:-2]
    )
    return keep_mask


def _find_window_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the position of each window's leftmost minimum hash. Hashes and minima are computed by span doubling."""
    hashes, span = _BYTE_HASHES.take(data), 1
    while span < anchor_size:
        hashes = hashes[:-span] * (_BYTE_HASHES[span.bit_length()] | 1) + hashes[span:]
        span *= 2
    minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while step := min(span, window_size - anchor_size + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)


def _filter_shared_cores(occurrences: DataFrame) -> DataFrame:
    """Keep the segment occurrences whose core appears more than once.

    Windows within one occurrence cannot duplicate each other, because their anchor offsets differ.
    """
    shared_cores = materialize(
        occurrences.groupBy("core")
        .agg(F.sum("copies").alias("uses"))
        .filter("uses > 1")
    )
    return materialize(
        Salting.from_sizes(shared_cores, "core", "uses").join(
            occurrences, shared_cores.select("core"), "core"
        )
    )


def _deduplicate_segments(keyed_docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment with its number of ``copies`` and its ``data``, read from one source document."""

    @arrow_udf("array<binary>")
    def extract_slices(texts: pa.Array, offsets: pa.Array, sizes: pa.Array) -> pa.Array:
        def slice_text(
            data: bytes, offsets: list[int], sizes: list[int]
        ) -> list[bytes]:
            return [
                data[offset : offset + size]
                for offset, size in zip(offsets, sizes, strict=True)
            ]

        rows = map(
            slice_text,
            (text.as_py() for text in texts),
            offsets.to_pylist(),
            sizes.to_pylist(),
        )
        return pa.array(rows, pa.list_(pa.binary()))

    distinct_segments = occurrences.groupBy("digest", "core", "anchor", "size").agg(
        count("*").alias("copies"), F.min(struct("key", "offset")).alias("first")
    )
    segments_by_doc = distinct_segments.groupBy(col("first.key").alias("key")).agg(
        collect_list(
            struct("digest", "core", "anchor", "copies", "size", "first.offset")
        ).alias("stretch")
    )
    sliced = keyed_docs.join(segments_by_doc, "key").select(
        "stretch",
        extract_slices("data", "stretch.offset", "stretch.size").alias("data"),
    )
    segments = sliced.select(inline(arrays_zip("stretch", "data")))
    return materialize(
        segments.select(
            "stretch.digest", "stretch.core", "stretch.anchor", "stretch.copies", "data"
        )
    )


def _find_duplicate_ranges(
    segments: DataFrame, window_size: int, widths: Sequence[int]
) -> DataFrame:
    """Return the ``(digest, start, end)`` ranges covered by duplicate windows in the given distinct segments.

    All widths are sorted in one stage. Subsegments overlap and so compress well: in a separate stage, Spark would
    underestimate their cost and assign them to a few long-running tasks.
    """
    balanced_segments, splits = _split_skewed_buckets(segments, window_size, widths)
    ranges_by_depth = materialize(_sort_and_compare(balanced_segments, window_size))
    ranges = ranges_by_depth.filter(col("depth") == len(splits)).drop("depth")
    for depth in reversed(range(len(splits))):
        ranges = (
            ranges_by_depth.filter(col("depth") == depth)
            .drop("depth")
            .unionByName(_map_ranges_to_parent_segments(ranges, splits[depth]))
        )
    return ranges


def _split_skewed_buckets(
    segments: DataFrame, window_size: int, widths: Sequence[int]
) -> tuple[DataFrame, list[DataFrame]]:
    """Split the segments of oversized groups into subsegments.

    Returns the segments to sort, each with its split ``depth``, and the subsegment occurrences from each split.
    """
    segments_by_depth, splits = [], []
    for width in widths:
        group_sizes = segments.groupBy("core").agg(count("*").alias("members"))
        hot_cores = materialize(group_sizes.filter(col("members") > MAX_GROUP))
        if hot_cores.isEmpty():
            break
        flagged = Salting.from_sizes(hot_cores, "core", "members").join(
            segments, hot_cores, "core", "left"
        )
        segments_by_depth.append(flagged.filter("members IS NULL").drop("members"))
        occurrences = _filter_shared_cores(
            _locate_subsegments(
                flagged.filter("members IS NOT NULL"), window_size, width
            )
        )
        splits.append(occurrences)
        segments = materialize(
            occurrences.groupBy("digest", "core", "anchor", "data").agg(
                F.sum("copies").alias("copies")
            )
        )
    segments_by_depth.append(segments)
    with_depth = (
        df.withColumn("depth", lit(depth)) for depth, df in enumerate(segments_by_depth)
    )
    return reduce(DataFrame.unionByName, with_depth), splits


def _locate_subsegments(segments: DataFrame, window_size: int, width: int) -> DataFrame:
    """Return subsegment occurrences, splitting each segment every ``width`` windows backwards from its anchor."""
    last_window = length("data") - window_size
    last_core_start = (
        col("anchor") - floor((col("anchor") - last_window) / width).cast("int") * width
    )
    subsegments = segments.withColumn(
        "core_start", explode(sequence(last_core_start, lit(0), lit(-width)))
    )
    offset = greatest(col("core_start") - width + 1, lit(0))
    data = substring(
        "data", offset + 1, least("core_start", last_window) - offset + window_size
    )
    return subsegments.select(
        col("digest").alias("key"),
        length("data").alias("uncut_size"),
        offset.alias("offset"),
        (col("anchor") - offset).alias("anchor"),
        xxhash64(
            substring("data", col("core_start") + 1, lit(window_size - width + 1))
        ).alias("core"),
        unhex(md5(data)).alias("digest"),
        data.alias("data"),
        "copies",
    )


def _map_ranges_to_parent_segments(
    ranges: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Map ranges within subsegments back to their parent segments.

    A segment with multiple copies is duplicated in full. It gets a single range, because each of its ranges later
    fans out to every copy.
    """
    single_copy_ranges = materialize(
        _map_ranges_to_occurrences(ranges, occurrences.filter("copies = 1"))
    )
    duplicated = occurrences.filter("copies > 1 AND offset = 0")
    full_ranges = duplicated.select(
        "key", lit(0).alias("start"), col("uncut_size").alias("end")
    )
    return single_copy_ranges.unionByName(full_ranges).withColumnRenamed(
        "key", "digest"
    )


def _map_ranges_to_occurrences(ranges: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Map segment-relative ranges to every occurrence of those segments."""
    joined = Salting.measure(occurrences, "digest").join(
        occurrences.select("digest", "key", "offset"), ranges, "digest"
    )
    return joined.select(
        "key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _sort_and_compare(segments: DataFrame, window_size: int) -> DataFrame:
    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "core", STRETCHES_PER_ARRAY):
            yield _find_duplicate_ranges_in_batch(batch, window_size)

    partitioned = segments.select(
        "core", "depth", "digest", "copies", "data"
    ).repartition("core")
    return partitioned.sortWithinPartitions("core").mapInArrow(
        compare_suffixes, "depth int, digest binary, start int, end int"
    )


def _find_duplicate_ranges_in_batch(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    segment_bytes = segments["data"].to_pylist()
    buffer = TextBuffer(
        0,
        np.frombuffer(b"".join(segment_bytes), np.uint8),
        np.cumsum([0, *map(len, segment_bytes)]),
    )
    window_counts = np.diff(buffer.offsets) - window_size + 1
    suffixes = concat_ranges(buffer.offsets[:-1], window_counts)
    is_duplicate = np.zeros(len(buffer.data), bool)
    is_duplicate[suffixes] = np.repeat(segments["copies"].to_numpy() > 1, window_counts)
    for bucket in SuffixSorter(buffer.data).sorted_buckets(suffixes):
        matches = _find_adjacent_suffix_matches(buffer.data, bucket, window_size)
        is_duplicate[bucket[matches]] = is_duplicate[bucket[matches + 1]] = True
    starts, ends = buffer.runs(is_duplicate)
    rows = buffer.rows_of(starts)
    return pa.record_batch(
        {
            "depth": segments["depth"].take(rows),
            "digest": segments["digest"].take(rows),
            "start": pa.array(starts - buffer.offsets[rows], pa.int32()),
            "end": pa.array(ends + window_size - 1 - buffer.offsets[rows], pa.int32()),
        }
    )


def _find_adjacent_suffix_matches(
    data: np.ndarray, suffixes: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the indices in a sorted bucket whose suffix shares its first ``window_size`` bytes with the next one."""
    num_windows = len(data) - window_size + 1
    full_words = np.ndarray(
        (num_windows, window_size // 8), np.uint64, data, strides=(1, 8)
    )
    last_words = np.ndarray(
        num_windows, np.uint64, data, offset=window_size - 8, strides=(1,)
    )[suffixes]
    candidates = np.flatnonzero(last_words[1:] == last_words[:-1])
    return candidates[
        (full_words[suffixes[candidates]] == full_words[suffixes[candidates + 1]]).all(
            axis=1
        )
    ]
