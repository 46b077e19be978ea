"""Near-duplicate detection with SimHash, using a grid range join on the bit counts of fingerprint segments.

Counting the set bits in each segment maps a fingerprint to a point on an integer grid. Flipping a bit moves the point
one step, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming distance.

A radius search over all dimensions would probe too many cells, so the axes are split across a few lower-dimensional
grids. Points within the maximum distance are at most one step apart in at least one grid. In each grid, a point is
assigned to its home cell and probes the cells one step below. Candidate pairs that share a cell are filtered by full
Manhattan distance, then verified by exact Hamming distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickwake.llm.rows import nested_literal, document_key, pack_row_struct
from clickwake.llm.slabs import TextBuffer, per_text, concat_ranges, rebatch_by_key
from clickwake.llm.xxh64 import hash_ranges
from clickwake.operators.components import connected_components
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize

HASH_SEED = 42

# Larger cells are split into blocks of about this many points, and each pair of blocks is searched independently.
POINTS_PER_BLOCK = 1024

# Approximate cost of shuffling and sorting one row, in comparisons, and the maximum number of grids per point.
COMPARISONS_PER_ROW = 500
MAX_GRIDS = 2000

_POINTS_PER_SWEEP = 1 << 16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class Grid:
    """A grid of unit cells over a subset of the axes. With ``has_visits``, points also probe cells one step below."""

    axes: Sequence[int]
    has_visits: bool

    @property
    def cells_per_point(self) -> int:
        """The maximum number of cells a point is assigned to."""
        return 1 + self.has_visits * len(self.axes)


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return per_text(
        lambda buffer: _compute_fingerprints(buffer, shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    id in the connected component. Texts without words are linked like any other. Duplicate rows are preserved. Rows
    with null ids are linked too, but ``component_id`` is null only if all ids in the component are. Other columns are
    ignored, regardless of name. Empty input produces empty output.
    """
    fingerprints, representatives = _find_component_representatives(
        docs, shingle_words, max_distance, id_column, text
    )
    joined = Salting.from_sizes(representatives, "fingerprint", "copies").join(
        fingerprints, representatives, "fingerprint"
    )
    return joined.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content hashes.
    """
    _, representatives = _find_component_representatives(
        docs, shingle_words, max_distance, id_column, text
    )
    keys_to_keep = representatives.filter("leads").select(col("leader").alias("key"))
    # Identical key types and an inner join let the join reuse the window's shuffle of the texts.
    packed = pack_row_struct(
        docs,
        key=document_key(id_column, text).cast(keys_to_keep.schema["key"].dataType),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        packed.withColumn("turn", row_number)
        .filter("turn = 1")
        .join(keys_to_keep, "key")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, segment_bits: int = 2
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all pairs within ``max_distance``.

    Values in the ``fingerprint`` column must be distinct. Each task reduces its edges to a spanning forest, so a dense
    cluster never emits all its pairs. Narrow segments preserve the most fingerprint information and therefore produce
    the fewest false-positive candidates per cell.
    """
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < 64:
        raise ValueError("need segments of 2, 4 or 8 bits and a distance from 0 to 63")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _POINTS_PER_SWEEP):
            yield _build_spanning_forest(batch, max_distance)

    points = materialize(
        fingerprints.select(
            "fingerprint",
            _encode_segment_counts(col("fingerprint"), segment_bits).alias("point"),
        )
    )
    tiles = _assign_tiles(
        _assign_grid_cells(
            points,
            choose_grids(points.count(), max_distance, segment_bits),
            segment_bits,
        )
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "visits")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def choose_grids(num_points: int, max_distance: int, segment_bits: int) -> list[Grid]:
    """Choose the grids with the lowest expected cost such that any two points within ``max_distance`` share a cell.

    Separating two points takes two steps in a grid with probing and one in a grid without, so a few disjoint grids are
    enough to require ``max_distance + 1`` steps. If their cells would be too large, points are replicated more in
    exchange for finer cells: the axes are split into many groups, with one grid for each way to omit ``max_distance``
    of them.
    """
    num_axes = 64 // segment_bits

    def split_axes(weights: Sequence[int]) -> list[range]:
        return [
            range(*bounds)
            for bounds in pairwise(
                round(num_axes * end / sum(weights))
                for end in [0, *accumulate(weights)]
            )
        ]

    def estimate_cost(grids: Sequence[Grid]) -> float:
        collision_probability = comb(2 * segment_bits, segment_bits) / 4**segment_bits
        return sum(
            grid.cells_per_point
            * (
                COMPARISONS_PER_ROW
                + num_points * collision_probability ** len(grid.axes)
            )
            for grid in grids
        )

    num_probing, num_exact = divmod(max_distance + 1, 2)
    plans = [
        [
            Grid(axes, i < num_probing)
            for i, axes in enumerate(split_axes([3] * num_probing + [2] * num_exact))
        ]
    ]
    for num_groups in range(max_distance + 1, num_axes + 1):
        if (
            sum(grid.cells_per_point for grid in plans[0])
            < comb(num_groups, max_distance)
            <= MAX_GRIDS
        ):
            subsets = combinations(
                split_axes([1] * num_groups), num_groups - max_distance
            )
            plans.append(
                [
                    Grid([axis for group in subset for axis in group], False)
                    for subset in subsets
                ]
            )
    return min(plans, key=estimate_cost)


def _compute_fingerprints(buffer: TextBuffer, shingle_words: int) -> pa.Array:
    in_word = buffer.in_word()
    starts, ends = buffer.runs(in_word)
    lowercased = buffer.data | buffer.between("A", "Z").view(np.uint8) << 5
    lengths = ends - starts
    normalized = np.insert(lowercased[in_word], np.cumsum(lengths), ord(" "))
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))

    word_counts = buffer.count(starts)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    start_words = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
    end_words = start_words + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    hashes = hash_ranges(
        normalized, offsets[start_words], offsets[end_words] - 1, HASH_SEED
    ).astype("<u8", copy=False)

    bins = np.repeat(np.arange(len(buffer)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bins + byte, minlength=len(buffer) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_component_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and, per distinct fingerprint, the key of its component's representative row."""
    key = document_key(id_column, text).alias("key")
    fingerprints = materialize(
        docs.select(key, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    min_key = F.min(struct(isnull("key.id").alias("nameless"), "key"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            min_key.alias("first"), F.count("*").alias("copies")
        )
    )

    labels = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "label"
    )
    labelled = materialize(
        distinct.join(labels, "fingerprint").select("fingerprint", "label", "first")
    )
    components = materialize(
        labelled.groupBy("label").agg(
            F.min("first").alias("least"), F.count("*").alias("members")
        )
    )
    component_keys = (
        Salting.from_sizes(components, "label", "members")
        .join(labelled, components, "label")
        .select("fingerprint", "least")
    )
    representative = coalesce("least", "first")
    representatives = distinct.join(component_keys, "fingerprint", "left").select(
        "fingerprint",
        "copies",
        representative["key"].alias("leader"),
        (representative == col("first")).alias("leads"),
    )
    return fingerprints, materialize(representatives)


def _encode_segment_counts(fingerprints: Column, segment_bits: int) -> Column:
    """Pack the unary-encoded segment bit counts into one integer, so Hamming distance equals Manhattan distance."""

    def encode_segment(shift: int) -> Column:
        count = bit_count(
            shiftrightunsigned(fingerprints, shift).bitwiseAND(2**segment_bits - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), count) - 1, shift
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, 64, segment_bits)),
    )


def _assign_grid_cells(
    points: DataFrame, grids: Sequence[Grid], segment_bits: int
) -> DataFrame:
    """Assign each point to its home ``cell`` in every grid, and add probe rows (``visits``) one step below it."""

    def build_mask(axes: Sequence[int]) -> int:
        bits = sum((2**segment_bits - 1) << axis * segment_bits for axis in axes)
        return bits - (bits >> 63 << 64)

    cell_masks = [
        {"grid": grid_id, "axes": build_mask(grid.axes), "axis": probe_mask}
        for grid_id, grid in enumerate(grids)
        for probe_mask in (
            0,
            *(build_mask([axis]) for axis in grid.axes if grid.has_visits),
        )
    ]
    exploded = points.select(
        "*",
        inline(
            nested_literal(
                cell_masks, "array<struct<grid: int, axes: long, axis: long>>"
            )
        ),
    )
    unary_count = col("point").bitwiseAND(col("axis"))
    top_bit = unary_count.bitwiseAND(bitwise_not(shiftrightunsigned(unary_count, 1)))
    cell = xxhash64("grid", col("point").bitwiseXOR(top_bit).bitwiseAND(col("axes")))
    is_probe = col("axis") != 0
    in_bounds = exploded.filter(~is_probe | (unary_count != 0))
    return in_bounds.select(
        "fingerprint", "point", cell.alias("cell"), is_probe.alias("visits")
    )


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Split cells into tiles of bounded size, such that any two points in a cell share a ``tile``."""
    cell_sizes = cells.groupBy("cell").agg(F.count("*").alias("members"))
    skewed_cells = materialize(cell_sizes.filter(col("members") > POINTS_PER_BLOCK))
    with_sizes = Salting.from_sizes(skewed_cells, "cell", "members").join(
        cells, skewed_cells, "cell", "left"
    )
    num_blocks = coalesce(ceil(col("members") / POINTS_PER_BLOCK), lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    block_pairs = with_sizes.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    tile = xxhash64("cell", least(block_id, "other"), greatest(block_id, "other"))
    return block_pairs.select(tile.alias("tile"), "visits", "point", "fingerprint")


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest by comparing each home-cell row with all later rows in its tile. Probe rows sort last."""
    tiles = batch["tile"].to_numpy()
    points, fingerprints = (
        batch[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    tile_ends = np.searchsorted(tiles, tiles, "right")
    distinct, nodes = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(distinct))
    left = right = np.flatnonzero(~batch["visits"].to_numpy(zero_copy_only=False))
    while left.size:
        has_next = right + 1 < tile_ends[left]
        left, right = left[has_next], right[has_next] + 1
        candidates = np.flatnonzero(
            np.bitwise_count(points[left] ^ points[right]) <= max_distance
        )
        matches = candidates[
            np.bitwise_count(
                fingerprints[left[candidates]] ^ fingerprints[right[candidates]]
            )
            <= max_distance
        ]
        roots = _union_components(roots, nodes[left[matches]], nodes[right[matches]])
    children = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": distinct[children], "b": distinct[roots[children]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``(a, b)`` pair and return every node's root, the smallest node in its component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
