from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickwake.llm import queries, simhash
from clickwake.llm.xxh64 import hash_ranges
from tests.llm import corpus


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def brute_force_groups(docs) -> list[tuple]:
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in docs]
    fingerprints = {value for _, value in rows}
    components = find_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    rows_with_id = [row for row in rows if row[0] is not None]
    return [
        (
            *row,
            min(
                (
                    other_id
                    for other_id, value in rows_with_id
                    if value in components[row[1]]
                ),
                default=None,
            ),
        )
        for row in rows
    ]


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_hash_ranges_matches_xxhash_for_all_lengths(seed):
    data = Random(seed).randbytes(80)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends, strict=True)
    ]
    assert (
        hash_ranges(np.frombuffer(data, np.uint8), starts, ends, seed).tolist()
        == expected
    )


def test_grid_count_and_resolution_increase_with_corpus_size():
    plans = [
        simhash.choose_grids(num_points, 4, 2) for num_points in (10**5, 10**8, 10**11)
    ]
    assert [len(plan) for plan in plans] == sorted({len(plan) for plan in plans})
    assert len(plans[0]) == 3 and min(len(grid.axes) for grid in plans[-1]) >= 18


@pytest.mark.parametrize(
    ("distance", "segment_bits", "planned_for"),
    [
        (0, 2, 0),
        (1, 8, 0),
        (3, 4, 0),
        (4, 2, 0),
        (7, 2, 0),
        (2, 4, 10**9),
        (4, 2, 10**8),
    ],
)
def test_grid_join_preserves_connected_components(
    spark, tiny_pieces, monkeypatch, distance, segment_bits, planned_for
):
    grids = simhash.choose_grids(planned_for, distance, segment_bits)
    monkeypatch.setattr("clickwake.llm.simhash.choose_grids", lambda *_: grids)
    monkeypatch.setattr("clickwake.llm.simhash.POINTS_PER_BLOCK", 16)
    monkeypatch.setattr("clickwake.llm.simhash._POINTS_PER_SWEEP", 500)
    rng = Random(distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = {
        *centres,
        *(flip_bits(centre, distance + rng.choice((0, 0, 1))) for centre in centres),
    }
    fingerprints |= {flip_bits(centres[2], rng.randint(1, 4)) for _ in range(150)}
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_spanning_edges(
            signed_df, distance, segment_bits
        ).collect()
    ]
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_edge_case_rows_and_near_duplicates(spark, tiny_pieces):
    text = corpus.generate_prose(3000, 1)
    variants = [
        text,
        text.replace(" ", "\t ").replace("k", "K"),
        "Hm " + text,
        text[:-20],
        "a b",
        "A  B",
        "b a",
    ]
    rows = corpus.make_edge_case_documents() + corpus.make_numbered_documents(
        variants + [corpus.generate_prose(120, 1009)] * 9
    )
    docs = corpus.documents(
        spark, rows, [*corpus.COLLIDING_COLUMN_NAMES, "fingerprint", "component_id"]
    )
    expected = brute_force_groups(rows)
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in simhash.find_near_duplicate_groups(
            docs
        ).collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert [
        component_id for doc_id, _, component_id in expected if doc_id in range(7)
    ] == [0, 0, 0, 0, 4, 4, 6]

    deduped = simhash.drop_near_duplicates(docs)
    expected_ids = [-5, 0, 4, 6, 7, 1003, 1004, 1005, 1006, 1007, 1007, None, 2**63 - 1]
    assert corpus.to_multiset(deduped, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert deduped.columns == docs.columns and corpus.preserves_colliding_columns(
        deduped
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(corpus.documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, data_dirs):
    expected = brute_force_groups(corpus.read_sample_documents(data_dirs["sf0.01"]))
    actual = corpus.to_multiset(queries.simhash_groups(spark, data_dirs["sf0.01"]))
    assert actual == Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
