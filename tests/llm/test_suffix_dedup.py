import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwake.llm import queries
from clickwake.llm.difference_cover import COVER, PERIOD, SuffixSorter
from clickwake.llm.spans import remove_spans
from clickwake.llm.suffix_dedup import remove_duplicate_substrings
from clickwake.sources.scratch import materialize
from tests.llm import corpus


def brute_force_dedup(docs, min_length: int) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and remaining bytes of each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in docs]
    substring_counts = Counter(
        data[start : start + min_length]
        for _, data in texts
        for start in range(len(data) - min_length + 1)
    )
    results = []
    for doc_id, data in texts:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results.append(
            (doc_id, len(data), removed_spans, bytes(compress(data, keep_mask)))
        )
    return results


def check_against_brute_force(deduped, rows, min_length: int) -> None:
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept_bytes)
        for row in deduped.collect()
    )
    assert actual == Counter(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in brute_force_dedup(rows, min_length)
    )


def make_near_duplicates() -> list[str]:
    """Return 5 exact copies of a synthetic passage and 40 variants with one character changed."""
    passage = corpus.generate_prose(80, 5)[:200]
    return [passage] * 5 + [
        f"{passage[:offset]}#{passage[offset + 1 :]}" for offset in range(0, 200, 5)
    ]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcde"]),
            st.integers(1, 150),
        ),
        max_size=6,
    )
)
def test_concatenated_buckets_form_suffix_array(repetitions):
    text = b"".join(pattern * count for pattern, count in repetitions) * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_min_duplicate_length_is_inclusive(spark):
    passage, other = (
        "".join(Random(seed).choices("abcdefgh", k=400)) for seed in (1, 2)
    )
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{other[:399]}6",
        f"7{other[:399]}8",
        passage[:200],
        passage[200:],
    ]
    deduped = remove_duplicate_substrings(
        corpus.documents(spark, corpus.make_numbered_documents(texts)).coalesce(1)
    )
    assert [row.kept_text for row in deduped.orderBy("doc_id").collect()] == [
        "12",
        "34",
        *texts[2:],
    ]


@pytest.mark.parametrize("length", [8, 21])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = Random(length)
    rows = corpus.make_numbered_documents(
        "".join(rng.choices("aé", k=rng.randrange(4 * length)))
        for _ in range(3 * length)
    )
    check_against_brute_force(
        remove_duplicate_substrings(corpus.documents(spark, rows), length), rows, length
    )


def test_narrowing_skewed_anchors_finds_all_duplicates(spark, tiny_pieces, monkeypatch):
    monkeypatch.setattr("clickwake.llm.suffix_dedup.STRETCHES_PER_ARRAY", 3)
    monkeypatch.setattr("clickwake.llm.suffix_dedup.MAX_GROUP", 3)
    rng = Random(7)

    def generate_noise() -> str:
        return "".join(rng.choices("xyz", k=rng.randrange(40)))

    passages = [corpus.generate_prose(40, 1)[:size] for size in (50, 90, 97, 140)]
    rows = corpus.make_numbered_documents(
        generate_noise() + rng.choice(passages) + generate_noise() for _ in range(120)
    )
    check_against_brute_force(
        remove_duplicate_substrings(corpus.documents(spark, rows), 100), rows, 100
    )


def test_segments_of_all_widths_use_single_sort_stage(spark, monkeypatch, capsys):
    monkeypatch.setattr("clickwake.llm.suffix_dedup.MAX_GROUP", 3)
    monkeypatch.setattr(
        "clickwake.llm.suffix_dedup.materialize",
        materialize_spy := Mock(wraps=materialize),
    )
    remove_duplicate_substrings(
        corpus.documents(spark, corpus.make_numbered_documents(make_near_duplicates())),
        100,
    )
    for call in materialize_spy.call_args_list:
        call.args[0].explain()
    assert capsys.readouterr().out.count("MapInArrow compare") == 1


def test_narrowing_does_not_increase_span_count_for_exact_duplicates(
    spark, monkeypatch
):
    docs = corpus.documents(
        spark, corpus.make_numbered_documents(make_near_duplicates())
    )
    monkeypatch.setattr(
        "clickwake.llm.suffix_dedup.remove_spans",
        remove_spans_spy := Mock(wraps=remove_spans),
    )
    remove_duplicate_substrings(docs, 100)
    monkeypatch.setattr("clickwake.llm.suffix_dedup.MAX_GROUP", 3)
    remove_duplicate_substrings(docs, 100)
    baseline_count, narrowed_count = (
        call.args[1].filter("key.id < 5").count()
        for call in remove_spans_spy.call_args_list
    )
    assert 0 < narrowed_count <= baseline_count


def test_edge_case_rows_with_skewed_anchors(spark, tiny_pieces, monkeypatch):
    monkeypatch.setattr("clickwake.llm.suffix_dedup.MAX_GROUP", 3)
    rows = corpus.make_numbered_documents([*make_near_duplicates(), None, "", "short"])
    rows += [
        rows[7],
        rows[7],
        (None, *rows[20][1:]),
        (None, *rows[30][1:]),
        (rows[9][0], *rows[40][1:]),
    ]
    check_against_brute_force(
        remove_duplicate_substrings(corpus.documents(spark, rows), 100), rows, 100
    )


def test_periodic_texts(spark):
    rng = Random(3)
    patterns = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=period))
        for period in range(1, 60)
    ]
    rows = corpus.make_numbered_documents(
        f"<{(pattern * 300)[: rng.randrange(30, 300)]}>" for pattern in patterns
    )
    check_against_brute_force(
        remove_duplicate_substrings(corpus.documents(spark, rows), 40), rows, 40
    )


def test_edge_case_rows(spark):
    periodic_texts = [
        "a" * 400,
        "b" * 401,
        "xyz" * 500,
        corpus.generate_prose(90, 4) * 2,
        "é" + corpus.generate_prose(120, 1009),
    ]
    rows = [
        *corpus.make_edge_case_documents(),
        *corpus.make_numbered_documents(periodic_texts),
    ]
    deduped = remove_duplicate_substrings(
        corpus.documents(
            spark, rows, [*corpus.COLLIDING_COLUMN_NAMES, "removed", "core"]
        )
    )
    check_against_brute_force(deduped, rows, 400)
    assert corpus.preserves_colliding_columns(deduped)
    assert remove_duplicate_substrings(corpus.documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, data_dirs):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            corpus.read_sample_documents(data_dirs["sf0.001"]), 400
        )
    ]
    assert corpus.to_multiset(
        queries.repeated_string_removal(spark, data_dirs["sf0.001"])
    ) == Counter(expected)
