from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwake.llm import quality, queries
from clickwake.llm.isolation_forest import IsolationForest
from tests.llm import corpus

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def corrupt_text(text: str, variant: int) -> str:
    """Corrupt the text to produce a synthetic low-quality document."""
    words = text.split()
    return (" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words))[
        variant % 3
    ]


def make_labels(spark, label_rows):
    return spark.createDataFrame(list(label_rows), "doc_id long, quality int")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("ab \n\r\x0b#é😀 ", max_size=60), min_size=40, max_size=60))
def test_statistics_match_reference(spark, texts):
    stats = quality.with_rule_statistics(
        corpus.documents(spark, corpus.make_numbered_documents(texts))
    )
    assert corpus.to_multiset(stats, "text", *BASE) == Counter(
        (text, *compute_base_statistics(text)) for text in texts
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["x"] * n_repeated + [f"w{i}" for i in range(n_unique)])

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
    stats = quality.with_rule_statistics(
        corpus.documents(spark, corpus.make_numbered_documents(texts))
    )
    assert [row.base_failed for row in stats.orderBy("doc_id").collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_outliers_get_higher_anomaly_scores():
    rng = np.random.default_rng(1)
    forest = IsolationForest.grow([rng.normal(size=(256, 3)) for _ in range(50)], rng)
    inlier_score, edge_score, outlier_score = forest.anomaly_scores(
        np.array([[0.0, 0, 0], [2, 0, 0], [6, 6, 6]])
    )
    assert (
        inlier_score < edge_score < outlier_score
        and inlier_score < 0.45
        and outlier_score > 0.7
    )


def test_filter_drops_only_corrupted_documents_with_partial_labels(spark):
    texts = [corpus.generate_prose(60 + 7 * (seed % 50), seed) for seed in range(600)]
    texts = [
        corrupt_text(text, doc_id // 10) if doc_id % 10 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    labels = make_labels(
        spark, ((doc_id, int(doc_id % 10 > 0)) for doc_id in range(300))
    )
    docs = corpus.documents(
        spark,
        corpus.make_numbered_documents(texts),
        [*corpus.COLLIDING_COLUMN_NAMES, "kept", "n_words"],
    )
    filtered = quality.filter_documents_by_quality(docs, labels)
    assert corpus.to_multiset(filtered) == corpus.to_multiset(
        docs.filter("doc_id % 10 > 0")
    )


def test_only_base_rules_reject_edge_case_rows_without_usable_labels(spark):
    docs = corpus.documents(
        spark, corpus.make_edge_case_documents(), corpus.COLLIDING_COLUMN_NAMES
    )
    scored = quality.score_document_quality(
        docs, make_labels(spark, [(None, 0), (1005, None), (1006, 1), (1006, 1)])
    )
    expected = [
        (doc_id, *compute_base_statistics(text))
        for doc_id, text, _ in corpus.make_edge_case_documents()
    ]
    assert corpus.to_multiset(scored, "doc_id", *BASE, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_empty_tables(spark):
    assert quality.score_document_quality(
        corpus.documents(spark, []), make_labels(spark, [])
    ).isEmpty()


def test_error_rates_on_held_out_sample_labels(spark, data_dirs):
    docs, labels = (
        queries.read_corpus_table(spark, data_dirs["sf0.1"], name)
        for name in ("documents", "labels")
    )
    scored = quality.score_document_quality(
        docs, labels.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    confusion_matrix = corpus.to_multiset(
        scored.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_sample_statistics_match_reference(spark, data_dirs):
    expected = [
        (doc_id, *compute_base_statistics(text))
        for doc_id, text, _ in corpus.read_sample_documents(data_dirs["sf0.01"])
    ]
    assert corpus.to_multiset(
        queries.document_quality(spark, data_dirs["sf0.01"]), "doc_id", *BASE
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_labels", [0, quality.MAX_BROADCAST_LABELS])
def test_filtering_matches_scoring_with_and_without_label_broadcast(
    spark, data_dirs, monkeypatch, broadcast_labels
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", broadcast_labels)
    docs, labels = (
        queries.read_corpus_table(spark, data_dirs["sf0.01"], name)
        for name in ("documents", "labels")
    )
    expected = quality.score_document_quality(docs, labels).filter("kept")
    assert corpus.to_multiset(
        quality.filter_documents_by_quality(docs, labels), "doc_id"
    ) == corpus.to_multiset(expected, "doc_id")
