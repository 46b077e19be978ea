"""Quality filtering: fixed limits on length and repetition, then an isolation forest on the rule statistics.

The forest learns the statistics of a typical document, so no per-statistic limits are needed. The anomaly score
threshold is calibrated on labelled documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, struct

from clickwake.llm.isolation_forest import IsolationForest
from clickwake.llm.rows import (
    pack_row_struct,
    collect_training_sample,
    unpack_row_struct,
)
from clickwake.llm.slabs import TextBuffer, per_text, to_arrow_strings
from clickwake.sources.scratch import materialize

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_capitals", "n_marks", "n_marked_words")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Number of evenly spaced steps from 0 to 1 in the threshold grid search.
THRESHOLD_STEPS = 10_000

# With up to this many labels, broadcast their ids to avoid computing statistics for unlabelled texts.
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def judge(self, doc_stats: DataFrame) -> DataFrame:
        """Add or replace ``anomaly_score`` and ``kept`` on the output of :func:`with_rule_statistics`.

        A document is kept if it passes the fixed rules and its score is at most the threshold.
        """
        scored = doc_stats.withColumn("anomaly_score", _anomaly_score(self.forest))
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        )

    def keeps(self, text: str = "text") -> Column:
        """Compute the ``kept`` flag directly from a text column, in a single pass through one Python worker."""

        def compute_keep_mask(buffer: TextBuffer) -> pa.Array:
            counts = _compute_statistics(buffer)
            return pa.array(
                ~counts["base_failed"]
                & (
                    self.forest.anomaly_scores(_build_features(counts))
                    <= self.threshold
                )
            )

        return per_text(compute_keep_mask, "boolean", text)


def with_rule_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` of each full text and ``base_failed``, replacing input columns of those names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are ``#*$%&|<>``, marks
    are all ASCII punctuation, and a marked word ends in one. Lines are split on line feeds and count only if they
    contain a word; a duplicate line equals an earlier one. Repeat words belong to a word trigram that occurs at least
    twice in the text. A text fails the fixed rules if it has fewer than :data:`MIN_WORDS` words or more than
    :data:`MAX_REPEAT_PERCENT` percent repeat words.

    A null or empty text has all-zero counts and therefore fails. Each row is processed independently, regardless of
    length or duplicates.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in STATISTICS), "base_failed boolean"]
    )
    counts = per_text(
        lambda buffer: pa.record_batch(_compute_statistics(buffer)).to_struct_array(),
        schema,
        text,
    )
    return unpack_row_struct(pack_row_struct(docs, counts=counts), "counts.*")


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    num_trees: int = 100,
    rows_per_tree: int = 256,
    contamination: float = 0.01,
    max_training_rows: int = 10_000,
    false_rejection_cost: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the statistics of documents that pass the fixed rules and have a ``quality`` label of 1 or 0.

    The forest is trained on a deterministic sample of at most ``max_training_rows`` rows per class. Anomalies must be
    rare or they mask each other, so bad rows make up only a ``contamination`` fraction of each tree's sample.
    The threshold is calibrated on all labelled rows: it minimises false acceptances plus ``false_rejection_cost`` times
    false rejections, taking the median of any tied thresholds.

    Null ids and labels are ignored, and a document with conflicting labels is treated as bad. If either class has no
    examples, as with empty input, the threshold is 1 and only the fixed rules reject documents.
    """
    doc_labels = labels.groupBy(col(id_column).alias("id")).agg(
        (F.min("quality").cast("int") > 0).alias("good")
    )
    # Materialize before filtering so that Spark does not compute the statistics twice.
    materialized_stats = materialize(
        doc_stats.select(col(id_column).alias("id"), *STATISTICS, "base_failed")
    )
    examples = materialize(
        materialized_stats.where("NOT base_failed").join(
            doc_labels.where("good IS NOT NULL"), "id"
        )
    )
    good, bad = (
        _sample_features(examples.where(col("good") == label), max_training_rows, seed)
        for label in (True, False)
    )

    rng = np.random.default_rng(seed)
    num_good = min(len(good), round(rows_per_tree * (1 - contamination)))
    num_bad = min(len(bad), int(np.ceil(num_good * contamination)))
    samples = [
        np.vstack(
            [
                rng.choice(good, num_good, replace=False),
                rng.choice(bad, num_bad, replace=False),
            ]
        )
        for _ in range(num_trees)
    ]
    forest = IsolationForest.grow(samples, rng)
    return QualityModel(
        forest,
        (
            _calibrate_threshold(forest, examples, false_rejection_cost)
            if len(good) and len(bad)
            else 1.0
        ),
    )


def score_document_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit a model on ``labels`` and return each input row's id, statistics, anomaly score and ``kept`` flag."""
    doc_stats = materialize(
        with_rule_statistics(docs.select(id_column, text), text).drop(text)
    )
    return fit_quality_model(doc_stats, labels, id_column).judge(doc_stats)


def filter_documents_by_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`score_document_quality` marks as kept, unchanged. No text is shuffled.

    Fitting computes statistics only for labelled texts. If there are too many labels to broadcast, it computes them for
    all texts, with the same result.
    """
    examples = docs.select(id_column, text)
    if labels.count() <= MAX_BROADCAST_LABELS:
        examples = examples.join(
            broadcast(labels.select(id_column)), id_column, "left_semi"
        )
    model = fit_quality_model(with_rule_statistics(examples, text), labels, id_column)
    return docs.where(model.keeps(text))


def _build_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build features from ratios rather than counts, so that length alone does not make a document anomalous.

    Repetition is left to the fixed rule: most good documents have none, so the few with some would score as outliers.
    """
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_marks", "word_chars"),
        ("n_marked_words", "n_words"),
    ]
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in ratios
        ]
    )


def _sample_features(examples: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    sample = collect_training_sample(
        examples.select("id", *STATISTICS), examples.count(), max_rows, seed
    )
    return _build_features(
        {name: np.array([row[name] for row in sample]) for name in STATISTICS}
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly_scores(
                _build_features(
                    {name: counts.field(name).to_numpy() for name in STATISTICS}
                )
            )
        )

    return score(struct(*STATISTICS))


def _calibrate_threshold(
    forest: IsolationForest, examples: DataFrame, false_rejection_cost: float
) -> float:
    score_bucket = ceil(_anomaly_score(forest) * THRESHOLD_STEPS)
    counts = np.zeros((2, THRESHOLD_STEPS + 1))
    for is_good, bucket, count in (
        examples.groupBy("good", score_bucket).count().collect()
    ):
        counts[int(is_good), bucket] = count
    bad_kept, good_kept = counts.cumsum(axis=1)
    costs = bad_kept + false_rejection_cost * (good_kept[-1] - good_kept)
    best_steps = np.flatnonzero(costs == costs.min())
    return int(best_steps[len(best_steps) // 2]) / THRESHOLD_STEPS


def _compute_statistics(buffer: TextBuffer) -> dict[str, np.ndarray]:
    in_word = buffer.in_word()
    starts, ends = buffer.runs(in_word)
    is_uppercase = buffer.between("A", "Z")
    is_punctuation = buffer.between("!", "~") & ~(
        is_uppercase | buffer.between("a", "z") | buffer.between("0", "9")
    )
    punctuation_offsets = np.flatnonzero(is_punctuation)
    row_ids = buffer.rows_of(starts)
    word_ids = _dictionary_encode(to_arrow_strings(buffer.data[in_word], ends - starts))
    word_bytes = np.bincount(row_ids, ends - starts, len(buffer)).astype(np.int64)
    counts = {
        "n_words": buffer.count(starts),
        "word_chars": word_bytes
        - buffer.count(np.flatnonzero(buffer.between("\x80", "\xbf"))),
        "n_symbols": buffer.count(
            punctuation_offsets[
                np.isin(buffer.data[punctuation_offsets], list(b"#*$%&|<>"))
            ]
        ),
        "n_dup_lines": buffer.count(_find_duplicate_lines(buffer, starts)),
        "n_repeat_words": buffer.count(
            starts[_repeated_window_mask(word_ids, row_ids)]
        ),
        "n_capitals": buffer.count(np.flatnonzero(is_uppercase)),
        "n_marks": buffer.count(punctuation_offsets),
        "n_marked_words": buffer.count(starts[is_punctuation[ends - 1]]),
    }
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return counts | {"base_failed": (counts["n_words"] < MIN_WORDS) | too_repetitive}


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode each distinct value as an integer less than ``len(values)``."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_duplicate_lines(buffer: TextBuffer, word_starts: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-blank lines that duplicate an earlier line in the same text."""
    in_line = buffer.data != ord("\n")
    starts, ends = buffer.runs(in_line)
    line_keys = _dictionary_encode(
        to_arrow_strings(buffer.data[in_line], ends - starts)
    ) * len(buffer) + buffer.rows_of(starts)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    return starts[has_word & pd.Index(line_keys).duplicated()]


def _repeated_window_mask(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(row_ids[2:] == row_ids[:-2])
    bigrams, _ = pd.factorize(
        (row_ids[starts] * len(word_ids) + word_ids[starts]) * len(word_ids)
        + word_ids[starts + 1]
    )
    # A trigram can only repeat if its leading bigram does.
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams, _ = pd.factorize(
        bigrams[is_repeated] * len(word_ids) + word_ids[starts + 2]
    )
    mask = np.zeros(len(word_ids), bool)
    mask[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return mask
