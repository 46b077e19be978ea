"""License detection with a trained paragraph classifier. Inference uses only built-in Spark functions.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a license family, or unknown. Its
probabilities are calibrated on held-out examples, and a prediction is confirmed only if the paragraph also contains
most of the bigrams in one of that family's templates.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exp,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clickwake.llm.license_examples import TEMPLATES, UNKNOWN, generate_license_examples
from clickwake.llm.optimize import log_softmax, minimize, sum_rows_by
from clickwake.llm.rows import nested_literal, document_key, create_literal_table

# Words that carry no license signal. N-grams made up only of these are dropped, so most paragraphs have no features.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it not of on or that the this to was with".split()
)

_FINDINGS_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated classifier weights per family (unknown at index 0) and each template's bigram feature ids."""

    families: Sequence[str]
    vocabulary: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Sequence[tuple[str, Sequence[int]]]


def create_training_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Return the built-in training examples as a ``(paragraph, family)`` DataFrame."""
    records = [
        {"paragraph": paragraph, "family": family}
        for paragraph, family in generate_license_examples(seed=seed)
    ]
    return create_literal_table(spark, records, "paragraph: string, family: string")


def train_license_model(
    examples: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = 20_000,
    max_features: int = 20_000,
    penalty: float = 0.1,
) -> LicenseModel:
    """Fit the classifier to ``(paragraph, family)`` rows.

    Uses a deterministic sample of at most ``max_examples`` rows: 80% to fit the weights, and 20% to calibrate the
    temperature and the unknown-class bias. The vocabulary is the ``max_features`` most frequent n-grams in the positive
    examples plus the template n-grams, which bounds the broadcast size during a scan.

    Null families and families without templates are treated as unknown. With no examples, every prediction is unknown.
    """
    families = [UNKNOWN, *templates]
    template_records = [
        {"paragraph": notice, "family": family}
        for family in templates
        for notice in templates[family]
    ]
    template_ngrams = _collect_ngrams(
        create_literal_table(
            examples.sparkSession, template_records, "paragraph: string, family: string"
        )
    )
    sample = _collect_ngrams(
        examples.orderBy(xxhash64("paragraph", "family")).limit(max_examples)
    )

    ngram_counts = Counter(
        ngram for ngrams, family in sample if family in templates for ngram in ngrams
    )
    frequent_ngrams = {
        ngram for ngram, count in ngram_counts.most_common(max_features) if count > 2
    }
    vocabulary = sorted(
        frequent_ngrams.union(*(ngrams for ngrams, _ in template_ngrams))
    )
    ngram_to_id = {ngram: feature_id for feature_id, ngram in enumerate(vocabulary)}
    # Append a constant bias feature to every row; its weights become the intercepts.
    feature_rows = [
        [
            *(ngram_to_id[ngram] for ngram in ngrams if ngram in ngram_to_id),
            len(ngram_to_id),
        ]
        for ngrams, _ in sample
    ]
    labels = np.array(
        [families.index(family) if family in templates else 0 for _, family in sample],
        np.intp,
    )

    holdout_size = len(feature_rows) // 5
    weights = _fit_weights(
        feature_rows[holdout_size:],
        labels[holdout_size:],
        (len(ngram_to_id) + 1, len(families)),
        penalty,
    )
    logits = np.array(
        [weights[row].sum(axis=0) for row in feature_rows[:holdout_size]]
    ).reshape(holdout_size, len(families))
    inverse_temperature, unknown_bias = _calibrate(logits, labels[:holdout_size])
    weights *= inverse_temperature
    weights[-1, 0] += unknown_bias
    template_bigrams = [
        (family, [ngram_to_id[ngram] for ngram in ngrams if " " in ngram])
        for ngrams, family in template_ngrams
    ]
    return LicenseModel(
        families,
        vocabulary,
        weights[:-1].tolist(),
        weights[-1].tolist(),
        template_bigrams,
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict each line's most likely license ``family``, with its ``probability`` and template ``similarity``.

    ``key`` is the :func:`document_key` and ``paragraph`` is the zero-based line number. Lines without features are
    treated as unknown and omitted. ``similarity`` is the fraction of a template's bigrams found in the line, for the
    best-matching template of the predicted family.
    """
    vocabulary_records = [
        {"ngram": ngram, "feature": feature_id}
        for feature_id, ngram in enumerate(model.vocabulary)
    ]
    vocabulary_df = create_literal_table(
        docs.sparkSession, vocabulary_records, "ngram: string, feature: int"
    )
    keyed_df = docs.select(
        document_key(id_column, text_column).alias("key"),
        split(text_column, "\n").alias("lines"),
    )
    lines_df = keyed_df.select("key", posexplode("lines").alias("paragraph", "line"))
    matched_df = _explode_ngrams(lines_df, "line").join(
        broadcast(vocabulary_df), "ngram"
    )
    paragraphs_df = matched_df.groupBy("key", "paragraph").agg(
        sort_array(collect_set("feature")).alias("features")
    )

    weights = nested_literal(model.weights, "array<array<double>>")
    logits = aggregate(
        "features",
        nested_literal(model.intercepts, "array<double>"),
        lambda acc, feature_id: zip_with(
            acc, weights[feature_id], lambda total, weight: total + weight
        ),
    )
    scored_df = paragraphs_df.withColumn("scores", logits).withColumn(
        "best", array_max("scores")
    )
    family = element_at(
        lit(list(model.families)), array_position("scores", col("best")).cast("int")
    )
    probability = 1 / aggregate(
        "scores", lit(0.0), lambda acc, logit: acc + exp(logit - col("best"))
    )
    templates = [
        {"family": name, "pairs": bigram_ids} for name, bigram_ids in model.templates
    ]
    template_similarities = transform(
        F.filter(
            nested_literal(
                templates, "array<struct<family: string, pairs: array<int>>>"
            ),
            lambda template: template["family"] == col("family"),
        ),
        lambda template: _containment_similarity(template["pairs"], col("features")),
    )
    similarity = zeroifnull(array_max(template_similarities)).alias("similarity")
    predictions_df = scored_df.withColumn("family", family)
    return predictions_df.select(
        "key", "paragraph", "family", probability.alias("probability"), similarity
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``license``, confirmed ``families`` and ``findings``.

    A finding is a line assigned to a known family with at least ``min_probability``. It is confirmed if its similarity
    is at least ``min_similarity``. ``license`` is the most probable confirmed family, with ties broken by the earliest
    line. It is unknown if nothing is confirmed, including for null and empty texts.

    Every line is scanned. Duplicate rows are preserved and ids may be null. Other columns are ignored regardless of
    their names. Empty input gives empty output.
    """
    finding_struct = struct(
        "paragraph",
        "family",
        "probability",
        "similarity",
        (col("similarity") >= min_similarity).alias("confirmed"),
    )
    is_finding = (col("family") != UNKNOWN) & (col("probability") >= min_probability)
    by_document = classify_paragraphs(docs, model, id_column, text_column).groupBy(
        "key"
    )
    findings_df = by_document.agg(
        sort_array(collect_list(when(is_finding, finding_struct))).alias("findings")
    )
    joined_df = docs.select(document_key(id_column, text_column).alias("key")).join(
        findings_df, "key", "left"
    )
    joined_df = joined_df.withColumn(
        "findings", coalesce("findings", array().cast(_FINDINGS_SCHEMA))
    )

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    ranked = transform(
        confirmed,
        lambda finding: struct(-finding["probability"], finding.alias("found")),
    )
    return joined_df.select(
        col("key.id").alias(id_column),
        coalesce(array_min(ranked)["found"]["family"], lit(UNKNOWN)).alias("license"),
        array_sort(array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )


def _containment_similarity(template_features: Column, line_features: Column) -> Column:
    return try_divide(
        size(array_intersect(template_features, line_features)), size(template_features)
    )


def _explode_ngrams(df: DataFrame, text_column: str) -> DataFrame:
    """Replace the text column with an ``ngram`` column, emitting one row per lowercase unigram and bigram."""
    other_columns = [name for name in df.columns if name != text_column]
    tokenized_df = df.select(
        *other_columns,
        regexp_extract_all(lower(text_column), lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    words_df = tokenized_df.select(
        *other_columns, "words", posexplode_outer("words").alias("position", "word")
    )
    bigram = concat("word", lit(" "), get("words", col("position") + 1))
    return words_df.select(*other_columns, stack(lit(2), "word", bigram).alias("ngram"))


def _collect_ngrams(examples: DataFrame) -> list[tuple[list[str], str]]:
    """Collect each example's n-grams and family, dropping n-grams made up only of stop words.

    Uses the same tokenization as a scan. The input size must be bounded because results are collected to the driver.
    """
    keyed_df = examples.select(
        xxhash64("paragraph", "family").alias("example"), "family", "paragraph"
    )
    ngrams_df = (
        _explode_ngrams(keyed_df, "paragraph")
        .groupBy("example", "family")
        .agg(collect_set("ngram"))
    )
    return [
        (
            sorted(
                ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())
            ),
            family,
        )
        for _, family, ngrams in sorted(
            ngrams_df.collect(), key=lambda row: row.example
        )
    ]


def _fit_weights(
    feature_rows: list[list[int]],
    labels: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
) -> np.ndarray:
    feature_ids = np.array(
        [feature_id for row in feature_rows for feature_id in row], np.intp
    )
    row_indices = np.repeat(
        np.arange(len(feature_rows)), [len(row) for row in feature_rows]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _cross_entropy(
            sum_rows_by(row_indices, weights[feature_ids], len(feature_rows)), labels
        )
        gradient = sum_rows_by(feature_ids, residuals[row_indices], len(weights))
        return (
            loss + penalty * np.vdot(weights, weights) / 2,
            gradient + penalty * weights,
        )

    return minimize(compute_loss_and_gradient, np.zeros(shape), steps=60)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the inverse temperature and unknown-class bias, with weak L2 regularization toward 1 and 0 respectively."""
    prior = np.array([1.0, 0.0])
    is_unknown = np.arange(logits.shape[1]) == 0

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _cross_entropy(
            logits * parameters[0] + is_unknown * parameters[1], labels
        )
        delta = parameters - prior
        return (
            loss + delta @ delta / 2,
            np.array([np.vdot(residuals, logits), residuals[:, 0].sum()]) + delta,
        )

    return minimize(compute_loss_and_gradient, prior, steps=50)


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the labels and its gradient with respect to the logits."""
    log_probs = log_softmax(logits)
    one_hot_labels = np.arange(logits.shape[1]) == labels[:, None]
    return -log_probs[one_hot_labels].sum(), np.exp(log_probs) - one_hot_labels
