import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from clickwake.llm import queries, secret_scan
from clickwake.llm.crf import OUTSIDE, NUM_TAGS, LinearChainCRF
from clickwake.llm.secret_examples import generate_synthetic_examples
from tests.llm import corpus

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
DIGEST = "0123456789abcdef" * 2

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
)


def reference_matches(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


def score_path(tags, emissions, transitions) -> float:
    transition_score = sum(
        transitions[tag_pair] for tag_pair in pairwise((OUTSIDE, *tags, OUTSIDE))
    )
    return transition_score + sum(
        token_scores[tag] for token_scores, tag in zip(emissions, tags, strict=True)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    docs = corpus.documents(
        spark,
        corpus.make_numbered_documents(
            corpus.generate_prose(80, seed) for seed in range(200)
        ),
    )
    return secret_scan.train_secret_tagger(docs)


def scan_texts(spark, tagger, texts) -> list:
    return (
        secret_scan.scan_secrets(
            corpus.documents(spark, corpus.make_numbered_documents(texts)), tagger
        )
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(
        np.zeros((NUM_TAGS, 1)), rng.normal(size=(NUM_TAGS, NUM_TAGS))
    )
    lengths = rng.integers(0, 7, 30)
    emissions = rng.normal(-1, 4, (lengths.sum(), NUM_TAGS)) * [0, 1, 1]
    expected = []
    for sequence_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = product(range(NUM_TAGS), repeat=len(sequence_emissions))
        expected += max(
            (score_path(tags, sequence_emissions, model.transitions), tags)
            for tags in paths
        )[1]
    assert model.decode(emissions, lengths).tolist() == expected


def test_training_reproduces_tag_sequence_frequencies():
    observed = {(0, 0): 4, (1, 2): 3, (0, 1): 2, (1, 0): 1}
    tags = np.array([tag for path, count in observed.items() for tag in path * count])
    model = LinearChainCRF.fit(
        np.array([[0, 1] * 10]), tags, np.array([2] * 10), 2, penalty=1e-6, steps=300
    )
    emissions = model.scores([np.array([0, 1])])
    weights = {
        tags: np.exp(score_path(tags, emissions, model.transitions))
        for tags in product(range(NUM_TAGS), repeat=2)
    }
    assert {
        tags: 10 * weights[tags] / sum(weights.values()) for tags in observed
    } == pytest.approx(observed, abs=0.02)


def test_patterns_match_reference_on_boundary_cases(spark, tagger):
    texts = [
        "password=1234567 passwd:12345678",
        f"😀é Api_Key' : '{ACCESS_KEY}' apikey={DIGEST}",
        f"{ACCESS_KEY[:15]} {ACCESS_KEY[:16]} {DIGEST[:31]} X{DIGEST}g {DIGEST.upper()}",
        "token=token=abc secret=secret:abcdefgh toKen=abcdefgh password\t=abcdefgh",
        "secret=abcdefghtoken=abcdefgh",
    ]
    for row in scan_texts(spark, tagger, texts):
        assert [
            secret[:3] for secret in row.secrets if secret.kind != "tagged"
        ] == reference_matches(row.text)


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    secrets_by_template = {
        "naïve 😀 Authorization: Bearer {} was sent": "Zx81Qp0LmN47rTy2Ab9Kc3Vd",
        "we pushed with {} yesterday": "ghp_" + "a1B2c3D4e5F6" * 3,
        "The passphrase is {} for now": "hK4p9Wq2zR7x",
        'token = "{}"': DIGEST,
    }
    rows = scan_texts(
        spark,
        tagger,
        [template.format(value) for template, value in secrets_by_template.items()],
    )
    assert [row.redacted_text for row in rows] == [
        template.format("[SECRET]") for template in secrets_by_template
    ]
    assert [[secret.kind for secret in row.secrets] for row in rows] == [
        ["tagged"]
    ] * 3 + [["assign", "hex"]]


def test_clean_texts_are_not_redacted(spark, tagger):
    texts = [
        "Call +1 (202) 555-0143 or write to kim.42@mail3.example.com from 192.0.2.17 before 2024-03-10.",
        "The secret ingredient is patience, and the key takeaway is internationalization.",
        *(corpus.generate_prose(400, seed) for seed in range(1000, 1100)),
    ]
    assert all(
        not row.secrets and row.redacted_text == row.text
        for row in scan_texts(spark, tagger, texts)
    )


def test_held_out_precision_and_recall(spark, tagger):
    examples = list(
        generate_synthetic_examples(600, [corpus.generate_prose(500, 77)], seed=77)
    )
    true_positives = false_negatives = false_positives = 0
    for row, (_, spans) in zip(
        scan_texts(spark, tagger, [text for text, _ in examples]), examples, strict=True
    ):
        detected_positions = {
            position
            for secret in row.secrets
            for position in range(secret.start, secret.end)
        }
        n_covered = sum(detected_positions.issuperset(range(*span)) for span in spans)
        true_positives = true_positives + n_covered
        false_negatives = false_negatives + len(spans) - n_covered
        tagged = [secret for secret in row.secrets if secret.kind == "tagged"]
        false_positives += sum(
            all(secret.end <= start or end <= secret.start for start, end in spans)
            for secret in tagged
        )
    assert (
        false_negatives <= 0.1 * true_positives
        and false_positives <= 0.03 * true_positives
    )


def test_edge_case_rows(spark, tagger):
    trailing_secret_row = (
        None,
        f"{corpus.generate_prose(50_000, 3)} {ACCESS_KEY}",
        None,
    )
    docs = corpus.documents(
        spark,
        [*corpus.make_edge_case_documents(), trailing_secret_row, trailing_secret_row],
        [*corpus.COLLIDING_COLUMN_NAMES, "secrets"],
    )
    scanned = secret_scan.scan_secrets(docs, tagger)
    expected = [row[:2] for row in corpus.make_edge_case_documents()] + [
        (None, trailing_secret_row[1].replace(ACCESS_KEY, "[SECRET]"))
    ] * 2
    assert corpus.to_multiset(scanned, "doc_id", "redacted_text") == Counter(
        expected
    ) and corpus.preserves_colliding_columns(scanned)


def test_empty_table(spark):
    docs = corpus.documents(spark, [])
    assert secret_scan.scan_secrets(
        docs, secret_scan.train_secret_tagger(docs, made_up=50)
    ).isEmpty()


def test_sample_documents_match_reference(spark, data_dirs):
    expected = []
    for doc_id, text, _ in corpus.read_sample_documents(data_dirs["sf0.01"]):
        matches = reference_matches(text)
        kind_counts = Counter(match[0] for match in matches)
        serialized = ",".join("{}:{}:{}".format(*match) for match in matches)
        digest = sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
                serialized,
            )
        )
    assert corpus.to_multiset(
        queries.document_secrets(spark, data_dirs["sf0.01"])
    ) == Counter(expected)
