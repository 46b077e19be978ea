from collections import Counter

import pytest

from clickwake.llm import licenses, queries
from clickwake.llm.license_examples import UNKNOWN, generate_license_examples
from tests.llm import corpus

SAMPLE_NOTICES = {
    "all rights reserved": "proprietary",
    "apache license": "Apache",
    "gnu general public license": "GPL",
    "mit license": "MIT",
    "cc by-nc": "CC-BY-NC",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_license_model(licenses.create_training_examples(spark))


def scan_texts(spark, model, texts) -> list:
    return (
        licenses.scan_licenses(
            corpus.documents(spark, corpus.make_numbered_documents(texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_unseen_phrasings_and_hard_negatives(spark, model):
    expected = {
        " * licensed under the APACHE license version 2.0 (the License);": "Apache",
        "Our code is made available under the MIT license, so have fun": "MIT",
        "you may redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "LGPL",
        "The program is licensed under the GNU General Public License v3": "GPL",
        "Photos are shared under CC BY-SA 4.0 unless noted": "CC-BY-SA",
        "Photos are shared under CC BY 4.0 unless noted": "CC-BY",
        f"{corpus.generate_prose(200, 1).replace(chr(10), ' ')} © 2020 Example. All Rights Reserved.": "proprietary",
        "The general public may fish here without a license": UNKNOWN,
        "Apache Spark version 2.0 was fast": UNKNOWN,
        "We reserved all the rooms on the right": UNKNOWN,
        "Komm mit, sagte sie": UNKNOWN,
    }
    assert (
        dict(
            zip(
                expected,
                (row.license for row in scan_texts(spark, model, expected)),
                strict=True,
            )
        )
        == expected
    )


def test_held_out_accuracy_and_calibration(spark, model):
    training_examples = set(generate_license_examples())
    paragraphs, families = zip(
        *sorted(set(generate_license_examples(10, seed=99)) - training_examples),
        strict=True,
    )
    rows = scan_texts(spark, model, paragraphs)
    assert sum(
        row.license == family for row, family in zip(rows, families, strict=True)
    ) >= 0.97 * len(rows)
    predictions = [
        (finding, family)
        for row, family in zip(rows, families, strict=True)
        for finding in row.findings
    ]
    num_correct = sum(finding.family == family for finding, family in predictions)
    assert sum(finding.probability for finding, _ in predictions) == pytest.approx(
        num_correct, rel=0.03
    )


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    (row,) = scan_texts(spark, model, ["GNU Affero General AGPL 3"])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]
    assert (row.license, row.families) == (UNKNOWN, [])


def test_scans_every_line_of_long_document(spark, model):
    text = f"Released under the MIT License.\n{corpus.generate_prose(30_000, 2)}\n\nAll rights reserved."
    (row,) = scan_texts(spark, model, [text])
    assert row.families == ["MIT", "proprietary"]
    assert [finding.paragraph for finding in row.findings] == [0, text.count("\n")]


def test_handles_edge_case_rows(spark, model):
    notices = [
        (None, "All rights reserved.", None),
        (1007, "All rights reserved.", "s0"),
    ] * 2
    docs = corpus.documents(
        spark,
        corpus.make_edge_case_documents() + notices,
        [*corpus.COLLIDING_COLUMN_NAMES, "findings", "family"],
    )
    expected = [(row[0], UNKNOWN) for row in corpus.make_edge_case_documents()] + [
        (row[0], "proprietary") for row in notices
    ]
    assert corpus.to_multiset(
        licenses.scan_licenses(docs, model), "doc_id", "license"
    ) == Counter(expected)
    assert scan_texts(spark, model, []) == []


def test_model_without_training_examples_predicts_unknown(spark):
    untrained_model = licenses.train_license_model(
        licenses.create_training_examples(spark).limit(0)
    )
    assert (
        scan_texts(spark, untrained_model, ["All rights reserved."])[0].license
        == UNKNOWN
    )


def test_detects_sample_notices_without_python_worker(spark, data_dirs):
    licenses_df = queries.document_licenses(spark, data_dirs["sf0.01"])
    expected = {}
    for doc_id, text, _ in corpus.read_sample_documents(data_dirs["sf0.01"]):
        normalized_text = " ".join(
            text.lower().translate(dict.fromkeys(b"#*$%&|!")).split()
        )
        expected[doc_id] = sorted(
            family
            for notice, family in SAMPLE_NOTICES.items()
            if notice in normalized_text
        )
    assert {row.doc_id: row.families for row in licenses_df.collect()} == expected
    assert any(expected.values()) and not corpus.uses_python_worker(licenses_df)
