from collections import Counter

import pytest

import corpus_pipeline
from clickwake.llm import queries, simhash
from tests.llm import corpus
from tests.llm.test_secret_scan import reference_matches


def words_by_id(docs) -> Counter:
    word_counts = Counter()
    for row in docs.collect():
        word_counts[row.doc_id] += len(corpus.split_words(row.text))
    return word_counts


def test_each_stage_produces_expected_output(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.01"]
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}/*/*.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduped, redacted, mixed, _ = stage_outputs
    assert all(
        df.dtypes == queries.read_corpus_table(spark, data_dir).dtypes
        for df in stage_outputs[:-1]
    )

    assert corpus.to_multiset(filtered, "doc_id") == corpus.to_multiset(
        queries.document_quality(spark, data_dir).filter("kept"), "doc_id"
    )
    component_ids = (
        simhash.find_near_duplicate_groups(filtered).select("component_id").distinct()
    )
    assert (
        corpus.to_multiset(deduped, "doc_id") == corpus.to_multiset(component_ids)
        and deduped.count() < filtered.count() < 1000
    )

    before, after = (
        {row.doc_id: row for row in df.collect()} for df in (deduped, redacted)
    )
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert changed_ids and changed_ids == {
        doc_id for doc_id, row in before.items() if reference_matches(row.text)
    }
    assert all(
        not reference_matches(row.text) and row.n_chars == len(row.text)
        for row in after.values()
    )

    assert set(corpus.to_multiset(mixed)) <= set(corpus.to_multiset(redacted)) and set(
        corpus.to_multiset(mixed).values()
    ) == {1, 2}
    assert words_by_id(mixed).total() == pytest.approx(
        1.5 * words_by_id(redacted).total(), rel=0.02
    )
    assert dict(pieces.groupBy("doc_id").sum("n_tokens").collect()) == words_by_id(
        mixed
    )
    assert set(corpus.to_multiset(pieces, "sequence_id", "doc_id").values()) == {1}


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dirs, tmp_path, monkeypatch
):
    def keep_german(spark, docs, sf_dir):
        return docs.filter("lang = 'de'")

    def fail(spark, docs, sf_dir):
        return docs.filter("raise_error(concat('broken ', doc_id)) IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_german), ("second", fail)]
    )
    with pytest.raises(Exception, match="broken"):
        corpus_pipeline.run(spark, data_dirs["sf0.001"], str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail), ("second", lambda spark, docs, sf_dir: docs)],
    )
    assert set(
        corpus.to_multiset(
            corpus_pipeline.run(spark, data_dirs["sf0.001"], str(tmp_path)), "lang"
        )
    ) == {("de",)}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, data_dirs, name, stage):
    colliding_columns = [
        *corpus.COLLIDING_COLUMN_NAMES,
        "kept",
        "copies",
        "secrets",
        "size",
    ]
    docs = corpus.documents(spark, corpus.make_edge_case_documents(), colliding_columns)
    result = stage(spark, docs, data_dirs["sf0.001"])
    if name == "best_fit_packing":
        assert dict(result.groupBy("doc_id").sum("n_tokens").collect()) == dict(
            words_by_id(docs)
        )
    else:
        assert result.dtypes == docs.dtypes and set() < set(
            corpus.to_multiset(result)
        ) <= set(corpus.to_multiset(docs))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, data_dirs, name, stage):
    assert stage(spark, corpus.documents(spark, []), data_dirs["sf0.001"]).isEmpty()
