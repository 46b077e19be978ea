from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, when

from clickwake.llm import queries
from clickwake.llm.packing import SequencePacker, pack_documents, build_sequence_texts
from tests.llm import corpus


def reference_best_fit(pieces, packer: SequencePacker) -> list[tuple[int, int]]:
    def is_valid(bin_pieces) -> bool:
        sizes, sources, clusters = zip(*bin_pieces, strict=True)
        sources_allowed = packer.repeat_sources or len(set(sources)) == len(bin_pieces)
        fits = sum(sizes) <= packer.capacity and len(set(sources)) <= packer.max_sources
        return fits and sources_allowed and len(set(clusters)) == len(bin_pieces)

    bins, placements = defaultdict(list), []
    for piece in pieces:
        loads = {
            bin_id: sum(size for size, _, _ in items)
            for bin_id, items in bins.items()
            if is_valid([*items, piece])
        }
        bin_id = max(loads, key=loads.get, default=len(bins))
        placements.append((bin_id, loads.get(bin_id, 0)))
        bins[bin_id].append(piece)
    return placements


def check_sequences(pieces, packer: SequencePacker) -> int:
    sequences = defaultdict(list)
    for piece in pieces.filter("n_tokens > 0").orderBy("offset").collect():
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.n_tokens for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_tokens <= packer.capacity
        assert len({piece.cluster for piece in sequence}) == len(sequence)
        assert len({piece.source for piece in sequence}) <= packer.max_sources
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.tuples(st.integers(1, 12), st.integers(0, 3), st.integers(0, 6)),
            st.integers(1, 4),
        )
    ),
    st.builds(SequencePacker, st.just(12), st.integers(1, 3), st.booleans()),
)
def test_placement_matches_reference_best_fit(piece_counts, packer):
    pieces = [piece for piece, copies in piece_counts for _ in range(copies)]
    assert list(packer.place(pieces)) == reference_best_fit(pieces, packer)


def test_separates_hot_cluster_across_pools_deterministically(spark):
    docs = corpus.documents(
        spark,
        corpus.make_numbered_documents(
            corpus.generate_prose(5 + seed % 40, seed) for seed in range(600)
        ),
    )
    packer = SequencePacker(64, max_sources=2)
    cluster = when(col("doc_id") < 200, "hot")
    first, second = (
        pack_documents(df, packer, cluster=cluster, pieces_per_pool=100)
        for df in (docs, docs.repartition(3))
    )
    check_sequences(first, packer)
    assert first.filter("key.id < 200").select("sequence_id").distinct().count() == 200
    assert (
        corpus.to_multiset(first) == corpus.to_multiset(second) and first.count() == 600
    )


def test_packs_efficiently_with_many_short_duplicates(spark):
    texts = ["a short copy"] * 150 + [
        corpus.generate_prose(10 + seed % 40, seed) for seed in range(600)
    ]
    pieces = pack_documents(
        corpus.documents(spark, corpus.make_numbered_documents(texts)),
        SequencePacker(100),
    )
    assert sum(
        len(corpus.split_words(text)) for text in texts
    ) >= 0.95 * 100 * check_sequences(pieces, SequencePacker(100))


def test_edge_case_rows_round_trip_through_sequences(spark, monkeypatch):
    monkeypatch.setattr("clickwake.llm.packing._COPIES_PER_RUN", 2)
    rows = (
        corpus.make_edge_case_documents()
        + [(7, "same row again", "s0")] * 5
        + [(8, corpus.generate_prose(200, 8), "s0")]
    )
    docs = corpus.documents(
        spark, rows, [*corpus.COLLIDING_COLUMN_NAMES, "size", "cluster", "offset"]
    )
    packer = SequencePacker(100)
    pieces = pack_documents(docs, packer)
    check_sequences(pieces, packer)
    expected_empty = Counter(
        (doc_id, 0) for doc_id, text, _ in rows if not corpus.split_words(text)
    )
    assert (
        corpus.to_multiset(pieces.filter("sequence_id IS NULL"), "key.id", "n_tokens")
        == expected_empty
    )

    text_pieces = (
        build_sequence_texts(docs, pieces)
        .select(inline("pieces"))
        .orderBy("start")
        .collect()
    )
    tokenized = [(doc_id, corpus.split_words(text)) for doc_id, text, _ in rows]
    expected = [
        (doc_id, start, *words[start : start + 100])
        for doc_id, words in tokenized
        for start in range(0, len(words), 100)
    ]
    assert Counter(
        (piece.id, piece.start, *corpus.split_words(piece.text))
        for piece in text_pieces
    ) == Counter(expected)
    assert "".join(piece.text for piece in text_pieces if piece.id == 8) == rows[-1][1]
    assert sorted(piece.copy for piece in text_pieces if piece.id == 7) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_empty_table(spark):
    assert pack_documents(corpus.documents(spark, [])).isEmpty()


def test_packs_sample_documents_efficiently(spark, data_dirs):
    pieces = queries.packed_sequences(spark, data_dirs["sf0.01"])
    token_counts = {
        doc_id: len(corpus.split_words(text))
        for doc_id, text, _ in corpus.read_sample_documents(data_dirs["sf0.01"])
    }
    assert dict(pieces.groupBy("doc_id").sum("n_tokens").collect()) == token_counts
    assert sum(token_counts.values()) >= 0.95 * 2048 * check_sequences(
        pieces, SequencePacker()
    )
