import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickwake.operators.batch_search import (
    count_hits_per_search,
    get_first_hits_per_search,
    match_searches,
)
from clickwake.operators.search import Criteria, search
from clickwake.operators.search_index import (
    TopNPruner,
    PeriodIndex,
    TermIndex,
    find_hits,
)
from tests.samples import click_log, collect_row_ids, rows_of, table

texts = st.text("ab天😀\x00", max_size=6)
nonempty_texts = texts.filter(bool)
property_settings = settings(max_examples=200, deadline=None, database=None)


def find_hit_pairs(index, values):
    return set(zip(*find_hits([index], [pa.array(values, pa.string())])))


@property_settings
@given(
    st.lists(st.lists(nonempty_texts, max_size=3), max_size=12),
    st.lists(st.none() | texts, max_size=12),
)
def test_term_index_matches_naive_substring_search(term_lists, values):
    assert find_hit_pairs(TermIndex(term_lists), values) == {
        (row_idx, search_idx)
        for row_idx, value in enumerate(values)
        for search_idx, terms in enumerate(term_lists)
        if not terms or (value is not None and any(term in value for term in terms))
    }


@property_settings
@given(
    st.lists(st.tuples(*[st.none() | nonempty_texts] * 2), max_size=12),
    st.lists(st.none() | texts, max_size=12),
)
def test_period_index_matches_string_comparison(periods, times):
    def is_in_period(time, start, end):
        if time is None:
            return start is None and end is None
        return (start is None or start <= time) and (end is None or time <= end)

    assert find_hit_pairs(PeriodIndex(periods), times) == {
        (row_idx, search_idx)
        for row_idx, time in enumerate(times)
        for search_idx, period in enumerate(periods)
        if is_in_period(time, *period)
    }


@property_settings
@given(
    st.lists(st.lists(texts, min_size=1, max_size=8), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_pruner_never_drops_top_n_hits(batches, n):
    pruner, retained_keys = TopNPruner(1, n), []
    for batch in batches:
        row_indices = np.arange(len(batch))
        retained_keys += [
            batch[i]
            for i in row_indices[
                pruner.admit(pa.array(batch), row_indices, np.zeros_like(row_indices))
            ]
        ]
    assert (
        sorted(retained_keys)[:n]
        == sorted(key for batch in batches for key in batch)[:n]
    )


def test_batch_search_matches_individual_searches(spark, log):
    criteria = {
        "all": (None, " ", None, [], [None, ""]),
        "period": ("00:00:01", "00:00:02", None, None, None),
        "reversed": ("23:00:00", "01:00:00", None, None, None),
        "overlapping terms": (None, None, None, ["天气", "天气预报", "气预"], None),
        "across values": (None, None, ["0010"], ["]["], None),
        "everything at once": (None, "00:00:03", ["7002"], ["天气"], ["example"]),
    }
    searches = table(
        spark, "saved_searches", [(name, *values) for name, values in criteria.items()]
    )
    hits = match_searches(log, searches).collect()
    for name, values in criteria.items():
        batch_row_ids = sorted(int(hit.row_id) for hit in hits if hit.search_id == name)
        assert batch_row_ids == collect_row_ids(search(log, Criteria(*values))), name


def test_visit_time_ties_are_broken_by_remaining_fields(spark):
    log = click_log(
        spark,
        [{"u_id": f"{user_id:03d}"} for user_id in range(300, 0, -1)]
        + [{"visit_time": None}],
    )
    searches = table(spark, "saved_searches", [("all", None, None, None, None, None)])
    assert rows_of(get_first_hits_per_search(log, searches, n=3), "pos", "row_id") == [
        (1, "301"),
        (2, "300"),
        (3, "299"),
    ]


def test_search_handles_invalid_utf8(spark):
    # A synthetic query whose bytes are not valid UTF-8.
    log = click_log(spark, [{}]).withColumn(
        "query_word", lit(b"[\xcc\xec pdf]").cast("string")
    )
    searches = table(
        spark, "saved_searches", [("pdf", None, None, None, ["pdf"], None)]
    )
    assert rows_of(count_hits_per_search(log, searches)) == [("pdf", 1, 1, False)]
