import random
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

from clickwake.operators.sessions import (
    detect_click_bursts,
    count_query_reformulations,
    build_user_sessions,
)
from tests.samples import click_log, rows_of

NEXT_DAY = date(2024, 3, 11)


def test_session_ends_only_when_gap_exceeds_thirty_minutes(spark):
    clicks_df = click_log(
        spark,
        [
            {"visit_time": "23:45:00", "ordinal": 1},
            {"visit_time": "23:45:00", "ordinal": None, "query_word": None},
            {"log_date": NEXT_DAY, "visit_time": "00:15:00", "url": None},
            {"log_date": NEXT_DAY, "visit_time": "00:45:01"},
            {"log_date": NEXT_DAY, "visit_time": "0:30:00"},
            {"u_id": None},
        ],
    )
    second_session_start = datetime(2024, 3, 11, 0, 45, 1)
    assert rows_of(build_user_sessions(clicks_df)) == [
        (
            "1",
            1,
            datetime(2024, 3, 10, 23, 45),
            datetime(2024, 3, 11, 0, 15),
            3,
            1,
            None,
            None,
        ),
        ("1", 2, second_session_start, second_session_start, 1, 1, "[q]", "a.com"),
    ]


def test_reformulations_in_skewed_second_are_ordered_by_row_id(spark, tiny_pieces):
    queries = random.Random(3).choices("abc", k=400)
    clicks_df = click_log(spark, [{"query_word": query} for query in queries])
    ordered_queries = [
        query
        for _, query in sorted(
            (str(row_id), query) for row_id, query in enumerate(queries, 1)
        )
    ]
    reformulation_counts = Counter(
        pair for pair in pairwise(ordered_queries) if pair[0] != pair[1]
    )
    expected = sorted((*pair, count) for pair, count in reformulation_counts.items())
    assert (
        rows_of(count_query_reformulations(clicks_df), "from_query", "to_query", "cnt")
        == expected
    )


def test_reformulations_in_skewed_hour_span_minute_and_hour_boundaries(
    spark, tiny_pieces
):
    times = [f"10:{minute}:30" for minute in range(50, 60)] + ["11:29:30", "12:00:00"]
    clicks_df = click_log(
        spark,
        [
            {"visit_time": time, "query_word": "ab"[i % 2]}
            for i, time in enumerate(times)
        ],
    )
    assert rows_of(count_query_reformulations(clicks_df)) == [
        ("a", "b", 5, 1, 1.0),
        ("b", "a", 5, 1, 1.0),
    ]


def test_click_burst_can_span_midnight_but_must_last_under_one_minute(spark):
    def make_clicks(user_id, next_day_time):
        before_midnight = [{"u_id": user_id, "visit_time": "23:59:30"}] * 5
        return (
            before_midnight
            + [{"u_id": user_id, "log_date": NEXT_DAY, "visit_time": next_day_time}] * 5
        )

    clicks_df = click_log(
        spark, make_clicks("fast", "00:00:29") + make_clicks("slow", "00:00:30")
    )
    assert rows_of(detect_click_bursts(clicks_df)) == [
        ("fast", 10, datetime(2024, 3, 10, 23, 59, 30), 10)
    ]
