from datetime import datetime

import pytest

from clickwake.operators import audits
from clickwake.schemas import RECORD_COLUMNS
from tests.samples import DAY, NINE_CLICKS, make_click_rows, rows_of, table

FIRST = datetime(2024, 3, 12)
SECOND = datetime(2024, 3, 13)


def stored_log(spark, clicks_by_load):
    """Build a click log from clicks keyed by load time. Row IDs restart at 1 per load, so they are not unique."""
    rows = [
        (*row, loaded_at)
        for loaded_at, clicks in clicks_by_load.items()
        for row in make_click_rows(clicks)
    ]
    return table(spark, "click_log", rows)


@pytest.mark.parametrize("audit", [audits.double_loads, audits.daily_loads])
def test_unskewed_records_are_shuffled_once(spark, capsys, audit):
    audit(stored_log(spark, {FIRST: NINE_CLICKS, SECOND: NINE_CLICKS})).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("url#" in shuffle for shuffle in shuffles) == 1


@pytest.mark.parametrize("click", [{}, dict.fromkeys(RECORD_COLUMNS)])
def test_skewed_records_are_pre_aggregated(spark, tiny_pieces, click):
    log = stored_log(spark, {FIRST: [click] * 50 + NINE_CLICKS, SECOND: [click] * 30})
    assert rows_of(
        audits._count_copies_per_load(log).filter("cnt > 2"), "loaded_at", "cnt"
    ) == [(FIRST, 50), (SECOND, 30)]
    assert rows_of(audits.double_loads(log)) == [
        (FIRST, 59, 0, 9, 0.0),
        (SECOND, 30, 30, 0, 1.0),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_matching_is_null_safe_and_null_load_times_are_unordered(
    spark, request, crowded
):
    if crowded:
        request.getfixturevalue("tiny_pieces")
    all_null = dict.fromkeys(RECORD_COLUMNS)
    null_url = {"url": None}
    empty_url = {"url": ""}
    loads = {
        None: [all_null, all_null],
        FIRST: [all_null, all_null, null_url],
        SECOND: [all_null, null_url, null_url, empty_url],
    }
    log = stored_log(spark, loads)
    assert rows_of(audits.double_loads(log)) == [
        (None, 2, 0, 1, 0.0),
        (FIRST, 3, 0, 2, 0.0),
        (SECOND, 4, 3, 1, 0.75),
    ]
    assert rows_of(
        audits.daily_loads(log), "log_date", "loaded_at", "cnt", "already_stored"
    ) == [
        (None, None, 2, 0),
        (None, FIRST, 2, 0),
        (None, SECOND, 1, 1),
        (DAY, FIRST, 1, 0),
        (DAY, SECOND, 3, 2),
    ]
    assert audits.double_loads(stored_log(spark, {})).isEmpty()
