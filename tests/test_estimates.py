"""Check approximate aggregations against exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from clickwake.jobs.reports import update_site_reach
from clickwake.operators.users import sample_users
from clickwake.plans import estimates
from clickwake.plans.sql_parts import suffix_site_sql
from clickwake.sources.tables import read_clicks
from tests.duck import fetch
from tests.samples import DAY, click_log, rows_of


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def allowances_used(estimate, exact):
    return abs(estimate - exact) / max(0.05 * exact, 2)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch(
        data_dir,
        """SELECT coalesce(log_date::VARCHAR, 'all') AS period, count(*), count(DISTINCT u_id),
            count(DISTINCT query_word), count(DISTINCT url)
        FROM click_log GROUP BY ROLLUP (log_date) ORDER BY period""",
    )
    for estimated, exact in zip(
        rows_of(estimates.approx_distinct_counts(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert max(map(allowances_used, estimated[2:], exact[2:])) <= 1


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    exact_rows = fetch(
        data_dir,
        f"""WITH {suffix_site_sql()},
        visits AS (SELECT * FROM sited WHERE url IS NOT NULL AND u_id IS NOT NULL),
        days AS (SELECT site, log_date AS last_day, count(*) AS cnt FROM visits GROUP BY ALL)
        SELECT site, last_day, cnt, count(DISTINCT u_id) FROM days JOIN visits USING (site)
        WHERE log_date BETWEEN last_day - 6 AND last_day GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, exact in zip(
        rows_of(estimates.approx_site_reach(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert allowances_used(estimated[3], exact[3]) <= 1


def test_reach_updates_incrementally_from_stored_sketches(spark, tmp_path):
    for day_offset, user_id in ((0, ""), (6, "2"), (7, "3")):
        daily_clicks = click_log(
            spark, [{"log_date": DAY + timedelta(day_offset), "u_id": user_id}]
        )
        reach = update_site_reach(daily_clicks, str(tmp_path))
    assert [row[-1] for row in rows_of(reach)] == [1, 2, 2]


def test_heavy_hitters_include_all_frequent_queries_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = dict(
        fetch(
            data_dir,
            "SELECT query_word, count(*) FROM click_log WHERE query_word NOTNULL GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    results = estimates.approx_heavy_queries(spark, data_dir).collect()
    assert {row.query_word for row in results} >= {
        query for query, count in exact_counts.items() if count >= total / 1000
    }
    for query, estimate, reported_total in results:
        assert reported_total == total
        assert (
            exact_counts[query] >= total / 2000
            and abs(estimate - exact_counts[query]) <= total / 2000
        )


def test_rank_quantiles_are_within_half_a_percent(spark, data_dir):
    ranks_by_site = defaultdict(list)
    sql = f"WITH {suffix_site_sql()} SELECT site, result_rank FROM sited WHERE url NOTNULL AND result_rank NOTNULL"
    for site, rank in fetch(data_dir, sql):
        ranks_by_site[site].append(rank)
    results = estimates.approx_rank_quantiles(spark, data_dir).collect()
    assert {row.site: row.cnt for row in results} == {
        site: len(values) for site, values in ranks_by_site.items()
    }
    for site, count, *values in results:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in ranks_by_site[site]
            assert (
                sum(rank < value for rank in ranks_by_site[site]) / count
                <= quantile + 0.005
            )
            assert (
                sum(rank <= value for rank in ranks_by_site[site]) / count
                >= quantile - 0.005
            )


def test_sampling_deterministically_keeps_all_clicks_for_ten_percent_of_users(
    spark, data_dirs
):
    log = read_clicks(spark, data_dirs["sf0.01"])
    clicks = rows_of(log)
    sampled_clicks = rows_of(sample_users(log))
    users = {click[3] for click in clicks} - {None}
    sampled_users = {click[3] for click in sampled_clicks}
    assert (
        sampled_users < users
        and abs(len(sampled_users) - len(users) / 10) <= 1.5 * len(users) ** 0.5
    )
    assert sampled_clicks == [click for click in clicks if click[3] in sampled_users]
    single_day_sample = rows_of(
        sample_users(log.filter(log.log_date == DAY).repartition(5))
    )
    assert single_day_sample == [click for click in sampled_clicks if click[1] == DAY]
