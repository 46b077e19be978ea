"""Test the built-in analyses against their reference SQL queries."""

import pytest

from clickwake.cli import analyses
from clickwake.plans import (
    click_graph,
    deliveries,
    journals,
    query_stats,
    ranks,
    saved_searches,
    searches,
    stored_log,
    traffic,
    users,
)
from tests.duck import assert_matches_sql

SQL_BY_ANALYSIS = {
    deliveries.parse_tab_lines: deliveries.TAB_CLICKS_SQL,
    deliveries.parse_single: deliveries.SINGLE_CLICKS_SQL,
    deliveries.parse_collapsed: deliveries.COLLAPSED_CLICKS_SQL,
    deliveries.quarantine_bad_lines: deliveries.BAD_LINES_SQL,
    deliveries.split_rule_comparison: deliveries.SPLIT_RULE_OUTCOMES_SQL,
    deliveries.resent_files: deliveries.DUPLICATE_FILES_SQL,
    stored_log.log_quality_profile: stored_log.QUALITY_PROFILE_SQL,
    stored_log.double_load_audit: stored_log.DUPLICATE_LOADS_SQL,
    stored_log.daily_load_report: stored_log.DAILY_LOADS_SQL,
    stored_log.load_delay_profile: stored_log.LOAD_DELAYS_SQL,
    stored_log.export_report_json: stored_log.DAILY_QUERY_COUNTS_SQL,
    stored_log.merge_query_counts: stored_log.MERGED_QUERY_COUNTS_SQL,
    searches.search_stored_log: searches.FIRST_HITS_SQL,
    searches.search_by_time: searches.CLICKS_IN_PERIOD_SQL,
    searches.search_by_user: searches.CLICKS_OF_USERS_SQL,
    searches.search_by_keyword: searches.CLICKS_WITH_KEYWORDS_SQL,
    searches.search_by_url: searches.CLICKS_ON_URLS_SQL,
    searches.search_ignore_case: searches.CLICKS_IGNORING_CASE_SQL,
    searches.filter_rank: searches.CLICKS_IN_RANKS_SQL,
    searches.filter_ordinal: searches.LATE_CLICKS_SQL,
    searches.search_six_fields: searches.SIX_FIELD_HITS_SQL,
    searches.match_count: searches.MATCH_COUNT_SQL,
    searches.run_menu_commands: searches.COMMAND_OUTCOMES_SQL,
    saved_searches.search_batch: saved_searches.FIRST_HITS_PER_SEARCH_SQL,
    saved_searches.search_batch_counts: saved_searches.HIT_COUNTS_SQL,
    saved_searches.search_site_breakdown: saved_searches.TOP_SITES_PER_SEARCH_SQL,
    saved_searches.equivalent_searches: saved_searches.EQUIVALENT_SEARCHES_SQL,
    saved_searches.recent_searches: saved_searches.RECENT_SEARCHES_SQL,
    saved_searches.search_with_cache: saved_searches.ANSWERED_REQUESTS_SQL,
    saved_searches.cache_size_curve: saved_searches.CACHE_SIZE_CURVE_SQL,
    saved_searches.refresh_saved_results: saved_searches.SAVED_RESULTS_SQL,
    traffic.total_searches: traffic.TOTAL_SEARCHES_SQL,
    traffic.count_by_query: traffic.QUERY_COUNTS_SQL,
    traffic.count_by_site: traffic.SITE_COUNTS_SQL,
    traffic.traffic_report_page: traffic.TRAFFIC_REPORT_PAGE_SQL,
    traffic.distinct_counts: traffic.DISTINCT_COUNTS_SQL,
    traffic.traffic_report_top: traffic.BUSIEST_PER_DAY_SQL,
    traffic.traffic_report_batch: traffic.PERIOD_SUMMARIES_SQL,
    traffic.traffic_rollup: traffic.TRAFFIC_ROLLUP_SQL,
    traffic.traffic_per_minute: traffic.TRAFFIC_PER_MINUTE_SQL,
    traffic.site_rule_comparison: traffic.SITE_RULE_DIFFERENCES_SQL,
    ranks.count_by_rank: ranks.RANK_COUNTS_SQL,
    ranks.count_by_query_rank: ranks.QUERY_RANK_COUNTS_SQL,
    ranks.rank_by_ordinal: ranks.RANK_BY_ORDINAL_SQL,
    ranks.fit_rank_decay: ranks.RANK_DECAY_SQL,
    users.count_by_user: users.USER_COUNTS_SQL,
    users.user_daily_counts: users.USER_DAILY_COUNTS_SQL,
    users.user_frequency_distribution: users.FREQUENCY_DISTRIBUTION_SQL,
    users.user_retention: users.RETENTION_SQL,
    users.user_sessions: users.SESSIONS_SQL,
    users.query_reformulations: users.REFORMULATIONS_SQL,
    users.user_click_bursts: users.CLICK_BURSTS_SQL,
    query_stats.top_queries_per_hour: query_stats.TOP_QUERIES_PER_HOUR_SQL,
    query_stats.top_urls_per_query: query_stats.TOP_URLS_PER_QUERY_SQL,
    query_stats.trending_queries: query_stats.TRENDING_QUERIES_SQL,
    query_stats.query_term_counts: query_stats.TERM_COUNTS_SQL,
    query_stats.query_click_quality: query_stats.CLICK_QUALITY_SQL,
    query_stats.suggest_query_completions: query_stats.COMPLETIONS_SQL,
    click_graph.related_queries: click_graph.RELATED_QUERIES_SQL,
    click_graph.site_authority: click_graph.SITE_AUTHORITY_SQL,
    click_graph.expand_search_keyword: click_graph.KEYWORD_WALK_SQL,
    journals.parse_journal: journals.JOURNAL_EVENTS_SQL,
    journals.task_runs: journals.TASK_RUNS_SQL,
    journals.unfinished_tasks: journals.UNFINISHED_TASKS_SQL,
    journals.task_duration_stats: journals.TASK_DURATION_STATS_SQL,
    journals.parse_search_conditions: journals.SEARCH_CONDITIONS_SQL,
    journals.journal_search_audit: journals.SEARCH_AUDIT_SQL,
}

ANALYSES_WITHOUT_SQL = [
    analysis for analysis in analyses().values() if analysis not in SQL_BY_ANALYSIS
]


@pytest.mark.parametrize("analysis", SQL_BY_ANALYSIS)
def test_matches_sql_on_sample_data(spark, data_dirs, analysis):
    assert_matches_sql(
        analysis(spark, data_dirs["sf0.01"]),
        data_dirs["sf0.01"],
        SQL_BY_ANALYSIS[analysis],
    )


@pytest.mark.parametrize("analysis", SQL_BY_ANALYSIS)
def test_matches_sql_on_edge_cases_with_small_chunks(
    spark, data_dirs, tiny_pieces, analysis
):
    assert_matches_sql(
        analysis(spark, data_dirs["odd"]), data_dirs["odd"], SQL_BY_ANALYSIS[analysis]
    )


@pytest.mark.parametrize("analysis", SQL_BY_ANALYSIS)
def test_matches_sql_on_empty_tables(spark, data_dirs, analysis):
    assert_matches_sql(
        analysis(spark, data_dirs["empty"]),
        data_dirs["empty"],
        SQL_BY_ANALYSIS[analysis],
    )


@pytest.mark.parametrize("analysis", ANALYSES_WITHOUT_SQL)
def test_analyses_without_sql_handle_edge_cases_and_empty_tables(
    spark, data_dirs, analysis
):
    edge_case_result_df = analysis(spark, data_dirs["odd"])
    empty_result_df = analysis(spark, data_dirs["empty"])
    assert edge_case_result_df.dtypes == empty_result_df.dtypes
    assert (
        all(None not in row for row in edge_case_result_df.collect())
        or analysis is users.sample_user_panel
    )
    assert list(map(tuple, empty_result_df.collect())) in ([], [("all", 0, 0, 0, 0)])
