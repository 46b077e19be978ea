"""Ad hoc searches of ``click_log``. The default criteria are examples; pass your own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs import menu
from clickwake.jobs import search as search_jobs
from clickwake.operators import search
from clickwake.operators.search import Criteria
from clickwake.plans.folders import resolve_output_and_journal
from clickwake.plans.sql_parts import CLICK_COLUMNS_SQL, criteria_sql, hits_sql
from clickwake.sources.tables import read_clicks, read_table

SIX_FIELD_EXAMPLE = Criteria(
    start_time="07:00:00",
    user_ids=("5", "00"),
    keywords=("天气", "车票", "驱动", "攻略"),
    urls=(".example", ".com.test"),
    min_rank=2,
    max_rank=10,
    min_ordinal=1,
    max_ordinal=3,
)


def search_by_time(
    spark: SparkSession, data_dir: str, start: str = "01:00:00", end: str = "02:00:00"
) -> DataFrame:
    """Return clicks within a time-of-day range on any date. Bounds are inclusive and compared as strings."""
    return search.search(read_clicks(spark, data_dir), Criteria(start, end))


CLICKS_IN_PERIOD_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM click_log WHERE visit_time BETWEEN '01:00:00' AND '02:00:00'
"""


def search_by_user(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[str] = ("70413926581", "4826007193354"),
) -> DataFrame:
    """Return clicks whose user ID contains any of ``user_ids``, flagging exact matches in ``exact_match``."""
    hits = search.search(read_clicks(spark, data_dir), Criteria(user_ids=user_ids))
    return hits.withColumn(
        "exact_match", Criteria(user_ids=user_ids, exact_users=True).predicate()
    )


CLICKS_OF_USERS_SQL = f"""
SELECT {CLICK_COLUMNS_SQL}, u_id IN ('70413926581', '4826007193354') AS exact_match
FROM click_log WHERE regexp_matches(u_id, '70413926581|4826007193354')
"""


def search_by_keyword(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("天气", "zelvo", "%_", "c++", "", "天气"),
) -> DataFrame:
    """Return clicks whose query contains any keyword literally, ignoring empty and duplicate keywords."""
    return search.search(read_clicks(spark, data_dir), Criteria(keywords=keywords))


CLICKS_WITH_KEYWORDS_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM click_log WHERE regexp_matches(query_word, '天气|zelvo|%_|c[+][+]')
"""


def search_by_url(
    spark: SparkSession,
    data_dir: str,
    urls: Sequence[str] = ("dorimaq", ".edu.test", "/go?ad="),
) -> DataFrame:
    """Return clicks whose URL, including the path and query string, contains any term literally."""
    return search.search(read_clicks(spark, data_dir), Criteria(urls=urls))


CLICKS_ON_URLS_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM click_log WHERE regexp_matches(url, 'dorimaq|[.]edu[.]test|/go[?]ad=')
"""


def search_ignore_case(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("ZeLvO", "PDF", "CAFÉ"),
    urls: Sequence[str] = ("WWW.", "Blog"),
) -> DataFrame:
    """Return clicks that match a keyword and a URL term case-insensitively, using Unicode lowercasing."""
    return search.search(
        read_clicks(spark, data_dir),
        Criteria(keywords=keywords, urls=urls, ignore_case=True),
    )


CLICKS_IGNORING_CASE_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM click_log
WHERE regexp_matches(lower(query_word), 'zelvo|pdf|café') AND regexp_matches(lower(url), 'www[.]|blog')
"""


def filter_rank(
    spark: SparkSession, data_dir: str, low: int | None = 11, high: int | None = 20
) -> DataFrame:
    """Filter clicks by result rank range, defaulting to the second page of results."""
    return search.search(
        read_clicks(spark, data_dir), Criteria(min_rank=low, max_rank=high)
    )


CLICKS_IN_RANKS_SQL = (
    f"SELECT {CLICK_COLUMNS_SQL} FROM click_log WHERE result_rank BETWEEN 11 AND 20"
)


def filter_ordinal(
    spark: SparkSession, data_dir: str, low: int | None = 5, high: int | None = None
) -> DataFrame:
    """Filter clicks by ordinal range, defaulting to a user's fifth and later clicks for a query."""
    return search.search(
        read_clicks(spark, data_dir), Criteria(min_ordinal=low, max_ordinal=high)
    )


LATE_CLICKS_SQL = f"SELECT {CLICK_COLUMNS_SQL} FROM click_log WHERE ordinal >= 5"


def search_six_fields(
    spark: SparkSession, data_dir: str, criteria: Criteria = SIX_FIELD_EXAMPLE
) -> DataFrame:
    """Return clicks that match all filters in ``criteria``, which may cover any of the six fields."""
    return search.search(read_clicks(spark, data_dir), criteria)


SIX_FIELD_HITS_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM click_log
WHERE visit_time >= '07:00:00' AND regexp_matches(u_id, '5|00')
    AND regexp_matches(query_word, '天气|车票|驱动|攻略') AND result_rank BETWEEN 2 AND 10
    AND ordinal BETWEEN 1 AND 3 AND regexp_matches(url, '[.]example|[.]com[.]test')
"""


def match_count(
    spark: SparkSession, data_dir: str, criteria: Criteria = SIX_FIELD_EXAMPLE
) -> DataFrame:
    """Return a search's total match count, the number a console would display and a truncation flag."""
    return search.count_matches(search.search(read_clicks(spark, data_dir), criteria))


MATCH_COUNT_SQL = f"""
SELECT count(*) AS total, least(total, 100) AS shown, total > 100 AS truncated FROM ({SIX_FIELD_HITS_SQL})
"""


def search_stored_log(
    spark: SparkSession,
    data_dir: str,
    condition: str = "08:00:00|22:00:00+1|27+天气|车票|zelvo+quvanto|news|www.",
    output: str | None = None,
) -> DataFrame:
    """Return the first 100 hits and the total count for a condition string, writing a journal under ``output``."""
    _, journal = resolve_output_and_journal(spark, output, "search")
    return search_jobs.search_stored_log(
        read_clicks(spark, data_dir), condition, journal
    )


FIRST_HITS_SQL = """
SELECT row_number() OVER (
        ORDER BY visit_time, u_id, query_word, result_rank NULLS FIRST, ordinal NULLS FIRST, url
    )::INTEGER AS pos,
    format('[{}, {}, {}, {}, {}, {}]', visit_time, u_id, query_word,
        coalesce(result_rank::VARCHAR, 'null'), coalesce(ordinal::VARCHAR, 'null'), url) AS rendered,
    count(*) OVER () AS total, count(*) OVER () > 100 AS truncated
FROM click_log
WHERE visit_time BETWEEN '08:00:00' AND '22:00:00' AND regexp_matches(u_id, '1|27')
    AND regexp_matches(query_word, '天气|车票|zelvo') AND regexp_matches(url, 'quvanto|news|www[.]')
QUALIFY pos <= 100
"""


def run_menu_commands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each command in ``menu_commands`` and return its outcome, writing a journal under ``output``."""
    _, journal = resolve_output_and_journal(spark, output, "menu")
    return menu.run_commands(
        read_table(spark, data_dir, "menu_commands"),
        read_clicks(spark, data_dir),
        journal,
    )


COMMAND_OUTCOMES_SQL = f"""
WITH commands AS (
    SELECT *, CASE WHEN menu_choice IN (2, 3) THEN string_split(typed_input, '+') ELSE [typed_input] END AS slots,
        CASE WHEN len(slots) > 4 THEN 'invalid' WHEN menu_choice BETWEEN 2 AND 6 THEN 'ok'
            ELSE 'skipped' END AS status
    FROM menu_commands
),
searches AS (SELECT command_id AS search_id, {criteria_sql("slots")} FROM commands),
{hits_sql(searches="searches")}
SELECT command_id, status, CASE WHEN status <> 'ok' THEN NULL
    WHEN menu_choice = 5 THEN (SELECT count(DISTINCT u_id) FROM click_log)
    WHEN menu_choice = 6 THEN (SELECT count(DISTINCT result_rank || ' ' || query_word) FROM click_log)
    ELSE (SELECT count(*) FROM hits WHERE search_id = command_id) END AS total
FROM commands
"""
