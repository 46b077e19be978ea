"""DuckDB SQL expressions and common table expressions (CTEs) shared across analyses."""

CLICK_COLUMNS_SQL = (
    "row_id, log_date, visit_time, u_id, query_word, result_rank, ordinal, url"
)

VALID_TIME_SQL = (
    "regexp_full_match(visit_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
)

# Expressions that tokenize the `line` column, keyed by split rule.
SPLIT_SQL = {
    "single": r"regexp_split_to_array(regexp_replace(line, '[\t-\r ]+$', ''), '[\t-\r ]')",
    "collapsed": r"regexp_split_to_array(regexp_replace(line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '[\t-\r ]+')",
    "tab": "string_split(line, chr(9))",
}

TIMED_CLICKS_SQL = f"""
timed AS (
    SELECT *, log_date + TRY_CAST(visit_time AS TIME) AS moment FROM click_log WHERE {VALID_TIME_SQL}
)"""

EVENTS_SQL = r"""
stamped AS (
    SELECT file_name, line_no, substr(line, 23) AS body,
        CASE WHEN regexp_matches(line, '^\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\] ')
            AND line NOT LIKE '[0000%' THEN TRY_CAST(substr(line, 2, 19) AS TIMESTAMP) END AS stamp
    FROM journal_lines
),
events AS (
    SELECT file_name, line_no,
        CASE WHEN stamp IS NULL THEN 'unparsed'
            WHEN body LIKE 'Task Started: _%' THEN 'start'
            WHEN body LIKE 'Task Ended: _%' THEN 'end'
            WHEN body LIKE 'ERROR: Task Failed: _% - %' THEN 'fail'
            WHEN body LIKE 'INFO: %' THEN 'info'
            ELSE 'unparsed' END AS kind,
        CASE WHEN kind <> 'unparsed' THEN stamp END AS ts,
        CASE kind WHEN 'start' THEN substr(body, 15) WHEN 'end' THEN substr(body, 13)
            WHEN 'fail' THEN regexp_extract(body, '(?s)^ERROR: Task Failed: (.+?) - ', 1) END AS task,
        CASE kind WHEN 'info' THEN substr(body, 7)
            WHEN 'fail' THEN regexp_extract(body, '(?s)^ERROR: Task Failed: .+? - (.*)', 1) END AS message
    FROM stamped
)"""

RUNS_SQL = f"""{EVENTS_SQL},
entries AS (
    SELECT *, lag(kind) OVER journal AS last_kind, lead(kind) OVER journal AS next_kind,
        lead(ts) OVER journal AS next_ts, lead(message) OVER journal AS next_message
    FROM events WHERE kind IN ('start', 'end', 'fail')
    WINDOW journal AS (PARTITION BY file_name, task ORDER BY line_no)
),
runs AS (
    SELECT file_name, line_no, task,
        CASE next_kind WHEN 'end' THEN 'finished' WHEN 'fail' THEN 'failed' ELSE 'unfinished' END AS status,
        ts AS started_at, CASE WHEN next_kind <> 'start' THEN next_ts END AS ended_at, next_message AS error,
        date_diff('second', started_at, ended_at) AS seconds
    FROM entries WHERE kind = 'start'
    UNION ALL
    SELECT file_name, line_no, task, 'failed', NULL, ts, message, NULL
    FROM entries WHERE kind = 'fail' AND last_kind IS DISTINCT FROM 'start'
)"""


def bound_sql(bound: str) -> str:
    """Build an expression that returns the time bound, or null if it is blank."""
    return rf"CASE WHEN regexp_matches({bound}, '[^\t-\r ]') THEN {bound} END"


def terms_sql(terms: str) -> str:
    """Build an expression that removes nulls, empty strings and duplicates from a list of terms."""
    dedup_predicate = f"term <> '' AND list_position({terms}, term) = place"
    return f"coalesce(list_filter({terms}, lambda term, place: {dedup_predicate}), [])"


def period_sql(time_range: str) -> str:
    """Build the `start_time` and `end_time` columns from a pipe-delimited time range."""
    start, end = (
        bound_sql(f"string_split({time_range}, '|')[{index}]") for index in (1, 2)
    )
    return f"{start} AS start_time, {end} AS end_time"


def criteria_sql(fields: str) -> str:
    """Build the criteria columns from a condition string that has been split into a list of fields."""
    users, keywords, urls = (
        terms_sql(f"string_split({field}, '|')")
        for field in (f"{fields}[2]", f"{fields}[3]", f"nullif({fields}[4], '#')")
    )
    return f"{period_sql(f'{fields}[1]')}, {users} AS user_ids, {keywords} AS keywords, {urls} AS urls"


def hits_sql(clicks: str = "click_log", searches: str = "saved_searches") -> str:
    """Build the `hits` CTE, which joins each search to its matching clicks."""
    term_predicates = " AND ".join(
        f"(len({terms}) = 0 OR len(list_filter({terms}, lambda term: contains({field}, term))) > 0)"
        for terms, field in (
            ("user_ids", "u_id"),
            ("keywords", "query_word"),
            ("urls", "url"),
        )
    )
    return f"""
criteria AS (
    SELECT search_id, {bound_sql("start_time")} AS low, {bound_sql("end_time")} AS high,
        {terms_sql("user_ids")} AS user_ids, {terms_sql("keywords")} AS keywords, {terms_sql("urls")} AS urls
    FROM {searches}
),
hits AS (
    SELECT search_id, {clicks}.* FROM criteria JOIN {clicks}
    ON (low IS NULL OR visit_time >= low) AND (high IS NULL OR visit_time <= high) AND {term_predicates}
)"""


def suffix_site_sql(clicks: str = "click_log") -> str:
    """Build the `sited` CTE, which adds `host` and `site` to each click using the longest matching suffix."""
    return f"""
hosted AS (
    SELECT *, regexp_extract(regexp_replace(lower(url), '^[a-z][a-z0-9+.-]*://', ''), '^[^/:?#]*') AS host
    FROM {clicks}
),
endings AS (
    SELECT host, suffix, regexp_extract(left(host, -length(suffix) - 1), '[^.]*$') AS own_label
    FROM (SELECT DISTINCT host FROM hosted) JOIN site_suffixes ON ends_with(host, '.' || suffix)
),
sited AS (
    SELECT hosted.*, coalesce(ending, host) AS site
    FROM hosted LEFT JOIN (
        SELECT host, arg_max(own_label || '.' || suffix, length(suffix)) AS ending
        FROM endings WHERE own_label <> '' GROUP BY host
    ) USING (host)
)"""


def first_match_site_sql(clicks: str) -> str:
    """Build the `first_matched` CTE, which adds `first_match_site` to each click using the first matching suffix."""
    return f"""
raw_hosted AS (SELECT *, split_part(url, '/', 1) AS raw_host FROM {clicks}),
first_suffixes AS (
    SELECT raw_host, suffix, strpos(lower(raw_host), '.' || suffix) AS dot
    FROM (SELECT DISTINCT raw_host FROM raw_hosted) JOIN site_suffixes ON contains(lower(raw_host), '.' || suffix)
    QUALIFY row_number() OVER (PARTITION BY raw_host ORDER BY dot, length(suffix) DESC) = 1
),
first_matched AS (
    SELECT raw_hosted.*, coalesce(
        regexp_extract(left(raw_host, dot - 1), '[^.]*$') || substr(raw_host, dot, length(suffix) + 1), raw_host
    ) AS first_match_site
    FROM raw_hosted LEFT JOIN first_suffixes USING (raw_host)
)"""


def parsed_sql(rule: str, cte_name: str = "parsed") -> str:
    """Build a CTE of log lines with their `split` tokens, six parsed fields and strict validation `outcome`."""
    rank, ordinal = (
        f"CASE WHEN regexp_full_match(split[{index}], '[+-]?[0-9]+') THEN TRY_CAST(split[{index}] AS INTEGER) END"
        for index in (4, 5)
    )
    return f"""
{cte_name} AS (
    SELECT *, split[1] AS visit_time, split[2] AS u_id, split[3] AS query_word,
        {rank} AS result_rank, {ordinal} AS ordinal, split[6] AS url,
        CASE WHEN len(split) < 6 THEN 'too_few' WHEN len(split) > 6 THEN 'too_many'
            WHEN list_contains(split, '') THEN 'empty_field'
            WHEN result_rank IS NULL OR ordinal IS NULL THEN 'bad_integer' ELSE 'ok' END AS outcome
    FROM (SELECT *, {SPLIT_SQL[rule]} AS split FROM log_lines)
)"""
