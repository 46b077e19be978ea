"""Generate a data directory of edge cases that the table schemas allow. All data is synthetic, including malformed values."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from clickwake.schemas import TABLES
from tests.samples import make_arrow_table

_DAYS = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11), date(2024, 3, 14)]
_VALID_TIMES = [
    "00:00:00",
    "00:00:20",
    "01:59:50",
    "02:00:00",
    "02:30:00",
    "03:00:01",
    "09:00:00",
    "23:59:40",
]
_INVALID_TIMES = [
    None,
    "",
    " ",
    "9:05:00",
    "01:30",
    "24:00:00",
    "09:00:60",
    "09：00：00",
    "10:00:00\u2028",
]
_USERS = [
    None,
    "",
    "-",
    "1",
    "01",
    "1 ",
    "27",
    "570413926581",
    "70413926581",
    "１２",
    *["555"] * 10,
]
_QUERIES = [
    *(
        None,
        "",
        "[]",
        "[",
        "]",
        "[天气]",
        "[天气+天气]",
        "[车票\u3000Zelvo pdf]",
        "zelvo",
        "[c++]",
        "[50%_x]",
    ),
    *(
        '["a"\\b]',
        "[café]",
        "[cafe\u0301]",
        "[😀]",
        "[\uffee]",
        "[a]\u2028",
        "[\x00]",
        "a.com",
        f"[{'长' * 3000}]",
    ),
]
_RANKS = [None, -1, 0, 1, 1, 1, 2, 2, 3, 10, 11, 1000, 1001, 2**31 - 1, -(2**31)]
_URLS = [
    *(
        None,
        "",
        "/",
        "a.com",
        "A.COM/x",
        "www.a.com.",
        ".com",
        "x..com",
        "com.test",
        "b.com.test/go?ad=1",
    ),
    *(
        "HTTP://news.B.Com.Test:80/x",
        "1http://a.com",
        "www.ccdemo.test",
        "a.community.example?x=/",
        "192.0.2.1#f",
    ),
    *(
        "blog.dorimaq.example/a|b",
        "例子.test",
        "a\u2028b.com/c",
        f"www.{'x.' * 1500}example/{'y' * 2000}",
    ),
]
_NUMBER_TOKENS = [
    "1",
    "1",
    "2",
    "07",
    "+3",
    "-0",
    "2147483648",
    "1.0",
    "1e1",
    "x",
    "１",
    "",
    "0" * 30 + "5",
    "\x011",
]
_TERMS = [
    None,
    "",
    "1",
    "55",
    "天气",
    "气+天",
    "%_",
    ".",
    ".com",
    "com",
    "A",
    "😀",
    "\x00",
    "][",
    " ",
]
_TYPED_INPUTS = [
    *(
        "",
        "+++",
        "++++",
        "+++#",
        "+++#|a",
        "++#",
        "02:00:00",
        "|02:00:00",
        " | ",
        "09:00:00|00:00:00",
    ),
    *(
        "00:00:00|02:30:00|x+5|5||1+天气+com",
        "00:00:00|02:00:00+++",
        "天气",
        "++c++",
        "\u3000|",
    ),
]
_TIMESTAMPS = [
    *[
        "2024-03-10 01:59:59",
        "2024-03-10 02:30:00",
        "2024-03-10 03:00:01",
        "2024-02-29 00:00:00",
    ]
    * 5,
    *(
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-3-10 10:00:00",
    ),
]
_ENTRIES = [
    *[
        "Task Started: load",
        "Task Ended: load",
        "ERROR: Task Failed: load - a - b",
        "Task Started: scan",
    ]
    * 3,
    *(
        "Task Started: ",
        "Task Started: load ",
        "task started: load",
        "Task Ended: 夜间\u2028汇总",
    ),
    *(
        "ERROR: Task Failed: scan - ",
        "ERROR: Task Failed:  - x",
        "ERROR: Task Failed:  -  - x",
    ),
    *(
        "ERROR: Task Failed: load",
        "INFO: ",
        "INFO:",
        "INFO: Task Ended: load",
        "INFO: cache miss",
    ),
    *(
        "INFO: cache hit: 007",
        "INFO: matches: 12",
        "INFO: matches: -1",
        f"INFO: matches: {'9' * 19}",
    ),
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_click() -> tuple:
        fields = (
            pick(_VALID_TIMES * 4 + _INVALID_TIMES),
            *map(pick, (_USERS, _QUERIES, _RANKS, _RANKS, _URLS)),
        )
        return pick(_DAYS), *fields

    def make_log_line() -> str:
        _, time, user, query, _, _, url = make_click()
        tokens = [
            time,
            user,
            query,
            pick(_NUMBER_TOKENS),
            pick(["1", "2", " 3"]),
            url,
            "extra",
        ]
        truncated = tokens[: pick([0, 3, 5, 6, 6, 6, 6, 6, 7])]
        delimited = "".join(
            pick(["\t"] * 20 + [" ", "\t\t", "\x0b", "\x0c"]) + (token or "")
            for token in truncated
        )
        return (
            pick(["", "", "", " ", "\x01"])
            + delimited[1:]
            + pick(["", "", "", "\t", "\x1a", "\x85"])
        )

    def make_terms() -> list[str | None] | None:
        return pick([None, [], rng.choices(_TERMS, k=pick([1, 4]))])

    def make_journal_line() -> str:
        entry = pick(
            [pick(_ENTRIES)] * 5 + [f"INFO: search input: {pick(_TYPED_INPUTS)}"]
        )
        return pick(
            [f"[{pick(_TIMESTAMPS)}] {entry}"] * 15
            + ["", f" [{pick(_TIMESTAMPS)}] {entry}", "\tat a.b(C:1)"]
        )

    def make_input_files() -> list[str | None] | None:
        return pick(
            [
                None,
                *(
                    rng.choices([*log_files, *log_files, None, "A.LOG"], k=size)
                    for size in (0, 1, 1, 2, 3)
                ),
            ]
        )

    def make_timestamp() -> datetime:
        return datetime(2024, 3, pick([10, 11, 15]), pick([0, 2]))

    clicks = [make_click() for _ in range(500)]
    clicks += [
        (_DAYS[1], "02:00:00", "555", pick(["[a]", "[b]"]), 1, 1, "a.com")
        for _ in range(250)
    ]
    clicks.append((date(2024, 3, 13), *[None] * 6))
    log_files = {
        name: [(pick(_DAYS[:2]), make_log_line()) for _ in range(70)]
        for name in ("a.log", "007", "_日志 %/.log")
    }
    log_files["copies"] = [(_DAYS[1], "02:00:00\t555\t[a]\t1\t1\ta.com")] * 200
    log_files |= {
        "again": log_files["007"][::-1],
        "cut": log_files["007"][:-1],
        "": [(_DAYS[2], ""), (date(2024, 3, 20), "x")],
    }
    log_files["new day"] = [(date(2024, 3, 21), line) for _, line in log_files["007"]]
    time_bounds = [None] * 20 + _VALID_TIMES + _INVALID_TIMES
    search_ids = ["", "a/b=c", *(f"s{i}" for i in range(58))]
    return {
        "click_log": [
            (f"{rng.getrandbits(128):032x}", *click, make_timestamp())
            for click in clicks
        ],
        "log_lines": [
            (name, line_no, *line)
            for name, lines in log_files.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "journal_lines": [
            (name, line_no, make_journal_line())
            for name in ("a", "b")
            for line_no in range(1, 300)
        ],
        "saved_searches": [
            (
                search_id,
                pick(time_bounds),
                pick(time_bounds),
                make_terms(),
                make_terms(),
                make_terms(),
            )
            for search_id in search_ids
        ],
        "search_history": [
            (
                seq**3,
                pick([None, "gone", *search_ids[:40]]),
                pick([None, make_timestamp(), make_timestamp()]),
            )
            for seq in range(-50, 250)
        ],
        "menu_commands": [
            (seq, pick([None, 1, 2, 2, 3, 4, 4, 5, 6]), pick([None, *_TYPED_INPUTS]))
            for seq in range(-2, 60)
        ],
        "site_suffixes": [
            (suffix,)
            for suffix in ("cc", "com", "com.test", "test", "example", "b.com.test")
        ],
        "query_labels": [
            (
                label_id,
                pick([*_QUERIES[1:], "[never clicked]"]),
                pick([None, "", "travel", "weather"]),
                label_id % 4 == 0,
            )
            for label_id in range(40)
        ],
        "user_labels": [
            (user, pick([None, True, False]), pick([False, False, True]))
            for user in _USERS[1:11]
        ],
        "task_arguments": [
            (
                name,
                line_no,
                pick([None, *_TYPED_INPUTS]),
                make_input_files(),
                pick([None, False, False, True]),
            )
            for name in ("a", "b")
            for line_no in range(1, 290)
        ],
    }


def write(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
