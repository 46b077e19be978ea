"""Sample data and helpers for the tests. All clicks, users and URLs are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickwake.schemas import CLICK_FIELDS, CLICK_SCHEMA, TABLES
from clickwake.sources.journal import Journal

DAY = date(2024, 3, 10)

# Rows 5 and 6 are duplicates, and row 4 has a pipe in its URL.
NINE_RECORDS = [
    ("00:00:00", "007001", "[天气预报]", 1, 1, "www.example.com/a.html"),
    ("00:00:00", "007002", "[天气预报]", 2, 1, "news.example.com/b"),
    ("00:00:01", "007001", "[Spark教程]", 1, 2, "docs.sample.org/Spark"),
    ("00:00:01", "17001", "[spark+sql]", 10, 1, "blog.sample.org/x|y"),
    ("00:00:02", "900", "[火车票]", 3, 1, "shop.demo.com.cn/t?id=1"),
    ("00:00:02", "900", "[火车票]", 3, 1, "shop.demo.com.cn/t?id=1"),
    ("00:00:03", "007002", "[天气预报]", 10, 2, "www.ccdemo.com/"),
    ("12:30:00", "42", "[100%_a.b]", 1, 1, "192.0.2.1:8080/i"),
    ("23:59:59", "42", "[天气]", 2, 2, "WWW.Example.COM"),
]
NINE_CLICKS = [dict(zip(CLICK_FIELDS, record)) for record in NINE_RECORDS]
SAMPLE_LINES = ["\t".join(map(str, record)) for record in NINE_RECORDS]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame. ``schema`` is a DDL string or the name of a known table."""
    schema = TABLES.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).repartition(3)


def make_click_rows(clicks: Iterable[Mapping], first_id: int = 1) -> list[tuple]:
    """Build click rows with sequential IDs, using defaults for unspecified fields."""
    defaults = dict(
        log_date=DAY,
        visit_time="10:00:00",
        u_id="1",
        query_word="[q]",
        result_rank=1,
        ordinal=1,
        url="a.com",
    )
    return [
        (str(row_id), *(defaults | dict(click)).values())
        for row_id, click in enumerate(clicks, first_id)
    ]


def click_log(spark: SparkSession, clicks: Iterable[Mapping]) -> DataFrame:
    return table(spark, CLICK_SCHEMA, make_click_rows(clicks))


def log_lines(
    spark: SparkSession, lines_by_day: Mapping[date, Sequence[str]]
) -> DataFrame:
    rows = [
        (f"{day}.log", line_no, day, line)
        for day, lines in lines_by_day.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, "log_lines", rows)


def journal_lines(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return table(
        spark,
        "journal_lines",
        [("console.txt", line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def write_delivery_file(
    base_dir: Path, lines: Sequence[str], file_name: str = "clicks.log", day: date = DAY
) -> str:
    """Write a log file to its date partition under ``base_dir/in`` and return that root path."""
    partition_dir = base_dir / "in" / f"log_date={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(base_dir / "in")


def read_journal_entries(journal: Journal) -> list[str]:
    """Return all entries in the journal's folder in write order, omitting timestamps and logged arguments."""
    segments = sorted(
        Path(journal.folder).glob("*/[0-9]*.txt"),
        key=lambda path: (path.stat().st_mtime_ns, path),
    )
    entries = [
        line.partition("] ")[2]
        for segment in segments
        for line in segment.read_text("utf-8").splitlines()
    ]
    return [entry for entry in entries if not entry.startswith("INFO: arguments: ")]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_row_ids(clicks: DataFrame) -> list[int]:
    return sorted(int(click.row_id) for click in clicks.collect())
