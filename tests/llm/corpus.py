"""Small test corpora with synthetic text generated from random syllables."""

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "row key data run place turn origin spans cut counts scan number id all part tile a.b".split()

Document = tuple[int | None, str | None, str | None]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri vo en ar ül é sh th on".split()
    tokens = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        starts_sentence = not tokens or "." in tokens[-1]
        separator = rng.choices((" ", ", ", ". ", ".\n"), (85, 6, 7, 2))[0]
        tokens.append((word.title() if starts_sentence else word) + separator)
    return "".join(tokens).rstrip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def make_numbered_documents(
    texts: Iterable[str | None], first_id: int = 0
) -> list[Document]:
    """Build documents with consecutive IDs, assigned round-robin to three sources."""
    return [
        (doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[Document]:
    """Build edge cases: nulls in each column; empty, blank, non-ASCII and very long texts; duplicate IDs and rows."""
    return [
        (-5, None, "s0"),
        (1001, "", None),
        (1002, " \t\r\n\x0b\x0c ", "s1"),
        (1003, "one", ""),
        (1004, "naïve 天气　预报 😀 x \x00 \x1c İ K", "天"),
        (1005, generate_prose(60_000, 1005), "s2"),
        (1006, generate_prose(150, 1006), None),
        (1006, generate_prose(150, 1006), None),
        (1007, generate_prose(90, 1007), "s0"),
        (1007, generate_prose(95, 1008), "s0"),
        (None, generate_prose(120, 1009), "s1"),
        (None, generate_prose(130, 1010), "s1"),
        (None, None, None),
        (2**63 - 1, generate_prose(70, 1011), "s2"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a documents DataFrame, filling each extra column with its own name."""
    records = [
        (doc_id, text, source and "en", source, len(text) if text else None)
        for doc_id, text, source in rows
    ]
    table = pa.Table.from_struct_array(pa.array(records, pa.struct(DOCUMENTS)))
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def read_sample_documents(data_dir: str) -> list[Document]:
    """Read the documents in ``data_dir`` as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def preserves_colliding_columns(df: DataFrame) -> bool:
    """Return whether the extra columns added by :func:`documents` are unchanged."""
    return set(to_multiset(df, *(f"`{name}`" for name in COLLIDING_COLUMN_NAMES))) == {
        tuple(COLLIDING_COLUMN_NAMES)
    }


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow", "ExistingRDD"))
