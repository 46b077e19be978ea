"""Write task journals to shared storage and read them back in line order."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from clickwake.functions.journal_entries import (
    ARGUMENTS,
    ENDED,
    ERROR_SEPARATOR,
    FAILED,
    INFO,
    STARTED,
)
from clickwake.functions.text import unescape_path
from clickwake.operators.ordering import with_running_sum
from clickwake.schemas import TABLES, create_empty_table
from clickwake.sources import files


class Journal:
    """Append-only task journal for a single run.

    Object stores do not support appends, so the journal is a ``<run>.journal`` folder with one small
    numbered segment file per write. An entry is durable as soon as the call that writes it returns.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._spark = spark
        self._run = f"{files.generate_run_name()}.journal"
        self._segments = 0

    def write(self, entries: Iterable[str]) -> None:
        """Write one timestamped line per entry. Each entry is a marker followed by a task name or message."""
        timestamp = f"[{datetime.now(UTC):%Y-%m-%d %H:%M:%S}] "
        text = "".join(
            timestamp + entry.replace("\r", " ").replace("\n", " ") + "\n"
            for entry in entries
        )
        if text:
            self._segments += 1
            files.write_text_atomically(
                self._spark, f"{self.folder}/{self._run}/{self._segments:09d}.txt", text
            )

    def info(self, *messages: str) -> None:
        """Record informational messages."""
        self.write(INFO + message for message in messages)

    def started(self, *tasks: str) -> None:
        """Record that tasks have started."""
        self.write(STARTED + task for task in tasks)

    def ended(self, *tasks: str) -> None:
        """Record that tasks have finished."""
        self.write(ENDED + task for task in tasks)

    def failed(self, *tasks: str, error: str) -> None:
        """Record that tasks have failed, with the error message."""
        self.write(FAILED + task + ERROR_SEPARATOR + error for task in tasks)

    @contextmanager
    def outcome(self, *tasks: str) -> Iterator[None]:
        """Record the completion or failure of already started tasks. Exceptions are re-raised."""
        try:
            yield
        except Exception as error:
            first_line = str(error).strip().partition("\n")[0]
            self.failed(*tasks, error=f"{type(error).__name__}: {first_line}")
            raise
        self.ended(*tasks)

    @contextmanager
    def task(self, *tasks: str) -> Iterator[None]:
        """Record the start of tasks that run together, then their completion or failure."""
        self.started(*tasks)
        with self.outcome(*tasks):
            yield

    @contextmanager
    def call(self, task: str, **arguments: Any) -> Iterator[None]:
        """Like :meth:`task`, but record the arguments needed to rerun the task just before its start entry."""
        arguments_json = json.dumps(
            {"task": task} | arguments, ensure_ascii=False, default=str
        )
        self.write([INFO + ARGUMENTS + arguments_json, STARTED + task])
        with self.outcome(task):
            yield


def read_journal_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the journals under a folder as ``file_name``, ``line_no`` and ``line``.

    A journal is a text file or a folder of segments written by :class:`Journal`. Its name is its path relative
    to ``folder``. Line numbers are computed per input split, so a large file is not read by a single task.
    """
    if not files.exists(spark, folder):
        return create_empty_table(spark, StructType.fromDDL(TABLES["journal_lines"]))
    file_system, hadoop_path = files.get_filesystem_and_path(spark, folder)
    depth = file_system.makeQualified(hadoop_path).depth()
    relative_path_pattern = (
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*?)(?:(?<=\.journal)/[^/]+)?\z"
    )
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        unescape_path(
            regexp_extract("_metadata.file_path", relative_path_pattern, 1)
        ).alias("file_name"),
        struct("_metadata.file_name", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    numbered_lines = with_running_sum(
        lines, "line_no", lit(1), ["file_name"], "split", "position"
    )
    return numbered_lines.select("file_name", "line_no", "line")
