import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from clickwake.session import build_session
from clickwake.sources.journal import Journal
from clickwake.sources.store import ClickStore
from tests import odd_tables, samples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny tasks, where large memory pages and the optimising JIT only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        # This zone has a DST gap on 2024-03-10, which exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the data folders for three scale factors, edge-case tables and empty tables."""
    folders = {
        scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    folders["odd"] = odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )
    folders["empty"] = odd_tables.write(tmp_path_factory.mktemp("empty"), {})
    return folders


@pytest.fixture(scope="session")
def log(spark: SparkSession) -> DataFrame:
    """Return nine sample clicks with sequential row IDs 1 to 9."""
    return samples.click_log(spark, samples.NINE_CLICKS)


@pytest.fixture
def journal(spark: SparkSession, tmp_path: Path) -> Journal:
    return Journal(spark, str(tmp_path / "journal"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ClickStore:
    return ClickStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_pieces(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower all per-task size limits so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr("clickwake.operators.skew.ROWS_PER_PIECE", 3)
    monkeypatch.setattr("clickwake.operators.related.QUERIES_PER_BLOCK", 2)
    monkeypatch.setattr("clickwake.operators.journal.LINES_PER_CHUNK", 7)
    monkeypatch.setattr("clickwake.operators.batch_search.SEARCHES_PER_PASS", 25)
    monkeypatch.setattr("clickwake.operators.traffic.PERIODS_PER_PASS", 5)
    monkeypatch.setattr("clickwake.operators.recency.CHUNK_BITS", 3)
    monkeypatch.setattr("clickwake.jobs.merge.COPIES_PER_PIECE", 2)
    monkeypatch.setattr("clickwake.jobs.menu.COMMANDS_PER_WAVE", 40)
