"""Bulk retry of unfinished tasks from many consoles. All runs of the same task type share their data scans.

A task's arguments are its ``typed_input``, the ``input_files`` that it reads and, for a load, the ``replaces`` flag.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    md5,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clickwake.functions.conditions import (
    meets_criteria,
    parse_condition,
    parse_period,
    is_within_time_range,
)
from clickwake.functions.journal_entries import PERIOD_INPUT, SEARCH_INPUT
from clickwake.functions.text import query_rank_key
from clickwake.jobs import tasks
from clickwake.jobs.reports import export_query_counts
from clickwake.operators.batch_search import (
    count_hits_per_search,
    get_first_hits_per_search,
)
from clickwake.operators.columns import row_count
from clickwake.operators.journal import with_typed_input
from clickwake.operators.ordering import get_top_n_per_key
from clickwake.operators.parsing import (
    generate_row_id,
    parse_lines,
    parse_raw_clicks,
    split_rejects,
)
from clickwake.operators.search import PAGE_SIZE
from clickwake.operators.skew import Salting
from clickwake.operators.traffic import TOTAL_METRIC, count_traffic
from clickwake.schemas import CLICK_SCHEMA
from clickwake.sources import files
from clickwake.sources.journal import Journal
from clickwake.sources.keyed_table import BUCKETS, KeyedTable
from clickwake.sources.raw_logs import list_file_names, read_lines, read_log_files
from clickwake.sources.scratch import materialize

RUN_KEY = ["file_name", "line_no"]

_SEARCH_TASKS = [tasks.STORED_SEARCH, tasks.RAW_SEARCH]
_FILE_TASKS = [
    tasks.LOAD,
    tasks.RAW_SEARCH,
    tasks.TRAFFIC_REPORT,
    tasks.USER_REPORT,
    tasks.RANK_REPORT,
]


@dataclass(frozen=True)
class ConsoleTasks:
    """Retries console tasks. Stored searches and exports read ``log``; other tasks read raw files from ``source``.

    Each console's store consists of its rows in the :class:`KeyedTable` at ``<output>/console_stores``. Search and
    report results are written to ``<results>/<task>``, with a ``work`` column identifying each row's work item.
    """

    source: str
    log: DataFrame
    suffixes: Sequence[str]
    output: str
    results: str
    journal: Journal

    def typed_arguments(self, runs: DataFrame, events: DataFrame) -> DataFrame:
        """Infer unrecorded arguments: the console's latest user input and, except for loads, all source files."""
        prefix = when(_base_task_name().isin(_SEARCH_TASKS), SEARCH_INPUT).when(
            _base_task_name() == tasks.TRAFFIC_REPORT, PERIOD_INPUT
        )
        with_prefix = runs.withColumn("input_prefix", prefix.otherwise(""))
        with_input = with_typed_input(with_prefix, events, [SEARCH_INPUT, PERIOD_INPUT])
        all_files = (
            list_file_names(runs.sparkSession, self.source)
            .agg(collect_list("file_name"))
            .scalar()
        )
        input_files = when(_base_task_name() != tasks.LOAD, all_files).alias(
            "input_files"
        )
        return materialize(
            with_input.select(
                *RUN_KEY, "typed_input", input_files, lit(False).alias("replaces")
            )
        )

    def redo(
        self, runs: DataFrame, completed_runs: DataFrame, arguments: DataFrame
    ) -> DataFrame:
        """Retry the eligible runs, taking ``completed_runs`` into account, and add ``outcome`` and ``total``."""
        planned = materialize(self._planned(runs, arguments))
        completed_loads = completed_runs.filter(_base_task_name() == tasks.LOAD).join(
            arguments, RUN_KEY, "left"
        )
        planned = materialize(_with_superseded_loads(planned, completed_loads))
        work_items = planned.filter("outcome = 'redone'").dropDuplicates(["work"])
        jobs = {
            tasks.LOAD: self._loads,
            tasks.STORED_SEARCH: self._stored_searches,
            tasks.RAW_SEARCH: self._raw_searches,
            tasks.TRAFFIC_REPORT: self._traffic_reports,
            tasks.USER_REPORT: self._user_reports,
            tasks.RANK_REPORT: self._rank_reports,
            tasks.EXPORT: self._export,
        }
        counts = [work_items.select("work", lit(0).alias("cnt"))]
        for name in sorted(work_items.agg(collect_set("job")).first()[0]):
            with self.journal.task(f"redo {name}"):
                counts.append(jobs[name](work_items.filter(col("job") == name)))
        totals = (
            reduce(DataFrame.union, counts)
            .groupBy("work")
            .agg(F.sum("cnt").alias("total"))
        )
        retried = planned.filter("outcome = 'redone'")
        skipped = planned.filter("outcome != 'redone'").drop("work")
        with_totals = Salting.measure(retried, "work").join(retried, totals, "work")
        return with_totals.unionByName(skipped, allowMissingColumns=True)

    def _planned(self, runs: DataFrame, arguments: DataFrame) -> DataFrame:
        job = col("job")
        user_input = col("typed_input")
        input_files = col("input_files")
        normalized_args = {
            "typed_input": when(
                job.isin(*_SEARCH_TASKS, tasks.TRAFFIC_REPORT), user_input
            ),
            "input_files": when(
                job.isin(_FILE_TASKS), sort_array(array_distinct(input_files))
            ),
            "replaces": col("replaces").eqNullSafe(True),
        }
        with_args = (
            runs.withColumn("job", _base_task_name())
            .join(arguments, RUN_KEY, "left")
            .withColumns(normalized_args)
        )
        available = list_file_names(runs.sparkSession, self.source).toDF("input_file")
        required = with_args.select(*RUN_KEY, explode(input_files).alias("input_file"))
        missing = (
            required.join(available, "input_file", "left_anti")
            .groupBy(RUN_KEY)
            .agg(count("*").alias("lacking"))
        )
        outcome = (
            when(
                ~job.isin(*_FILE_TASKS, tasks.STORED_SEARCH, tasks.EXPORT),
                "unknown_task",
            )
            .when(job.isin(_SEARCH_TASKS) & user_input.isNull(), "no_input")
            .when(
                job.isin(_FILE_TASKS) & (zeroifnull(array_size(input_files)) == 0),
                "no_input",
            )
            .when(
                job.isin(_SEARCH_TASKS) & ~parse_condition(user_input)["valid"],
                "invalid_input",
            )
            .when(col("lacking") > 0, "missing_input")
            .otherwise("redone")
        )
        # Searches and reports with identical arguments share one work item, but loads are never deduplicated.
        work_key = to_json(
            struct(
                job, user_input, input_files, when(job == tasks.LOAD, struct(*RUN_KEY))
            )
        )
        return with_args.join(missing, RUN_KEY, "left").withColumns(
            {"outcome": outcome, "work": md5(work_key)}
        )

    def _loads(self, work_items: DataFrame) -> DataFrame:
        spark = work_items.sparkSession
        schema = StructType.fromDDL(f"console string, work string, {CLICK_SCHEMA}")
        stores = KeyedTable.open_or_create(
            spark, f"{self.output}/console_stores", schema, BUCKETS
        )
        loads = work_items.withColumnRenamed("file_name", "console")
        bucket = stores.bucket_of("console")
        clicks, _ = split_rejects(
            parse_lines(read_log_files(spark, self.source), "single")
        )
        new_rows = _join_clicks_to_work_items(clicks, loads, "console").withColumn(
            "row_id", generate_row_id()
        )
        bucket_ids = set(loads.agg(collect_set(bucket.cast("string"))).first()[0])
        # Drop each load's own rows too, in case an earlier retry crashed before recording its outcome.
        retained = stores.read_parts(bucket_ids).join(loads, "work", "left_anti")
        retained = retained.join(loads.filter("replaces"), "console", "left_anti")
        stores.rewrite(
            files.generate_run_name(),
            bucket_ids,
            retained.unionByName(new_rows.select(schema.names)),
            bucket,
        )
        return stores.read_parts(bucket_ids).groupBy("work").agg(row_count())

    def _stored_searches(self, work_items: DataFrame) -> DataFrame:
        searches = materialize(
            work_items.select(
                col("work").alias("search_id"), _parse_criteria_columns(parse_condition)
            )
        )
        pages = get_first_hits_per_search(self.log, searches)
        self._save(pages.withColumnRenamed("search_id", "work"), tasks.STORED_SEARCH)
        return count_hits_per_search(self.log, searches).select("search_id", "total")

    def _raw_searches(self, work_items: DataFrame) -> DataFrame:
        hits = _join_clicks_to_work_items(
            self._raw_clicks(), work_items, _parse_criteria_columns(parse_condition)
        ).filter(meets_criteria())
        pages = get_top_n_per_key(
            hits.select("work", "rendered"), ["work"], ["rendered"], PAGE_SIZE
        )
        self._save(pages, tasks.RAW_SEARCH)
        return hits.groupBy("work").agg(row_count())

    def _traffic_reports(self, work_items: DataFrame) -> DataFrame:
        clicks = _join_clicks_to_work_items(
            self._raw_clicks(), work_items, _parse_criteria_columns(parse_period)
        ).filter(is_within_time_range())
        report = self._save(
            count_traffic(clicks, self.suffixes, "first_match", by=["work"]),
            tasks.TRAFFIC_REPORT,
        )
        return report.filter(col("metric") == TOTAL_METRIC).select("work", "cnt")

    def _user_reports(self, work_items: DataFrame) -> DataFrame:
        return self._counts(work_items, col("u_id"), tasks.USER_REPORT)

    def _rank_reports(self, work_items: DataFrame) -> DataFrame:
        return self._counts(
            work_items,
            query_rank_key(col("query_word"), col("result_rank")),
            tasks.RANK_REPORT,
        )

    def _export(self, work_items: DataFrame) -> DataFrame:
        return work_items.select(
            "work",
            lit(export_query_counts(self.log, self.results, self.journal).count()),
        )

    def _counts(self, work_items: DataFrame, key: Column, task: str) -> DataFrame:
        counts = (
            _join_clicks_to_work_items(self._raw_clicks(), work_items)
            .groupBy("work", key.alias("report_key"))
            .agg(row_count())
        )
        return self._save(counts, task).groupBy("work").agg(row_count())

    def _raw_clicks(self) -> DataFrame:
        return parse_raw_clicks(
            read_lines(self.log.sparkSession, self.source), "file_name"
        )

    def _save(self, df: DataFrame, task: str) -> DataFrame:
        df.write.parquet(f"{self.results}/{task}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.results}/{task}")


def _base_task_name() -> Column:
    """Return the task name without the command ID suffix added to script commands."""
    return regexp_replace("task", rf"{tasks.COMMAND_ID_SEPARATOR}-?[0-9]+\z", "")


def _parse_criteria_columns(parse: Callable[[Column], Column]) -> Column:
    return inline(array(parse(col("typed_input"))))


def _join_clicks_to_work_items(
    clicks: DataFrame, work_items: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join each click to every work item that reads its source file."""
    inputs = work_items.withColumn("input_file", explode("input_files"))
    # Materializing gives these rows a known size, so Spark can broadcast them instead of shuffling the clicks by file.
    return clicks.join(
        materialize(
            inputs.select(col("input_file").alias("file_name"), "work", *columns)
        ),
        "file_name",
    )


def _with_superseded_loads(planned: DataFrame, completed_loads: DataFrame) -> DataFrame:
    """Mark as superseded any load followed by a replace load, and any replace load followed by a completed load."""
    line_no = col("line_no")
    replaces = col("replaces")
    is_load = col("job") == tasks.LOAD
    retryable = planned.filter(is_load & (col("outcome") == "redone")).select(
        *RUN_KEY, replaces, lit(False)
    )
    loads = completed_loads.select(*RUN_KEY, replaces, lit(True).alias("done")).union(
        retryable
    )
    last_completed = F.max(when(col("done"), line_no))
    last_replace = F.max(when(replaces, line_no))
    last_completed_replace = F.max(when(replaces & col("done"), line_no))
    effective_replace = when(
        last_replace < last_completed, last_completed_replace
    ).otherwise(last_replace)
    cutoffs = loads.groupBy("file_name").agg(
        last_completed.alias("last_done"), effective_replace.alias("last_replace")
    )
    is_superseded = is_load & (
        (line_no < col("last_replace")) | (replaces & (line_no < col("last_done")))
    )
    joined = Salting.measure(planned, "file_name").join(
        planned, cutoffs, "file_name", "left"
    )
    outcome = when(is_superseded, "superseded").otherwise(col("outcome"))
    return joined.withColumn("outcome", outcome).select(planned.columns)
