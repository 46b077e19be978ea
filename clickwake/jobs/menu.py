"""Run a script of console commands against the stored log through a single entry point."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from clickwake.functions.conditions import (
    CONDITION_SLOTS,
    parse_condition,
    parse_period,
)
from clickwake.functions.journal_entries import (
    INFO,
    PERIOD_INPUT,
    SEARCH_INPUT,
    STARTED,
)
from clickwake.jobs import tasks
from clickwake.operators.batch_search import count_hits_per_search
from clickwake.operators.ranks import count_by_query_rank
from clickwake.operators.search import Criteria
from clickwake.operators.traffic import count_by_period
from clickwake.operators.users import count_by_user
from clickwake.sources.journal import Journal
from clickwake.sources.scratch import materialize

# Maximum number of commands journalled and run per batch. Longer scripts are split into several batches.
COMMANDS_PER_WAVE = 4096


@dataclass(frozen=True)
class MenuItem:
    """The journal task name, input message prefix and job for a menu option.

    A job takes the log and its commands from one batch, and returns a ``total`` per ``command_id``.
    """

    task: str
    input_message: str | None
    job: Callable[[DataFrame, DataFrame], DataFrame]


def _count_matching_clicks(log: DataFrame, commands: DataFrame) -> DataFrame:
    searches = commands.select(col("command_id").alias("search_id"), "criteria.*")
    return count_hits_per_search(log, searches).select(
        col("search_id").alias("command_id"), "total"
    )


def _count_clicks_per_period(log: DataFrame, commands: DataFrame) -> DataFrame:
    input_rows = commands.select("command_id", "typed_input").collect()
    periods = {
        command_id: Criteria.from_period(period or "")
        for command_id, period in input_rows
    }
    return count_by_period(log, periods).withColumnRenamed("period_id", "command_id")


def _count_users(log: DataFrame, commands: DataFrame) -> DataFrame:
    return commands.select(
        "command_id", count_by_user(log).groupBy().count().scalar().alias("total")
    )


def _count_query_ranks(log: DataFrame, commands: DataFrame) -> DataFrame:
    return commands.select(
        "command_id", count_by_query_rank(log).groupBy().count().scalar().alias("total")
    )


MENU = {
    2: MenuItem(tasks.STORED_SEARCH, SEARCH_INPUT, _count_matching_clicks),
    3: MenuItem(tasks.RAW_SEARCH, SEARCH_INPUT, _count_matching_clicks),
    4: MenuItem(tasks.TRAFFIC_REPORT, PERIOD_INPUT, _count_clicks_per_period),
    5: MenuItem(tasks.USER_REPORT, None, _count_users),
    6: MenuItem(tasks.RANK_REPORT, None, _count_query_ranks),
}


def run_commands(commands: DataFrame, log: DataFrame, journal: Journal) -> DataFrame:
    """Run the commands and return each one's ``status`` (``ok``, ``invalid`` or ``skipped``) and, if ok, its ``total``.

    Commands that use the same job run together and share a scan of the log.
    """
    script = _validate_commands(commands)
    ordered_commands = script.select(
        "command_id", "menu_choice", "typed_input", "status"
    ).orderBy("command_id")
    not_run = script.filter("status != 'ok'").select("command_id", "status")
    outcomes = [not_run.withColumn("total", lit(None).cast("bigint"))]
    for batch in batched(ordered_commands.toLocalIterator(), COMMANDS_PER_WAVE):
        outcomes += _run_command_batch(batch, script, log, journal)
    return reduce(DataFrame.unionByName, outcomes)


def get_report_periods(commands: DataFrame) -> DataFrame:
    """Return the period of each traffic report command, using the command id as ``period_id``."""
    reports = commands.filter(
        col("menu_choice").isin(_get_choices_for_input(PERIOD_INPUT))
    )
    period = parse_period(col("typed_input"))
    bounds = (period[name].alias(name) for name in ("start_time", "end_time"))
    return reports.select(col("command_id").alias("period_id"), *bounds)


def _run_command_batch(
    batch: Sequence[Row], script: DataFrame, log: DataFrame, journal: Journal
) -> list[DataFrame]:
    journal.info(
        *(
            f"skipped command {command.command_id}"
            for command in batch
            if command.status == "skipped"
        )
    )
    invalid_commands = [command for command in batch if command.status == "invalid"]
    journal.write(_generate_start_entries(invalid_commands))
    journal.failed(
        *map(_task_name, invalid_commands),
        error=f"a condition has at most {CONDITION_SLOTS} slots",
    )

    valid_df = script.filter("status = 'ok'").filter(
        col("command_id").between(batch[0].command_id, batch[-1].command_id)
    )
    outcomes = []
    for job in dict.fromkeys(item.job for item in MENU.values()):
        choices = [choice for choice, item in MENU.items() if item.job is job]
        job_commands = [
            command
            for command in batch
            if command.status == "ok" and command.menu_choice in choices
        ]
        if job_commands:
            journal.write(_generate_start_entries(job_commands))
            with journal.outcome(*map(_task_name, job_commands)):
                totals = job(log, valid_df.filter(col("menu_choice").isin(choices)))
                outcomes.append(materialize(totals).withColumn("status", lit("ok")))
    return outcomes


def _validate_commands(commands: DataFrame) -> DataFrame:
    choice = col("menu_choice")
    user_input = col("typed_input")
    criteria = when(
        choice.isin(_get_choices_for_input(SEARCH_INPUT)), parse_condition(user_input)
    ).otherwise(parse_period(user_input))
    status = (
        when(~col("criteria.valid"), "invalid")
        .when(choice.isin(list(MENU)), "ok")
        .otherwise("skipped")
    )
    return commands.withColumn("criteria", criteria).withColumn("status", status)


def _get_choices_for_input(input_message: str) -> list[int]:
    return [
        choice for choice, item in MENU.items() if item.input_message == input_message
    ]


def _generate_start_entries(commands: Sequence[Row]) -> Iterator[str]:
    for command in commands:
        if message := MENU[command.menu_choice].input_message:
            yield INFO + message + (command.typed_input or "")
        yield STARTED + _task_name(command)


def _task_name(command: Row) -> str:
    return f"{MENU[command.menu_choice].task}{tasks.COMMAND_ID_SEPARATOR}{command.command_id}"
