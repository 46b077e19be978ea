"""The ``clickwake`` command-line interface. Paths may be on any file system that Spark supports."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickwake import plans
from clickwake.functions.tokens import SPLIT_RULES
from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.jobs import load, menu, merge, redo, repair, reports, search
from clickwake.jobs.saved_results import SavedResults
from clickwake.operators.columns import SITE_RULES
from clickwake.operators.search import PAGE_SIZE
from clickwake.operators.traffic import get_report_page
from clickwake.schemas import TABLES
from clickwake.session import build_session
from clickwake.sources import files
from clickwake.sources.journal import Journal, read_journal_files
from clickwake.sources.keyed_table import KeyedTable
from clickwake.sources.store import ClickStore
from clickwake.sources.versions import Versions
from clickwake.streaming.ingest import load_continuously
from clickwake.streaming.runtime import stream_table
from clickwake.streaming.searches import track_recent_searches
from clickwake.streaming.sessions import track_sessions
from clickwake.streaming.tasks import track_tasks
from clickwake.streaming.traffic import (
    track_hot_queries,
    track_site_traffic,
    track_user_totals,
)

_LOADS = {
    "replace": load.load_replace,
    "append": load.load_append,
    "resume": load.load_resumably,
    "validate": load.load_validated,
    "if-absent": merge.load_if_absent,
    "reload-days": merge.reload_days,
    "missing-rows": merge.load_missing_rows,
}

# Maps each subject to its streaming job and source table.
_STREAMING_JOBS = {
    "sites": (track_site_traffic, "click_log"),
    "hot-queries": (track_hot_queries, "click_log"),
    "users": (track_user_totals, "click_log"),
    "sessions": (track_sessions, "click_log"),
    "tasks": (track_tasks, "journal_lines"),
    "recent-searches": (track_recent_searches, "search_history"),
}

# Filters that a condition string cannot express. Each option is named after a field of Criteria.
_FIELD_FILTER_ARGS = {
    "--min-rank": {"type": int},
    "--max-rank": {"type": int},
    "--min-ordinal": {"type": int},
    "--max-ordinal": {"type": int},
    "--exact-users": {
        "action": "store_const",
        "const": True,
        "help": "user ids must be equal, not contained",
    },
    "--ignore-case": {"action": "store_const", "const": True},
}
_EXTRA_FILTER_ARGS = _FIELD_FILTER_ARGS | {
    "--first-day": {
        "type": date.fromisoformat,
        "help": "earlier days are not even read",
    },
    "--last-day": {"type": date.fromisoformat},
}

_ARGUMENTS = _EXTRA_FILTER_ARGS | {
    "input": {
        "help": "a raw log file, a folder of them, or a folder laid out as log_date=yyyy-MM-dd/<file>"
    },
    "store": {"help": "folder of the click store"},
    "output": {"help": "folder for the results"},
    "condition": {"help": "start|end+users+keywords+urls, with | between alternatives"},
    "period": {"help": "start|end as HH:mm:ss; either may be left out"},
    "script": {
        "help": "text file with one command per line: a menu number, then its input if it takes one"
    },
    "subject": {"choices": list(_STREAMING_JOBS)},
    "arrivals": {"help": "folder in which new Parquet files appear"},
    "analysis": {
        "help": "module and function in clickwake.plans, such as traffic.count_by_site"
    },
    "data_dir": {"help": "folder of a click store, or of Parquet tables"},
    "table": {"help": "folder of a click store, a cache or a running table"},
    "--log-date": {
        "type": date.fromisoformat,
        "help": "the day of an input that has no folders per day",
    },
    "--arguments": {
        "help": "Parquet table with the arguments of tasks that did not journal them"
    },
    "--journal": {"help": "folder of the task journals", "required": True},
    "--mode": {"choices": list(_LOADS), "required": True},
    "--rule": {
        "choices": list(SPLIT_RULES),
        "help": "how lines are split; each mode has a default",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--cache": {"help": "folder that keeps the results of the 20 most recent searches"},
    "--site-rule": {"choices": SITE_RULES, "default": "first_match"},
    "--suffix": {
        "action": "append",
        "default": list(DEFAULT_SUFFIXES),
        "help": "a further host ending",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing a page"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with an error message and status 2 if an input is missing or an argument is invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(2, f"clickwake: {error}\n")


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`clickwake.plans` that take a ``data_dir``, keyed by ``module.function``."""
    registry = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                registry[f"{module_info.name}.{name}"] = function
    return registry


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickwake", description="Load, search and analyse click logs."
    )
    commands = parser.add_subparsers(metavar="command", required=True)
    for name, handler, arguments in (
        ("load", _load, "input store --mode --log-date --rule --journal"),
        ("follow", _follow, "input store --interval"),
        (
            "search",
            _search,
            f"store condition {' '.join(_EXTRA_FILTER_ARGS)} --cache --journal",
        ),
        (
            "search-raw",
            _search_raw,
            f"input condition {' '.join(_FIELD_FILTER_ARGS)} --cache --journal",
        ),
        ("traffic", _traffic, "input period output --site-rule --suffix --journal"),
        ("users", _users, "input output --journal"),
        ("ranks", _ranks, "input output --journal"),
        ("publish", _publish, "input output --log-date --suffix --journal"),
        ("export", _export, "store output --journal"),
        ("script", _script, "store script --journal"),
        ("track", _track, "subject arrivals output --interval"),
        ("unfinished", _unfinished, "output --journal"),
        ("redo", _redo, "input store output --arguments --suffix --journal"),
        ("repair", _repair, "store --journal"),
        ("compact", _compact, "store"),
        ("expired", _expired, "table"),
        ("analyse", _analyse, "analysis data_dir --save"),
    ):
        command = commands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    commands.choices["analyse"].epilog = "analyses:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(function).splitlines()[0]}"
        for name, function in analyses().items()
    )
    return parser


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw log files into a store."""
    store = ClickStore(spark, args.store)
    journal = Journal(spark, args.journal)
    rule_kwargs = {"rule": args.rule} if args.rule else {}
    _LOADS[args.mode](args.input, store, journal, log_date=args.log_date, **rule_kwargs)
    _print_store_counts(store)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the log files added since the last run."""
    store = ClickStore(spark, args.store)
    load_continuously(args.input, store, args.interval).awaitTermination()
    _print_store_counts(store)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search a store."""
    store = _open_existing_store(spark, args.store)
    journal = Journal(spark, args.journal)
    cache = SavedResults(spark, args.cache) if args.cache else None
    _print_hits(
        search.search_stored_log(
            store, args.condition, journal, cache, **_get_extra_criteria(args)
        )
    )


def _search_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search raw log files without loading them."""
    journal = Journal(spark, args.journal)
    cache = SavedResults(spark, args.cache) if args.cache else None
    _print_hits(
        search.search_raw_files(
            spark,
            args.input,
            args.condition,
            journal,
            cache,
            **_get_extra_criteria(args),
        )
    )


def _traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report search counts for a time range: in total, by query and by site."""
    journal = Journal(spark, args.journal)
    report = reports.traffic_report(
        spark,
        args.input,
        args.period,
        args.output,
        journal,
        args.suffix,
        args.site_rule,
    )
    get_report_page(report).orderBy("metric", "pos").drop("pos").show(
        2 * PAGE_SIZE + 1, truncate=False
    )


def _users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report search counts per user."""
    reports.user_frequency_report(
        spark, args.input, args.output, Journal(spark, args.journal)
    )
    print(files.read_text(spark, f"{args.output}/users.json"), end="")


def _ranks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report click counts per query and result rank."""
    reports.access_behaviour_report(
        spark, args.input, args.output, Journal(spark, args.journal)
    )
    print(files.read_text(spark, f"{args.output}/ranks.json"), end="")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate raw log files and publish the daily reports."""
    journal = Journal(spark, args.journal)
    published = reports.publish_daily_reports(
        spark, args.input, args.output, journal, args.suffix, args.log_date
    )
    _show(
        published.filter("report_key IS NULL")
        .drop("report_key")
        .orderBy("log_date", "report", ascending=False)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a store's daily query counts as JSON lines."""
    store = _open_existing_store(spark, args.store)
    print(
        f"exported rows: {reports.export_query_counts(store, args.output, Journal(spark, args.journal)).count()}"
    )


def _script(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run menu commands on a store: search (2, 3), or count by time range (4), user (5) or query and rank (6)."""
    clicks = _open_existing_store(spark, args.store).clicks()
    if not files.exists(spark, args.script):
        raise FileNotFoundError(f"the script {args.script} does not exist")
    commands = []
    for line_no, line in enumerate(
        files.read_text(spark, args.script).splitlines(), start=1
    ):
        choice, _, user_input = line.partition(" ")
        commands.append(
            (
                line_no,
                next((number for number in menu.MENU if str(number) == choice), None),
                user_input,
            )
        )
    script = spark.createDataFrame(commands, TABLES["menu_commands"])
    menu.run_commands(script, clicks, Journal(spark, args.journal)).orderBy(
        "command_id"
    ).show(len(commands))


def _track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming job's output table from the Parquet files added since the last run."""
    job, table = _STREAMING_JOBS[args.subject]
    job(
        stream_table(spark, args.arrivals, table), args.output, interval=args.interval
    ).awaitTermination()
    _show(KeyedTable(spark, args.output).read())


def _unfinished(spark: SparkSession, args: argparse.Namespace) -> None:
    """List failed and unfinished runs."""
    _show(
        redo.list_runs_to_retry(
            read_journal_files(spark, args.journal), args.output
        ).orderBy("file_name", "line_no")
    )


def _redo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry failed and unfinished tasks. The input and store are fallbacks for tasks that did not log their own."""
    targets = redo.RedoTargets(
        args.input, ClickStore(spark, args.store), suffixes=args.suffix
    )
    arguments = (
        spark.read.schema(TABLES["task_arguments"]).parquet(args.arguments)
        if args.arguments
        else None
    )
    journal_lines = read_journal_files(spark, args.journal)
    outcomes = redo.retry_unfinished_runs(
        journal_lines, targets, args.output, Journal(spark, args.journal), arguments
    )
    _show(outcomes.orderBy("file_name", "line_no", ascending=False))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the duplicate clicks that repeated loads added to a store."""
    store = _open_existing_store(spark, args.store)
    repair.repair_duplicate_loads(store, Journal(spark, args.journal))
    _print_store_counts(store)
    print(f"clicks removed by repairs: {store.removed().count()}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files that frequent loads leave in a store. Must not run concurrently with a load."""
    print(f"folders merged: {_open_existing_store(spark, args.store).compact()}")


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths that a table no longer references, for deletion with the storage system's own tools."""
    for path in Versions(spark, args.table).expired():
        print(path)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in analysis on a store or a directory of tables."""
    available = analyses()
    if args.analysis not in available:
        raise ValueError(
            f"unknown analysis {args.analysis!r}; 'clickwake analyse --help' lists them"
        )
    result = available[args.analysis](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _get_extra_criteria(args: argparse.Namespace) -> dict[str, object]:
    fields = [
        option.removeprefix("--").replace("-", "_") for option in _EXTRA_FILTER_ARGS
    ]
    return {
        name: value
        for name, value in vars(args).items()
        if name in fields and value is not None
    }


def _open_existing_store(spark: SparkSession, path: str) -> ClickStore:
    store = ClickStore(spark, path)
    if not store.exists():
        raise FileNotFoundError(f"nothing has been loaded into {path}")
    return store


def _print_store_counts(store: ClickStore) -> None:
    print(
        f"clicks in the store: {store.clicks().count()}\nlines in quarantine: {store.quarantine().count()}"
    )


def _print_hits(page: DataFrame) -> None:
    hits = sorted(page.collect())
    for hit in hits:
        print(hit.rendered)
    total = hits[0].total if hits else 0
    print(
        f"total: {total}"
        + (f", of which the first {len(hits)} are shown" if total > len(hits) else "")
    )


def _show(df: DataFrame) -> None:
    df.show(PAGE_SIZE, truncate=False)
