"""Command-line interface for running queries, batch jobs and streaming jobs, and for managing a warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from uuid import uuid4

from raincheck import queries
from raincheck.functions.dates import DayRange
from raincheck.plans import backup
from raincheck.plans.dataset import Dataset
from raincheck.plans.jobs import PROFILE_DAYS, WEATHER_DAYS
from raincheck.plans.refresh import JOBS, MATCHING_STRATEGIES, Refresh
from raincheck.plans.warehouse import Warehouse
from raincheck.session import build_session
from raincheck.sources.inputs import Inputs
from raincheck.streaming.jobs import JOBS as STREAMING_JOBS
from raincheck.streaming.sinks import catch_up

_DAYS_ARG = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}
_INPUTS_ARG = {"required": True, "help": "the folder of input tables"}
_WAREHOUSE_ARG = {"required": True, "help": "the folder of stored tables"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process's command-line arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("raincheck").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except backup.BackupError as error:
        raise SystemExit(f"raincheck: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="raincheck", description="Relate developer activity to place and weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, fail=subparser.error)
        return subparser

    add_command("list", _cmd_list)
    add_command("describe", _cmd_describe).add_argument(
        "name", help="one of the names that 'list' prints"
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument("name", help="one of the names that 'list' prints")
    query_parser.add_argument("--inputs", **_INPUTS_ARG)
    query_parser.add_argument(
        "--warehouse",
        help="stored tables to read in place of the inputs', and to store in",
    )
    query_parser.add_argument(
        "--days", **_DAYS_ARG, help="the days to cover, for a query that takes a range"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )

    refresh_parser = add_command("refresh", _cmd_refresh)
    refresh_parser.add_argument("--inputs", **_INPUTS_ARG)
    refresh_parser.add_argument("--warehouse", **_WAREHOUSE_ARG)
    refresh_parser.add_argument(
        "--archive",
        help="the folder of event files; by default the inputs' event_lines are used",
    )
    refresh_parser.add_argument(
        "--job",
        action="append",
        choices=JOBS,
        default=[],
        help="run only this job; may be repeated",
    )
    refresh_parser.add_argument(
        "--run-id",
        default=uuid4().hex,
        help="give a stopped run's id again to resume it",
    )
    refresh_parser.add_argument(
        "--profile-days",
        **_DAYS_ARG,
        default=PROFILE_DAYS,
        help="whose authors get their profiles",
    )
    refresh_parser.add_argument(
        "--weather-days",
        **_DAYS_ARG,
        default=WEATHER_DAYS,
        help="which days get their weather",
    )
    refresh_parser.add_argument(
        "--include-unknown",
        action="store_true",
        help="also add authors without a stored profile",
    )
    refresh_parser.add_argument(
        "--matching",
        choices=MATCHING_STRATEGIES,
        default="one-spelling",
        help="how texts find their place",
    )
    refresh_parser.add_argument(
        "--translate-codes",
        action="store_true",
        help="match countries through country_codes",
    )
    refresh_parser.add_argument(
        "--all-pages",
        action="store_true",
        help="look for readings beyond an answer's first page",
    )
    refresh_parser.add_argument(
        "--reload",
        action="store_true",
        help="let changed event files replace their earlier load",
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument("--inputs", **_INPUTS_ARG)
    stream_parser.add_argument("--warehouse", **_WAREHOUSE_ARG)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the archive, or a folder with a subfolder <table>.parquet",
    )
    stream_parser.add_argument(
        "--days", **_DAYS_ARG, help="the days to cover, for a job that takes a range"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; otherwise catch up and stop",
    )

    status_parser = add_command("status", _cmd_status)
    status_parser.add_argument("--warehouse", **_WAREHOUSE_ARG)
    status_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that no new reader needs instead",
    )

    for name, handler in (("backup", _cmd_backup), ("restore", _cmd_restore)):
        command_parser = add_command(name, handler)
        command_parser.add_argument("--warehouse", **_WAREHOUSE_ARG)
        command_parser.add_argument(
            "--backup", required=True, help="the folder of the backup"
        )
    return parser


def _cmd_list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in queries.by_name().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _cmd_describe(arguments: argparse.Namespace) -> None:
    """Explain one query."""
    print(inspect.getdoc(_resolve_query(arguments)))


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run one query."""
    query = _resolve_query(arguments)
    options = _validate_options(
        query,
        arguments,
        warehouse=arguments.warehouse,
        days=_parse_day_range(arguments),
    )
    result = query(build_session(), arguments.inputs, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _cmd_refresh(arguments: argparse.Namespace) -> None:
    """Run the batch jobs in order."""
    refresh = Refresh(
        Dataset(build_session(), arguments.inputs, arguments.warehouse),
        archive=arguments.archive,
        run_id=arguments.run_id,
        profile_days=DayRange(*arguments.profile_days),
        weather_days=DayRange(*arguments.weather_days),
        include_unknown=arguments.include_unknown,
        matching=arguments.matching,
        translate_codes=arguments.translate_codes,
        all_pages=arguments.all_pages,
        reload=arguments.reload,
    )
    print(f"run {refresh.run_id}", flush=True)
    print(
        f"finished: {', '.join(refresh.run(*arguments.job)) or 'nothing was left to do'}"
    )


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job from its saved progress."""
    build_job = STREAMING_JOBS[arguments.name]
    options = _validate_options(build_job, arguments, days=_parse_day_range(arguments))
    spark = build_session()
    job = build_job(
        Dataset(spark, arguments.inputs, arguments.warehouse),
        Inputs(spark, arguments.landing),
        **options,
    )
    if arguments.every:
        job.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        catch_up(job)


def _cmd_status(arguments: argparse.Namespace) -> None:
    """Show the size and latest write of each table of the jobs."""
    for name, table in Warehouse(build_session(), arguments.warehouse).tables.items():
        if arguments.superseded:
            for folder in table.superseded_folders():
                print(folder)
        elif tags := table.tags():
            print(
                f"{name:24} {table.read().count():>15,} rows   last write: {tags[-1]}"
            )


def _cmd_backup(arguments: argparse.Namespace) -> None:
    """Copy the tables of the jobs to a new folder, and check the copy."""
    spark = build_session()
    backup.back_up(
        Warehouse(spark, arguments.warehouse), Warehouse(spark, arguments.backup)
    ).show(truncate=False)


def _cmd_restore(arguments: argparse.Namespace) -> None:
    """Check a backup and start a new warehouse from it."""
    spark = build_session()
    backup.restore(
        Warehouse(spark, arguments.backup), Warehouse(spark, arguments.warehouse)
    )


def _resolve_query(arguments: argparse.Namespace) -> Callable:
    return queries.by_name().get(arguments.name) or arguments.fail(
        f"there is no query {arguments.name}"
    )


def _parse_day_range(arguments: argparse.Namespace) -> DayRange | None:
    return DayRange(*arguments.days) if arguments.days else None


def _validate_options(
    function: Callable, arguments: argparse.Namespace, **options
) -> dict:
    """Return the options that were provided, exiting with a usage error if ``function`` does not accept one."""
    provided_options = {name: value for name, value in options.items() if value}
    for name in provided_options.keys() - inspect.signature(function).parameters.keys():
        arguments.fail(f"{arguments.name} takes no --{name}")
    return provided_options
