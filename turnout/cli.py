"""Command-line interface for running queries and production jobs against the given paths."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from turnout import schemas
from turnout.catalog import QUERIES
from turnout.dashboards.panels import refresh_dashboard
from turnout.errors import TurnoutError
from turnout.marts import names
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.plans import full_refresh, maintenance, nightly
from turnout.session import session_builder
from turnout.sources import exports, tables
from turnout.sources.raw_zone import RawZone
from turnout.sources.warehouse import Warehouse
from turnout.streaming import changes, consumers, messages

# Streaming job name -> (input schema, micro-batch handler).
STREAMS = {
    "ingest": (schemas.MESSAGES, messages.ingest),
    "windows": (schemas.MESSAGES, messages.count_windows),
    "lead-times": (schemas.MESSAGES, messages.report_lead_times),
    "marts": (schemas.CHANGES, changes.refresh_marts),
    "tested-marts": (schemas.CHANGES, changes.refresh_tested_marts),
    "clinics": (schemas.CHANGES, changes.refresh_clinic_summary),
}

# Data quality policies for the nightly job: whether an invalid row blocks the run or its load.
NIGHTLY_POLICIES = {
    "run-on-nulls": nightly.run_nightly,
    "run-on-nulls-or-codes": partial(nightly.run_nightly, block_on_range=True),
    "load": nightly.run_gated,
}

log = logging.getLogger("turnout")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments) or 0
    except (TurnoutError, StreamingQueryException) as error:
        log.error("%s", error)
        return 1


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {_docstring_summary(query)}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a query against a data directory."""
    query = QUERIES[arguments.query]
    cli_options = {
        name: getattr(arguments, name) for name in ("output", "warehouse", "calendar")
    }
    query_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise TurnoutError(f"{arguments.query} does not take --{min(unsupported)}")
    result = query(_get_spark(), arguments.data, **query_kwargs)
    if arguments.save:
        result.write.format(arguments.format).option("header", True).save(
            arguments.save
        )
    else:
        result.show(arguments.rows, truncate=False)


def _load_csv(arguments: argparse.Namespace) -> None:
    """Load CSV exports, then rebuild and test the marts; exit with 1 if a file is rejected."""
    lines = exports.read_export_files(_get_spark(), arguments.exports)
    warehouse = Warehouse(_get_spark(), arguments.warehouse)
    strict = not arguments.skip_refused
    full_refresh.run_export_pipeline(lines, warehouse, strict, arguments.calendar).show(
        truncate=False
    )


def _check_csv(arguments: argparse.Namespace) -> None:
    """Dry-run a CSV load and show the exports with the most dropped lines."""
    preview = full_refresh.preview_load(
        exports.read_export_files(_get_spark(), arguments.exports)
    )
    preview.orderBy("lost_lines", ascending=False).show(truncate=False)


def _bootstrap_warehouse(
    warehouse: Warehouse, arguments: argparse.Namespace, table_names: Sequence[str] = ()
) -> None:
    if arguments.start_from:
        extract = tables.appointments(_get_spark(), arguments.start_from)
        config = maintenance.MaintenanceConfig(table_names, calendar=arguments.calendar)
        maintenance.bootstrap_from_extract(warehouse, extract, config)


def _run_nightly(arguments: argparse.Namespace) -> int:
    """Ingest new loads and publish the marts; exit with 1 if the run is stale or blocked."""
    spark = _get_spark()
    raw_zone = RawZone(spark, arguments.zone)
    warehouse = Warehouse(spark, arguments.warehouse)
    change_feed = tables.changes(spark, arguments.data)
    _bootstrap_warehouse(warehouse, arguments, names.TABLES)
    job = NIGHTLY_POLICIES[arguments.block]
    result = job(
        arguments.date, change_feed, raw_zone, warehouse, calendar=arguments.calendar
    )
    print(", ".join(f"{name}={value}" for name, value in result._asdict().items()))
    return int(result.status != "published")


def _rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild the mart and the clinic summary from the raw zone without querying the source."""
    raw_zone = RawZone(_get_spark(), arguments.zone)
    warehouse = Warehouse(_get_spark(), arguments.warehouse)
    if not raw_zone.loads():
        raise TurnoutError(f"{arguments.zone} holds no loads")
    raw = (
        tables.appointments(_get_spark(), arguments.start_from)
        if arguments.start_from
        else None
    )
    nightly.rebuild_from_raw_zone(raw_zone, warehouse, arguments.last_load, raw)


def _run_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files arriving in an inbox directory."""
    schema, apply_batch = STREAMS[arguments.job]
    inbox = consumers.read_inbox(
        _get_spark(), arguments.inbox, schema, arguments.batch_bytes
    )
    stream = consumers.with_column_check(inbox)
    warehouse = Warehouse(_get_spark(), arguments.warehouse)
    _bootstrap_warehouse(warehouse, arguments)
    consumers.consume(
        stream, warehouse, apply_batch, arguments.every
    ).awaitTermination()


def _refresh_dashboard(arguments: argparse.Namespace) -> None:
    """Compute the dashboard panels from the published mart and write them to the warehouse."""
    refresh_dashboard(Warehouse(_get_spark(), arguments.warehouse), arguments.snapshot)


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL against a warehouse's published tables."""
    Warehouse(_get_spark(), arguments.warehouse).create_views()
    _get_spark().sql(arguments.statement).show(arguments.rows, truncate=False)


def _parse_calendar(text: str) -> Calendar:
    first_day, last_day = map(date.fromisoformat, text.split(".."))
    return Calendar(first_day, last_day)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnout", description="Attendance analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    add_command("list", _list_queries)

    run_parser = add_command("run", _run_query, "data")
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument(
        "--output", metavar="PATH", help="where the query publishes its tables"
    )
    run_parser.add_argument(
        "--warehouse", metavar="PATH", help="read the mart that is published here"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to this new folder"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=40, help="rows to print when not saving"
    )

    add_command("check-csv", _check_csv, "exports")
    load_parser = add_command("load-csv", _load_csv, "exports", "warehouse")
    load_parser.add_argument(
        "--skip-refused", action="store_true", help="load the other files anyway"
    )

    nightly_parser = add_command("nightly", _run_nightly, "data", "zone", "warehouse")
    nightly_parser.add_argument(
        "date", type=date.fromisoformat, help="the run date, as YYYY-MM-DD"
    )
    nightly_parser.add_argument(
        "--block", choices=NIGHTLY_POLICIES, default="run-on-nulls"
    )

    rebuild_parser = add_command("rebuild", _rebuild, "zone", "warehouse")
    rebuild_parser.add_argument(
        "--last-load", type=date.fromisoformat, default=date.max, metavar="DATE"
    )

    stream_parser = add_command("stream", _run_stream, "inbox", "warehouse")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "15 minutes"'
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="how much a batch may take in"
    )
    stream_parser.set_defaults(calendar=None)

    for job_parser in (nightly_parser, rebuild_parser, stream_parser):
        job_parser.add_argument(
            "--start-from", metavar="PATH", help="a data folder with the full extract"
        )
    for job_parser, default in (
        (run_parser, None),
        (load_parser, DEFAULT_CALENDAR),
        (nightly_parser, None),
    ):
        job_parser.add_argument(
            "--calendar", type=_parse_calendar, default=default, metavar="FIRST..LAST"
        )

    dashboard_parser = add_command("dashboard", _refresh_dashboard, "warehouse")
    dashboard_parser.add_argument(
        "--snapshot", default="current", help="the prefix of the panels' tables"
    )

    sql_parser = add_command("sql", _run_sql, "warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", type=int, default=40, help="rows to print")
    return parser
