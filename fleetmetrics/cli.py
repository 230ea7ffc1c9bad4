"""Run the vehicle-hire jobs and reports. Paths may be on any storage that Spark can reach."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from fleetmetrics import commands
from fleetmetrics.named_queries import (
    get_named_queries,
    get_query_parameters,
    bind_parameters,
)
from fleetmetrics.session import (
    SESSION_SETTINGS,
    discarding_work,
    overriding,
    shuffle_settings,
)
from fleetmetrics.sources.catalog import DATABASE
from fleetmetrics.sources.sinks import REPORT_FORMATS

log = logging.getLogger("fleetmetrics")

_COMMANDS = {
    "audit": (commands.audit, "root --multiline"),
    "validate": (commands.validate, "root output"),
    "quarantine": (commands.quarantine, "lines output"),
    "fleet-marts": (
        commands.fleet_marts,
        "transactions vehicles locations output --multiline",
    ),
    "customer-marts": (
        commands.customer_marts,
        "transactions users output --multiline",
    ),
    "refresh": (commands.refresh, "root output --restated --database --multiline"),
    "clean": (commands.clean, "root output --multiline"),
    "sql": (commands.sql, "warehouse statement results --database --format"),
    "reconcile": (commands.reconcile, "root warehouse --multiline"),
    "import": (commands.import_tables, "root output --multiline"),
    "run": (commands.run_query, "query tables results --set --format"),
    "merge": (commands.merge, "table deliveries --log"),
    "update-location-mart": (commands.update_location_mart, "table stations output"),
    "stream-ingest": (commands.stream_ingest, "deliveries output --interval"),
    "stream-daily": (commands.stream_daily, "rentals output --interval"),
    "stream-cities": (commands.stream_cities, "rentals stations output --interval"),
    "stream-users": (commands.stream_users, "deliveries output --interval"),
}

# Input path arguments, used to size shuffles.
_INPUTS = {
    "root": "upload root, which holds raw-data/<dataset>/<dataset>.csv",
    "transactions": "CSV rental log",
    "vehicles": "CSV fleet listings",
    "locations": "CSV station list",
    "users": "CSV customer accounts",
    "lines": "Parquet table of uploaded CSV lines",
    "warehouse": "output folder of an earlier 'refresh'",
    "tables": "folder of <dataset>.parquet tables, as 'import' writes it",
    "table": "folder of the stored rental table",
    "rentals": "Parquet rental log",
    "deliveries": "Parquet deliveries",
    "stations": "Parquet station list",
    "--log": "Parquet rental log to start a new table from",
}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


_ASSIGNMENT_OPTIONS = {
    "type": _parse_assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    **{name: {"help": text} for name, text in _INPUTS.items()},
    "output": {"help": "folder to write under"},
    "results": {"help": "folder to store the answer under"},
    "statement": {"help": "Spark SQL on the marts"},
    "query": {"help": "a name that 'list' shows"},
    "--set": {**_ASSIGNMENT_OPTIONS, "help": "change one of the query's parameters"},
    "--conf": {**_ASSIGNMENT_OPTIONS, "help": "a Spark setting"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV values may hold line breaks",
    },
    "--database": {
        "default": DATABASE,
        "help": "catalog database (default: %(default)s)",
    },
    "--format": {
        "choices": REPORT_FORMATS,
        "default": "csv",
        "help": "default: %(default)s",
    },
    "--restated": {
        "action": "store_true",
        "help": "also report each day before and after",
    },
    "--interval": {
        "help": "keep running and look for files this often, e.g. '5 minutes'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 on success, 1 on failure and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    if args.command == "run":
        try:
            args.answer = bind_parameters(args.query, dict(args.set))
        except ValueError as exc:
            parser.error(f"{exc}; see 'fleetmetrics list'")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"fleetmetrics {args.command}")
    spark = builder.config(map=SESSION_SETTINGS | dict(args.conf)).getOrCreate()
    input_paths = [
        path for name in _INPUTS if (path := getattr(args, name.lstrip("-"), None))
    ]
    try:
        with overriding(spark, shuffle_settings(spark, input_paths)), discarding_work(
            spark
        ):
            args.run(spark, args)
    except (
        commands.CheckFailed,
        OSError,
        ValueError,
        PySparkException,
        Py4JJavaError,
    ) as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetmetrics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the queries that 'run' knows, with their parameters."
    )
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in [*arguments.split(), "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _list_queries() -> None:
    for name, query in get_named_queries().items():
        defaults = [
            f"[{p.name}={p.default}]" for p in get_query_parameters(query).values()
        ]
        print(f"{name:30}", query.__doc__, *defaults)
