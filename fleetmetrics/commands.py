"""CLI command handlers. Each handler's docstring is used as its help text."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics import schemas
from fleetmetrics.plans import clean_warehouse, incremental, mart_jobs, warehouse
from fleetmetrics.plans.rental_table import RentalTable
from fleetmetrics.quality.audits import reconcile_marts
from fleetmetrics.sources import catalog, raw_inputs, uploads
from fleetmetrics.sources.csv_files import read_transactions
from fleetmetrics.sources.sinks import export_report
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.tables import Tables
from fleetmetrics.streaming import jobs as streams
from fleetmetrics.streaming.files import stream_deliveries, stream_rentals

log = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Raised when a data quality check completes and finds invalid data."""


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show which of the four raw CSV files exist and their row counts; fail if any is missing."""
    raw_inputs.audit_inputs(spark, args.root, multiline=args.multiline).show(
        truncate=False
    )
    raw_inputs.require_inputs(spark, args.root)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Parse the four raw CSV files into typed tables and quarantine malformed lines."""
    _write_quarantine(
        uploads.read_lines(spark, raw_inputs.require_inputs(spark, args.root)),
        args.output,
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Parse a Parquet table of CSV lines into typed tables and quarantine malformed lines."""
    _write_quarantine(
        spark.read.schema(schemas.UPLOAD_LINES).parquet(args.lines), args.output
    )


def fleet_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the station and vehicle-type marts from CSV files."""
    paths = args.transactions, args.vehicles, args.locations, args.output
    mart_jobs.build_fleet_marts(spark, *paths, multiline=args.multiline)


def customer_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily and per-user marts from CSV files."""
    paths = args.transactions, args.users, args.output
    mart_jobs.build_customer_marts(spark, *paths, multiline=args.multiline)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Check the raw files, rebuild and catalog all four marts, and export the top station."""
    options = {"database": args.database, "multiline": args.multiline}
    if args.restated:
        restated_df = warehouse.refresh_with_late_rentals(
            spark, args.root, args.output, **options
        )
        export_report(
            restated_df,
            join_path(args.output, warehouse.REPORTS_FOLDER),
            "restated_days",
        )
    else:
        run = warehouse.refresh_warehouse(spark, args.root, args.output, **options)
        run.summary().show(truncate=False)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Publish cleaned tables and reconciled marts, and quarantine invalid rentals."""
    paths = raw_inputs.require_inputs(spark, args.root)
    inputs = mart_jobs.read_inputs(spark, paths, args.multiline, marked=False)
    monthly_df = clean_warehouse.build_clean_warehouse(inputs, args.output)
    monthly_df.groupBy("outcome").sum("rentals", "total_revenue").show(truncate=False)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a warehouse's marts and write the result."""
    catalog.register_marts(spark, warehouse.mart_paths(args.warehouse), args.database)
    catalog.query_marts(
        spark,
        args.statement,
        args.results,
        database=args.database,
        file_format=args.format,
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a warehouse's stored marts against the raw log; fail on any mismatch."""
    log_path = raw_inputs.raw_paths(args.root)["rental_transactions"]
    rentals = read_transactions(spark, log_path, multiline=args.multiline)
    paths = warehouse.mart_paths(args.warehouse)
    marts = {name: spark.read.parquet(path) for name, path in paths.items()}
    results = reconcile_marts(rentals, marts).collect()
    for result in results:
        log.info("%s", result.asDict())
    if unbalanced := [result.mart for result in results if not result.balanced]:
        raise CheckFailed(f"out of balance: {', '.join(unbalanced)}")


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Convert the four raw CSV files to new Parquet tables, for 'run' to read."""
    paths = raw_inputs.require_inputs(spark, args.root)
    inputs = mart_jobs.read_inputs(spark, paths, args.multiline, marked=False)
    Tables(spark, args.output).write(inputs)
    log.info("Wrote %s to %s", ", ".join(paths), args.output)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of Parquet tables and store the result under its name."""
    export_report(
        args.answer(spark, args.tables), args.results, args.query, args.format
    )
    log.info("Wrote %s", join_path(args.results, args.query))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet batch of deliveries into the stored rental table."""
    deliveries = spark.read.schema(schemas.DELIVERIES).parquet(args.deliveries)
    table = RentalTable(spark, args.table)
    if args.log and not table.versions():
        table.load(spark.read.schema(schemas.RENTALS).parquet(args.log))
    log.info(
        "The batch was merged"
        if table.merge(deliveries)
        else "The batch held nothing new"
    )


def update_location_mart(spark: SparkSession, args: Namespace) -> None:
    """Apply the stored rental table's latest changes to the station mart."""
    table = RentalTable(spark, args.table)
    if not table.versions():
        raise FileNotFoundError(f"No rental table at {args.table}")
    stations = spark.read.schema(schemas.LOCATIONS).parquet(args.stations)
    log.info("Wrote %s", incremental.update_location_mart(table, stations, args.output))


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming deliveries into a table, dropping unchanged duplicates."""
    job = streams.RentalIngestStream(spark, args.output)
    job.start(
        stream_deliveries(spark, args.deliveries), args.interval
    ).awaitTermination()


def stream_daily(spark: SparkSession, args: Namespace) -> None:
    """Update the daily mart as rentals arrive."""
    job = streams.DailyMetricsStream(spark, args.output)
    job.start(stream_rentals(spark, args.rentals), args.interval).awaitTermination()


def stream_cities(spark: SparkSession, args: Namespace) -> None:
    """Update weekly revenue per city as rentals arrive."""
    stations = spark.read.schema(schemas.LOCATIONS).parquet(args.stations)
    job = streams.CityWeeklyRevenueStream(spark, args.output, stations)
    job.start(stream_rentals(spark, args.rentals), args.interval).awaitTermination()


def stream_users(spark: SparkSession, args: Namespace) -> None:
    """Update per-user totals as deliveries add and correct rentals."""
    job = streams.UserTotalsStream(spark, args.output)
    job.start(
        stream_deliveries(spark, args.deliveries), args.interval
    ).awaitTermination()


def _write_quarantine(lines: DataFrame, output_dir: str) -> None:
    malformed_df = uploads.quarantine_malformed_lines(lines, output_dir)
    malformed_df.groupBy("dataset", "reason").count().show(truncate=False)
