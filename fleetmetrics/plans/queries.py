"""End-to-end jobs that maintain persisted tables, run on a directory of Parquet tables.

Each run writes its tables to a new directory under ``spark.checkpoint.dir`` and reads them back.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.operators import marts
from fleetmetrics.plans import clean_warehouse
from fleetmetrics.plans.erasure import CustomerStore, find_closed_accounts
from fleetmetrics.plans.incremental import update_location_mart
from fleetmetrics.plans.mart_jobs import store_marts
from fleetmetrics.plans.rental_table import RentalTable, split_by_arrival
from fleetmetrics.plans.warehouse import STATION_SHARE_SQL, mart_roots
from fleetmetrics.reports.revenue import daily_revenue_trend
from fleetmetrics.schemas import DATASETS
from fleetmetrics.session import work_folder
from fleetmetrics.sources import catalog, sinks
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.tables import Tables

log = logging.getLogger(__name__)

_BACKLOG_BATCHES = 2


def write_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily mart as Parquet and read it back."""
    mart = marts.daily_metrics(Tables(spark, data_dir).rentals)
    path = sinks.write_mart(mart, work_folder(spark, "marts"), "daily_metrics")
    return spark.read.schema(mart.schema).parquet(path)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily revenue report as CSV and read it back."""
    report = daily_revenue_trend(marts.daily_metrics(Tables(spark, data_dir).rentals))
    return sinks.export_report(
        report, work_folder(spark, "reports"), "daily_revenue_trend"
    )


def register_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the four marts, then return their catalog columns and row counts."""
    tables = Tables(spark, data_dir)
    # Convert empty strings to null to match the warehouse's CSV ingestion.
    inputs = {name: tables.read(name).replace("", None) for name in DATASETS}
    run = store_marts(inputs, mart_roots(work_folder(spark, "warehouse")))
    return catalog.describe_tables(spark, catalog.register_marts(spark, run.paths))


def query_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the catalog with SQL for each station's revenue share and rentals per trading day."""
    tables = Tables(spark, data_dir)
    output = work_folder(spark, "warehouse")
    inputs = {name: tables.read(name) for name in ("rental_transactions", "locations")}
    run = store_marts(
        inputs, dict.fromkeys(("location_metrics", "daily_metrics"), output)
    )
    catalog.register_marts(spark, run.paths)
    return catalog.query_marts(spark, STATION_SHARE_SQL, join_path(output, "results"))


def build_clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean tables and marts, then summarize clean and rejected rentals by month."""
    tables = Tables(spark, data_dir)
    inputs = {name: tables.read(name) for name in DATASETS}
    return clean_warehouse.build_clean_warehouse(
        inputs, work_folder(spark, "warehouse")
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from users and rentals, then return the stored user mart."""
    tables = Tables(spark, data_dir)
    store = CustomerStore(spark, work_folder(spark, "customers"))
    store.load(tables.rentals, tables.users)
    log.info("%s", store.erase(find_closed_accounts(tables.users)))
    return store.read("user_metrics")


def upsert_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rental log, upsert the deliveries in batches and return the resulting table."""
    tables = Tables(spark, data_dir)
    table = RentalTable(spark, work_folder(spark, "rentals"))
    table.load(tables.rentals)
    for batch in split_by_arrival(tables.deliveries, _BACKLOG_BATCHES):
        table.merge(batch)
    return table.read()


def incremental_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station mart from the log and update it incrementally after each delivery batch."""
    tables = Tables(spark, data_dir)
    output = work_folder(spark, "stations")
    table = RentalTable(spark, join_path(output, "rentals"))
    table.load(tables.rentals)
    mart_path = update_location_mart(table, tables.locations, output)
    for batch in split_by_arrival(tables.deliveries, _BACKLOG_BATCHES):
        table.merge(batch)
        update_location_mart(table, tables.locations, output)
    return spark.read.parquet(mart_path)
