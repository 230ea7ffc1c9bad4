"""Entry points that run the data quality checks on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.operators.marts import daily_metrics
from fleetmetrics.operators.prepare import dated_rentals
from fleetmetrics.plans.mart_jobs import store_marts
from fleetmetrics.plans.warehouse import mart_roots
from fleetmetrics.quality import audits, profiles, repairs
from fleetmetrics.schemas import DATASETS
from fleetmetrics.session import work_folder
from fleetmetrics.sources.tables import Tables


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, cardinality, skew and range per column of the four raw datasets."""
    tables = Tables(spark, data_dir)
    return profiles.profile_columns({name: tables.read(name) for name in DATASETS})


def rental_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rental log rows that fail each of ten data quality rules."""
    return audits.rental_quality_audit(Tables(spark, data_dir).rentals)


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan, duplicate and unused keys between rentals and users, vehicles and stations."""
    tables = Tables(spark, data_dir)
    return audits.dimension_key_audit(
        tables.rentals, tables.vehicles, tables.locations, tables.users
    )


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's rental count and revenue against the log."""
    tables = Tables(spark, data_dir)
    inputs = {name: tables.read(name) for name in DATASETS}
    run = store_marts(inputs, mart_roots(work_folder(spark, "warehouse")))
    return audits.reconcile_marts(tables.rentals, run.marts)


def expired_document_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals that started after the customer's or the vehicle's licence had expired."""
    tables = Tables(spark, data_dir)
    return audits.expired_document_rentals(
        tables.rentals, tables.users, tables.vehicles
    )


def rental_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in the log and estimate the missing rentals and revenue."""
    return repairs.rental_log_gaps(
        daily_metrics(dated_rentals(Tables(spark, data_dir).rentals))
    )


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan user and vehicle ids that differ from a known id only in case or padding."""
    tables = Tables(spark, data_dir)
    return repairs.orphan_key_repairs(tables.rentals, tables.vehicles, tables.users)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of late and corrected rentals on monthly rental counts and revenue."""
    tables = Tables(spark, data_dir)
    return repairs.revenue_restatements(tables.rentals, tables.deliveries)
