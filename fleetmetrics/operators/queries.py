"""Run the core operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.operators import joins, marts, prepare
from fleetmetrics.sources.tables import Tables


def parse_rental_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with start and end parsed as timestamps."""
    return prepare.parse_rental_times(Tables(spark, data_dir).rentals)


def with_rental_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with parsed times and the duration in hours."""
    return prepare.with_rental_duration(parse_rental_times(spark, data_dir))


def with_rental_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with parsed times and the start date as ``rental_date``."""
    return prepare.with_rental_date(parse_rental_times(spark, data_dir))


def valid_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prepared rentals with a non-negative duration."""
    return prepare.valid_rentals(Tables(spark, data_dir).rentals)


def join_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rentals to vehicles, keeping all vehicle columns."""
    tables = Tables(spark, data_dir)
    return joins.join_vehicles(tables.rentals, tables.vehicles)


def join_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rentals to their pickup stations, keeping all station columns."""
    tables = Tables(spark, data_dir)
    return joins.join_pickup_locations(tables.rentals, tables.locations)


def enriched_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prepared rentals enriched with vehicle brand, vehicle type and pickup station."""
    tables = Tables(spark, data_dir)
    return joins.enriched_rentals(tables.rentals, tables.vehicles, tables.locations)


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station mart: revenue, rentals, amounts and unique vehicles per pickup station."""
    tables = Tables(spark, data_dir)
    return marts.location_metrics(tables.rentals, tables.locations)


def vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle mart: rental hours and revenue per vehicle type."""
    tables = Tables(spark, data_dir)
    return marts.vehicle_metrics(tables.rentals, tables.vehicles)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: rental count and revenue per start date."""
    return marts.daily_metrics(Tables(spark, data_dir).rentals)


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rental count, spend and hours per user id, without personal details."""
    return marts.user_totals(Tables(spark, data_dir).rentals)


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart: totals and account details for each user with rentals."""
    tables = Tables(spark, data_dir)
    return marts.user_metrics(tables.rentals, tables.users)
