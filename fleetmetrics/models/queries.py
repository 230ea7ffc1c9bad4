"""Model queries over a directory of Parquet tables. By default they backtest the end of 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.models import (
    anomalies,
    customer_outlook,
    demand_forecast,
    fleet_drift,
    pricing,
    segments,
)
from fleetmetrics.sources.tables import Tables

HALF_YEAR_CUTOFF = date(2024, 7, 1)
QUARTER_CUTOFF = date(2024, 10, 1)


def forecast_location_demand(
    spark: SparkSession, data_dir: str, *, cutoff: date = QUARTER_CUTOFF, days: int = 92
) -> DataFrame:
    """Return each station's predicted and actual daily rentals, by default for a quarter."""
    return demand_forecast.forecast_location_demand(
        Tables(spark, data_dir).rentals, cutoff, days
    )


def predict_rental_amount(
    spark: SparkSession, data_dir: str, *, cutoff: date = HALF_YEAR_CUTOFF
) -> DataFrame:
    """Return the predicted and actual amount of each rental from the cutoff onwards."""
    tables = Tables(spark, data_dir)
    return pricing.predict_rental_amount(tables.rentals, tables.vehicles, cutoff)


def cluster_customers(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Cluster customers by rental count, spend and hours, by default into five segments."""
    return segments.cluster_customers(Tables(spark, data_dir).rentals, k)


def predict_customer_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HALF_YEAR_CUTOFF,
    days: int = 184
) -> DataFrame:
    """Return each customer's churn probability and actual outcome, by default over six months."""
    return customer_outlook.predict_customer_churn(
        Tables(spark, data_dir).rentals, cutoff, days
    )


def predict_customer_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HALF_YEAR_CUTOFF,
    days: int = 184
) -> DataFrame:
    """Return each customer's predicted and actual spend, by default over six months."""
    return customer_outlook.predict_customer_spend(
        Tables(spark, data_dir).rentals, cutoff, days
    )


def score_unusual_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rental by how anomalous it is for its customer, vehicle and station."""
    tables = Tables(spark, data_dir)
    return anomalies.score_unusual_rentals(
        tables.rentals, tables.vehicles, tables.users
    )


def fleet_drift_shares(
    spark: SparkSession, data_dir: str, *, relocation: float = 0.15
) -> DataFrame:
    """Return each station's long-run share of the fleet and its share of pickups."""
    return fleet_drift.fleet_drift_shares(Tables(spark, data_dir).rentals, relocation)
