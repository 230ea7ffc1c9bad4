"""The four marts: figures per station, vehicle type, day and customer.

They report the log as it is. Nothing is filtered or deduplicated, null keys form groups, sums skip
nulls, and a rental counts once for each row that lists its station, vehicle or customer.
``fleetmetrics.quality`` measures what that lets through.

Each mart can be had straight from rentals, or by its ``*_mart`` function from totals that a job
has already computed or stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.times import to_hours
from fleetmetrics.operators.joins import join_users
from fleetmetrics.operators.prepare import prepare_rentals
from fleetmetrics.operators.totals import (
    join_station_attributes,
    join_vehicle_attributes,
    measures,
    rental_totals,
)

# The column that holds each mart's revenue, and the one that holds its rental count, if any.
REVENUE_COLUMNS = {
    "location_metrics": "total_revenue",
    "vehicle_metrics": "total_revenue",
    "daily_metrics": "total_revenue",
    "user_metrics": "user_total_spent",
}
COUNT_COLUMNS = {
    "location_metrics": "total_transactions",
    "daily_metrics": "total_transactions",
    "user_metrics": "user_total_transactions",
}


def location_metrics(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, rentals, mean and extreme amounts and distinct vehicles per pickup station."""
    # As an aggregate of its own, the costly distinct count is dropped for readers that skip it.
    vehicles = F.count_distinct("vehicle_id").alias("unique_vehicles")
    per_station = rentals.groupBy("pickup_location").agg(
        *measures(timed=False), vehicles
    )
    return build_location_mart(per_station, locations)


def vehicle_metrics(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rented hours and revenue per vehicle type. Unlisted vehicles have the null type."""
    return build_vehicle_mart(
        rental_totals(rentals, "vehicle_id", timed=True), vehicles
    )


def daily_metrics(rentals: DataFrame) -> DataFrame:
    """Rentals and revenue per start date. Unreadable starts share the null date."""
    return build_daily_mart(rental_totals(prepare_rentals(rentals), "rental_date"))


def user_totals(rentals: DataFrame) -> DataFrame:
    """Rentals, spend, hours, and extreme and mean amounts per user id."""
    return _alias_user_totals(rental_totals(rentals, "user_id", timed=True))


def user_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """The ``user_totals`` with each user's account details. Users without rentals are absent."""
    return build_user_mart(rental_totals(rentals, "user_id", timed=True), users)


def build_all_marts(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """The four marts by name, each scanning only the rental columns it needs."""
    return {
        "location_metrics": location_metrics(rentals, locations),
        "vehicle_metrics": vehicle_metrics(rentals, vehicles),
        "daily_metrics": daily_metrics(rentals),
        "user_metrics": user_metrics(rentals, users),
    }


def station_totals(totals: DataFrame) -> DataFrame:
    """Roll totals per station and vehicle up to stations, adding ``unique_vehicles``."""
    return totals.groupBy("pickup_location").agg(
        *[F.sum(name).alias(name) for name in ("rentals", "priced_rentals", "revenue")],
        F.max("largest").alias("largest"),
        F.min("smallest").alias("smallest"),
        F.count("vehicle_id").alias("unique_vehicles"),
    )


def build_location_mart(per_station: DataFrame, locations: DataFrame) -> DataFrame:
    """``location_metrics`` from the result of ``station_totals``."""
    return join_station_attributes(per_station, locations, "location_name").select(
        "pickup_location",
        "location_name",
        F.col("revenue").alias("total_revenue"),
        F.col("rentals").alias("total_transactions"),
        F.try_divide("revenue", "priced_rentals").alias("avg_transaction"),
        F.col("largest").alias("max_transaction"),
        F.col("smallest").alias("min_transaction"),
        "unique_vehicles",
    )


def build_vehicle_mart(totals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``vehicle_metrics`` from totals per vehicle, or any finer grain."""
    return (
        join_vehicle_attributes(totals, vehicles, "vehicle_type")
        .groupBy("vehicle_type")
        .agg(
            to_hours(F.sum("seconds")).alias("total_rental_hours"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def build_daily_mart(totals: DataFrame) -> DataFrame:
    """``daily_metrics`` from totals per rental date."""
    return totals.select(
        "rental_date",
        F.col("rentals").alias("total_transactions"),
        F.col("revenue").alias("total_revenue"),
    )


def build_user_mart(totals: DataFrame, users: DataFrame) -> DataFrame:
    """``user_metrics`` from totals per user."""
    return join_users(_alias_user_totals(totals), users)


def _alias_user_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "user_id",
        F.col("rentals").alias("user_total_transactions"),
        F.col("revenue").alias("user_total_spent"),
        to_hours(F.col("seconds")).alias("user_total_hours"),
        F.col("largest").alias("user_max_transaction"),
        F.col("smallest").alias("user_min_transaction"),
        F.try_divide("revenue", "priced_rentals").alias("user_avg_transaction"),
    )
