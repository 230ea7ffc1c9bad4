"""Top-k ranking reports. Ties are broken by key with nulls last, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import round_money
from fleetmetrics.operators.prepare import dated_rentals, filter_not_null
from fleetmetrics.operators.totals import join_station_attributes, rental_totals
from fleetmetrics.reports.demand import rentals_per_vehicle_type


def top_revenue_locations(location_metrics: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` rows of the station mart by descending revenue."""
    sort_order = _ranking_order(
        round_money("total_revenue"), "pickup_location", "location_name"
    )
    return (
        location_metrics.orderBy(sort_order)
        .limit(k)
        .select("location_name", "total_revenue")
    )


def top_spending_users(user_metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of the user mart by descending spend."""
    user_cols = ["user_id", "first_name", "last_name"]
    sort_order = _ranking_order(round_money("user_total_spent"), *user_cols)
    return (
        user_metrics.select(*user_cols, "user_total_spent").orderBy(sort_order).limit(k)
    )


def most_rented_vehicle_types(
    rentals: DataFrame, vehicles: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` most rented types, using ``rentals`` since the vehicle mart has no count."""
    sort_order = _ranking_order(F.col("total_rentals"), "vehicle_type")
    return rentals_per_vehicle_type(rentals, vehicles).orderBy(sort_order).limit(k)


def top_region_by_quarter(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the state with the highest revenue in each calendar quarter, including ties."""
    quarter = F.trunc("rental_date", "quarter").alias("quarter_start")
    totals = rental_totals(dated_rentals(rentals), "pickup_location", quarter)
    rank_window = Window.partitionBy("quarter_start").orderBy(
        _ranking_order(round_money("total_revenue"))
    )
    return (
        filter_not_null(join_station_attributes(totals, locations, "state"), "state")
        .groupBy("quarter_start", "state")
        .agg(F.sum("revenue").alias("total_revenue"))
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def top_spenders_by_location(rentals: DataFrame, k: int = 5) -> DataFrame:
    """Return each pickup station's top ``k`` customers by spend, with their rank in ``place``.

    Spark applies the limit on ``place`` in every task before the shuffle (for ``k`` up to its
    ``windowGroupLimitThreshold``), so no single task receives all customers of a large station.
    """
    group_keys = ["pickup_location", "user_id"]
    rank_window = Window.partitionBy("pickup_location").orderBy(
        _ranking_order(round_money("revenue"), "user_id")
    )
    return (
        rental_totals(filter_not_null(rentals, *group_keys), *group_keys)
        .select(
            "pickup_location",
            F.row_number().over(rank_window).alias("place"),
            "user_id",
            "rentals",
            F.col("revenue").alias("total_spent"),
        )
        .filter(F.col("place") <= k)
    )


def _ranking_order(score: Column, *tie_breakers: str) -> list[Column]:
    return [score.desc_nulls_last(), *map(F.asc_nulls_last, tie_breakers)]
