"""Long-run distribution of the fleet under one-way rentals, modelled as a Markov chain.

In each step a vehicle follows one of its station's rentals, or stays if the station has none. Then,
with some probability, staff relocate it to a station sampled by pickup share. The result is the
chain's unique stationary distribution.

It is solved by Jacobi iteration, using a join and a sum over the one-way routes. Round trips
(self-loops) are solved in closed form, which saves most iterations. Shares are initialized from the
relocation term and increase monotonically, so the remaining error is exactly 1 minus their sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.operators.joins import lookup_join
from fleetmetrics.operators.prepare import filter_not_null
from fleetmetrics.session import checkpoint, materialize_as_parquet

_TOLERANCE = 1e-11
_STEPS_PER_CHECKPOINT = 10


def fleet_drift_shares(rentals: DataFrame, relocation: float = 0.15) -> DataFrame:
    """Compute ``pickup_share`` and long-run ``fleet_share`` per station; each column sums to 1.

    ``relocation`` is the probability that staff relocate a vehicle after a step.
    """
    if not 0 < relocation <= 1:
        raise ValueError(f"relocation must be above 0 and at most 1, not {relocation}")
    routes = checkpoint(
        filter_not_null(rentals, "pickup_location", "dropoff_location")
        .groupBy("pickup_location", "dropoff_location")
        .count()
        .toDF("origin", "goal", "rentals")
    )
    stations = materialize_as_parquet(
        _build_station_stats(routes, relocation), "stations"
    )
    transitions = materialize_as_parquet(
        _build_transitions(routes, stations, relocation), "moves"
    )
    base_shares = stations.select(
        "location_id", relocation * F.col("pickup_share") * F.col("stay")
    )
    base_shares = base_shares.toDF("origin", "share")

    shares, total, prev_total = base_shares, 0.0, -1.0
    while prev_total < total < 1 - _TOLERANCE:
        for _ in range(_STEPS_PER_CHECKPOINT):
            inflow = lookup_join(transitions, shares, "origin", how="inner")
            inflow = inflow.select("goal", F.col("share") * F.col("weight"))
            shares = (
                base_shares.union(inflow)
                .groupBy("origin")
                .agg(F.sum("share").alias("share"))
            )
        shares = materialize_as_parquet(shares, "fleet-shares")
        prev_total = total
        total = shares.agg(zero_if_null(F.sum("share"))).first()[0]
    normalized = shares.select("origin", F.col("share") / total).toDF(
        "location_id", "fleet_share"
    )
    return stations.select("location_id", "pickup_share").join(
        normalized, "location_id"
    )


def _build_station_stats(routes: DataFrame, relocation: float) -> DataFrame:
    """Compute each station's pickups and a vehicle's expected dwell time in steps (``stay``)."""
    zero = F.lit(0).cast("long")
    one_way = F.when(F.col("origin") != F.col("goal"), F.col("rentals")).otherwise(zero)
    endpoints = F.stack(F.lit(2), "origin", "rentals", one_way, "goal", zero, zero)
    one_way_rate = zero_if_null(F.try_divide("one_way", "pickups"))
    return (
        routes.select(endpoints.alias("location_id", "pickups", "one_way"))
        .groupBy("location_id")
        .agg(F.sum("pickups").alias("pickups"), F.sum("one_way").alias("one_way"))
        .withColumn(
            "pickup_share", F.col("pickups") / routes.agg(F.sum("rentals")).scalar()
        )
        .withColumn("stay", 1 / (relocation + (1 - relocation) * one_way_rate))
    )


def _build_transitions(
    routes: DataFrame, stations: DataFrame, relocation: float
) -> DataFrame:
    """Compute each one-way route's ``weight``: destination share added per unit of origin share."""
    origins = stations.select(F.col("location_id").alias("origin"), "pickups")
    destinations = stations.select(F.col("location_id").alias("goal"), "stay")
    weight = (1 - relocation) * F.col("rentals") / F.col("pickups") * F.col("stay")
    one_way_routes = routes.filter(F.col("origin") != F.col("goal"))
    joined = one_way_routes.join(origins, "origin").join(destinations, "goal")
    return joined.select("origin", "goal", weight.alias("weight"))
