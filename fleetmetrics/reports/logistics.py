"""Reports on past vehicle relocations and planned rebalancing transfers between stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.times import SECONDS_PER_DAY, to_hours
from fleetmetrics.operators.prepare import filter_not_null, rental_intervals
from fleetmetrics.operators.running import running_by_position
from fleetmetrics.operators.skew import HOT_KEY_ROWS, hot_keys
from fleetmetrics.reports.stations import ROUTE_COLUMNS
from fleetmetrics.session import checkpoint

_TRANSFER_ENDPOINTS = ("from_location", "to_location")


def empty_vehicle_moves(rentals: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Count how often a vehicle was returned at one station and next picked up at another.

    These are unpaid relocations. ``avg_gap_hours`` is the mean time between return and pickup. A
    pickup that overlaps an earlier rental is not a move. Among rentals that start in the same
    second, the one that ends last is used; ties go to the greatest dropoff, then pickup, location.
    """
    trip = F.struct("end", "dropoff_location", "pickup_location")
    pickups = running_by_position(
        rental_intervals(rentals, "vehicle_id", *ROUTE_COLUMNS).withColumn(
            "trip", trip
        ),
        "vehicle_id",
        "start",
        {"previous": (F.max, "trip")},
        hot=hot_keys(rentals, "vehicle_id", hot_rows),
        block_width=SECONDS_PER_DAY,
        inclusive=False,
    )
    gap_seconds = F.col("start") - F.col("previous.end")
    prev_dropoff = F.col("previous.dropoff_location")
    current_pickup = F.col("trip.pickup_location")
    return (
        pickups.filter((gap_seconds >= 0) & (prev_dropoff != current_pickup))
        .groupBy(
            prev_dropoff.alias("from_location"), current_pickup.alias("to_location")
        )
        .agg(
            F.count("*").alias("moves"),
            to_hours(F.avg(gap_seconds)).alias("avg_gap_hours"),
        )
    )


def fleet_rebalancing_plan(net_flow: DataFrame, locations: DataFrame) -> DataFrame:
    """Plan transfers that offset the monthly net flow from ``stations.location_net_flow``.

    Stations with a surplus supply those with a deficit, first within their city and then within
    their state, as recorded in ``scope``. Transfers never cross states, and stations without a
    listed state and city are excluded. A station with several listings uses the minimum (state, city).
    """
    station_regions = (
        filter_not_null(locations, "state", "city")
        .groupBy("location_id")
        .agg(F.min(F.struct("state", "city")).alias("place"))
    )
    balances = net_flow.join(station_regions, "location_id").select(
        "month_start", "place.*", "location_id", F.col("net_flow").alias("spare")
    )
    city_allocations = checkpoint(
        _match_surplus_to_deficit(balances, "month_start", "state", "city")
    )
    vehicle_count = F.col("vehicles")
    unmatched_balances = city_allocations.filter(
        F.col(_TRANSFER_ENDPOINTS[0]).isNull() | F.col(_TRANSFER_ENDPOINTS[1]).isNull()
    ).select(
        "month_start",
        "state",
        F.coalesce(*_TRANSFER_ENDPOINTS).alias("location_id"),
        F.when(F.col("to_location").isNull(), vehicle_count)
        .otherwise(-vehicle_count)
        .alias("spare"),
    )
    state_allocations = _match_surplus_to_deficit(
        unmatched_balances, "month_start", "state"
    )
    city_transfers, state_transfers = (
        filter_not_null(allocations, *_TRANSFER_ENDPOINTS).select(
            "month_start",
            "state",
            F.lit(scope).alias("scope"),
            *_TRANSFER_ENDPOINTS,
            "vehicles",
        )
        for scope, allocations in (
            ("city", city_allocations),
            ("state", state_allocations),
        )
    )
    return city_transfers.unionByName(state_transfers)


def _match_surplus_to_deficit(balances: DataFrame, *partition_cols: str) -> DataFrame:
    """Allocate ``vehicles`` from stations with positive ``spare`` to those with negative ``spare``.

    Surpluses and deficits are accumulated separately, largest first, and each value of either
    running total ends an allocation. This avoids a pairwise join and yields no more allocations than
    stations per partition. Unmatched surplus or deficit is returned with a null opposite endpoint.
    """
    balance = F.col("spare")
    cumulative_window = Window.partitionBy(*partition_cols).orderBy(
        F.abs(balance).desc(), "location_id"
    )
    cumulative_surplus = F.sum(F.greatest(balance, F.lit(0))).over(cumulative_window)
    cumulative_deficit = F.sum(F.greatest(-balance, F.lit(0))).over(cumulative_window)
    reverse_window = Window.partitionBy(*partition_cols).orderBy(F.desc("through"))
    return (
        balances.filter(balance != 0)
        .withColumn(
            "through",
            F.when(balance > 0, cumulative_surplus).otherwise(cumulative_deficit),
        )
        .groupBy(*partition_cols, "through")
        .agg(
            F.max(F.when(balance > 0, F.col("location_id"))).alias("from_location"),
            F.max(F.when(balance < 0, F.col("location_id"))).alias("to_location"),
        )
        .select(
            *partition_cols,
            *[
                F.last(endpoint, ignorenulls=True).over(reverse_window).alias(endpoint)
                for endpoint in _TRANSFER_ENDPOINTS
            ],
            (
                F.col("through") - F.lead("through", default=0).over(reverse_window)
            ).alias("vehicles"),
        )
    )
