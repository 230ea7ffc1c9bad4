"""Station traffic reports: route flows, net flow and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.geo import great_circle_km, is_valid_coordinate
from fleetmetrics.functions.times import SECONDS_PER_DAY, to_hours, utc_date
from fleetmetrics.operators.joins import lookup_join
from fleetmetrics.operators.prepare import (
    END,
    START,
    duration_seconds,
    filter_not_null,
    parse_rental_times,
    rental_intervals,
    valid_rentals,
)

ROUTE_COLUMNS = ("pickup_location", "dropoff_location")

_BLOCK_SECONDS = 7 * SECONDS_PER_DAY


def route_flows(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute rentals, revenue, mean hours and great-circle distance per origin-destination pair.

    Each rental is counted once. A station's position is the mean of its records' valid coordinates.
    """
    valid_duration = F.when(duration_seconds() >= 0, duration_seconds())
    routes = (
        parse_rental_times(filter_not_null(rentals, *ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("rentals"),
            F.sum("total_amount").alias("total_revenue"),
            to_hours(F.avg(valid_duration)).alias("avg_hours"),
        )
    )
    coordinates = (
        locations.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .groupBy("location_id")
        .agg(F.struct(*[F.avg(name).alias(name) for name in ("latitude", "longitude")]))
    )
    joined = lookup_join(
        routes, coordinates.toDF("pickup_location", "origin"), "pickup_location"
    )
    joined = lookup_join(
        joined, coordinates.toDF("dropoff_location", "goal"), "dropoff_location"
    )
    distance = great_circle_km(F.col("origin"), F.col("goal"))
    return joined.select(*routes.columns, distance.alias("distance_km"))


def location_net_flow(rentals: DataFrame) -> DataFrame:
    """Compute monthly pickups, dropoffs, net flow and cumulative net flow per station."""

    def build_event(station_col: str, time_col: str, is_pickup: bool) -> Column:
        return F.struct(
            F.col(station_col).alias("location_id"),
            F.trunc(utc_date(time_col), "month").alias("month_start"),
            F.lit(is_pickup).alias("is_pickup"),
        )

    events = F.array(
        build_event("pickup_location", START, is_pickup=True),
        build_event("dropoff_location", END, is_pickup=False),
    )
    is_pickup = F.col("is_pickup")
    station_window = Window.partitionBy("location_id").orderBy("month_start")
    return (
        valid_rentals(filter_not_null(rentals, *ROUTE_COLUMNS))
        .select(F.inline(events))
        .groupBy("location_id", "month_start")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
        )
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("cumulative_net_flow", F.sum("net_flow").over(station_window))
    )


def location_peak_concurrency(rentals: DataFrame) -> DataFrame:
    """Find each station's peak number of concurrent rentals and when it was first reached.

    There are few stations, each with many rentals, so the sweep line is partitioned by week to
    avoid processing a whole station in one task. Each week's peak is computed relative to its
    opening concurrency, which is then derived from the cumulative net change of earlier weeks.
    """
    events = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
        "second", "change"
    )
    agg_exprs = [F.sum("change").alias("change"), F.sum("rentals").alias("rentals")]
    week_window = Window.partitionBy("pickup_location", "week").orderBy("second")
    station_window = Window.partitionBy("pickup_location").orderBy("week")

    def find_earliest_peak(level: Column, second: Column) -> Column:
        candidate = F.struct(
            (-level).alias("order"), second.alias("second"), level.alias("level")
        )
        return F.min(candidate)

    weekly_peaks = (
        rental_intervals(rentals, "pickup_location")
        .select("pickup_location", events)
        .withColumn("rentals", (F.col("change") > 0).cast("int"))
        .groupBy("pickup_location", "second")
        .agg(*agg_exprs)
        .withColumn("week", F.floor(F.col("second") / _BLOCK_SECONDS))
        .withColumn("level", F.sum("change").over(week_window))
        .groupBy("pickup_location", "week")
        .agg(
            *agg_exprs,
            find_earliest_peak(F.col("level"), F.col("second")).alias("peak")
        )
    )
    peak = find_earliest_peak(
        F.col("opening") + F.col("peak.level"), F.col("peak.second")
    )
    return (
        weekly_peaks.withColumn(
            "opening", F.sum("change").over(station_window) - F.col("change")
        )
        .groupBy("pickup_location")
        .agg(
            F.sum("rentals").alias("rentals"),
            peak["level"].alias("peak_rentals"),
            F.timestamp_seconds(peak["second"]).alias("peak_time"),
        )
    )
