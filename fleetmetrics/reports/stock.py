"""Daily snapshots of the vehicles parked at each station between rentals.

Rentals are pre-aggregated to one row per vehicle and day, and parked intervals to one delta per
station and day. Window partition sizes are therefore bounded by the number of calendar days,
regardless of vehicle or station skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_day
from fleetmetrics.operators.prepare import END, START, filter_not_null, valid_rentals
from fleetmetrics.session import materialize_as_parquet


def station_daily_stock(rentals: DataFrame, idle_hours: float = 168) -> DataFrame:
    """Count ``standing_vehicles`` per station at 00:00 on each day on which any rental starts.

    A vehicle with no active rental is assigned to its latest dropoff station, with ties broken by
    the highest station ID. ``long_idle_vehicles`` counts those parked for at least ``idle_hours``.
    Only rentals with a vehicle ID and a positive duration are included.
    """
    vehicle_days = materialize_as_parquet(
        _aggregate_vehicle_days(rentals), "vehicle-days"
    )
    deltas = materialize_as_parquet(
        _compute_stock_deltas(vehicle_days, idle_hours), "stock-changes"
    )
    # Index the snapshot days; any other day gets the index of the next snapshot day.
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = (
        vehicle_days.filter("is_stock_day")
        .select("day", "is_stock_day")
        .union(deltas.select("day", F.lit(False)))
        .groupBy("day")
        .agg(F.max("is_stock_day").alias("is_stock_day"))
        .withColumn("number", F.count_if("is_stock_day").over(preceding_days))
    )
    calendar = materialize_as_parquet(calendar, "stock-calendar")
    stock_dates = calendar.filter("is_stock_day").select(
        "number", F.date_from_unix_date("day").alias("stock_date")
    )
    window = Window.partitionBy("location_id").orderBy("day")
    end_index = F.coalesce(F.lead("number").over(window), F.lit(stock_dates.count()))
    count_cols = ["standing_vehicles", "long_idle_vehicles"]
    return (
        deltas.join(calendar, "day")
        .withColumns(
            {
                "until": end_index,
                **{name: F.sum(name).over(window) for name in count_cols},
            }
        )
        .filter("standing_vehicles > 0 AND number < until")
        .withColumn("number", F.explode(F.sequence("number", F.col("until") - 1)))
        .join(stock_dates, "number")
        .select("location_id", "stock_date", *count_cols)
    )


def _ceil_to_day(seconds: Column) -> Column:
    """Return the first epoch day that starts at or after the given Unix timestamp."""
    return F.ceil(seconds / SECONDS_PER_DAY).cast("int")


def _aggregate_vehicle_days(rentals: DataFrame) -> DataFrame:
    """Compute the net change in open rentals (``opened``) and latest return per vehicle and day."""
    start = F.unix_seconds(START)
    end = F.unix_seconds(END)
    dropoff = F.struct(end.alias("at"), F.col("dropoff_location").alias("location_id"))
    events = [
        (epoch_day(start), 0, None, True),
        (_ceil_to_day(start), 1, None, False),
        (_ceil_to_day(end), -1, dropoff, False),
    ]
    stacked = F.stack(
        F.lit(len(events)), *[F.lit(value) for event in events for value in event]
    )
    return (
        valid_rentals(filter_not_null(rentals, "vehicle_id"))
        .filter(end > start)
        .select(
            "vehicle_id", stacked.alias("day", "opened", "returned", "is_stock_day")
        )
        .groupBy("vehicle_id", "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.max("returned").alias("returned"),
            F.max("is_stock_day").alias("is_stock_day"),
        )
    )


def _compute_stock_deltas(vehicle_days: DataFrame, idle_hours: float) -> DataFrame:
    """Compute the day-over-day change in each station's parked and long-idle vehicle counts."""
    window = Window.partitionBy("vehicle_id").orderBy("day")
    parked_intervals = vehicle_days.select(
        F.col("day").alias("since"),
        F.lead("day").over(window).alias("until"),
        F.sum("opened").over(window).alias("open_rentals"),
        F.max("returned").over(window).alias("returned"),
    ).filter("open_rentals = 0 AND returned.location_id IS NOT NULL")
    idle_from = _ceil_to_day(F.col("returned.at") + idle_hours * SECONDS_PER_HOUR)
    idle_from = F.least(F.greatest(idle_from, "since"), "until")
    deltas = [(F.col("since"), 1, 0), (idle_from, 0, 1), (F.col("until"), -1, -1)]
    stacked = F.stack(
        F.lit(len(deltas)), *[F.lit(value) for delta in deltas for value in delta]
    )
    return (
        parked_intervals.select(
            "returned.location_id", stacked.alias("day", "standing", "idle")
        )
        .filter("day IS NOT NULL")
        .groupBy("location_id", "day")
        .sum("standing", "idle")
        .toDF("location_id", "day", "standing_vehicles", "long_idle_vehicles")
    )
