"""Vehicle listing and fleet utilization reports.

Reports that process a vehicle's rentals in time order take ``hot_rows``, the row count at which a
vehicle becomes a hot key and is split across tasks. It affects the query plan but never the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_time,
    to_hours,
)
from fleetmetrics.operators.prepare import (
    START,
    billed_rentals,
    duration_seconds,
    filter_not_null,
    parse_rental_times,
    rental_intervals,
)
from fleetmetrics.operators.running import (
    running_by_block,
    running_by_key,
    running_in_blocks,
    running_by_position,
)
from fleetmetrics.operators.skew import HOT_KEY_ROWS, hot_keys, split_hot_keys
from fleetmetrics.operators.totals import rental_totals

_MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
_MIN_LISTING_TIME = -(2**63)


def current_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return all columns of each vehicle's latest listing, plus its ``listings`` count.

    Unparseable update times sort as oldest. Ties go to the greatest row, compared column by column.
    """
    sort_key = F.struct(
        parse_time("last_update_timestamp").alias("listed_at"), *vehicles.columns
    )
    return (
        filter_not_null(vehicles, "vehicle_id")
        .groupBy("vehicle_id")
        .agg(F.max(sort_key).alias("latest"), F.count("*").alias("listings"))
        .select(*[f"latest.{name}" for name in vehicles.columns], "listings")
    )


def vehicle_type_utilization(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return fleet size, never-rented vehicles, and hours and revenue per vehicle for each type.

    Every listing counts toward the fleet size. Rentals of unlisted vehicles are ignored.
    """
    listing_count = F.col("entries")
    return (
        vehicles.groupBy("vehicle_id", "vehicle_type")
        .agg(F.count("*").alias("entries"))
        .join(rental_totals(rentals, "vehicle_id", timed=True), "vehicle_id", "left")
        .groupBy("vehicle_type")
        .agg(
            F.sum(listing_count).alias("fleet_size"),
            zero_if_null(F.sum(F.when(F.col("rentals").isNull(), listing_count))).alias(
                "idle_vehicles"
            ),
            to_hours(zero_if_null(F.sum(listing_count * F.col("seconds")))).alias(
                "hours"
            ),
            zero_if_null(F.sum(listing_count * F.col("revenue"))).alias("revenue"),
        )
        .select(
            "vehicle_type",
            "fleet_size",
            "idle_vehicles",
            (F.col("hours") / F.col("fleet_size")).alias("hours_per_vehicle"),
            (F.col("revenue") / F.col("fleet_size")).alias("revenue_per_vehicle"),
        )
    )


def brand_year_performance(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return revenue per vehicle and per rented hour for each brand and model year.

    Each vehicle counts once, rented or not, under its latest listing; ties go to the greatest brand
    and year. Only rentals with an amount and a positive duration are included.
    """
    listings = vehicles.select(
        "brand", "vehicle_year", "vehicle_id", "last_update_timestamp"
    )
    vehicle_totals = rental_totals(billed_rentals(rentals), "vehicle_id", timed=True)
    revenue = zero_if_null(F.sum("revenue"))
    return (
        current_vehicles(listings)
        .join(vehicle_totals, "vehicle_id", "left")
        .groupBy("brand", "vehicle_year")
        .agg(
            F.count("*").alias("vehicles"),
            zero_if_null(F.sum("rentals")).alias("rentals"),
            revenue.alias("total_revenue"),
            (revenue / F.count("*")).alias("revenue_per_vehicle"),
            (revenue / to_hours(F.sum("seconds"))).alias("revenue_per_hour"),
        )
    )


def vehicle_idle_time(rentals: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Compute each vehicle's busy and idle hours from its first rental start to its last end.

    Overlapping or adjacent rentals are merged into one interval, so no hour is counted twice.
    ``spells`` is the number of merged intervals.
    """
    intervals = running_by_position(
        rental_intervals(rentals, "vehicle_id"),
        "vehicle_id",
        "start",
        {"out_until": (F.max, "end")},
        hot=hot_keys(rentals, "vehicle_id", hot_rows),
        block_width=SECONDS_PER_DAY,
        inclusive=False,
    )
    gap_seconds = F.greatest(F.col("start") - F.col("out_until"), F.lit(0))
    idle_seconds = F.sum(gap_seconds)
    span_seconds = F.max("end") - F.min("start")
    return intervals.groupBy("vehicle_id").agg(
        (F.count_if(gap_seconds > 0) + 1).alias("spells"),
        to_hours(span_seconds - idle_seconds).alias("busy_hours"),
        to_hours(idle_seconds).alias("idle_hours"),
        to_hours(F.max(gap_seconds)).alias("longest_idle_hours"),
        ((span_seconds - idle_seconds) / span_seconds).alias("utilization"),
    )


def double_booked_rentals(
    rentals: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return bookings that overlap another booking of the same vehicle, with their conflict count.

    Rows with the same vehicle and rental id form one booking. Running counts avoid a self-join: a
    booking conflicts with all that start before its end, except itself and those ended by its start.
    """
    hot_vehicle_ids = hot_keys(rentals, "vehicle_id", hot_rows)
    intervals = rental_intervals(rentals, "vehicle_id", "rental_id")
    regular_intervals, hot_intervals = split_hot_keys(
        intervals, "vehicle_id", hot_vehicle_ids
    )
    running_aggs = {"started": (F.sum, "starts"), "ended": (F.sum, "ends")}

    # For regular vehicles, every step reuses one shuffle and few bookings pass the overlap filter.
    events = _to_boundary_events(
        _filter_overlapping_bookings(
            _aggregate_bookings(regular_intervals.repartition("vehicle_id"))
        )
    )
    conflicts = _find_booking_conflicts(
        running_by_key(events, "vehicle_id", "position", running_aggs)
    )
    if not hot_vehicle_ids:
        return conflicts
    events = _to_boundary_events(_aggregate_bookings(hot_intervals))
    running_counts = running_by_block(
        events, "vehicle_id", "position", running_aggs, 2 * SECONDS_PER_DAY
    )
    return conflicts.unionByName(_find_booking_conflicts(running_counts))


def vehicle_metrics_as_of(
    rentals: DataFrame, vehicles: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Aggregate rentals, hours and revenue by vehicle type and status as of the rental start.

    Each rental counts once, with null attributes if no listing precedes it. The as-of lookup avoids
    a join by unioning listings and rentals into one timeline and forward-filling the latest listing.
    """
    listed_at = F.unix_micros(parse_time("last_update_timestamp"))
    listings = filter_not_null(
        vehicles.withColumn("at", listed_at), "vehicle_id", "at"
    ).select(
        "vehicle_id", "at", F.struct("at", "active", "vehicle_type").alias("listing")
    )
    # Rentals without a vehicle or start time get a sentinel time that sorts before every listing.
    started_at = F.when(F.col("vehicle_id").isNotNull(), F.unix_micros(START))
    rental_starts = parse_rental_times(rentals).select(
        F.coalesce("vehicle_id", F.lit("")).alias("vehicle_id"),
        F.coalesce(started_at, F.lit(_MIN_LISTING_TIME)).alias("at"),
        F.lit(1).alias("rentals"),
        duration_seconds().alias("seconds"),
        F.col("total_amount").alias("revenue"),
    )
    timeline = rental_starts.unionByName(listings, allowMissingColumns=True)
    hot_vehicle_ids = hot_keys(timeline, "vehicle_id", hot_rows)
    regular_events, hot_events = split_hot_keys(timeline, "vehicle_id", hot_vehicle_ids)
    running_aggs = {"latest": (F.max, "listing")}
    enriched = running_by_key(regular_events, "vehicle_id", "at", running_aggs)
    if hot_vehicle_ids:
        # Pre-aggregate each hot vehicle's rentals by timestamp before the shuffle.
        sum_aggs = [
            F.sum(name).alias(name) for name in ("rentals", "seconds", "revenue")
        ]
        hour = F.floor(F.col("at") / _MICROS_PER_HOUR)
        hot_enriched = running_in_blocks(
            hot_events, ["vehicle_id"], "at", hour, running_aggs, besides=sum_aggs
        )
        enriched = enriched.unionByName(hot_enriched)
    return (
        filter_not_null(enriched, "rentals")
        .groupBy("latest.vehicle_type", "latest.active")
        .agg(
            F.sum("rentals").alias("total_rentals"),
            to_hours(F.sum("seconds")).alias("total_rental_hours"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def _aggregate_bookings(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("vehicle_id", "rental_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _filter_overlapping_bookings(bookings: DataFrame) -> DataFrame:
    """Keep bookings that overlap another for the same vehicle; the rest have no conflicts."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("start")
    max_prev_end = F.max("end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_prev_end > F.col("start")) | (
        F.lead("start").over(vehicle_window) < F.col("end")
    )
    return bookings.withColumn("overlaps", overlaps).filter(F.col("overlaps"))


def _to_boundary_events(bookings: DataFrame) -> DataFrame:
    """Explode each booking into a start and an end event, flagged by ``starts`` and ``ends``."""
    events = F.posexplode(F.array("end", "start")).alias("starts", "second")
    # Use two positions per second so that an end sorts before a start in the same second.
    position = F.col("second") * 2 + F.col("starts")
    return bookings.select("vehicle_id", "rental_id", events).withColumns(
        {"ends": 1 - F.col("starts"), "position": position}
    )


def _find_booking_conflicts(events: DataFrame) -> DataFrame:
    """Find conflicting bookings from the running ``started`` and ``ended`` counts at each event."""
    overlap_count = F.sum(
        F.col("ends") * F.col("started") - F.col("starts") * F.col("ended")
    )
    return (
        events.groupBy("vehicle_id", "rental_id")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("booking_start"),
            F.timestamp_seconds(F.max("second")).alias("booking_end"),
            (overlap_count - 1).alias("clashes"),
        )
        .filter(F.col("clashes") > 0)
    )
