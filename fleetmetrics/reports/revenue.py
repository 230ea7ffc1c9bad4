"""Revenue reports by location and time period.

Window functions run over aggregates per period or station, so partition sizes are bounded by the
number of dates or stations rather than the number of rentals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.times import (
    SECONDS_PER_DAY,
    epoch_day,
    month_number,
    to_hours,
)
from fleetmetrics.operators.prepare import (
    END,
    START,
    billed_rentals,
    dated_rentals,
    filter_not_null,
    valid_rentals,
)
from fleetmetrics.operators.totals import join_station_attributes, rental_totals

_BLOCK_DAYS = 128


def daily_revenue_trend(daily_metrics: DataFrame) -> DataFrame:
    """Return the daily mart's revenue series, sorted by date with nulls last."""
    series = daily_metrics.select("rental_date", "total_revenue")
    return series.orderBy(F.asc_nulls_last("rental_date"))


def city_revenue(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate revenue and rental counts by the pickup station's state and city."""
    return (
        join_station_attributes(
            rental_totals(rentals, "pickup_location"), locations, "state", "city"
        )
        .groupBy("state", "city")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("rentals").alias("total_transactions"),
        )
    )


def revenue_since_launch(
    rentals: DataFrame, locations: DataFrame, city: str | None = None
) -> DataFrame:
    """Compute daily and cumulative revenue since the first rental, for each city or ``city``."""
    totals = rental_totals(dated_rentals(rentals), "pickup_location", "rental_date")
    city_filter = F.col("city").isNotNull() if city is None else F.col("city") == city
    city_window = Window.partitionBy("state", "city").orderBy("rental_date")
    launch_date = F.min("rental_date").over(city_window)
    return (
        join_station_attributes(totals, locations, "state", "city")
        .filter(city_filter)
        .groupBy("state", "city", "rental_date")
        .agg(F.sum("revenue").alias("total_revenue"))
        .select(
            "state",
            "city",
            "rental_date",
            F.datediff("rental_date", launch_date).alias("days_since_launch"),
            "total_revenue",
            F.sum("total_revenue").over(city_window).alias("cumulative_revenue"),
        )
    )


def location_rolling_revenue(rentals: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day revenue per station for each day on which it has rentals.

    ``rentals_growth`` compares the 28-day rental count with that of the preceding 28 days.
    """
    window = Window.partitionBy("pickup_location").orderBy("day")

    def rolling_sum(name: str, days: int, days_ago: int = 0) -> Column:
        return zero_if_null(
            F.sum(name).over(window.rangeBetween(1 - days - days_ago, -days_ago))
        )

    dated_df = dated_rentals(filter_not_null(rentals, "pickup_location"))
    return (
        rental_totals(dated_df, "pickup_location", "rental_date")
        .withColumn("day", F.unix_date("rental_date"))
        .select(
            "pickup_location",
            "rental_date",
            zero_if_null("revenue").alias("revenue_1d"),
            rolling_sum("revenue", 7).alias("revenue_7d"),
            rolling_sum("revenue", 28).alias("revenue_28d"),
            rolling_sum("rentals", 28).alias("rentals_28d"),
            rolling_sum("rentals", 28, days_ago=28).alias("rentals_before"),
        )
        .withColumn("rentals_growth", F.try_divide("rentals_28d", "rentals_before") - 1)
        .drop("rentals_before")
    )


def revenue_bridge(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each state's quarterly revenue.

    The change is split into volume, duration and hourly price effects, applied in that order so
    that they sum to the total. Only rentals with an amount and a positive duration are included,
    and a quarter is reported only if it has such rentals in both years.
    """
    quarter = F.trunc("rental_date", "quarter").alias("quarter_start")
    totals = rental_totals(
        billed_rentals(rentals), "pickup_location", quarter, timed=True
    )
    metrics = ("rentals", "seconds", "revenue")
    state_window = Window.partitionBy("state").orderBy(month_number("quarter_start"))
    prior_year = state_window.rangeBetween(-12, -12)
    prior_revenue = F.col("revenue_year_before")
    volume_adjusted = prior_revenue * F.col("rentals") / F.col("rentals_year_before")
    duration_adjusted = prior_revenue * F.col("seconds") / F.col("seconds_year_before")
    return (
        filter_not_null(join_station_attributes(totals, locations, "state"), "state")
        .groupBy("state", "quarter_start")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumns(
            {f"{name}_year_before": F.sum(name).over(prior_year) for name in metrics}
        )
        .filter(prior_revenue.isNotNull())
        .select(
            "state",
            "quarter_start",
            prior_revenue,
            F.col("revenue").alias("total_revenue"),
            (volume_adjusted - prior_revenue).alias("volume_effect"),
            (duration_adjusted - volume_adjusted).alias("length_effect"),
            (F.col("revenue") - duration_adjusted).alias("price_effect"),
        )
    )


def revenue_rollup(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up rentals, revenue and distinct vehicles and users by station, city, state and company.

    ``level`` distinguishes rolled-up columns from nulls in the data. Exact distinct counts in a
    standard rollup would expand each rental into twelve rows. Instead, each vehicle and user is
    flagged at its first station within each group, which keeps the counts exact and additive.
    """
    hierarchy = ["state", "city", "pickup_location"]
    levels = {
        "location": hierarchy,
        "city": hierarchy[:2],
        "state": hierarchy[:1],
        "company": [],
    }

    # One row per (station, vehicle) and per (station, user). Each entity type covers all rentals.
    entity_totals = (
        rentals.select(
            "pickup_location",
            "total_amount",
            F.posexplode(F.array("vehicle_id", "user_id")).alias("kind", "member"),
        )
        .groupBy("pickup_location", "kind", "member")
        .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("revenue"))
    )
    is_vehicle = F.col("kind") == 0

    entity_window = Window.partitionBy("member", "kind").orderBy(*hierarchy)
    is_first = F.row_number().over(entity_window) == 1
    first_flags = {"company": is_first}
    for level, column in zip(("state", "city", "location"), hierarchy):
        is_first = is_first | ~F.col(column).eqNullSafe(
            F.lag(column).over(entity_window)
        )
        first_flags[level] = is_first

    def count_flagged(level: str, entity_filter: Column) -> Column:
        return F.count(
            F.when(F.col(f"first_in_{level}") & entity_filter, F.col("member"))
        )

    def build_partial_aggregate(level: str) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            *[
                F.when(F.lit(name in levels[level]), F.col(name)).alias(name)
                for name in hierarchy
            ],
            F.sum(F.when(is_vehicle, F.col("rentals"))).alias("total_transactions"),
            F.sum(F.when(is_vehicle, F.col("revenue"))).alias("total_revenue"),
            count_flagged(level, is_vehicle).alias("unique_vehicles"),
            count_flagged(level, ~is_vehicle).alias("unique_users"),
        )

    metrics = ["total_transactions", "total_revenue", "unique_vehicles", "unique_users"]
    return (
        join_station_attributes(entity_totals, locations, "state", "city")
        .withColumns({f"first_in_{level}": flag for level, flag in first_flags.items()})
        .groupBy(*hierarchy)
        .agg(F.array(*map(build_partial_aggregate, levels)).alias("contributions"))
        .select(F.inline("contributions"))
        .groupBy("level", *hierarchy)
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def earned_revenue_by_day(rentals: DataFrame) -> DataFrame:
    """Compute daily active rentals, hours and revenue, prorating each rental over its duration.

    End times are exclusive. A zero-duration rental earns its full amount on its start date.

    Individual rentals are not exploded into days. They are pre-aggregated by day range, and long
    ranges are aggregated again per block of days, so far-future placeholder end dates stay cheap.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("rentals", "seconds", "revenue")]
    first = F.col("first_day")
    last = F.col("last_day")
    block = F.col("block")
    return (
        _split_into_day_ranges(rentals)
        .groupBy("first_day", "last_day")
        .agg(*agg_exprs)
        .withColumn(
            "block",
            F.explode(
                F.sequence(first - F.pmod(first, _BLOCK_DAYS), last, F.lit(_BLOCK_DAYS))
            ),
        )
        .groupBy(
            F.greatest(first, block).alias("first_day"),
            F.least(last, block + _BLOCK_DAYS - 1).alias("last_day"),
        )
        .agg(*agg_exprs)
        .withColumn("day", F.explode(F.sequence(first, last)))
        .groupBy(F.date_from_unix_date("day").alias("calendar_date"))
        .agg(
            F.sum("rentals").alias("rentals_on_hire"),
            to_hours(F.sum("seconds")).alias("hired_hours"),
            F.sum("revenue").alias("earned_revenue"),
        )
    )


def _split_into_day_ranges(rentals: DataFrame) -> DataFrame:
    """Split rentals into up to three ranges of equal daily revenue: first, middle and last days."""
    start = F.unix_seconds(START)
    end = F.unix_seconds(END)
    first, last = F.col("first"), F.col("last")

    def to_epoch_seconds(day: Column) -> Column:
        return day.cast("long") * SECONDS_PER_DAY

    def build_range(
        first_day: Column, last_day: Column, seconds_per_day: Column
    ) -> Column:
        daily_fraction = F.when(end > start, seconds_per_day / (end - start)).otherwise(
            1.0
        )
        return F.struct(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            F.lit(1).alias("rentals"),
            seconds_per_day.alias("seconds"),
            (zero_if_null("total_amount") * daily_fraction).alias("revenue"),
        )

    day_ranges = F.array(
        build_range(first, first, F.least(end, to_epoch_seconds(first + 1)) - start),
        build_range(first + 1, last - 1, F.lit(SECONDS_PER_DAY).cast("long")),
        build_range(F.greatest(last, first + 1), last, end - to_epoch_seconds(last)),
    )
    return (
        valid_rentals(rentals)
        .withColumns(
            {"first": epoch_day(start), "last": epoch_day(F.greatest(start, end - 1))}
        )
        .select(F.inline(day_ranges))
        .filter(F.col("first_day") <= F.col("last_day"))
    )
