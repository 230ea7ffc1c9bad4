"""Rental demand reports by vehicle type and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.times import month_number, utc_hour
from fleetmetrics.operators.prepare import START, dated_rentals, filter_not_null
from fleetmetrics.operators.totals import join_vehicle_attributes, rental_totals
from fleetmetrics.session import checkpoint


def rentals_per_vehicle_type(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return ``total_rentals`` per vehicle type. Unlisted vehicles have a null type."""
    return (
        join_vehicle_attributes(
            rental_totals(rentals, "vehicle_id"), vehicles, "vehicle_type"
        )
        .groupBy("vehicle_type")
        .agg(F.sum("rentals").alias("total_rentals"))
    )


def vehicle_type_demand(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the rental count and share of all rentals for each vehicle type."""
    counts = rentals_per_vehicle_type(rentals, vehicles)
    overall_rentals = counts.agg(F.sum("total_rentals")).scalar()
    return counts.withColumn("rental_share", F.col("total_rentals") / overall_rentals)


def compare_vehicle_types(
    rentals: DataFrame, vehicles: DataFrame, a: str, b: str
) -> DataFrame:
    """Return one row comparing rental counts of types ``a`` and ``b``. A missing type counts as 0."""

    def count_rentals(vehicle_type: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("vehicle_type") == vehicle_type, F.col("rentals")))
        )

    selected_vehicles = vehicles.filter(F.col("vehicle_type").isin(a, b))
    return (
        join_vehicle_attributes(
            rental_totals(rentals, "vehicle_id"), selected_vehicles, "vehicle_type"
        )
        .agg(count_rentals(a).alias("rentals_a"), count_rentals(b).alias("rentals_b"))
        .withColumn("a_exceeds_b", F.col("rentals_a") > F.col("rentals_b"))
    )


def monthly_demand(daily_metrics: DataFrame) -> DataFrame:
    """Return rentals, revenue and growth for every month from the first rental to the last.

    Months without rentals are zero-filled. Growth is null in the first month and after an empty one.
    """
    prev_month_rentals = F.lag("total_transactions").over(Window.orderBy("month_start"))
    return _build_monthly_series(daily_metrics).select(
        "month_start",
        "total_transactions",
        "total_revenue",
        (F.try_divide("total_transactions", prev_month_rentals) - 1).alias(
            "transactions_growth"
        ),
    )


def seasonal_demand(daily_metrics: DataFrame) -> DataFrame:
    """Return average daily rentals per month of the year, and its ratio to the overall average.

    Averages include every day from the first rental to the last, even days without rentals.
    """
    global_window = Window.partitionBy()
    daily_rate = F.col("rentals") / F.col("days")
    overall_rate = F.sum("rentals").over(global_window) / F.sum("days").over(
        global_window
    )
    return (
        _build_monthly_series(daily_metrics)
        .groupBy(F.month("month_start").alias("month_of_year"))
        .agg(F.sum("total_transactions").alias("rentals"), F.sum("days").alias("days"))
        .select(
            "month_of_year",
            daily_rate.alias("avg_daily_rentals"),
            (daily_rate / overall_rate).alias("seasonal_index"),
        )
    )


def demand_by_weekday_hour(rentals: DataFrame) -> DataFrame:
    """Return each station's rentals, revenue and rental share by weekday (1 is Monday) and hour."""
    hourly_totals = rental_totals(
        dated_rentals(filter_not_null(rentals, "pickup_location")),
        "pickup_location",
        (F.weekday("rental_date") + 1).alias("weekday"),
        utc_hour(START).alias("hour_of_day"),
    )
    station_rentals = F.sum("rentals").over(Window.partitionBy("pickup_location"))
    return hourly_totals.select(
        "pickup_location",
        "weekday",
        "hour_of_day",
        F.col("rentals").alias("total_transactions"),
        F.col("revenue").alias("total_revenue"),
        (F.col("rentals") / station_rentals).alias("location_share"),
    )


def _build_monthly_series(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate the daily mart into a gap-filled monthly series.

    ``days`` counts the days of each month that fall within the data's date range. The windows are
    unpartitioned because their input has only one row per calendar month.
    """
    month_window = Window.orderBy("month")
    months = (
        filter_not_null(daily_metrics, "rental_date")
        .groupBy(F.trunc("rental_date", "month").alias("month"))
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_revenue").alias("total_revenue"),
            F.min("rental_date").alias("first_day"),
            F.max("rental_date").alias("last_day"),
        )
        .withColumns(
            {
                "gap": F.lead(month_number("month")).over(month_window)
                - month_number("month")
                - 1,
                "first_day": F.min("first_day").over(Window.partitionBy()),
                "last_day": F.max("last_day").over(Window.partitionBy()),
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), zero_if_null("gap"))))
        .withColumn("month_start", F.add_months("month", "offset"))
    )
    days = F.datediff(
        F.least(F.last_day("month_start"), "last_day"),
        F.greatest("month_start", "first_day"),
    )
    return months.select(
        "month_start",
        (days + 1).alias("days"),
        *[
            zero_if_null(F.when(F.col("offset") == 0, F.col(name))).alias(name)
            for name in ("total_transactions", "total_revenue")
        ],
    )


def detect_demand_shocks(
    rentals: DataFrame, lookback_days: int = 56, z_threshold: float = 3.0
) -> DataFrame:
    """Return ``rentals``, ``expected_rentals`` and an anomaly ``signal`` per station and trading day.

    The expected count is the day's company-wide total times the station's share of rentals over the
    previous ``lookback_days`` days. Stations with no rentals in that window get no row. A deviation
    of more than ``z_threshold * sqrt(expected_rentals + 1)`` is flagged as a ``surge`` or ``slump``.
    """
    if lookback_days < 1:
        raise ValueError(f"days must be at least 1, not {lookback_days}")
    day = F.col("day")
    daily_counts = checkpoint(
        dated_rentals(filter_not_null(rentals, "pickup_location"))
        .groupBy("pickup_location", F.unix_date("rental_date").alias("day"))
        .agg(F.count("*").alias("rentals"))
    )
    # These window partitions stay small, with one row per calendar day.
    company_window = Window.orderBy(day)
    station_window = Window.partitionBy("pickup_location").orderBy(day)
    company_totals = daily_counts.groupBy(day).agg(
        F.sum("rentals").alias("company_rentals"),
        F.sum(F.sum("rentals"))
        .over(company_window.rangeBetween(-lookback_days, -1))
        .alias("company_history"),
    )
    gap_fill_end = F.least(F.lead(day).over(station_window) - 1, day + lookback_days)
    expected = (
        F.col("company_rentals").cast("double")
        * F.col("history")
        / F.col("company_history")
    )
    deviation = F.round(F.col("rentals") - F.col("expected_rentals"), 6)
    margin = F.round(z_threshold * F.sqrt(F.col("expected_rentals") + 1), 6)
    signal = (
        F.when(deviation > margin, "surge")
        .when(-deviation > margin, "slump")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("through", gap_fill_end)
        .select("pickup_location", "rentals", F.posexplode(F.sequence(day, "through")))
        .toDF("pickup_location", "rentals", "days_later", "day")
        .withColumn(
            "rentals", F.when(F.col("days_later") == 0, F.col("rentals")).otherwise(0)
        )
        .withColumn(
            "history",
            F.sum("rentals").over(station_window.rangeBetween(-lookback_days, -1)),
        )
        .filter(F.col("history") > 0)
        .join(company_totals, "day")
        .withColumns(
            {"rental_date": F.date_from_unix_date(day), "expected_rentals": expected}
        )
        .withColumn("signal", signal)
        .select(
            "pickup_location", "rental_date", "rentals", "expected_rentals", "signal"
        )
    )
