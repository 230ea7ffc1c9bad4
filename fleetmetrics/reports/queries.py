"""Run reports on a directory of Parquet tables. Keyword defaults define the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.operators import marts
from fleetmetrics.operators.prepare import dated_rentals
from fleetmetrics.reports import (
    accounts,
    customers,
    demand,
    estimates,
    fleet,
    leaders,
    logistics,
    revenue,
    stations,
    stock,
)
from fleetmetrics.sources.tables import Tables


def top_revenue_locations(
    spark: SparkSession, data_dir: str, *, k: int = 1
) -> DataFrame:
    """Return the top ``k`` stations by revenue."""
    tables = Tables(spark, data_dir)
    mart = marts.location_metrics(tables.rentals, tables.locations)
    return leaders.top_revenue_locations(mart, k)


def top_spending_users(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by spend, with their names."""
    tables = Tables(spark, data_dir)
    return leaders.top_spending_users(
        marts.user_metrics(tables.rentals, tables.users), k
    )


def most_rented_vehicle_types(
    spark: SparkSession, data_dir: str, *, k: int = 1
) -> DataFrame:
    """Return the top ``k`` vehicle types by rental count."""
    tables = Tables(spark, data_dir)
    return leaders.most_rented_vehicle_types(tables.rentals, tables.vehicles, k)


def top_region_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state with the highest revenue in each quarter."""
    tables = Tables(spark, data_dir)
    return leaders.top_region_by_quarter(tables.rentals, tables.locations)


def top_spenders_by_location(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each station's top ``k`` customers by spend."""
    return leaders.top_spenders_by_location(Tables(spark, data_dir).rentals, k)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, ordered by date."""
    return revenue.daily_revenue_trend(
        marts.daily_metrics(Tables(spark, data_dir).rentals)
    )


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and rentals per city."""
    tables = Tables(spark, data_dir)
    return revenue.city_revenue(tables.rentals, tables.locations)


def revenue_since_launch(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Return each city's daily and cumulative revenue since its first rental."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_since_launch(tables.rentals, tables.locations, city)


def location_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's trailing 7-day and 28-day revenue and its rental growth."""
    return revenue.location_rolling_revenue(Tables(spark, data_dir).rentals)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split year-over-year revenue change per state and quarter into volume, duration and price."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_bridge(tables.rentals, tables.locations)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, rentals, vehicles and customers by station, city, state and company."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_rollup(tables.rentals, tables.locations)


def earned_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and hours, prorating each rental across the days it spans."""
    return revenue.earned_revenue_by_day(Tables(spark, data_dir).rentals)


def vehicle_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental count and share of all rentals for each vehicle type."""
    tables = Tables(spark, data_dir)
    return demand.vehicle_type_demand(tables.rentals, tables.vehicles)


def compare_vehicle_types(
    spark: SparkSession, data_dir: str, *, a: str = "hybrid", b: str = "sedan"
) -> DataFrame:
    """Report whether vehicle type ``a`` has more rentals than type ``b``."""
    tables = Tables(spark, data_dir)
    return demand.compare_vehicle_types(tables.rentals, tables.vehicles, a, b)


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rentals, revenue and growth, including months without rentals."""
    return demand.monthly_demand(_load_dated_daily_metrics(spark, data_dir))


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily rentals and a seasonal index for each month of the year."""
    return demand.seasonal_demand(_load_dated_daily_metrics(spark, data_dir))


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rentals and revenue by weekday and hour."""
    return demand.demand_by_weekday_hour(Tables(spark, data_dir).rentals)


def detect_demand_shocks(
    spark: SparkSession, data_dir: str, *, days: int = 56, z: float = 3.0
) -> DataFrame:
    """Flag days when a station's rental count is anomalous given its historical share."""
    return demand.detect_demand_shocks(Tables(spark, data_dir).rentals, days, z)


def customer_value_segments(
    spark: SparkSession, data_dir: str, *, low: float = 0.75, high: float = 1.25
) -> DataFrame:
    """Return the size and revenue share of the high, mid and low spend segments."""
    return customers.customer_value_segments(Tables(spark, data_dir).rentals, low, high)


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and cumulative revenue share per customer decile."""
    return customers.customer_spend_deciles(Tables(spark, data_dir).rentals)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return customers.customer_rfm_scores(Tables(spark, data_dir).rentals)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts defined by first rental month."""
    return customers.cohort_retention(Tables(spark, data_dir).rentals)


def customer_behavior_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active period, longest gap, median duration and most used station."""
    return customers.customer_behavior_profiles(Tables(spark, data_dir).rentals)


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into customers by shared emails and licence numbers."""
    tables = Tables(spark, data_dir)
    return accounts.linked_customer_accounts(tables.users, tables.rentals)


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion and time to first rental for each monthly signup cohort."""
    tables = Tables(spark, data_dir)
    return accounts.signup_conversion(tables.users, tables.rentals)


def current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each vehicle."""
    return fleet.current_vehicles(Tables(spark, data_dir).vehicles)


def vehicle_type_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet size, idle vehicles, and hours and revenue per vehicle for each type."""
    tables = Tables(spark, data_dir)
    return fleet.vehicle_type_utilization(tables.rentals, tables.vehicles)


def brand_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per vehicle and per hour for each brand and model year."""
    tables = Tables(spark, data_dir)
    return fleet.brand_year_performance(tables.rentals, tables.vehicles)


def vehicle_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's busy hours and idle hours between rentals."""
    return fleet.vehicle_idle_time(Tables(spark, data_dir).rentals)


def double_booked_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that overlap another booking of the same vehicle."""
    return fleet.double_booked_rentals(Tables(spark, data_dir).rentals)


def vehicle_metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals, hours and revenue by vehicle type and status as of the rental start."""
    tables = Tables(spark, data_dir)
    return fleet.vehicle_metrics_as_of(tables.rentals, tables.vehicles)


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals, revenue, hours and distance per route between stations."""
    tables = Tables(spark, data_dir)
    return stations.route_flows(tables.rentals, tables.locations)


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net vehicle flow per station and month."""
    return stations.location_net_flow(Tables(spark, data_dir).rentals)


def location_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak number of concurrent rentals and when it occurred."""
    return stations.location_peak_concurrency(Tables(spark, data_dir).rentals)


def station_daily_stock(
    spark: SparkSession, data_dir: str, *, idle_hours: float = 168
) -> DataFrame:
    """Count each station's vehicles at midnight and how many have been idle for ``idle_hours``."""
    return stock.station_daily_stock(Tables(spark, data_dir).rentals, idle_hours)


def empty_vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpaid moves per route: vehicles returned at one station and next picked up at another."""
    return logistics.empty_vehicle_moves(Tables(spark, data_dir).rentals)


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers between nearby stations to offset each month's net vehicle flow."""
    locations = Tables(spark, data_dir).locations
    return logistics.fleet_rebalancing_plan(
        location_net_flow(spark, data_dir), locations
    )


def approx_location_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and customers per station."""
    return estimates.approx_location_reach(Tables(spark, data_dir).rentals)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and over the trailing 7 and 30 days."""
    return estimates.approx_rolling_active_users(Tables(spark, data_dir).rentals)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of rental amounts per station."""
    return estimates.approx_amount_percentiles(Tables(spark, data_dir).rentals)


def _load_dated_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_metrics(dated_rentals(Tables(spark, data_dir).rentals))
