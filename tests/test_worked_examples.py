"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

from fleetmetrics.operators.marts import daily_metrics
from fleetmetrics.quality import repairs
from fleetmetrics.reports import accounts, logistics, revenue, stations
from tests.comparison import rows
from tests.made_up import make_delivery, make_dataframe, make_rental


def make_rentals_df(spark, *records: dict):
    return make_dataframe(spark, "rental_transactions", list(records))


def make_locations_df(spark, cities: dict[int, tuple[str, str]]):
    records = [
        {"location_id": n, "state": s, "city": c} for n, (s, c) in cities.items()
    ]
    return make_dataframe(spark, "locations", records)


def test_gap_is_estimated_from_preceding_active_days(spark):
    days = [
        "2024-03-01",
        "2024-03-02",
        "2024-03-02",
        "2024-03-02",
        "2024-03-06",
        "never",
    ]
    mart = daily_metrics(
        make_rentals_df(spark, *[make_rental(day, amount=10.0) for day in days])
    )
    assert rows(repairs.rental_log_gaps(mart)) == [
        (date(2024, 3, 3), date(2024, 3, 5), 3, 6, 60)
    ]


def test_orphan_key_is_repaired_only_when_match_is_unique(spark):
    users = make_dataframe(
        spark, "users", [{"user_id": uid} for uid in ("U1", "U1", "U2", "u2")]
    )
    rentals = make_rentals_df(
        spark,
        *[make_rental(amount=5.0, user_id=uid) for uid in ("U1", "u1 ", "U2 ", "u3")]
    )
    result = repairs.orphan_key_repairs(
        rentals, make_dataframe(spark, "vehicles", []), users
    )
    assert rows(result) == [("user_id", "u1 ", "U1", 1, 5.0)]


def test_correction_moves_revenue_to_another_month(spark):
    rentals = make_rentals_df(
        spark, make_rental("2024-01-31", amount=80.0, rental_id="r1")
    )
    versions = [
        make_delivery(2, 0, "r1", 99.0, start="2024-01-31"),
        make_delivery(1, 1, "r1", 70.0, start="2024-02-01"),
    ]
    result = repairs.revenue_restatements(
        rentals, make_dataframe(spark, "rental_deliveries", versions)
    )
    assert rows(result, "month_start", "logged_revenue", "restated_revenue") == [
        (date(2024, 1, 1), 80.0, 0.0),
        (date(2024, 2, 1), 0.0, 70.0),
    ]


def test_revenue_bridge_separates_volume_duration_and_price_effects(spark):
    one_hour = make_rental(
        "2023-05-01 08:00", "2023-05-01 09:00", 10.0, pickup_location=1
    )
    three_hours = make_rental(
        "2024-06-01 08:00", "2024-06-01 11:00", 24.0, pickup_location=1
    )
    rentals = make_rentals_df(spark, one_hour, three_hours, three_hours)
    result = revenue.revenue_bridge(
        rentals, make_locations_df(spark, {1: ("North", "Port")})
    )
    assert rows(result) == [("North", date(2024, 4, 1), 10.0, 48.0, 10.0, 40.0, -12.0)]


def test_signup_conversion_counts_days_to_first_rental(spark):
    users = [{"user_id": user, "creation_date": "2024-01-10"} for user in "abcd"]
    starts = [
        ("a", "2023-12-01"),
        ("b", "2024-02-09"),
        ("b", "2024-09-01"),
        ("c", "2024-03-10"),
    ]
    rentals = make_rentals_df(
        spark, *[make_rental(day, user_id=user) for user, day in starts]
    )
    result = accounts.signup_conversion(make_dataframe(spark, "users", users), rentals)
    assert rows(result) == [(date(2024, 1, 1), 4, 3, 2, 3, 0.75, 30.0)]


def test_empty_move_is_detected_when_next_pickup_differs_from_dropoff(spark):
    def make_trip(start_day: int, end_day: int, pickup: int, dropoff: int) -> dict:
        route_fields = {"pickup_location": pickup, "dropoff_location": dropoff}
        return make_rental(
            date(2024, 1, start_day),
            date(2024, 1, end_day),
            vehicle_id="v1",
            **route_fields
        )

    rentals = make_rentals_df(
        spark,
        make_trip(1, 5, 1, 2),
        make_trip(2, 3, 7, 8),
        make_trip(7, 8, 3, 4),
        make_trip(9, 10, 4, 4),
    )
    assert rows(logistics.empty_vehicle_moves(rentals)) == [(2, 3, 1, 48.0)]


def test_rebalancing_prefers_same_city_and_never_crosses_states(spark):
    routes = [(1, 2)] * 2 + [(1, 3)] * 3 + [(1, 4)]
    route_fields = [
        {"pickup_location": pickup, "dropoff_location": dropoff}
        for pickup, dropoff in routes
    ]
    rentals = make_rentals_df(
        spark,
        *[make_rental("2024-01-05", "2024-01-06", **route) for route in route_fields]
    )
    cities = {
        1: ("North", "Port"),
        2: ("North", "Port"),
        3: ("North", "Hill"),
        4: ("South", "Bay"),
    }
    plan = logistics.fleet_rebalancing_plan(
        stations.location_net_flow(rentals), make_locations_df(spark, cities)
    )
    assert rows(plan, "scope", "from_location", "to_location", "vehicles") == [
        ("city", 2, 1, 2),
        ("state", 3, 1, 3),
    ]
