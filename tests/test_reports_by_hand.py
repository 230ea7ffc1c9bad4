"""Test reports on a small synthetic dataset against manually calculated results.

The dataset includes nulls, ties, duplicates and boundary values for every rule that needs them.
"""

import math
from datetime import date, datetime

import pytest

from fleetmetrics.named_queries import get_named_queries
from tests.comparison import rows
from tests.made_up import make_rental, write_tables

# (id, user, vehicle, start, end, pickup, dropoff, amount). 2024-01-01 is a Monday.
RENTALS = [
    ("a", "u1", "v1", "2024-01-01 08:00", "2024-01-01 10:00", 1, 2, 60.0),
    # Starts exactly when "a" ends.
    ("b", "u2", "v1", "2024-01-01 10:00", "2024-01-01 14:00", 1, 1, 60.0),
    # A duplicate row that overlaps "b", at a station with a duplicate location_id.
    ("c", "u1", "v1", "2024-01-01 13:00", "2024-01-01 15:00", 2, 2, 30.0),
    ("c", "u1", "v1", "2024-01-01 13:00", "2024-01-01 15:00", 2, 2, 30.0),
    # Seven days after "a", with a null amount.
    ("d", "u3", "v1", "2024-01-08 15:00", "2024-01-08 16:00", 1, 1, None),
    # A refund that falls in April in UTC and ends before it starts.
    ("e", "u1", "v2", "2024-03-31T23:00:00-02:00", "2024-04-01 00:00", 1, None, -20.0),
    # A conflicting rental ID, with unmatched foreign keys and an unparseable start time.
    ("e", "u9", "v9", "2024-02-30", "2024-03-01", 9, 1, 20.0),
    (None, None, None, "2024-04-02", None, None, None, 5.0),
]
TABLES = {
    "locations": (
        "location_id location_name city state latitude longitude",
        [
            (1, "Airport", "Twin", "North", 0.0, 0.0),
            (2, "Quay", "Twin", "South", 0.0, 90.0),
            (2, "Old quay", "Twin", "South", 95.0, 0.0),
            (None, "Nowhere", "Ghost", "West", None, None),
        ],
    ),
    "vehicles": (
        "vehicle_id last_update_timestamp vehicle_type active brand vehicle_year expiration_date",
        [
            ("v1", "2024-01-01 10:00", "sedan", 1, "A", 2020, "2024-01-01"),
            ("v2", "2024-01-01", "van", 0, "B", 2019, "2023-01-01"),
            ("v2", "2024-01-01T02:00:00+02:00", "sedan", 1, "A", 2020, "2024-03-31"),
            ("v3", "never", None, 1, None, None, None),
            (None, None, "van", 1, "B", 2019, "2000-01-01"),
        ],
    ),
    "users": (
        "user_id email driver_license_number driver_license_expiry",
        [
            ("u1", "one@example.com", "", "2024-01-01"),
            ("u2", " ONE@example.com ", "L2", "2023-12-31"),
            ("u3", "", " ", "soon"),
            ("u4", None, "l2", None),
            ("u4", None, "l2", None),
            (None, "one@example.com", None, "2000-01-01"),
        ],
    ),
}
JAN_1 = date(2024, 1, 1)
JAN_8 = date(2024, 1, 8)
APR_1 = date(2024, 4, 1)
APR_2 = date(2024, 4, 2)


def on_jan_1(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


# For each query, the columns to compare (all if empty) and the expected rows in ascending order.
EXPECTED = {
    "join_pickup_locations": (
        "rental_id location_name",
        [(None, None), ("a", "Airport"), ("b", "Airport")]
        + [("c", "Old quay"), ("c", "Old quay"), ("c", "Quay"), ("c", "Quay")]
        + [("d", "Airport"), ("e", None), ("e", "Airport")],
    ),
    "enriched_rentals": (
        "rental_id rental_duration_hours rental_date vehicle_type state",
        [
            (None, None, APR_2, None, None),
            ("a", 2, JAN_1, "sedan", "North"),
            ("b", 4, JAN_1, "sedan", "North"),
            *[("c", 2, JAN_1, "sedan", "South")] * 4,
            ("d", 1, JAN_8, "sedan", "North"),
            ("e", None, None, None, None),
            ("e", -1, APR_1, "sedan", "North"),
            ("e", -1, APR_1, "van", "North"),
        ],
    ),
    "daily_revenue_trend": (
        "",
        [(None, 20), (JAN_1, 180), (JAN_8, None), (APR_1, -20), (APR_2, 5)],
    ),
    "city_revenue": (
        "",
        [(None, None, 25, 2), ("North", "Twin", 100, 4), ("South", "Twin", 120, 4)],
    ),
    "top_region_by_quarter": (
        "",
        [(JAN_1, "North", 120), (JAN_1, "South", 120), (APR_1, "North", -20)],
    ),
    "vehicle_type_demand": (
        "",
        [(None, 2, 2 / 9), ("sedan", 6, 6 / 9), ("van", 1, 1 / 9)],
    ),
    "monthly_demand": (
        "",
        [
            (JAN_1, 5, 180, None),
            (date(2024, 2, 1), 0, 0, -1),
            (date(2024, 3, 1), 0, 0, None),
            (APR_1, 2, -15, None),
        ],
    ),
    "seasonal_demand": (
        "",
        [(1, 5 / 31, 15 / 7), (2, 0, 0), (3, 0, 0), (4, 1, 93 / 7)],
    ),
    "vehicle_type_utilization": (
        "",
        [(None, 1, 1, 0, 0), ("sedan", 2, 0, 5, 80), ("van", 2, 1, -0.5, -10)],
    ),
    "customer_value_segments": (
        "",
        [("high", 1, 100, 5 / 9), ("low", 2, 20, 1 / 9), ("mid", 1, 60, 3 / 9)],
    ),
    "top_spenders_by_location": (
        "",
        [(1, 1, "u2", 1, 60), (1, 2, "u1", 2, 40), (1, 3, "u3", 1, None)]
        + [(2, 1, "u1", 2, 60), (9, 1, "u9", 1, 20)],
    ),
    "location_rolling_revenue": (
        "",
        [
            (1, JAN_1, 120, 120, 120, 2, None),
            (1, JAN_8, 0, 0, 120, 3, None),
            (1, APR_1, -20, -20, -20, 1, None),
            (2, JAN_1, 60, 60, 60, 2, None),
        ],
    ),
    "revenue_rollup": (
        "",
        [
            ("city", None, None, None, 2, 25, 1, 1),
            ("city", "North", "Twin", None, 4, 100, 2, 3),
            ("city", "South", "Twin", None, 4, 120, 1, 1),
            ("company", None, None, None, 10, 245, 3, 4),
            ("location", None, None, None, 1, 5, 0, 0),
            ("location", None, None, 9, 1, 20, 1, 1),
            ("location", "North", "Twin", 1, 4, 100, 2, 3),
            ("location", "South", "Twin", 2, 4, 120, 1, 1),
            ("state", None, None, None, 2, 25, 1, 1),
            ("state", "North", None, None, 4, 100, 2, 3),
            ("state", "South", None, None, 4, 120, 1, 1),
        ],
    ),
    "demand_by_weekday_hour": (
        "",
        [(1, 1, 1, 1, -20, 0.25), (1, 1, 8, 1, 60, 0.25), (1, 1, 10, 1, 60, 0.25)]
        + [(1, 1, 15, 1, None, 0.25), (2, 1, 13, 2, 60, 1)],
    ),
    "cohort_retention": ("", [(JAN_1, 0, 3, 3, 1, 180), (JAN_1, 3, 3, 1, 1 / 3, -20)]),
    "customer_behavior_profiles": (
        "",
        [
            ("u1", 4, JAN_1, APR_1, 91, 2, 1, 1 / 3),
            ("u2", 1, JAN_1, JAN_1, None, 4, 1, 0),
            ("u3", 1, JAN_8, JAN_8, None, 1, 1, 0),
            ("u9", 1, None, None, None, None, 9, 1),
        ],
    ),
    "linked_customer_accounts": (
        "",
        [
            ("u1", "u1", 3, 160),
            ("u2", "u1", 3, 160),
            ("u3", "u3", 1, 0),
            ("u4", "u1", 3, 160),
        ],
    ),
    "current_vehicles": (
        "vehicle_id vehicle_type brand listings",
        [("v1", "sedan", "A", 1), ("v2", "sedan", "A", 2), ("v3", None, None, 1)],
    ),
    "brand_year_performance": (
        "",
        [(None, None, 1, 0, 0, 0, None), ("A", 2020, 1, 4, 180, 180, 18)]
        + [("B", 2019, 1, 0, 0, 0, None)],
    ),
    "vehicle_idle_time": ("", [("v1", 2, 8, 168, 168, 8 / 176)]),
    "double_booked_rentals": (
        "",
        [
            ("v1", "b", on_jan_1(10), on_jan_1(14), 1),
            ("v1", "c", on_jan_1(13), on_jan_1(15), 1),
        ],
    ),
    "vehicle_metrics_as_of": ("", [(None, None, 3, 2, 85), ("sedan", 1, 5, 8, 100)]),
    "route_flows": (
        "",
        [(1, 1, 2, 60, 2.5, 0), (1, 2, 1, 60, 2, 6371 * math.pi / 2)]
        + [(2, 2, 2, 60, 2, 0), (9, 1, 1, 20, None, None)],
    ),
    "location_peak_concurrency": (
        "",
        [(1, 3, 1, on_jan_1(8)), (2, 2, 2, on_jan_1(13))],
    ),
    "rental_quality_audit": (
        "",
        [
            ("conflicting_id", 2, 0.25),
            ("missing_pickup_location", 1, 0.125),
            ("missing_rental_id", 1, 0.125),
            ("missing_total_amount", 1, 0.125),
            ("missing_user_id", 1, 0.125),
            ("missing_vehicle_id", 1, 0.125),
            ("negative_amount", 1, 0.125),
            ("negative_duration", 1, 0.125),
            ("repeated_row", 1, 0.125),
            ("unreadable_time", 2, 0.25),
        ],
    ),
    "dimension_key_audit": (
        "",
        [
            ("dropoff_location", 2, 0, 0, 1, 0, 3),
            ("pickup_location", 1, 1, 1, 1, 0, 2),
            ("user_id", 1, 1, 1, 1, 1, 0),
            ("vehicle_id", 1, 1, 1, 1, 1, 1),
        ],
    ),
    "expired_document_rentals": (
        "",
        [
            ("b", "u2", "v1", JAN_1, date(2023, 12, 31), JAN_1, "driver"),
            ("d", "u3", "v1", JAN_8, None, JAN_1, "vehicle"),
            ("e", "u1", "v2", APR_1, JAN_1, date(2024, 3, 31), "both"),
        ],
    ),
    "detect_demand_shocks": (
        "",
        [(1, JAN_8, 1, 0.5, "normal"), (2, JAN_8, 0, 0.5, "normal")],
    ),
    "station_daily_stock": ("", [(2, JAN_8, 1, 0)]),
    "build_clean_warehouse": (
        "",
        [
            (None, "bad_time", 1, 20),
            (JAN_1, "clean", 3, 150),
            (JAN_1, "missing_amount", 1, None),
            (JAN_1, "repeat", 1, 30),
            (APR_1, "bad_time", 1, -20),
            (APR_1, "missing_id", 1, 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    keys = ("rental_id", "user_id", "vehicle_id", "start", "end")
    keys += ("pickup_location", "dropoff_location", "amount")
    tables = {
        "rental_transactions": [make_rental(**dict(zip(keys, row))) for row in RENTALS]
    }
    for name, (columns, records) in TABLES.items():
        tables[name] = [dict(zip(columns.split(), row)) for row in records]
    return write_tables(tmp_path_factory.mktemp("company"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, company, name):
    columns, expected = EXPECTED[name]
    expected_approx = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]
    assert (
        rows(get_named_queries()[name](spark, company), *columns.split())
        == expected_approx
    )


def test_long_idle_threshold_is_inclusive(spark, company):
    stock_query = get_named_queries()["station_daily_stock"]
    idle_counts = [
        stock_query(spark, company, idle_hours=hours).first()[-1]
        for hours in (153, 153.01)
    ]
    assert idle_counts == [1, 0]


def test_demand_shock_threshold_is_exclusive(spark, tmp_path):
    counts = {("2024-01-01", 1): 1, ("2024-01-01", 2): 1, ("2024-01-03", 1): 6}
    records = [
        make_rental(day, pickup_location=station)
        for (day, station), n in counts.items()
        for _ in range(n)
    ]
    data_dir = write_tables(tmp_path, {"rental_transactions": records})

    def get_signals(**kwargs) -> list[tuple]:
        return rows(
            get_named_queries()["detect_demand_shocks"](spark, data_dir, **kwargs),
            "signal",
        )

    assert get_signals(z=1.5, days=2) == [("normal",), ("normal",)]
    assert get_signals(z=1.49, days=2) == [("slump",), ("surge",)]
    assert get_signals(days=1) == []


def test_profile_reports_raw_column_statistics(spark, company):
    result = get_named_queries()["profile_inputs"](spark, company)
    selected_df = result.filter(
        "column_name IN ('latitude', 'total_amount', 'driver_license_number')"
    )
    assert result.count() == 39
    assert rows(selected_df) == [
        ("locations", "latitude", 4, 1, 0, 2, 2, 0, 95, None),
        ("rental_transactions", "total_amount", 8, 1, 0, 5, 2, -20, 60, None),
        ("users", "driver_license_number", 6, 1, 2, 4, 2, None, None, 2),
    ]
