from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from fleetmetrics.functions.geo import great_circle_km
from fleetmetrics.functions.numbers import parse_number
from fleetmetrics.functions.times import parse_time, utc_date, utc_hour
from fleetmetrics.operators.prepare import prepare_rentals, valid_rentals
from fleetmetrics.session import overriding
from tests.comparison import assert_results_equal, rows
from tests.made_up import make_dataframe, make_rental


def evaluate(spark, input_strings, expression) -> list:
    df = spark.createDataFrame([(text,) for text in input_strings], "text STRING")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_parsing_is_independent_of_session_timezone(spark, zone):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-02-29T08:15  ": datetime(2024, 2, 29, 8, 15),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 00:00:01.25": datetime(2024, 1, 1, 0, 0, 1, 250_000),
        "2024-01-01T00:00:00Z": datetime(2024, 1, 1),
        "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
        "2024-01-01 23:00:00.5-08:00": datetime(2024, 1, 2, 7, 0, 0, 500_000),
        **dict.fromkeys([None, "", "now", "yesterday", "08:00", "31/01/2024 08:00"]),
        **dict.fromkeys(["2023-02-29", "2024-01-01 25:00:00", "0000-00-00 00:00:00"]),
    }
    with overriding(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, expected, parse_time("text")) == list(expected.values())


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(9000, 1, 1)),
        min_size=20,
        max_size=50,
    ),
    st.integers(-14 * 60, 14 * 60),
)
def test_extracts_date_and_hour_in_utc(spark, timestamps, offset_minutes):
    zone = timezone(timedelta(minutes=offset_minutes))
    iso_strings = [
        ts.replace(tzinfo=timezone.utc).astimezone(zone).isoformat()
        for ts in timestamps
    ]
    parsed = parse_time("text")
    actual = evaluate(spark, iso_strings, F.struct(utc_date(parsed), utc_hour(parsed)))
    assert actual == [(ts.date(), ts.hour) for ts in timestamps]


def test_parses_only_well_formed_in_range_integers(spark):
    expected = {"007": 7, "+3": 3, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "7.0", " 8", "8\n", "12345-6789", "yes", None]
    )
    actual = evaluate(spark, expected, parse_number(F.col("text"), IntegerType()))
    assert actual == list(expected.values())


def test_parses_doubles_only_in_decimal_or_scientific_notation(spark):
    expected = {"1.5": 1.5, " -.5 ": -0.5, "5.": 5.0, "-1.4948e+02": -149.48}
    expected |= dict.fromkeys(["abc", "$5", "1,204.50", "5d", "0x1p3", "NaN", "."])
    actual = evaluate(spark, expected, parse_number(F.col("text"), DoubleType()))
    assert actual == list(expected.values())


def test_great_circle_distances(spark):
    point_type = "STRUCT<latitude: DOUBLE, longitude: DOUBLE>"
    pairs = [
        ((12.5, 40.0), (12.5, 40.0)),
        ((0.0, 179.5), (0.0, -179.5)),
        ((12.0, 10.0), (-12.0, -170.0)),
        ((0.0, 0.0), None),
    ]
    df = spark.createDataFrame(pairs, f"a {point_type}, b {point_type}")
    actual = [row[0] for row in df.select(great_circle_km(df.a, df.b)).collect()]
    assert actual == [0.0, pytest.approx(111.195, 1e-5), pytest.approx(20015.087), None]


def test_duration_truncates_timestamps_to_seconds_before_subtracting(spark):
    records = [
        make_rental(
            "2024-01-01 08:00:00.9", "2024-01-01 08:00:01.1", rental_id="across"
        ),
        make_rental(
            "2024-01-01 08:00:00.9", "2024-01-01 08:00:00.1", rental_id="within"
        ),
        make_rental(
            "2024-01-01 08:00:01.0", "2024-01-01 08:00:00.9", rental_id="backwards"
        ),
    ]
    valid_df = valid_rentals(make_dataframe(spark, "rental_transactions", records))
    durations = rows(valid_df, "rental_id", "rental_duration_hours")
    assert durations == [("across", 1 / 3600), ("within", 0)]


def test_prepare_rentals_is_idempotent(spark):
    raw_df = make_dataframe(
        spark,
        "rental_transactions",
        [make_rental("2024-01-01", "2024-01-02 06:00"), make_rental()],
    )
    assert_results_equal(
        prepare_rentals(prepare_rentals(raw_df)), prepare_rentals(raw_df)
    )
