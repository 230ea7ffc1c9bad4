"""Check that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from fleetmetrics.named_queries import get_named_queries
from fleetmetrics.plain_sql import plain_sql
from fleetmetrics.session import overriding
from tests.comparison import assert_results_equal, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
ORDERED_QUERIES = {"daily_revenue_trend", "top_spending_users"}


def assert_matches_sql(spark, query_name: str, data_dir: str) -> None:
    query = QUERIES[query_name]
    assert_results_equal(
        query(spark, data_dir),
        run_sql(plain_sql(query), data_dir),
        query_name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    "tables", ["sample_tables", "messy_tables", "null_tables", "empty_tables"]
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    assert_matches_sql(spark, name, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "name",
    [
        "valid_rentals",
        "demand_by_weekday_hour",
        "earned_revenue_by_day",
        "seasonal_demand",
        "location_net_flow",
        "double_booked_rentals",
        "upsert_rentals",
        "stream_city_weekly_revenue",
    ],
)
def test_results_use_utc_regardless_of_session_timezone(spark, messy_tables, name):
    with overriding(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(spark, name, messy_tables)


@pytest.mark.parametrize(
    "name",
    ["join_vehicles", "enriched_rentals", "user_metrics", "expired_document_rentals"],
)
def test_results_match_with_auto_broadcast_disabled(spark, messy_tables, name):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(spark, name, messy_tables)
