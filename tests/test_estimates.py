"""Compare approximate query results with exact SQL results."""

import pytest

from fleetmetrics.reports import customers, queries
from tests.comparison import rows, sql_rows
from tests.made_up import make_dataframe, make_rental


@pytest.fixture(params=["sample_tables", "messy_tables", "null_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(result_df, sql: str, data_dir: str, key: str) -> list[tuple]:
    """Pair each result row with the exact SQL row for its key, asserting that the keys match."""
    exact_by_key = {row[key]: row for row in sql_rows(sql, data_dir)}
    actual_rows = result_df.collect()
    assert sorted((row[key] for row in actual_rows), key=str) == sorted(
        exact_by_key, key=str
    )
    return [(row, exact_by_key[row[key]]) for row in actual_rows]


def assert_counts_are_close(pairs: list[tuple], *columns: str) -> None:
    assert all(
        row.total_transactions == exact["total_transactions"] for row, exact in pairs
    )
    errors = [
        (abs(row[name] - exact[name]), exact[name])
        for row, exact in pairs
        for name in columns
    ]
    assert all(
        error <= (max(0.1 * exact_count, 3) if exact_count else 0)
        for error, exact_count in errors
    )
    assert sum(
        error <= max(0.05 * exact_count, 1) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_location_reach(spark, tables):
    sql = """
        SELECT pickup_location, count(*) AS total_transactions,
               count(DISTINCT vehicle_id) AS approx_vehicles,
               count(DISTINCT user_id) AS approx_users
        FROM rentals GROUP BY ALL"""
    result_df = queries.approx_location_reach(spark, tables)
    pairs = pair_with_exact_rows(result_df, sql, tables, "pickup_location")
    assert_counts_are_close(pairs, "approx_vehicles", "approx_users")


def test_rolling_active_users(spark, tables):
    sql = """
        SELECT day AS rental_date,
               count(*) FILTER (day = rental_date) AS total_transactions,
               count(DISTINCT user_id) FILTER (day = rental_date) AS users_1d,
               count(DISTINCT user_id) FILTER (day - rental_date < 7) AS users_7d,
               count(DISTINCT user_id) AS users_30d
        FROM (SELECT DISTINCT rental_date AS day FROM rentals WHERE user_id IS NOT NULL)
        JOIN rentals ON rental_date BETWEEN day - 29 AND day AND user_id IS NOT NULL
        GROUP BY day"""
    result_df = queries.approx_rolling_active_users(spark, tables)
    pairs = pair_with_exact_rows(result_df, sql, tables, "rental_date")
    assert_counts_are_close(pairs, "users_1d", "users_7d", "users_30d")


def test_amount_percentiles(spark, tables):
    sql = """
        SELECT pickup_location, list(total_amount) AS amounts
        FROM rentals WHERE total_amount IS NOT NULL GROUP BY ALL"""
    result_df = queries.approx_amount_percentiles(spark, tables)
    for row, exact in pair_with_exact_rows(result_df, sql, tables, "pickup_location"):
        amounts = exact["amounts"]
        assert row.amounts == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.002
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.002
            ) * len(amounts)


def test_rfm_scores(spark, tables):
    sql = """
        SELECT user_id, max(rental_date) AS last_rental_date, count(*) AS rentals,
               coalesce(sum(total_amount), 0) AS spent,
               (rank() OVER (ORDER BY last_rental_date) - 1) / count(*) OVER () AS recency_score,
               (rank() OVER (ORDER BY count(*)) - 1) / count(*) OVER () AS frequency_score,
               (rank() OVER (ORDER BY round(spent, 4)) - 1) / count(*) OVER () AS monetary_score
        FROM rentals WHERE user_id IS NOT NULL AND rental_date IS NOT NULL GROUP BY user_id"""
    result_df = queries.customer_rfm_scores(spark, tables)
    for row, exact in pair_with_exact_rows(result_df, sql, tables, "user_id"):
        assert (row.last_rental_date, row.rentals) == (
            exact["last_rental_date"],
            exact["rentals"],
        )
        assert row.total_spent == pytest.approx(exact["spent"])
        for name in ("recency_score", "frequency_score", "monetary_score"):
            min_score, max_score = (
                1 + int(5 * (exact[name] + tolerance)) for tolerance in (-0.003, 0.003)
            )
            assert min_score <= row[name] <= min(max_score, 5)


@pytest.mark.parametrize("count", [1, 3, 15, 35])
def test_rfm_scores_are_exact_for_small_inputs(spark, count):
    records = [
        make_rental("2024-01-01", amount=float(n), user_id=f"u{n}")
        for n in range(count)
    ]
    scores_df = customers.customer_rfm_scores(
        make_dataframe(spark, "rental_transactions", records)
    )
    expected = [(n, 1, 1 + 5 * n // count) for n in range(count)]
    assert rows(scores_df, "total_spent", "recency_score", "monetary_score") == expected
