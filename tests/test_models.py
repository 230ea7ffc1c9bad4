"""Evaluate the models on holdout rentals."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetmetrics.models import queries
from fleetmetrics.models.anomalies import score_unusual_rentals
from fleetmetrics.models.customer_outlook import (
    predict_customer_churn,
    predict_customer_spend,
)
from fleetmetrics.models.demand_forecast import forecast_location_demand
from fleetmetrics.models.fleet_drift import fleet_drift_shares
from fleetmetrics.models.pricing import predict_rental_amount
from fleetmetrics.models.segments import cluster_customers
from fleetmetrics.named_queries import get_module_queries
from fleetmetrics.operators.prepare import prepare_rentals
from fleetmetrics.plain_sql import prepend_input_ctes
from fleetmetrics.sources.tables import Tables
from tests.comparison import assert_results_equal, rows, run_sql, sql_rows
from tests.made_up import make_dataframe, make_rental, write_tables

CUTOFF = queries.HALF_YEAR_CUTOFF
OUTLOOK_SQL = """
    SELECT user_id,
           max(rental_date) FILTER (rental_date < '2024-07-01') AS last_rental_date,
           coalesce(sum(total_amount) FILTER (rental_date < '2024-07-01'), 0) AS past_spend,
           count(*) FILTER (rental_date BETWEEN '2024-07-01' AND '2024-12-31') = 0 AS churned,
           coalesce(sum(total_amount) FILTER (rental_date BETWEEN '2024-07-01' AND '2024-12-31'), 0)
               AS actual_spend
    FROM rentals WHERE user_id IS NOT NULL GROUP BY ALL HAVING last_rental_date IS NOT NULL"""
# Reference SQL for the observed (non-prediction) columns of each result.
EXPECTED_SQL = {
    "forecast_location_demand": """
        SELECT pickup_location, forecast_date,
               count(*) FILTER (rental_date = forecast_date) AS actual_rentals
        FROM (SELECT *, DATE '2024-10-01' + unnest(range(92))::INT AS forecast_date FROM rentals)
        WHERE pickup_location IS NOT NULL GROUP BY ALL HAVING min(rental_date) < '2024-10-01'""",
    "predict_rental_amount": """
        SELECT rental_id, vehicle_id, total_amount FROM rentals
        WHERE seconds > 0 AND rental_date >= '2024-07-01'""",
    "cluster_customers": """
        SELECT user_id, count(*) AS rentals, coalesce(sum(total_amount), 0) AS total_spent,
               coalesce(sum(seconds), 0) / 3600 AS total_hours
        FROM rentals WHERE user_id IS NOT NULL GROUP BY ALL""",
    "predict_customer_churn": f"SELECT user_id, last_rental_date, churned FROM ({OUTLOOK_SQL})",
    "predict_customer_spend": f"SELECT user_id, past_spend, actual_spend FROM ({OUTLOOK_SQL})",
    "score_unusual_rentals": "SELECT rental_id, user_id, rental_date, total_amount FROM rentals",
    "fleet_drift_shares": """
        SELECT DISTINCT unnest([pickup_location, dropoff_location]) AS location_id FROM rentals
        WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL""",
}
PREDICTION_COLUMNS = (
    "predicted_rentals predicted_amount segment churn_probability predicted_spend anomaly_score "
    "rank fleet_share"
).split()


@pytest.fixture(scope="module")
def tiny_tables(tmp_path_factory) -> str:
    """Write tables where one customer makes the same trip twice before the cutoff and once after."""
    trip = {
        "user_id": "u1",
        "vehicle_id": "v1",
        "pickup_location": 1,
        "dropoff_location": 1,
    }
    days = ("2023-03-01", "2023-03-01", "2024-11-01")
    records = [make_rental(day, f"{day} 05:00", 30.0, **trip) for day in days]
    return write_tables(
        tmp_path_factory.mktemp("tiny"), {"rental_transactions": records}
    )


@pytest.mark.parametrize(
    "tables", ["messy_tables", "tiny_tables", "null_tables", "empty_tables"]
)
@pytest.mark.parametrize("name", get_module_queries(queries))
def test_edge_case_inputs_return_expected_rows_and_finite_predictions(
    spark, request, name, tables
):
    data_dir = request.getfixturevalue(tables)
    result = getattr(queries, name)(spark, data_dir)
    expected = run_sql(prepend_input_ctes(EXPECTED_SQL[name]), data_dir)
    assert_results_equal(result.select(expected.column_names), expected)
    predicted = rows(
        result, *[column for column in PREDICTION_COLUMNS if column in result.columns]
    )
    assert all(0 <= value < math.inf for row in predicted for value in row)


@pytest.mark.parametrize(
    "model, columns",
    [
        (
            forecast_location_demand,
            ["pickup_location", "forecast_date", "predicted_rentals"],
        ),
        (predict_customer_churn, ["user_id", "churn_probability"]),
        (predict_customer_spend, ["user_id", "predicted_spend"]),
    ],
)
def test_holdout_rentals_do_not_leak_into_predictions(
    spark, sample_tables, model, columns
):
    rentals = prepare_rentals(Tables(spark, sample_tables).rentals)
    train_df = rentals.where(F.col("rental_date") < CUTOFF)
    assert_results_equal(
        model(rentals, CUTOFF).select(columns), model(train_df, CUTOFF).select(columns)
    )


def test_holdout_amounts_do_not_leak_into_predicted_prices(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    rentals = prepare_rentals(tables.rentals)
    is_before_cutoff = F.col("rental_date") < CUTOFF
    amount = F.when(is_before_cutoff, rentals.total_amount).otherwise(9.0)
    modified_df = rentals.withColumn("total_amount", amount)
    baseline, result = (
        predict_rental_amount(df, tables.vehicles, CUTOFF)
        for df in (rentals, modified_df)
    )
    assert_results_equal(baseline.drop("total_amount"), result.drop("total_amount"))


def test_forecast_outperforms_previous_quarter_baseline(spark, sample_tables):
    result = queries.forecast_location_demand(spark, sample_tables).toPandas()
    baseline_sql = """
        SELECT pickup_location, count(*) / 92 AS baseline FROM rentals
        WHERE rental_date BETWEEN '2024-07-01' AND '2024-09-30' GROUP BY ALL"""
    result = result.merge(
        pd.DataFrame(sql_rows(baseline_sql, sample_tables)), how="left"
    ).fillna(0)
    for key in ("forecast_date", "pickup_location"):
        totals = result.groupby(key)[
            ["actual_rentals", "predicted_rentals", "baseline"]
        ].sum()
        errors = totals.sub(totals.actual_rentals, axis=0).abs().sum()
        assert errors.predicted_rentals <= 0.7 * errors.baseline


def test_median_price_error_is_within_twelve_percent(spark, sample_tables):
    result = (
        queries.predict_rental_amount(spark, sample_tables)
        .where("total_amount > 0")
        .toPandas()
    )
    assert (result.predicted_amount / result.total_amount - 1).abs().median() <= 0.12


def test_churn_probabilities_meet_auc_and_brier_score_thresholds(spark, sample_tables):
    result = queries.predict_customer_churn(spark, sample_tables).toPandas()
    probability = result.churn_probability.to_numpy()
    churned = result.churned.to_numpy()
    assert np.greater.outer(probability[churned], probability[~churned]).mean() >= 0.9
    assert np.mean((probability - churned) ** 2) <= 0.5 * churned.var()


def test_predicted_spend_outperforms_mean_baseline_and_matches_total(
    spark, sample_tables
):
    result = queries.predict_customer_spend(spark, sample_tables).toPandas()
    actual = result.actual_spend
    predicted = result.predicted_spend
    assert (predicted - actual).abs().mean() <= 0.6 * (
        actual - actual.mean()
    ).abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_non_finite_amounts_do_not_propagate_to_predicted_spend(spark):
    amounts = {"u1": 20.0, "u2": math.inf, "u3": math.nan}
    records = [
        make_rental(day, amount=amount, user_id=user)
        for user, amount in amounts.items()
        for day in ("2023-03-01", "2024-03-01")
    ]
    result = predict_customer_spend(
        make_dataframe(spark, "rental_transactions", records), CUTOFF
    )
    assert [0 < spend < math.inf for (spend,) in rows(result, "predicted_spend")] == [
        True
    ] * 3


def test_segments_are_compact_and_ordered_by_spend(spark, sample_tables):
    result = queries.cluster_customers(spark, sample_tables).toPandas()
    log_features = np.log1p(
        result[["rentals", "total_spent", "total_hours"]].clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment - 1]

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert result.groupby("segment").total_spent.mean().is_monotonic_increasing
    assert assigned_sq_distances.sum() <= 0.21 * (points**2).to_numpy().sum()
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97


def test_customers_with_identical_features_share_a_segment(spark):
    amounts = {"u1": 10.0, "u2": 10.0, "u3": 900.0}
    records = [
        make_rental(amount=amount, user_id=user) for user, amount in amounts.items()
    ]
    result = cluster_customers(make_dataframe(spark, "rental_transactions", records))
    assert rows(result, "user_id", "segment") == [("u1", 1), ("u2", 1), ("u3", 2)]


def test_injected_overcharges_rank_near_the_top(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    rentals = prepare_rentals(tables.rentals)
    # Inject synthetic anomalies: multiply the amount by 20 for about 1 in 400 valid rentals.
    is_injected = (F.crc32("rental_id") % 400 == 0) & (rentals.total_amount > 0)
    is_injected &= rentals.rental_duration_hours > 0
    corrupted_df = rentals.withColumns(
        {
            "rental_id": F.when(is_injected, "planted").otherwise(rentals.rental_id),
            "total_amount": rentals.total_amount * F.when(is_injected, 20).otherwise(1),
        }
    )
    result = score_unusual_rentals(
        corrupted_df, tables.vehicles, tables.users
    ).toPandas()
    injected_rows = result[result.rental_id == "planted"]

    assert len(injected_rows) > 20
    assert injected_rows["rank"].max() <= 0.03 * len(result)
    assert injected_rows.reasons.str.contains("unusual_amount").all()
    assert (result.reasons == "").mean() > 0.8
    assert (
        result["rank"] == result.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_fleet_shares_solve_the_balance_equations(spark, sample_tables):
    result = (
        queries.fleet_drift_shares(spark, sample_tables)
        .toPandas()
        .set_index("location_id")
    )
    routes = Tables(spark, sample_tables).rentals.select(
        "pickup_location", "dropoff_location"
    )
    trips = routes.dropna().toPandas()
    counts = pd.crosstab(trips.pickup_location, trips.dropoff_location)
    counts = counts.reindex(
        index=result.index, columns=result.index, fill_value=0
    ).to_numpy()
    pickups = counts.sum(axis=1)
    transition_matrix = (counts + np.diag(pickups == 0)) / np.maximum(pickups, 1)[
        :, None
    ]
    demand = pickups / pickups.sum()
    expected = np.linalg.solve(
        np.eye(len(result)) - 0.85 * transition_matrix.T, 0.15 * demand
    )

    np.testing.assert_allclose(result.pickup_share, demand)
    np.testing.assert_allclose(result.fleet_share, expected, rtol=0, atol=1e-11)


def test_fleet_shares_handle_sink_and_source_stations(spark):
    routes = [(1, 2), (2, 2), (2, 3), (2, 3)]
    records = [
        make_rental(pickup_location=src, dropoff_location=dst) for src, dst in routes
    ]
    result = fleet_drift_shares(
        make_dataframe(spark, "rental_transactions", records), relocation=0.5
    )
    expected = [(1, 0.25, 0.125), (2, 0.75, 0.525), (3, 0.0, 0.35)]
    np.testing.assert_allclose(rows(result), expected)


def test_learns_prices_for_twenty_vehicle_types_regardless_of_typical_duration(spark):
    prices = {f"type {n}": 20.0 * 1.3**n for n in range(20)}
    vehicles = [
        {"vehicle_id": vehicle_type, "vehicle_type": vehicle_type}
        for vehicle_type in prices
    ]
    records = [
        make_rental(
            day, f"{day} {hours:02}:00", price * (1 + hours), vehicle_id=vehicle_type
        )
        for n, (vehicle_type, price) in enumerate(prices.items())
        for day, hours in (
            ("2023-08-01", n + 1),
            ("2023-08-02", n + 3),
            ("2024-08-01", 5),
        )
    ]
    tables = make_dataframe(spark, "rental_transactions", records), make_dataframe(
        spark, "vehicles", vehicles
    )
    result = predict_rental_amount(*tables, CUTOFF).toPandas()
    np.testing.assert_allclose(result.predicted_amount, result.total_amount, rtol=0.03)


def forecast_total(spark, rentals_by_age: dict[int, int]) -> float:
    records = [
        make_rental(CUTOFF - timedelta(age), pickup_location=1)
        for age, count in rentals_by_age.items()
        for _ in range(count)
    ]
    result = forecast_location_demand(
        make_dataframe(spark, "rental_transactions", records), CUTOFF
    )
    return result.agg(F.sum("predicted_rentals")).first()[0]


def test_forecast_is_stable_with_one_extra_day_of_history(spark):
    histories = [
        {age: 30 - age // 15 for age in range(1, days + 1)} for days in (365, 366)
    ]
    total_365, total_366 = (forecast_total(spark, history) for history in histories)
    assert total_365 == pytest.approx(total_366, rel=0.01)


def test_forecast_uses_rentals_older_than_three_years(spark):
    assert forecast_total(spark, dict.fromkeys(range(1200, 1500), 4)) == pytest.approx(
        4 * 92
    )


def test_well_separated_outliers_get_different_segments(spark):
    amounts = [84.0 + n % 32 for n in range(3000)] + [1e4] * 3 + [1e8] * 3
    records = [
        make_rental(amount=amount, user_id=f"u{n}") for n, amount in enumerate(amounts)
    ]
    result = cluster_customers(
        make_dataframe(spark, "rental_transactions", records)
    ).where("total_spent > 200")
    assert rows(result, "total_spent", "segment") == [(1e4, 4)] * 3 + [(1e8, 5)] * 3


def test_larger_overcharge_ranks_strictly_higher(spark):
    trip = {"user_id": "u1", "vehicle_id": "v1", "pickup_location": 1}
    amounts = [50.0] * 40_000 + [5e6, 5e9]
    records = [
        make_rental("2024-01-01", "2024-01-01 05:00", amount, **trip)
        for amount in amounts
    ]
    dimensions = make_dataframe(spark, "vehicles", []), make_dataframe(
        spark, "users", []
    )
    result = score_unusual_rentals(
        make_dataframe(spark, "rental_transactions", records), *dimensions
    )
    assert rows(result.distinct(), "rank", "total_amount") == [
        (1, 5e9),
        (2, 5e6),
        (3, 50.0),
    ]


def test_churn_and_spend_training_includes_oldest_horizons(spark):
    def predict_for_new_customer(history_months: list[str]) -> tuple[float, float]:
        records = [make_rental("2024-06-01", amount=10.0, user_id="new")]
        records += [
            make_rental(f"{month}-01", amount=10.0, user_id=f"u{n}")
            for n in range(20)
            for month in history_months
        ]
        rentals = make_dataframe(spark, "rental_transactions", records)
        results = predict_customer_churn(rentals, CUTOFF), predict_customer_spend(
            rentals, CUTOFF
        )
        return tuple(result.where("user_id = 'new'").first()[-1] for result in results)

    # In the first scenario every customer in the 2020 cohort rents again; in the second, none do.
    retained_churn, retained_spend = predict_for_new_customer(["2020-06", "2020-09"])
    lapsed_churn, lapsed_spend = predict_for_new_customer(["2020-06"])
    assert retained_churn < 0.5 < lapsed_churn
    assert retained_spend > lapsed_spend == 0
