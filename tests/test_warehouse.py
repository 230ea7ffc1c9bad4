"""Test the CSV jobs on a small sample dataset against hand-calculated marts."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from fleetmetrics.operators.marts import build_all_marts
from fleetmetrics.plans import mart_jobs, warehouse
from fleetmetrics.reports import leaders, revenue
from fleetmetrics.schemas import DATASETS
from fleetmetrics.session import empty_dataframe
from fleetmetrics.sources.raw_inputs import MissingInputsError, raw_paths
from fleetmetrics.sources.sinks import write_mart
from fleetmetrics.sources.tables import Tables
from tests.comparison import assert_results_equal, rows
from tests.made_up import SAMPLE_CSV_LINES, write_raw_files

LATE_RENTALS = [
    "r8,u3,v4,2024-01-01 09:00:00,2024-01-01 10:00:00,4,4,500.00",
    "r9,u3,v4,2023-06-01 09:00:00,2023-06-01 10:00:00,4,4,5.00",
]


def add_late_rentals(root) -> None:
    rental_lines = SAMPLE_CSV_LINES["rental_transactions"] + LATE_RENTALS
    write_raw_files(root, {"rental_transactions": rental_lines})


def test_fleet_job(spark, raw_root, tmp_path):
    rentals, vehicles, locations, _ = raw_paths(raw_root).values()
    run = mart_jobs.build_fleet_marts(
        spark, rentals, vehicles, locations, tmp_path / "out"
    )

    assert run.row_counts == {"rental_transactions": 8, "vehicles": 4, "locations": 4}
    assert rows(spark.read.parquet(str(tmp_path / "out/location_metrics"))) == [
        (None, None, 10.0, 1, 10.0, 10.0, 10.0, 0),
        (1, "Airport", 150.0, 3, 75.0, 100.0, 50.0, 2),
        (2, "Harbour", 150.0, 1, 150.0, 150.0, 150.0, 1),
        (3, "Airport", 40.0, 2, 20.0, 20.0, 20.0, 1),
        (9, None, 40.0, 1, 40.0, 40.0, 40.0, 1),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "out/vehicle_metrics"))) == [
        (None, None, 50.0),
        ("hybrid", -0.5, 190.0),
        ("sedan", 8.5, 150.0),
    ]


def test_customer_job(spark, raw_root, tmp_path):
    rentals, _, _, users = raw_paths(raw_root).values()
    run = mart_jobs.build_customer_marts(spark, rentals, users, tmp_path / "out")

    assert run.row_counts == {"rental_transactions": 8, "users": 3}
    assert rows(spark.read.parquet(str(tmp_path / "out/daily_metrics"))) == [
        (None, 1, 40.0),
        (date(2024, 1, 1), 2, 150.0),
        (date(2024, 1, 2), 2, 150.0),
        (date(2024, 4, 1), 3, 50.0),
    ]
    assert [
        row[:8] for row in rows(spark.read.parquet(str(tmp_path / "out/user_metrics")))
    ] == [
        (None, 1, 10.0, None, 10.0, 10.0, 10.0, None),
        ("u1", 4, 190.0, 5.0, 100.0, 20.0, 47.5, "Ari"),
        ("u2", 2, 190.0, -1.0, 150.0, 40.0, 95.0, "Bo"),
        ("u9", 1, None, 4.0, None, None, None, None),
    ]


def test_shared_scan_marts_match_individually_built_marts(
    spark, messy_tables, tmp_path
):
    inputs = {name: Tables(spark, messy_tables).read(name) for name in DATASETS}
    run = mart_jobs.store_marts(inputs, warehouse.mart_roots(tmp_path))
    for name, mart in build_all_marts(*inputs.values()).items():
        assert_results_equal(spark.read.parquet(run.paths[name]), mart)


def test_reports_break_ties_by_key_with_nulls_last(spark, raw_root):
    rentals, vehicles, locations, users = mart_jobs.read_inputs(
        spark, raw_paths(raw_root)
    ).values()
    marts = build_all_marts(rentals, vehicles, locations, users)

    def collect_first_column(report) -> list:
        return [row[0] for row in report.collect()]

    top_locations = leaders.top_revenue_locations(marts["location_metrics"], k=4)
    assert collect_first_column(top_locations) == [
        "Airport",
        "Harbour",
        "Airport",
        None,
    ]
    top_users = leaders.top_spending_users(marts["user_metrics"])
    assert collect_first_column(top_users) == ["u1", "u2", None, "u9"]
    top_vehicle_types = leaders.most_rented_vehicle_types(rentals, vehicles, k=3)
    assert collect_first_column(top_vehicle_types) == ["hybrid", "sedan", None]
    city_revenue = revenue.revenue_since_launch(rentals, locations, city="Northtown")
    assert rows(city_revenue, "days_since_launch", "cumulative_revenue") == [
        (0, 150.0),
        (1, 300.0),
    ]


def test_job_with_missing_input_fails_before_writing(spark, raw_root, tmp_path):
    rentals = raw_paths(raw_root)["rental_transactions"]
    with pytest.raises(AnalysisException):
        mart_jobs.build_customer_marts(
            spark, rentals, tmp_path / "absent.csv", tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_refresh_writes_marts_registers_tables_and_exports_report(
    spark, raw_root, tmp_path
):
    output = tmp_path / "out"
    run = warehouse.refresh_warehouse(spark, raw_root, output)

    assert sorted(str(path.relative_to(output)) for path in output.glob("*/*")) == [
        "job1_output/location_metrics",
        "job1_output/vehicle_metrics",
        "job2_output/daily_metrics",
        "job2_output/user_metrics",
        "reports/top_location",
    ]
    (report,) = output.glob("reports/top_location/*.csv")
    assert report.read_text() == "location_name,total_revenue\nAirport,150.0\n"
    assert rows(run.summary()) == [
        ("daily_metrics", 4, 390.0, None),
        ("location_metrics", 5, 390.0, None),
        ("top_location", 1, 150.0, "Airport"),
        ("user_metrics", 4, 390.0, None),
        ("vehicle_metrics", 3, 390.0, None),
    ]


def test_refresh_reports_every_missing_file_and_writes_nothing(spark, tmp_path):
    root = write_raw_files(
        tmp_path / "upload", {"rental_transactions": [], "locations": []}
    )
    with pytest.raises(MissingInputsError, match=r"vehicles\.csv.*users\.csv"):
        warehouse.refresh_warehouse(spark, root, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_refresh_leaves_no_stale_rows(spark, raw_root, tmp_path):
    warehouse.refresh_warehouse(spark, raw_root, tmp_path / "out").summary().collect()
    write_raw_files(raw_root, {"rental_transactions": []})
    run = warehouse.refresh_warehouse(spark, raw_root, tmp_path / "out")
    assert run.row_counts["rental_transactions"] == 0
    assert rows(run.summary(), "row_count", "total_revenue") == [(0, None)] * 5


def test_late_arriving_rentals_restate_metrics_by_rental_date(
    spark, raw_root, tmp_path
):
    initial_df = warehouse.refresh_with_late_rentals(spark, raw_root, tmp_path / "out")
    assert (
        rows(initial_df, "transactions_before", "revenue_before") == [(None, None)] * 4
    )

    add_late_rentals(raw_root)
    assert rows(
        warehouse.refresh_with_late_rentals(spark, raw_root, tmp_path / "out")
    ) == [
        (None, 1, 40.0, 1, 40.0),
        (date(2023, 6, 1), None, None, 1, 5.0),
        (date(2024, 1, 1), 2, 150.0, 3, 650.0),
        (date(2024, 1, 2), 2, 150.0, 2, 150.0),
        (date(2024, 4, 1), 3, 50.0, 3, 50.0),
    ]


def test_each_mart_scans_its_aggregates_once(spark, raw_root, tmp_path, scans):
    warehouse.refresh_with_late_rentals(spark, raw_root, tmp_path / "out")
    assert scans["rental_transactions.csv"] == 1
    assert scans["totals"] == 4
    # The users file is scanned for the row count, hot key detection and the join.
    assert scans["users.csv"] == 3


@pytest.mark.parametrize("tables", ["messy_tables", "null_tables", "empty_tables"])
def test_rentals_are_counted_once_across_all_grains(spark, request, tables, tmp_path):
    inputs = {
        name: Tables(spark, request.getfixturevalue(tables)).read(name)
        for name in DATASETS
    }
    run = mart_jobs.store_marts(inputs, warehouse.mart_roots(tmp_path))
    assert run.row_counts == {name: df.count() for name, df in inputs.items()}
    assert run.open_quotes == dict.fromkeys(inputs, 0)


def test_row_count_is_reported_for_statically_empty_input(spark, tmp_path):
    inputs = {
        "rental_transactions": empty_dataframe(spark, DATASETS["rental_transactions"])
    }
    run = mart_jobs.store_marts(inputs, {"daily_metrics": tmp_path})
    assert run.row_counts == {"rental_transactions": 0}


def test_refresh_can_restart_after_partial_failure(
    spark, raw_root, tmp_path, monkeypatch
):
    def fail_on_user_metrics(mart, root, name):
        if name == "user_metrics":
            raise OSError("storage went away")
        return write_mart(mart, root, name)

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(mart_jobs, "write_mart", fail_on_user_metrics)
        warehouse.refresh_warehouse(spark, raw_root, output, database="restarted")
    assert not spark.catalog.databaseExists("restarted")
    assert not (output / "reports").exists()

    add_late_rentals(raw_root)
    restarted_run = warehouse.refresh_warehouse(
        spark, raw_root, output, database="restarted"
    )
    clean_run = warehouse.refresh_warehouse(spark, raw_root, tmp_path / "clean")
    assert_results_equal(restarted_run.summary(), clean_run.summary())
