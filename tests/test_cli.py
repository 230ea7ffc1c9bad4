import pytest

from fleetmetrics import cli
from fleetmetrics.plain_sql import plain_sql
from fleetmetrics.plans.queries import incremental_location_metrics
from fleetmetrics.sources.raw_inputs import raw_paths
from fleetmetrics.sources.tables import Tables
from tests.comparison import assert_results_equal, rows, run_sql
from tests.made_up import SAMPLE_CSV_LINES, write_raw_files


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def read_csv_text(directory) -> str:
    return "".join(path.read_text() for path in sorted(directory.rglob("*.csv")))


@pytest.mark.parametrize(
    "words",
    [
        [],
        ["fleet-marts", "a", "b", "c"],
        ["run", "no_such_query", "a", "b"],
        ["run", "top_spending_users", "a", "b", "--set", "k"],
        ["run", "top_spending_users", "a", "b", "--set", "k=many"],
        ["run", "top_spending_users", "a", "b", "--set", "city=Northtown"],
        ["run", "predict_customer_churn", "a", "b", "--set", "cutoff=2024-02-30"],
    ],
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(words)
    assert exc_info.value.code == 2


def test_mart_jobs_log_row_counts(run, raw_root, tmp_path, caplog):
    rentals, vehicles, locations, users = raw_paths(raw_root).values()
    assert run("fleet-marts", rentals, vehicles, locations, tmp_path / "out") == 0
    assert run("customer-marts", rentals, users, tmp_path / "out") == 0
    assert len(list(tmp_path.glob("out/*_metrics/_SUCCESS"))) == 4
    assert "Read 8 rows of rental_transactions" in caplog.text
    assert "Read 3 rows of users" in caplog.text


def test_missing_input_returns_exit_code_one(run, raw_root, tmp_path):
    assert run("audit", raw_root) == 0
    assert run("audit", tmp_path / "absent") == 1
    assert run("refresh", tmp_path / "absent", tmp_path / "out") == 1
    assert (
        run("customer-marts", tmp_path / "a.csv", tmp_path / "b.csv", tmp_path / "out")
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_refresh_then_sql_then_reconcile(run, raw_root, tmp_path):
    output_dir = tmp_path / "out"
    assert run("refresh", raw_root, output_dir) == 0
    sql = "SELECT sum(total_revenue) AS revenue FROM daily_metrics"
    assert run("sql", output_dir, sql, tmp_path / "answer") == 0
    assert read_csv_text(tmp_path / "answer") == "revenue\n390.0\n"
    assert run("reconcile", raw_root, output_dir) == 0

    write_raw_files(
        raw_root, {"rental_transactions": SAMPLE_CSV_LINES["rental_transactions"][:1]}
    )
    assert run("reconcile", raw_root, output_dir) == 1
    assert run("refresh", raw_root, output_dir, "--restated") == 0
    assert "2024-01-01,2,150.0,1,100.0" in read_csv_text(
        output_dir / "reports/restated_days"
    )


def test_merge_then_update_location_mart(spark, run, messy_tables, tmp_path):
    get_path = Tables(spark, messy_tables).path
    table_dir = tmp_path / "rentals"
    output_dir = tmp_path / "out"
    assert (
        run("update-location-mart", table_dir, get_path("locations"), output_dir) == 1
    )
    assert (
        run(
            "merge",
            table_dir,
            get_path("rental_deliveries"),
            "--log",
            get_path("rental_transactions"),
        )
        == 0
    )
    assert (
        run("update-location-mart", table_dir, get_path("locations"), output_dir) == 0
    )
    expected = run_sql(plain_sql(incremental_location_metrics), messy_tables)
    assert_results_equal(
        spark.read.parquet(str(output_dir / "location_metrics")), expected
    )


@pytest.mark.parametrize(
    "command, inputs",
    [
        ("quarantine", ["upload_lines"]),
        ("stream-ingest", ["rental_deliveries"]),
        ("stream-daily", ["rental_transactions"]),
        ("stream-cities", ["rental_transactions", "locations"]),
        ("stream-users", ["rental_deliveries"]),
    ],
)
def test_commands_write_parquet_output(
    spark, run, messy_tables, tmp_path, command, inputs
):
    assert run(command, *map(Tables(spark, messy_tables).path, inputs), tmp_path) == 0
    assert list(tmp_path.rglob("*.parquet"))


def test_queries_are_listed_and_run_by_name(run, null_tables, tmp_path, capsys):
    assert run("list") == 0
    assert "compare_vehicle_types" in capsys.readouterr().out
    assert run("run", "compare_vehicle_types", null_tables, tmp_path / "out") == 0
    result_dir = tmp_path / "out/compare_vehicle_types"
    assert read_csv_text(result_dir) == "rentals_a,rentals_b,a_exceeds_b\n0,0,false\n"


def test_import_then_run_query_with_parameter_override(run, raw_root, tmp_path):
    assert run("import", raw_root, tmp_path / "tables") == 0
    assert run("import", raw_root, tmp_path / "tables") == 1
    args = [
        "most_rented_vehicle_types",
        tmp_path / "tables",
        tmp_path / "out",
        "--set",
        "k=2",
    ]
    assert run("run", *args) == 0
    assert (
        read_csv_text(tmp_path / "out")
        == "vehicle_type,total_rentals\nhybrid,3\nsedan,3\n"
    )


def test_raw_files_are_validated_line_by_line(spark, run, raw_root, tmp_path):
    assert run("validate", raw_root, tmp_path / "out") == 0
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert rows(quarantine_df, "dataset", "line_no", "bad_column") == [
        ("locations", 5, "zip_code"),
        ("rental_transactions", 6, "total_amount"),
    ]
    assert spark.read.parquet(str(tmp_path / "out/rental_transactions")).count() == 7


def test_out_of_range_parameter_fails_with_error_message(
    run, null_tables, tmp_path, caplog
):
    assert (
        run("run", "forecast_location_demand", null_tables, tmp_path, "--set", "days=0")
        == 1
    )
    assert "days must be at least 1" in caplog.text
