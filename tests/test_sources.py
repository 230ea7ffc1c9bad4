import pytest
from pyspark.errors import AnalysisException

from fleetmetrics import schemas
from fleetmetrics.plans.mart_jobs import build_customer_marts
from fleetmetrics.session import overriding
from fleetmetrics.sources import csv_files
from fleetmetrics.sources.raw_inputs import RAW_PATHS, audit_inputs
from fleetmetrics.sources.sinks import export_report, write_mart
from fleetmetrics.sources.tables import Tables
from fleetmetrics.sources.uploads import quarantine_malformed_lines, read_lines
from fleetmetrics.sources.versions import SnapshotStore, VersionStore
from tests.comparison import assert_results_equal, rows, sql_rows
from tests.made_up import SAMPLE_CSV_LINES, make_dataframe, write_raw_files

READERS = {
    "rental_transactions": csv_files.read_transactions,
    "vehicles": csv_files.read_vehicles,
    "locations": csv_files.read_locations,
    "users": csv_files.read_users,
}

# Synthetic location CSV lines, deliberately malformed for these tests.
MALFORMED_LINES = [
    "ANY,header",
    '007,"Hall \\"B\\", east", Quay ,"",NS,02134,1e1,-71.0',
    "",
    "   ",
    "2,Short",
    "3,Long,a,b,c,1,2.0,3.0,extra",
    " 4,Padded,a,b,c,12345-6789,$5,3.0",
    ",,,,,,,",
]


@pytest.mark.parametrize("dataset", READERS)
def test_readers_apply_the_declared_schema(spark, raw_root, dataset):
    df = READERS[dataset](spark, raw_root / RAW_PATHS[dataset])
    assert df.schema == schemas.DATASETS[dataset]
    assert df.count() == len(SAMPLE_CSV_LINES[dataset])


@pytest.mark.parametrize("dataset", READERS)
def test_readers_raise_on_missing_path(spark, tmp_path, dataset):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        READERS[dataset](spark, tmp_path / "absent.csv")


def test_reader_retains_malformed_rows(spark, tmp_path):
    path = tmp_path / "locations.csv"
    path.write_text("\n".join(MALFORMED_LINES))
    assert list(map(tuple, csv_files.read_locations(spark, path).collect())) == [
        (7, 'Hall "B", east', " Quay ", None, "NS", 2134, 10.0, -71.0),
        (2, "Short", None, None, None, None, None, None),
        (3, "Long", "a", "b", "c", 1, 2.0, 3.0),
        (None, "Padded", "a", "b", "c", None, None, 3.0),
        (None,) * 8,
    ]


@pytest.mark.parametrize(
    "header", ["", "  ", "r0,u0"], ids=["empty", "spaces", "like a record"]
)
def test_reader_skips_only_header_and_space_only_lines(spark, tmp_path, header):
    path = tmp_path / "rentals.csv"
    path.write_text("\n".join([header, "r0,u0", "\t", " ", "r2"]))
    result = csv_files.read_transactions(spark, path)
    assert result.sparkSession is spark
    assert rows(result, "rental_id") == [("\t",), ("r0",), ("r2",)]


def test_split_files_yield_one_row_per_validated_line(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for name, count in (("a", 400), ("b", 2), ("c", 1), ("d", 0)):
        lines = [
            "",
            *(f"{n},Name,a,b,c,1,2.0,3.0" if n % 3 else "\t" for n in range(count)),
        ]
        (tmp_path / "in" / f"{name}.csv").write_text("\r\n".join(lines))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = csv_files.read_locations(spark, tmp_path / "in")
    lines = read_lines(spark, {"locations": tmp_path / "in"})
    malformed_count = quarantine_malformed_lines(lines, tmp_path / "out").count()
    valid_count = spark.read.parquet(str(tmp_path / "out/locations")).count()
    assert result.count() == valid_count + malformed_count == 403
    result.explain()
    assert (
        "Exchange" not in capsys.readouterr().out and result.rdd.getNumPartitions() > 10
    )


def test_mart_job_counts_lines_with_unclosed_quotes(spark, tmp_path, caplog):
    # Synthetic records deliberately split across two lines, mixed with correctly quoted ones.
    users = ['u1,"two', 'lines",x', 'u2,"a \\" b"']
    rentals = ['r1,"u', "r2"]
    root = write_raw_files(tmp_path, {"users": users, "rental_transactions": rentals})
    paths = [root / RAW_PATHS[name] for name in ("rental_transactions", "users")]
    run = build_customer_marts(spark, *paths, tmp_path / "out")
    assert run.open_quotes == {"rental_transactions": 1, "users": 2}
    assert "2 lines of users leave a quote open" in caplog.text


def test_quarantine_reports_first_error_and_casts_valid_rows(spark, tmp_path):
    lines = [
        {
            "line_id": line_no,
            "line_no": line_no,
            "dataset": "locations",
            "line_text": text,
        }
        for line_no, text in enumerate(MALFORMED_LINES, start=1)
    ]
    quarantine_df = quarantine_malformed_lines(
        make_dataframe(spark, "upload_lines", lines), tmp_path
    )
    assert rows(quarantine_df, "line_id", "reason", "bad_column") == [
        (5, "too_few_fields", None),
        (6, "too_many_fields", None),
        (7, "bad_number", "location_id"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "locations"))) == [
        (None,) * 8,
        (7, 'Hall "B", east', " Quay ", None, "NS", 2134, 10.0, -71.0),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{n}" * (n % 7) for n in range(1, 300)],
        "b.csv": ["b1", "", "b3"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = read_lines(spark, {"users": tmp_path}).collect()
    assert sorted(
        (row.file_name[-5:], row.line_no, row.line_text) for row in result
    ) == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    assert len({row.line_id for row in result}) == len(result)


def test_each_validated_line_is_routed_to_exactly_one_output(
    spark, messy_tables, tmp_path
):
    for _ in range(2):
        quarantine_df = quarantine_malformed_lines(
            Tables(spark, messy_tables).upload_lines, tmp_path
        )
    counts = sql_rows(
        "SELECT dataset, count(*) AS n FROM upload_fields GROUP BY ALL", messy_tables
    )
    counts_by_dataset = {row["dataset"]: row["n"] for row in counts}
    for dataset, schema in schemas.DATASETS.items():
        valid_df = spark.read.parquet(str(tmp_path / dataset))
        malformed_df = quarantine_df.filter(quarantine_df.dataset == dataset)
        assert valid_df.schema == schema
        assert 0 < valid_df.count() == counts_by_dataset[dataset] - malformed_df.count()


def test_audit_reports_every_missing_file(spark, tmp_path):
    write_raw_files(
        tmp_path,
        {"rental_transactions": [], "locations": SAMPLE_CSV_LINES["locations"]},
    )
    assert rows(audit_inputs(spark, tmp_path)) == [
        ("locations", "raw-data/locations/locations.csv", True, 4, False),
        ("rental_transactions", RAW_PATHS["rental_transactions"], True, 0, False),
        ("users", "raw-data/users/users.csv", False, None, False),
        ("vehicles", "raw-data/vehicles/vehicles.csv", False, None, False),
    ]


def test_audit_treats_empty_file_as_present(spark, raw_root):
    (raw_root / RAW_PATHS["users"]).write_text("")
    result = rows(audit_inputs(spark, raw_root), "row_count", "valid")
    assert result == [(0, True), (4, True), (4, True), (8, True)]


def test_audit_propagates_storage_errors(spark):
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        audit_inputs(spark, "nowhere://uploads")


def test_write_mart_overwrites_with_or_without_trailing_slash(spark, tmp_path):
    first_path = write_mart(spark.range(5), str(tmp_path), "mart")
    second_path = write_mart(spark.range(2), f"{tmp_path}/", "mart")
    assert first_path == second_path == str(tmp_path / "mart")
    assert rows(spark.read.parquet(second_path)) == [(0,), (1,)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_exported_report_round_trips(spark, tmp_path, file_format):
    values = [(' a, "b" ', 0.1 + 0.2), ("two\nlines\\", None), (None, -1e300)]
    report = spark.createDataFrame(values, "name STRING, revenue DOUBLE")
    assert_results_equal(export_report(report, tmp_path, "report", file_format), report)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_multi_file_export_preserves_row_order(spark, tmp_path, file_format):
    report = spark.range(1, 600, numPartitions=12).selectExpr(
        "repeat('x', id) AS `order`", "id"
    )
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        assert_results_equal(
            export_report(report, tmp_path, "report", file_format), report, ordered=True
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_duplicate_column_names_get_numeric_suffixes(spark, tmp_path, file_format):
    report = spark.sql("SELECT 1 AS a, 2 AS A, 3 AS a_2, 4 AS a")
    exported_df = export_report(report, tmp_path, "report", file_format)
    assert exported_df.first().asDict() == {"a": 1, "A_3": 2, "a_2": 3, "a_4": 4}


def test_existing_mart_is_preserved_on_failure_and_backed_up_on_success(
    spark, tmp_path
):
    path = write_mart(spark.range(1), tmp_path, "mart")
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped on purpose')) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        write_mart(failing_df, tmp_path, "mart")
    assert rows(spark.read.parquet(path)) == [(0,)]

    write_mart(spark.range(5, 6), tmp_path, "mart")
    (backup_path,) = tmp_path.glob("_previous/mart-*")
    assert [rows(spark.read.parquet(str(p))) for p in (backup_path, path)] == [
        [(0,)],
        [(5,)],
    ]


@pytest.mark.parametrize("foreign", ["mart", "mart/users.csv", "mart/photos/one.png"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / foreign).write_text("kept")
    for write in (write_mart, export_report):
        with pytest.raises(FileExistsError):
            write(spark.range(1), tmp_path, "mart")
    assert (tmp_path / foreign).read_text() == "kept"


def test_write_replaces_partial_output_and_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "mart/_temporary/0").mkdir(parents=True)
    (tmp_path / "mart/part-00000.parquet").write_text("cut short")
    (tmp_path / "notes.txt").write_text("kept")
    assert rows(spark.read.parquet(write_mart(spark.range(1), tmp_path, "mart"))) == [
        (0,)
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_committed_version_is_never_rewritten(spark, tmp_path):
    schema = spark.range(1).schema
    assert VersionStore(spark, tmp_path, schema).write(0, spark.range(1))
    files = sorted(tmp_path.rglob("*"))
    assert not VersionStore(spark, tmp_path, schema).write(0, spark.range(5))
    assert sorted(tmp_path.rglob("*")) == files


def test_snapshot_store_expires_only_its_own_snapshots(spark, tmp_path):
    schema = spark.range(1).schema
    SnapshotStore(spark, tmp_path, schema).write(0, spark.range(1))
    snapshots = SnapshotStore(spark, tmp_path, schema)
    for version in range(1, SnapshotStore.KEPT + 3):
        snapshots.write(version, spark.range(version, version + 1))
    assert snapshots.committed() == [0, 3, 4, 5]
    assert rows(snapshots.latest()) == [(5,)]
