import random
import re

import pytest

from fleetmetrics.operators.marts import (
    build_location_mart,
    location_metrics,
    user_totals,
)
from fleetmetrics.plain_sql import plain_sql
from fleetmetrics.plans import incremental, queries
from fleetmetrics.plans.incremental import (
    StationTotals,
    UserTotals,
    update_location_mart,
)
from fleetmetrics.plans.rental_table import RentalTable, split_by_arrival
from fleetmetrics.session import overriding
from fleetmetrics.sources.tables import Tables
from tests.comparison import assert_results_equal, rows, run_sql
from tests.made_up import make_delivery, make_dataframe, make_rental

# Simulate a crash just before commit: all data files are written, but the _SUCCESS marker is not.
NO_SUCCESS_MARKER_SETTINGS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@pytest.fixture
def table(spark, tmp_path) -> RentalTable:
    records = [
        make_rental(
            amount=10.0,
            rental_id="r1",
            pickup_location=1,
            vehicle_id="v1",
            user_id="u1",
        ),
        make_rental(
            amount=1e18,
            rental_id="r1",
            pickup_location=2,
            vehicle_id="v1",
            user_id="u2",
        ),
        make_rental(
            amount=0.1, rental_id=None, pickup_location=2, vehicle_id="v2", user_id="u2"
        ),
    ]
    table = RentalTable(spark, tmp_path / "rentals")
    table.load(make_dataframe(spark, "rental_transactions", records))
    return table


def merge(table: RentalTable, *deliveries: dict) -> bool:
    return table.merge(
        make_dataframe(table.spark, "rental_deliveries", list(deliveries))
    )


def read_current_rows(table: RentalTable) -> list[tuple]:
    return rows(table.read(), "rental_id", "total_amount", "delivery_id")


def test_upsert_replaces_all_matching_rows_even_with_null_values(table):
    assert merge(table, make_delivery(7, 0, "r1", None), make_delivery(8, 0, "r2", 5.0))
    assert read_current_rows(table) == [
        (None, 0.1, None),
        ("r1", None, 7),
        ("r2", 5.0, 8),
    ]


def test_older_delivery_never_overwrites_newer_one(table):
    merge(table, make_delivery(5, 3, "r1", 1.0))
    assert not merge(
        table, make_delivery(9, 2, "r1", 2.0), make_delivery(4, 3, "r1", 3.0)
    )
    assert merge(table, make_delivery(6, 3, "r1", 4.0))
    assert read_current_rows(table) == [(None, 0.1, None), ("r1", 4.0, 6)]


def test_merge_is_idempotent(table):
    batch = [make_delivery(1, 0, "r1", 1.0), make_delivery(2, 0, None, 2.0)]
    assert merge(table, *batch)
    assert not merge(table, *batch)
    assert table.versions() == [0, 1]
    assert rows(table.set_aside(), "delivery_id", "total_amount") == [(2, 2.0)]


def test_interrupted_merge_preserves_data_and_can_be_retried(spark, table):
    before = read_current_rows(table)
    with overriding(spark, NO_SUCCESS_MARKER_SETTINGS), pytest.raises(RuntimeError):
        merge(table, make_delivery(1, 0, "r1", 1.0))
    assert read_current_rows(table) == before

    merge(table, make_delivery(1, 0, "r1", 1.0))
    assert read_current_rows(table) == [(None, 0.1, None), ("r1", 1.0, 1)]


def test_load_raises_if_table_already_exists(spark, table):
    with pytest.raises(FileExistsError):
        table.load(make_dataframe(spark, "rental_transactions", []))


def small_bucket_size(rentals) -> int:
    """Return a bucket size small enough to spread ``rentals`` across several buckets."""
    return rentals.count() // rentals.sparkSession.sparkContext.defaultParallelism


@pytest.mark.parametrize("bucketed", [False, True])
def test_merge_result_is_independent_of_batch_split_and_order(
    spark, messy_tables, tmp_path, bucketed
):
    tables = Tables(spark, messy_tables)
    bucketed_options = {
        "rows_per_bucket": small_bucket_size(tables.rentals),
        "settle_every": 2,
    }
    table = RentalTable(
        spark, tmp_path / "Jo's rentals", **(bucketed_options if bucketed else {})
    )
    table.load(tables.rentals)
    batches = tables.deliveries.randomSplit([1.0, 1.0], seed=3)
    batches += random.Random(3).sample(split_by_arrival(tables.deliveries, 3), 1)
    for batch in reversed(batches):
        table.merge(batch)
        mart_path = update_location_mart(table, tables.locations, tmp_path / "marts")
        assert_results_equal(
            spark.read.parquet(mart_path),
            location_metrics(table.read(), tables.locations),
        )
    assert_results_equal(
        table.read(), run_sql(plain_sql(queries.upsert_rentals), messy_tables)
    )


def test_replaced_rentals_are_retracted_from_location_mart(spark, table, tmp_path):
    locations = make_dataframe(
        spark, "locations", [{"location_id": 2, "location_name": "Harbour"}]
    )
    update_location_mart(table, locations, tmp_path / "marts")
    merge(table, make_delivery(1, 0, "r1", 4.0, pickup_location=3))

    with overriding(spark, NO_SUCCESS_MARKER_SETTINGS), pytest.raises(RuntimeError):
        update_location_mart(table, locations, tmp_path / "marts")
    for _ in range(2):
        mart_path = update_location_mart(table, locations, tmp_path / "marts")
        assert rows(spark.read.parquet(mart_path)) == [
            (2, "Harbour", 0.1, 1, 0.1, 0.1, 0.1, 1),
            (3, None, 4.0, 1, 4.0, 4.0, 4.0, 0),
        ]


def test_totals_refresh_applies_multiple_pending_merges(table, tmp_path):
    totals = UserTotals(table, tmp_path / "totals")
    totals.max_differences = 0
    totals.refresh()
    merge(
        table,
        make_delivery(
            1, 0, "r1", 4.0, user_id="u3", start="2024-01-01", end="2024-01-02"
        ),
    )
    merge(table, make_delivery(2, 1, "r1", None, user_id="u3"))
    totals.refresh()

    assert rows(totals.read()) == [("u2", 1, 0.1, None), ("u3", 1, None, None)]
    assert_results_equal(
        totals.read(), user_totals(table.read()).select(totals.read().columns)
    )
    (initial_snapshot,) = tmp_path.glob("totals/version-0-*")
    assert totals.superseded() == [f"file:{initial_snapshot}"]


def test_bucketed_rentals_are_joined_without_a_shuffle(
    spark, messy_tables, tmp_path, capsys
):
    tables = Tables(spark, messy_tables)
    catalog_before = spark.catalog.listTables()
    table = RentalTable(
        spark, tmp_path, rows_per_bucket=small_bucket_size(tables.rentals)
    )
    table.load(tables.rentals)
    table.merge(tables.deliveries)

    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for result in (table.read(), table.changes([1])):
            result.explain()
            plan = capsys.readouterr().out
            assert re.search(
                r"SortMergeJoin.*\n.*Sort.*\n(.*Filter.*\n)?.*Bucketed: true", plan
            )
    # Null IDs and the hot key (a third of all rows) are stored outside the buckets.
    unbucketed_df = spark.read.parquet(str(tmp_path / "log/*/rows/crowded=true"))
    assert set(rows(unbucketed_df, "rental_id")) >= {(None,), ("r0",)}
    assert spark.catalog.listTables() == catalog_before


def test_interrupted_load_can_be_retried_with_different_data(
    spark, messy_tables, tmp_path
):
    rentals = Tables(spark, messy_tables).rentals
    table = RentalTable(spark, tmp_path, rows_per_bucket=small_bucket_size(rentals))
    with overriding(spark, NO_SUCCESS_MARKER_SETTINGS), pytest.raises(RuntimeError):
        table.load(rentals)
    assert read_current_rows(table) == []

    table.load(
        make_dataframe(
            spark, "rental_transactions", [make_rental(amount=1.0, rental_id="r1")]
        )
    )
    assert read_current_rows(table) == [("r1", 1.0, None)]


def test_compacted_deliveries_are_overwritten_only_by_newer_ones(spark, tmp_path):
    table = RentalTable(spark, tmp_path, rows_per_bucket=2, settle_every=2)
    delivery_ids = range(10, 10 + 2 * spark.sparkContext.defaultParallelism)
    merge(
        table,
        *[
            make_delivery(delivery_id, 0, f"s{delivery_id}")
            for delivery_id in delivery_ids
        ],
    )
    merge(table, make_delivery(1, 5, "r1", 1.0), make_delivery(2, 5, "r2", 2.0))
    assert list(tmp_path.glob("settled-2/*/rows/crowded=false/*.parquet"))

    assert not merge(
        table, make_delivery(3, 4, "r1", 3.0), make_delivery(2, 5, "r2", 2.0)
    )
    assert merge(table, make_delivery(4, 6, "r2", 4.0))
    reopened = RentalTable(spark, tmp_path)
    assert rows(reopened.changes([3]), "total_amount", "change") == [
        (2.0, -1),
        (4.0, 1),
    ]
    unchanged_rows = sorted(
        (f"s{delivery_id}", None, delivery_id) for delivery_id in delivery_ids
    )
    assert read_current_rows(table) == [("r1", 1.0, 1), ("r2", 4.0, 4), *unchanged_rows]

    merge(table, make_delivery(5, 7, "r1", 5.0))
    assert (tmp_path / "settled-4").exists()
    assert read_current_rows(table) == [("r1", 5.0, 5), ("r2", 4.0, 4), *unchanged_rows]


@pytest.mark.parametrize(
    "broadcast_limit", ["10MB", "-1"], ids=["few changes", "many changes"]
)
def test_station_snapshot_is_rewritten_only_past_delta_limit(
    spark, table, tmp_path, broadcast_limit
):
    locations = make_dataframe(spark, "locations", [])
    totals = StationTotals(table, tmp_path / "totals")
    totals.max_differences = 2
    totals.refresh()
    for batch_id in range(4):
        merge(
            table,
            make_delivery(
                batch_id,
                batch_id,
                "r1",
                5.0,
                pickup_location=batch_id % 3,
                vehicle_id="v2",
            ),
        )
        expected = location_metrics(table.read(), locations).toArrow()
        with overriding(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            totals.refresh()
            assert_results_equal(
                build_location_mart(totals.read(), locations), expected
            )

    snapshots = (tmp_path / "totals").glob("version-*")
    assert sorted(path.name.split("-")[1] for path in snapshots) == ["0", "3"]


@pytest.mark.parametrize("named_stations", [1000, 0], ids=["by filter", "by join"])
def test_min_and_max_are_recomputed_after_retraction(
    spark, tmp_path, monkeypatch, named_stations
):
    monkeypatch.setattr(incremental, "_NAMED_STATIONS", named_stations)
    table = RentalTable(spark, tmp_path / "rentals")
    totals_path = tmp_path / "totals"
    records = [
        make_rental(
            amount=float(amount),
            rental_id=f"{station}-{amount}",
            pickup_location=station,
        )
        for station in (None, 1, 2)
        for amount in (1, 5, 9)
    ]
    table.load(make_dataframe(spark, "rental_transactions", records))
    StationTotals(table, totals_path).refresh()
    for batch_id, ids in enumerate([["None-9", "1-1", "2-5"], ["1-1"]]):
        updates = [
            make_delivery(10 * batch_id + n, batch_id, rental_id, 70.0 - batch_id)
            for n, rental_id in enumerate(ids)
        ]
        merge(
            table,
            *[{**update, "pickup_location": 3 + n} for n, update in enumerate(updates)],
        )
    StationTotals(table, totals_path).refresh()
    actual = rows(
        StationTotals(table, totals_path).read(),
        "pickup_location",
        "smallest",
        "largest",
    )
    assert actual == [(None, 1, 5), (1, 5, 9), (2, 1, 9), (3, 69, 70), (5, 70, 70)]


def test_station_state_does_not_grow_with_distinct_amounts(spark, tmp_path):
    table = RentalTable(spark, tmp_path / "rentals")
    records = [
        make_rental(amount=n / 7, pickup_location=1, vehicle_id=f"v{n % 2}")
        for n in range(500)
    ]
    table.load(make_dataframe(spark, "rental_transactions", records))
    StationTotals(table, tmp_path / "totals").refresh()
    assert spark.read.parquet(str(tmp_path / "totals/version-0-*")).count() == 2


def test_extreme_amounts_are_summed_and_retracted_for_affected_user_only(
    spark, tmp_path
):
    table = RentalTable(spark, tmp_path / "rentals")
    totals = UserTotals(table, tmp_path / "totals")
    amounts = [1e300, 1e27, 5.0, 1e-200]
    other_deliveries = [
        make_delivery(10 + n, 0, f"other {n}", 1.0, user_id=f"u{n}") for n in range(50)
    ]
    merge(
        table,
        *other_deliveries,
        *[make_delivery(n, 0, f"r{n}", x, user_id="a") for n, x in enumerate(amounts)],
    )
    for n, max_amount in enumerate(amounts):
        totals.refresh()
        (total_spent,) = (
            totals.read().filter("user_id = 'a'").select("user_total_spent").first()
        )
        assert total_spent == pytest.approx(max_amount, rel=1e-14, abs=0)
        merge(table, make_delivery(100 + n, 1, f"r{n}", 0.0, user_id="a"))
    deltas_df = spark.read.parquet(str(tmp_path / "totals/differences/*"))
    assert set(rows(deltas_df, "user_id")) == {("a",)}


def test_versions_before_last_compaction_are_not_read(spark, table):
    table.settle_every = 2
    merge(table, make_delivery(1, 0, "r1", 1.0), make_delivery(2, 0, None, 2.0))
    merge(table, make_delivery(3, 1, "r2", 3.0))
    assert not merge(table, make_delivery(2, 0, None, 2.0))
    assert read_current_rows(table) == [
        (None, 0.1, None),
        ("r1", 1.0, 1),
        ("r2", 3.0, 3),
    ]
    assert rows(table.set_aside(), "delivery_id") == [(2,)]
    input_files = table.read().inputFiles() + table.set_aside().inputFiles()
    assert not [path for path in input_files if "/version-" in path]
