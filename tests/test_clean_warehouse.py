from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetmetrics.plans import clean_warehouse
from fleetmetrics.plans.clean_warehouse import (
    ReconciliationError,
    build_clean_warehouse,
    classify_rentals,
)
from fleetmetrics.schemas import DATASETS, RENTALS
from fleetmetrics.session import overriding
from fleetmetrics.sources.tables import Tables
from tests.comparison import rows
from tests.made_up import make_dataframe, make_rental
from tests.test_skew import (
    PLAIN_SHUFFLE_SETTINGS,
    make_skewed_dataframe,
    max_task_share,
)

PRIMARY_KEYS = {
    "rental_transactions": "rental_id",
    "vehicles": "vehicle_id",
    "locations": "location_id",
    "users": "user_id",
}
# Synthetic rental with no data quality issues.
VALID_RENTAL = make_rental(
    "2024-01-01", "2024-01-02", 5.0, user_id="u", vehicle_id="v", pickup_location=1
)


@pytest.fixture
def listed(spark) -> dict:
    ids = {"users": "u", "vehicles": "v", "locations": 1}
    return {
        name: make_dataframe(spark, name, [{PRIMARY_KEYS[name]: value}])
        for name, value in ids.items()
    }


def test_warehouse_is_published_only_if_reconciliation_passes(
    spark, messy_tables, tmp_path, monkeypatch
):
    inputs = {name: Tables(spark, messy_tables).read(name) for name in DATASETS}
    rentals_df = inputs["rental_transactions"]

    def read_published(name: str):
        return spark.read.parquet(str(tmp_path / "clean" / name))

    for _ in range(2):
        build_clean_warehouse(inputs, tmp_path)
    for name, key in PRIMARY_KEYS.items():
        assert (
            0
            < read_published(name).count()
            == read_published(name).agg(F.count_distinct(key)).first()[0]
        )
    assert (
        read_published("rental_transactions").count()
        + read_published("quarantine").count()
        == rentals_df.count()
    )
    assert (
        read_published("quarantine")
        .select(RENTALS.names)
        .exceptAll(rentals_df)
        .isEmpty()
    )

    files_before = sorted(tmp_path.rglob("*"))
    original_store_marts = clean_warehouse.store_marts

    def store_with_duplicate_locations(tables, roots):
        duplicated_df = tables["locations"].union(tables["locations"])
        return original_store_marts({**tables, "locations": duplicated_df}, roots)

    monkeypatch.setattr(clean_warehouse, "store_marts", store_with_duplicate_locations)
    with pytest.raises(ReconciliationError, match="location_metrics"):
        build_clean_warehouse(inputs, tmp_path)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_avoids_redundant_rental_scans(spark, messy_tables, tmp_path, scans):
    inputs = {name: Tables(spark, messy_tables).read(name) for name in DATASETS}
    build_clean_warehouse(inputs, tmp_path).collect()
    # Raw rentals are scanned for hot keys and classification; clean rentals for marts and months.
    assert scans["rental_transactions.parquet"] == 2
    assert scans["rental_transactions"] == 2
    assert scans["checked-rentals"] == 0


@pytest.mark.parametrize(
    "hot_rows", [1, 3, 50], ids=["all hot", "some hot", "none hot"]
)
def test_classifies_duplicate_and_null_ids(spark, listed, hot_rows):
    cases = [
        ("single", {}, ["clean"]),
        ("copied", {}, ["clean", "repeat", "repeat"]),
        ("", {}, ["clean", "repeat"]),
        (None, {}, ["missing_id", "missing_id"]),
        ("changed", {}, ["conflict", "conflict"]),
        ("changed", {"total_amount": 6.0}, ["conflict"]),
        ("changed", {"total_amount": 7.0}, ["conflict", "conflict"]),
        ("filled in", {}, ["conflict"]),
        ("filled in", {"dropoff_location": 2}, ["conflict"]),
        ("zero", {"total_amount": 0.0}, ["clean"]),
        ("zero", {"total_amount": -0.0}, ["repeat"]),
        ("mended", {}, ["clean"]),
        ("mended", {"user_id": None}, ["unknown_user", "unknown_user"]),
        ("mended", {"rental_end_time": ""}, ["bad_time"]),
    ]
    records = [
        {**VALID_RENTAL, "rental_id": key, **overrides}
        for key, overrides, outcomes in cases
        for _ in outcomes
    ]
    classified_df = classify_rentals(
        make_dataframe(spark, "rental_transactions", records), listed, hot_rows
    )
    expected = [(key, outcome) for key, _, outcomes in cases for outcome in outcomes]
    assert Counter(rows(classified_df, "rental_id", "outcome")) == Counter(expected)


def test_hot_key_does_not_materialize_extra_copy_of_rentals(spark, listed, scans):
    rentals_df = make_dataframe(
        spark, "rental_transactions", [{**VALID_RENTAL, "rental_id": "hot"}] * 3
    )
    outcomes = rows(classify_rentals(rentals_df, listed, hot_rows=3), "outcome")
    assert outcomes == [("clean",), ("repeat",), ("repeat",)]
    assert set(scans) == {"sampled-keys", "judged-rentals", "hot-ids"}


def test_publishing_small_input_preserves_row_order(spark, listed, tmp_path):
    ids = ["r3", "r1", "r2", "r3"]
    rentals_df = make_dataframe(
        spark,
        "rental_transactions",
        [{**VALID_RENTAL, "rental_id": key} for key in ids],
    )
    build_clean_warehouse(
        {**listed, "rental_transactions": rentals_df.coalesce(1)}, tmp_path
    )
    published_df = spark.read.parquet(str(tmp_path / "clean/rental_transactions"))
    assert [row.rental_id for row in published_df.collect()] == ids[:3]


def test_hot_and_null_keys_are_distributed_across_tasks(spark, listed):
    non_key_columns = [
        F.lit(VALID_RENTAL.get(f.name)).cast(f.dataType).alias(f.name)
        for f in RENTALS[1:]
    ]
    rentals_df = make_skewed_dataframe(spark, "id").select(
        F.col("id").cast("string").alias("rental_id"), *non_key_columns
    )
    with overriding(spark, PLAIN_SHUFFLE_SETTINGS):
        classified_df = classify_rentals(rentals_df, listed).localCheckpoint()
        assert max_task_share(classified_df) < 1 / 4
    counts = rows(classified_df.groupBy("outcome").count())
    assert counts == [("clean", 40_001), ("missing_id", 40_000), ("repeat", 39_999)]
