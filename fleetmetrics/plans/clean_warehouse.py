"""Build a clean warehouse for analysts: deduplicate, quarantine invalid rentals, reconcile marts.

The other jobs report on the rental log as is. This one atomically publishes a folder with the four
clean tables, the quarantined rentals and the four marts.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.times import parse_time
from fleetmetrics.operators.joins import salted_join
from fleetmetrics.operators.marts import REVENUE_COLUMNS
from fleetmetrics.operators.prepare import END, START, filter_not_null, prepare_rentals
from fleetmetrics.operators.skew import HOT_KEY_ROWS, hot_keys, sample_for_hot_keys
from fleetmetrics.plans.mart_jobs import store_marts
from fleetmetrics.quality.audits import reconcile_marts
from fleetmetrics.reports.fleet import current_vehicles
from fleetmetrics.schemas import DATASETS, RENTALS
from fleetmetrics.session import (
    checkpoint,
    discarding_work,
    run_concurrently,
    materialize_as_parquet,
)
from fleetmetrics.sources.sinks import replacing, write_mart
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.uploads import QUARANTINE_FOLDER

CLEAN = "clean"

_RENTALS = "rental_transactions"
# Temporary outcome for valid rows with hot ids, pending the duplicate check.
_UNDECIDED = "undecided"
# Outcome for an unmatched foreign key -> (rental column, referenced table, referenced column).
_FOREIGN_KEYS = {
    "unknown_user": ("user_id", "users", "user_id"),
    "unknown_vehicle": ("vehicle_id", "vehicles", "vehicle_id"),
    "unknown_station": ("pickup_location", "locations", "location_id"),
}


class ReconciliationError(RuntimeError):
    """A mart does not reconcile with the clean rentals, so nothing was published."""


def build_clean_warehouse(inputs: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Rebuild ``<output>/clean`` from the four raw datasets, keyed by name.

    Returns the written ``rentals`` count and ``total_revenue`` per ``month_start`` and ``outcome``.
    """
    spark = inputs[_RENTALS].sparkSession
    folders = [*DATASETS, QUARANTINE_FOLDER, *REVENUE_COLUMNS]
    with discarding_work(spark), replacing(
        spark, output, CLEAN, folders
    ) as staging_dir:

        def write_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            run_concurrently(
                spark,
                [
                    partial(write_mart, tables[name], staging_dir, name)
                    for name in tables
                ],
            )
            return {
                name: _read_back_table(df, staging_dir, name)
                for name, df in tables.items()
            }

        clean_tables = write_tables(
            {
                "vehicles": current_vehicles(inputs["vehicles"]).drop("listings"),
                "users": _deduplicate_by_key(inputs["users"], "user_id"),
                "locations": _deduplicate_by_key(inputs["locations"], "location_id"),
            }
        )
        classified = classify_rentals(inputs[_RENTALS], clean_tables)
        is_clean = F.col("outcome") == CLEAN
        rental_tables = write_tables(
            {
                _RENTALS: prepare_rentals(classified.filter(is_clean).drop("outcome")),
                QUARANTINE_FOLDER: classified.filter(~is_clean),
            }
        )
        clean_tables[_RENTALS] = rental_tables[_RENTALS]
        marts = store_marts(
            clean_tables, dict.fromkeys(REVENUE_COLUMNS, staging_dir)
        ).marts
        monthly_totals = checkpoint(
            _aggregate_monthly_outcomes(
                rental_tables[_RENTALS], rental_tables[QUARANTINE_FOLDER]
            )
        )
        reconciliation = reconcile_marts(
            monthly_totals.filter(is_clean), marts, counted_in="rentals"
        )
        if failed := reconciliation.filter("NOT balanced").collect():
            raise ReconciliationError(
                f"out of balance: {', '.join(row.mart for row in failed)}"
            )
    return monthly_totals.withColumnRenamed("total_amount", "total_revenue")


def classify_rentals(
    rentals: DataFrame, tables: Mapping[str, DataFrame], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Label each raw rental with the first matching ``outcome``, materialized by outcome.

    Row-level validation errors are ``missing_id``, ``bad_time`` (null or negative duration),
    ``missing_amount``, and a user, vehicle or pickup station missing from ``tables``. Among the
    valid rows, differing records that share an id are a ``conflict``, and exact duplicates after
    the first are a ``repeat``. The rest are ``clean``.

    One shuffle co-locates the rows of each id. Ids with about ``hot_rows`` rows or more stay
    distributed: their materialized rows are aggregated map-side, and the result is joined back.
    """
    keys = ["rental_id", *[key for key, _, _ in _FOREIGN_KEYS.values()]]
    sample, sample_min_rows = sample_for_hot_keys(rentals.select(keys), hot_rows)
    sample = materialize_as_parquet(sample, "sampled-keys")
    seconds = F.unix_seconds(parse_time(END)) - F.unix_seconds(parse_time(START))
    reject_reason = (
        F.when(F.col("rental_id").isNull(), "missing_id")
        .when(~(seconds >= 0).eqNullSafe(True), "bad_time")
        .when(F.col("total_amount").isNull(), "missing_amount")
    )
    validated = rentals
    for outcome, (key, table, column) in _FOREIGN_KEYS.items():
        dimension_keys = tables[table].select(
            F.col(column).alias(key), F.lit(True).alias(table)
        )
        validated = salted_join(
            validated, dimension_keys, key, log=sample, hot_rows=sample_min_rows
        )
        reject_reason = reject_reason.when(F.col(table).isNull(), outcome)
    row_id = F.monotonically_increasing_id().alias("row")
    validated = validated.select(*RENTALS.names, reject_reason.alias("fault"), row_id)

    hot_ids = hot_keys(sample, "rental_id", sample_min_rows)
    is_hot = F.col("rental_id").isin(hot_ids)
    is_duplicate = F.col("row") > F.col("first_row")
    dedup_outcome = (
        F.when(F.col("differ"), "conflict")
        .when(is_duplicate, "repeat")
        .otherwise(CLEAN)
    )
    classified = (
        _flag_duplicates(validated, is_hot)
        .withColumn(
            "outcome", F.coalesce("fault", F.when(is_hot, _UNDECIDED), dedup_outcome)
        )
        # Partitioning the write by outcome needs a sort anyway; this one also restores row order.
        .sortWithinPartitions("outcome", "row")
        .select(*RENTALS.names, F.when(is_hot, F.col("row")).alias("row"), "outcome")
    )
    classified = materialize_as_parquet(classified, "judged-rentals", "outcome")
    if hot_ids:
        is_undecided = F.col("outcome") == _UNDECIDED
        resolved = _flag_hot_key_duplicates(classified.filter(is_undecided)).withColumn(
            "outcome", dedup_outcome
        )
        classified = classified.filter(~is_undecided).union(
            resolved.select(classified.columns)
        )
    return classified.drop("row")


def _flag_duplicates(validated: DataFrame, is_hot: Column) -> DataFrame:
    """Add to each valid row its id's ``first_row``, and whether that id's rows ``differ``."""
    # Salt hot and null ids: their rows could overload one task and need not be co-located here.
    needs_salt = F.col("rental_id").isNull() | is_hot
    salt = F.when(needs_salt, F.hash(*RENTALS.names, F.spark_partition_id()))
    value_columns = [name for name in RENTALS.names if name != "rental_id"]
    id_window = Window.partitionBy("rental_id", "fault", "salt").orderBy(*value_columns)
    # Exact duplicates tie, so there is a conflict exactly when another row sorts before or after.
    has_conflict = (F.rank().over(id_window) > 1) | (F.cume_dist().over(id_window) < 1)
    duplicate_flags = {
        "first_row": F.min("row").over(id_window),
        "differ": has_conflict,
    }
    return validated.withColumn("salt", salt).withColumns(duplicate_flags).drop("salt")


def _flag_hot_key_duplicates(valid_rows: DataFrame) -> DataFrame:
    """Like ``_flag_duplicates``, but without shuffling all rows of an id to one task."""
    record = F.struct(*RENTALS.names)
    duplicate_flags = valid_rows.groupBy("rental_id").agg(
        F.min("row").alias("first_row"),
        (F.min(record) != F.max(record)).alias("differ"),
    )
    return salted_join(
        valid_rows, materialize_as_parquet(duplicate_flags, "hot-ids"), "rental_id"
    )


def _aggregate_monthly_outcomes(kept: DataFrame, rejected: DataFrame) -> DataFrame:
    return (
        kept.withColumn("outcome", F.lit(CLEAN))
        .unionByName(prepare_rentals(rejected))
        .groupBy(F.trunc("rental_date", "month").alias("month_start"), "outcome")
        .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("total_amount"))
    )


def _deduplicate_by_key(table: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key, taking the maximum row so the result is deterministic."""
    max_rows = (
        filter_not_null(table, key)
        .groupBy(key)
        .agg(F.max(F.struct(*table.columns)).alias("row"))
    )
    return max_rows.select("row.*")


def _read_back_table(rows: DataFrame, root: str, name: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(join_path(root, name))
