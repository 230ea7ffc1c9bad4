"""Incrementally maintain aggregates from a ``RentalTable``'s changes, without a full recompute.

A refresh writes its delta under the last table version it includes. That version is the only
progress state: a refresh applies exactly the later versions, so a repeated or interrupted refresh
neither skips nor double-counts a change.
"""

import operator
from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmetrics.functions.numbers import finite_or_null, zero_if_null
from fleetmetrics.functions.times import to_hours
from fleetmetrics.operators.marts import build_location_mart
from fleetmetrics.operators.prepare import duration_seconds, parse_rental_times
from fleetmetrics.plans.rental_table import RentalTable
from fleetmetrics.session import checkpoint
from fleetmetrics.sources.sinks import write_mart
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.versions import SnapshotStore, VersionStore

# Amounts are summed as decimals so that retractions leave no rounding error. A decimal cannot cover
# the range of a double, so each ``magnitude`` bucket is summed separately at its own scale.
# Magnitude 0 covers amounts from a thousandth to a billion.
_MAGNITUDE_BITS = 40
_FRACTION_BITS = 10
_LEAST_MAGNITUDE = -25
_AMOUNT_SUM_TYPES = {"priced": "bigint", "spent": "decimal(38, 18)"}
# Maximum number of stations in an IN filter, which lets the scan skip other stations' pages.
_NAMED_STATIONS = 1000


class IncrementalTotals(ABC):
    """Incremental sums per key over current rentals. Subclasses define a rental's contribution."""

    #: Column name -> SQL type for the grouping keys, and for the sums other than ``rentals``.
    keys: dict[str, str]
    sums: dict[str, str]
    #: Deltas are compacted into a new snapshot once their count exceeds this threshold.
    max_differences = 30

    def __init__(self, table: RentalTable, path: str):
        columns = {**self.keys, "rentals": "bigint", **self.sums}
        schema = StructType.fromDDL(
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        )
        self._table = table
        self._snapshots = SnapshotStore(table.spark, path, schema)
        self._differences = VersionStore(
            table.spark, join_path(path, "differences"), schema
        )

    @abstractmethod
    def contributions(self, changes: DataFrame) -> DataFrame:
        """Return ``change``, the keys and the values to sum, before the change sign is applied."""

    def refresh(self) -> None:
        """Update the stored totals to the table's latest version."""
        snapshot_versions, delta_versions = self._stored_versions()
        last_applied = max(snapshot_versions + delta_versions, default=-1)
        pending = [
            version for version in self._table.versions() if version > last_applied
        ]
        if pending:
            has_net_change = reduce(
                operator.or_, [F.col(name) != 0 for name in ("rentals", *self.sums)]
            )
            store = self._differences if snapshot_versions else self._snapshots
            store.write(
                pending[-1], self._advance(last_applied, pending).filter(has_net_change)
            )
        _, delta_versions = self._stored_versions()
        if len(delta_versions) > self.max_differences:
            self._snapshots.write(delta_versions[-1], self.sums_per_key())

    def sums_per_key(self) -> DataFrame:
        """Return the sums as of the last refresh, for each key that has rentals."""
        snapshot_versions, delta_versions = self._stored_versions()
        partial_sums = self._snapshots.read(snapshot_versions).unionByName(
            self._differences.read(delta_versions)
        )
        sum_aggs = [F.sum(name).alias(name) for name in ("rentals", *self.sums)]
        return (
            partial_sums.groupBy(*self.keys).agg(*sum_aggs).filter(F.col("rentals") > 0)
        )

    def superseded(self) -> list[str]:
        """Return the folders of older snapshots, which may be expired once their readers finish."""
        return self._snapshots.superseded()

    def _stored_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the delta versions written after it."""
        snapshot_versions = self._snapshots.committed()[-1:]
        later_versions = [
            v
            for v in self._table.versions()
            if snapshot_versions and v > snapshot_versions[0]
        ]
        return snapshot_versions, list(filter(self._differences.has, later_versions))

    def _advance(self, last_applied: int, pending: list[int]) -> DataFrame:
        """Compute the per-key delta of the ``pending`` versions relative to ``last_applied``."""
        return self._signed_sums(pending)

    def _signed_sums(self, versions: list[int], *besides: Column) -> DataFrame:
        change = F.col("change")
        signed = {
            n: F.when(change > 0, F.col(n)).otherwise(-F.col(n)) for n in self.sums
        }
        sum_aggs = [
            F.sum(value).alias(name)
            for name, value in {"rentals": change, **signed}.items()
        ]
        contributions = self.contributions(self._table.changes(versions))
        return contributions.groupBy(*self.keys).agg(*sum_aggs, *besides)


class UserTotals(IncrementalTotals):
    """Rental count, spend and hours per user id. A refresh writes only the affected users."""

    keys = {"user_id": "string", "magnitude": "int"}
    sums = {**_AMOUNT_SUM_TYPES, "timed": "bigint", "seconds": "bigint"}

    def contributions(self, changes: DataFrame) -> DataFrame:
        seconds = duration_seconds()
        duration_columns = {
            "timed": seconds.isNotNull().cast("int"),
            "seconds": seconds,
        }
        return parse_rental_times(changes).withColumns(
            {**_amount_columns(), **duration_columns}
        )

    def read(self) -> DataFrame:
        """Return one row per user. Spend is null without amounts, and hours without durations."""
        return (
            self.sums_per_key()
            .groupBy("user_id")
            .agg(
                F.sum("rentals").alias("user_total_transactions"),
                _total_spent().alias("user_total_spent"),
                F.when(F.sum("timed") > 0, to_hours(F.sum("seconds"))).alias(
                    "user_total_hours"
                ),
            )
        )


class StationTotals(IncrementalTotals):
    """Aggregate state for the station mart, with support for retracting rentals.

    Sums are stored per station and vehicle, which also shows when a vehicle has no rentals left at
    a station. Min and max are not invertible, so they are stored per station and recomputed only
    for stations whose minimum or maximum was retracted.
    """

    keys = {"pickup_location": "bigint", "vehicle_id": "string", "magnitude": "int"}
    sums = _AMOUNT_SUM_TYPES

    def __init__(self, table: RentalTable, path: str):
        super().__init__(table, path)
        schema = StructType.fromDDL(
            "pickup_location bigint, largest double, smallest double"
        )
        self._extremes = SnapshotStore(table.spark, join_path(path, "extremes"), schema)

    def contributions(self, changes: DataFrame) -> DataFrame:
        return changes.withColumns(_amount_columns())

    def read(self) -> DataFrame:
        """Return one row per station, for ``fleetmetrics.operators.marts.build_location_mart``."""
        snapshot_versions, delta_versions = self._stored_versions()
        extremes = self._extremes.read((snapshot_versions + delta_versions)[-1:])
        return (
            self.sums_per_key()
            .unionByName(extremes, allowMissingColumns=True)
            .groupBy("pickup_location")
            .agg(
                F.sum("rentals").alias("rentals"),
                F.sum("priced").alias("priced_rentals"),
                _total_spent().alias("revenue"),
                *_min_max_aggregates("largest", "smallest"),
                F.count_distinct("vehicle_id").alias("unique_vehicles"),
            )
            .filter(F.col("rentals") > 0)
        )

    def _advance(self, last_applied: int, pending: list[int]) -> DataFrame:
        """Compute the delta and write the new min/max, visible only once the sums are committed."""
        added, retracted = (
            F.when(F.col("change") == sign, F.col("total_amount")) for sign in (1, -1)
        )
        retracted_range = [
            F.max(retracted).alias("largest_taken"),
            F.min(retracted).alias("smallest_taken"),
        ]
        deltas = checkpoint(
            self._signed_sums(
                pending, *_min_max_aggregates(added, added), *retracted_range
            )
        )
        previous_extremes = self._extremes.read(
            [last_applied] if last_applied >= 0 else []
        )
        self._extremes.write(pending[-1], self._new_extremes(previous_extremes, deltas))
        return deltas

    def _new_extremes(self, before: DataFrame, deltas: DataFrame) -> DataFrame:
        is_max_retracted = F.max("largest_taken") >= F.max("largest")
        is_stale = (
            is_max_retracted | (F.min("smallest_taken") <= F.min("smallest"))
        ).eqNullSafe(True)
        merged_extremes = checkpoint(
            deltas.unionByName(before, allowMissingColumns=True)
            .groupBy("pickup_location")
            .agg(*_min_max_aggregates("largest", "smallest"), is_stale.alias("is_lost"))
        )
        station = F.col("pickup_location")
        stale_stations = merged_extremes.filter("is_lost").select(station.alias("lost"))
        stale_ids = [row["lost"] for row in stale_stations.take(_NAMED_STATIONS + 1)]
        if not stale_ids:
            return merged_extremes
        if len(stale_ids) > _NAMED_STATIONS:
            rentals = self._table.read().join(
                stale_stations, station.eqNullSafe(F.col("lost")), "left_semi"
            )
        else:
            id_filter = station.isin(
                [station_id for station_id in stale_ids if station_id is not None]
            )
            rentals = self._table.read().filter(
                id_filter | (station.isNull() & F.lit(None in stale_ids))
            )
        recomputed = rentals.groupBy(station).agg(
            *_min_max_aggregates("total_amount", "total_amount")
        )
        return (
            merged_extremes.filter("NOT is_lost")
            .drop("is_lost")
            .unionByName(recomputed)
        )


def update_location_mart(table: RentalTable, locations: DataFrame, output: str) -> str:
    """Incrementally refresh ``<output>/location_metrics`` from ``table``, and return its path.

    Call this after the initial load and after each merge. The result matches a full rebuild from
    the current rentals, but only changes are aggregated. State is stored in ``station_totals``.
    """
    totals = StationTotals(table, join_path(output, "station_totals"))
    totals.refresh()
    return write_mart(
        build_location_mart(totals.read(), locations), output, "location_metrics"
    )


def _amount_columns() -> dict[str, Column]:
    """Return a rental's ``magnitude`` and its contribution to each sum in ``_AMOUNT_SUM_TYPES``."""
    amount = finite_or_null("total_amount")
    magnitude = zero_if_null(
        F.floor((F.log2(F.abs(amount)) + _FRACTION_BITS) / _MAGNITUDE_BITS)
    )
    magnitude = F.greatest(magnitude, F.lit(_LEAST_MAGNITUDE)).cast("int")
    return {
        "magnitude": magnitude,
        "priced": amount.isNotNull().cast("int"),
        "spent": (amount / _magnitude_scale(magnitude)).cast(
            _AMOUNT_SUM_TYPES["spent"]
        ),
    }


def _magnitude_scale(magnitude: Column) -> Column:
    return F.pow(2.0, magnitude * _MAGNITUDE_BITS)


def _total_spent() -> Column:
    """Sum the amounts across all magnitude buckets; null if there are no amounts."""
    spent = F.col("spent").cast("double") * _magnitude_scale(F.col("magnitude"))
    return F.sum(F.when(F.col("priced") > 0, spent))


def _min_max_aggregates(
    max_column: Column | str, min_column: Column | str
) -> list[Column]:
    return [F.max(max_column).alias("largest"), F.min(min_column).alias("smallest")]
