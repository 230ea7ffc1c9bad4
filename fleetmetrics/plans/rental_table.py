"""Merge-on-read rental table that upserts deliveries of new, late and corrected rentals.

A nightly batch touches rows throughout the log, so rewriting the affected files would rewrite the
whole table. A merge therefore never reads the log. The table directory contains:

- ``log``: the initial load of rentals, bucketed by rental id.
- ``version-<n>-*``: the deliveries applied by one merge, and the earlier ones that they replaced.
  ``fleetmetrics.plans.incremental`` updates aggregates from these change records.
- ``settled-<n>``: a snapshot of the latest delivery per rental as of that version, bucketed by
  rental id, plus the quarantined deliveries. It is written by periodic compaction, so that merges
  and reads can skip the earlier versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from fleetmetrics.operators.prepare import filter_not_null
from fleetmetrics.schemas import DELIVERIES, RENTALS
from fleetmetrics.session import checkpoint
from fleetmetrics.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.versions import VersionStore

# Change type of a stored row, which is also its weight in aggregates.
ADDED, REPLACED, SET_ASIDE = 1, -1, 0

# ``is_first`` marks the first delivery of a rental id, which also replaces its rows in the log.
_CHANGES_SCHEMA = (
    StructType([*DELIVERIES])
    .add("change", IntegerType())
    .add("is_first", BooleanType())
)
_LOG_VERSION = 0
# The bucket key, then the sort key within each bucket.
_LAYOUT_COLUMNS = ("rental_id", "pickup_location")


class RentalTable:
    """Versioned rental table at ``path``. A new table is empty until its first load or merge.

    The two keyword options affect only the storage layout, never the table's contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        settle_every: int = 30,
    ):
        self.spark = spark
        self.path = str(path)
        self.rows_per_bucket = rows_per_bucket
        self.settle_every = settle_every
        self._log = BucketedTable(
            spark, join_path(path, "log"), RENTALS, *_LAYOUT_COLUMNS
        )
        self._merges = VersionStore(spark, path, _CHANGES_SCHEMA)
        self._known_merges = self._merges.committed()

    def versions(self) -> list[int]:
        """List the versions: 0 for the log, if loaded, and one per merge that wrote changes."""
        merges = self._merge_numbers()
        return [_LOG_VERSION, *merges] if self._log.exists() else merges

    def load(self, rentals: DataFrame) -> None:
        """Initialize the table from the raw rental log, including duplicate rows and null ids."""
        if self.versions():
            raise FileExistsError(f"{self.path} already holds rentals")
        self._log.write(rentals, self.rows_per_bucket)

    def read(self) -> DataFrame:
        """Return the current rentals with their ``delivery_id``, which is null for log rows."""
        merges = self._merge_numbers()
        latest = self._newest(merges).select(*RENTALS.names, "delivery_id")
        if not self._log.exists():
            return latest
        snapshot, recent = self._history(merges)
        delivered_ids = self._first_delivered(recent)
        if snapshot:
            delivered_ids = delivered_ids.union(snapshot.read().select("rental_id"))
        unchanged = self._log.join(delivered_ids, "left_anti")
        return latest.unionByName(unchanged, allowMissingColumns=True)

    def changes(self, versions: list[int]) -> DataFrame:
        """Return the change feed for ``versions``: ``change`` is 1 if added and -1 if replaced."""
        merges = [version for version in versions if version != _LOG_VERSION]
        merge_changes = self._merges.read(merges).filter(F.col("change") != SET_ASIDE)
        changes = merge_changes.select(*RENTALS.names, "change")
        if _LOG_VERSION in versions:
            changes = changes.unionByName(
                self._log.read().withColumn("change", F.lit(ADDED))
            )
        if merges and self._log.exists():
            replaced = self._log.join(self._first_delivered(merges), "left_semi")
            changes = changes.unionByName(
                replaced.withColumn("change", F.lit(REPLACED))
            )
        return changes

    def set_aside(self) -> DataFrame:
        """Return the deliveries that were quarantined because their rental id is null."""
        snapshot, recent = self._history(self._merge_numbers())
        quarantined = self._merged(recent, SET_ASIDE).select(DELIVERIES.names)
        return (
            quarantined.unionByName(snapshot.without_key()) if snapshot else quarantined
        )

    def merge(self, deliveries: DataFrame) -> bool:
        """Upsert the latest delivery for each rental id, replacing all stored rows with that id.

        Deliveries are ordered by ``delivered_at``, then ``delivery_id``, across this batch and all
        earlier ones. Merges are therefore idempotent, order-independent and safe to retry. Each
        record must have a unique ``delivery_id``. Returns whether any changes were written.
        """
        merges = self._merge_numbers()
        valid = filter_not_null(deliveries, "rental_id")
        quarantined = (
            deliveries.filter(F.col("rental_id").isNull())
            .dropDuplicates()
            .join(self.set_aside(), "delivery_id", "left_anti")
            .withColumn("change", F.lit(SET_ASIDE))
        )
        upserts = _compute_upsert_changes(self._rivals(merges, valid), valid)
        changes = checkpoint(upserts.unionByName(quarantined, allowMissingColumns=True))
        if changes.isEmpty():
            return False
        merges.append(max(merges, default=_LOG_VERSION) + 1)
        self._merges.write(merges[-1], changes)
        _, recent = self._history(merges)
        if len(recent) >= self.settle_every:
            compacted = self._newest(merges).unionByName(self.set_aside())
            self._settled(merges[-1]).write(compacted, self.rows_per_bucket)
        return True

    def _merge_numbers(self) -> list[int]:
        """Return the merge versions listed when the table was opened, plus any committed since."""
        last = max(self._known_merges, default=_LOG_VERSION)
        self._known_merges += self._merges.consecutive(last + 1)
        return list(self._known_merges)

    def _settled(self, version: int) -> BucketedTable:
        snapshot_path = join_path(self.path, f"settled-{version}")
        return BucketedTable(self.spark, snapshot_path, DELIVERIES, *_LAYOUT_COLUMNS)

    def _history(self, merges: list[int]) -> tuple[BucketedTable | None, list[int]]:
        """Return the latest compacted snapshot, if any, and the merge versions after it."""
        for count in range(len(merges), 0, -1):
            snapshot = self._settled(merges[count - 1])
            if snapshot.exists():
                return snapshot, merges[count:]
        return None, merges

    def _merged(self, merges: list[int], change_type: int) -> DataFrame:
        """Read the rows of the given change type written by ``merges``."""
        return (
            self._merges.read(merges)
            .filter(F.col("change") == change_type)
            .drop("change")
        )

    def _rivals(self, merges: list[int], deliveries: DataFrame) -> DataFrame:
        """Return stored deliveries matching the batch's rental ids, including the latest per id."""
        ids = deliveries.select("rental_id").distinct()
        snapshot, recent = self._history(merges)
        matched = (
            self._merged(recent, ADDED)
            .drop("is_first")
            .join(ids, "rental_id", "left_semi")
        )
        return (
            matched.unionByName(snapshot.join(ids, "left_semi"))
            if snapshot
            else matched
        )

    def _newest(self, merges: list[int]) -> DataFrame:
        """Return the latest delivery for each rental id."""
        snapshot, recent = self._history(merges)
        added = self._merged(recent, ADDED)
        replaced = self._merged(recent, REPLACED)
        latest = added.drop("is_first").join(replaced, "delivery_id", "left_anti")
        if not snapshot:
            return latest
        updated_ids = replaced.select("rental_id").distinct()
        return latest.unionByName(
            filter_not_null(snapshot.join(updated_ids, "left_anti"), "rental_id")
        )

    def _first_delivered(self, merges: list[int]) -> DataFrame:
        """Return the distinct rental ids that were first delivered in ``merges``."""
        return self._merged(merges, ADDED).filter("is_first").select("rental_id")


def split_by_arrival(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a delivery backlog into ``num_batches`` equal arrival-time intervals, oldest first."""
    arrival = F.unix_micros("delivered_at")
    first, last = (
        bound or 0 for bound in deliveries.agg(F.min(arrival), F.max(arrival)).first()
    )
    cutoffs = [
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    ]
    bounds = [F.timestamp_micros(F.lit(cutoff)) for cutoff in cutoffs]
    return [
        deliveries.filter(
            (F.col("delivered_at") >= start) & (F.col("delivered_at") < end)
        )
        for start, end in zip(bounds, bounds[1:])
    ]


def _compute_upsert_changes(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each id's latest delivery if newer than ``existing``, plus the row it replaces."""
    # Structs compare field by field, so the maximum is the latest record.
    record = F.struct("delivered_at", "delivery_id", *RENTALS.names)
    old, new = F.col("old"), F.col("new")

    def tag_change(row: Column, change_type: int) -> Column:
        return row.withField("change", F.lit(change_type)).withField(
            "is_first", old.isNull()
        )

    return (
        deliveries.select("rental_id", record.alias("new"))
        .unionByName(
            existing.select("rental_id", record.alias("old")), allowMissingColumns=True
        )
        .groupBy("rental_id")
        .agg(F.max(new).alias("new"), F.max(old).alias("old"))
        .filter(old.isNull() | (new > old))
        .select(F.inline(F.array(tag_change(new, ADDED), tag_change(old, REPLACED))))
        .filter(F.col("change").isNotNull())
    )
