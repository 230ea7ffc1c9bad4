"""Streaming jobs that each maintain one output table.

Rentals can arrive months late and must still be counted, so no job uses a watermark. Spark replays
the unfinished micro-batch on restart, so all batch writes are idempotent. Each batch becomes
visible to ``read`` atomically.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from fleetmetrics.functions.times import parse_time, utc_date
from fleetmetrics.operators.marts import build_daily_mart
from fleetmetrics.operators.prepare import START, dated_rentals, prepare_rentals
from fleetmetrics.operators.totals import join_station_attributes
from fleetmetrics.plans.incremental import UserTotals
from fleetmetrics.plans.rental_table import RentalTable
from fleetmetrics.schemas import RENTALS
from fleetmetrics.session import SHUFFLE_PARTITIONS, overriding
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.versions import SnapshotStore, VersionStore

# For unbounded state: keep it on disk in RocksDB and checkpoint only each batch's changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that keep their table and checkpoint in ``output`` on shared storage."""

    output_mode = "append"
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)
        self.table_path = join_path(self.output, "table")

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        By default, the query stops after processing all available files. Pass a trigger
        ``interval`` such as ``"5 minutes"`` to keep polling for new files.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", join_path(self.output, "checkpoint"))
            .trigger(**trigger)
        )
        with overriding(self.spark, self.settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(stream).awaitTermination()
        return self.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose state Spark manages."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table."""


class CalendarTotalsStream(StreamJob):
    """Base class for aggregates stored as snapshots, which grow with time, not rental volume."""

    output_mode = "complete"
    #: DDL schema of the output table.
    columns: str
    #: Caps shuffle partitions for small state, since each partition commits files on every batch.
    max_partitions: int

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        num_partitions = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), self.max_partitions
        )
        self.settings = {SHUFFLE_PARTITIONS: str(num_partitions)}
        self.snapshots = SnapshotStore(
            spark, self.table_path, StructType.fromDDL(self.columns)
        )

    def read(self) -> DataFrame:
        return self.snapshots.latest()


class DailyMetricsStream(CalendarTotalsStream):
    """Maintains the daily mart from a stream of rentals."""

    columns = "rental_date DATE, total_transactions BIGINT, total_revenue DOUBLE"
    max_partitions = 2

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            prepare_rentals(stream)
            .groupBy("rental_date")
            .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("revenue"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.snapshots.write(batch_id, build_daily_mart(batch))


class CityWeeklyRevenueStream(CalendarTotalsStream):
    """Aggregates a stream of rentals into count, revenue and maximum amount per week and city.

    State is keyed by week and station, and cities are joined at write time. This avoids shuffling
    individual rentals by station and lets station corrections apply to past weeks as well.
    """

    columns = (
        "week_start DATE, state STRING, city STRING, "
        "total_transactions BIGINT, total_revenue DOUBLE, max_transaction DOUBLE"
    )
    max_partitions = 64

    def __init__(self, spark: SparkSession, output: str, locations: DataFrame):
        super().__init__(spark, output)
        self.locations = locations

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            dated_rentals(stream)
            .groupBy(
                F.trunc("rental_date", "week").alias("week_start"), "pickup_location"
            )
            .agg(
                F.count("*").alias("rentals"),
                F.sum("total_amount").alias("revenue"),
                F.max("total_amount").alias("largest"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        weekly_totals = (
            join_station_attributes(batch, self.locations, "state", "city")
            .groupBy("week_start", "state", "city")
            .agg(
                F.sum("rentals").alias("total_transactions"),
                F.sum("revenue").alias("total_revenue"),
                F.max("largest").alias("max_transaction"),
            )
        )
        self.snapshots.write(batch_id, weekly_totals)


class RentalIngestStream(StreamJob):
    """Ingests deduplicated rental records, with their rental date, from a stream of deliveries.

    Exact duplicates are dropped however late they arrive; corrections are kept alongside the
    original. Uses ``groupBy`` instead of ``dropDuplicates`` because partial aggregation merges
    duplicates before the shuffle, avoiding skew from a heavily duplicated record.

    Each batch is written to its own folder. Batches are periodically compacted into a bundle of
    larger files, after which their folders are no longer read and can be expired.
    """

    output_mode = "update"
    settings = _ROCKSDB_STATE_SETTINGS
    #: Must not change during the lifetime of a table.
    batches_per_bundle = 100

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = StructType([*RENTALS]).add("rental_date", DateType())
        self._batches = VersionStore(spark, self.table_path, schema)
        self._bundles = VersionStore(
            spark, join_path(self.table_path, "bundles"), schema
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
        return (
            timestamped_df.groupBy(*RENTALS.names)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .withColumn("rental_date", utc_date(parse_time(START)))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._batches.write(batch_id, batch)
        bundle_id, offset = divmod(batch_id, self.batches_per_bundle)
        if offset == self.batches_per_bundle - 1:
            bundle_df = self._batches.read(range(batch_id - offset, batch_id + 1))
            self._bundles.write(bundle_id, bundle_df.hint("rebalance"))

    def read(self) -> DataFrame:
        bundle_ids = self._bundles.committed()
        uncompacted_ids = self._batches.consecutive(
            len(bundle_ids) * self.batches_per_bundle
        )
        return self._bundles.read(bundle_ids).unionByName(
            self._batches.read(uncompacted_ids)
        )


class UserTotalsStream(StreamJob):
    """Maintains each user's rental count, spend and hours from a stream of deliveries.

    Only the latest delivery of each rental is counted. A correction retracts the previous
    version's contribution, even if that version belonged to a different user.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rentals = RentalTable(spark, join_path(self.output, "rentals"))
        self.totals = UserTotals(self.rentals, self.table_path)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.rentals.merge(batch)
        self.totals.refresh()

    def read(self) -> DataFrame:
        return self.totals.read()
