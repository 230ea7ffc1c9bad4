"""Write-once bucketed storage for large tables joined repeatedly on one key without a shuffle."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmetrics.operators.skew import HOT_KEY_ROWS, sample_keys
from fleetmetrics.session import SHUFFLE_PARTITIONS, empty_dataframe
from fleetmetrics.sources import storage
from fleetmetrics.sources.storage import join_path

ROWS_PER_BUCKET = 2_000_000
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Parquet data skipping works at page granularity.
_ROWS_PER_PAGE = 2000
_LAYOUT, _ROWS = "layout.json", "rows"


class BucketedTable:
    """A Parquet table at ``path``, bucketed by ``key`` and sorted by ``order`` within each bucket.

    Each bucket is read by a single task, so rows with null or hot keys are stored separately and
    read as unbucketed files that Spark can split. Filters on ``order`` skip most pages of each file.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, order: str
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.key = key
        self.order = order

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return self._folder() is not None

    def write(self, rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
        """Write the table. Interrupted writes can be retried; committed ones cannot be replaced."""
        if self.exists():
            raise FileExistsError(f"{self.path} is already written")
        folder = storage.unique_path(
            storage.qualify_path(self.spark, self.path), "attempt"
        )
        row_count, hot_keys = sample_keys(
            rows, self.key, min(rows_per_bucket, HOT_KEY_ROWS)
        )
        num_buckets = min(max(math.ceil(row_count / rows_per_bucket), 1), _MAX_BUCKETS)
        layout = json.dumps({"buckets": num_buckets, "hot": hot_keys})
        storage.write_text_file(self.spark, join_path(folder, _LAYOUT), layout)

        # Use one write task per bucket, and spread null-key and hot-key rows across extra tasks.
        is_skewed = F.col(self.key).isNull() | F.col(self.key).isin(hot_keys)
        num_skew_partitions = int(self.spark.conf.get(SHUFFLE_PARTITIONS))
        partition_id = F.when(
            is_skewed, num_buckets + F.spark_partition_id() % num_skew_partitions
        )
        writer = (
            rows.select(*self.schema.names, is_skewed.alias("crowded"))
            .withColumn(
                "task", partition_id.otherwise(F.pmod(F.hash(self.key), num_buckets))
            )
            .repartitionById(num_buckets + num_skew_partitions, "task")
            .drop("task")
            .write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
            .partitionBy("crowded")
            .bucketBy(num_buckets, self.key)
            .sortBy(self.order)
        )
        with _temporary_external_table(self.spark) as table:
            writer.saveAsTable(table, "parquet", path=join_path(folder, _ROWS))
        storage.require_committed(self.spark, join_path(folder, _ROWS))

    def read(self) -> DataFrame:
        """Return all rows."""
        unbucketed, bucketed, _ = self._parts
        return bucketed.unionByName(unbucketed)

    def without_key(self) -> DataFrame:
        """Return the rows with a null key, without scanning any bucket."""
        unbucketed, _, _ = self._parts
        return unbucketed.filter(F.col(self.key).isNull())

    def join(self, other: DataFrame, how: str) -> DataFrame:
        """Join to ``other``, which must have unique keys. Supports inner and all left join types."""
        unbucketed, bucketed, hot_keys = self._parts
        # Safe to broadcast: one row per hot key, and ``sample_keys`` bounds the number of hot keys.
        hot_df = F.broadcast(other.filter(F.col(self.key).isin(hot_keys)))
        return bucketed.join(other, self.key, how).unionByName(
            unbucketed.join(hot_df, self.key, how)
        )

    def _folder(self) -> str | None:
        """Return the directory of the committed write attempt, if any."""
        committed = storage.committed_folders(
            self.spark, self.path, f"attempt-*/{_ROWS}"
        )
        return committed[0].removesuffix(_ROWS) if committed else None

    @cached_property
    def _parts(self) -> tuple[DataFrame, DataFrame, list]:
        """The unbucketed rows, the bucketed rows and the hot keys."""
        folder = self._folder()
        if folder is None:
            raise FileNotFoundError(f"No table at {self.path}")
        layout = json.loads(
            storage.read_text_file(self.spark, join_path(folder, _LAYOUT))
        )
        unbucketed = bucketed = empty_dataframe(self.spark, self.schema)
        if storage.exists(
            self.spark, partition_path := join_path(folder, _ROWS, "crowded=true")
        ):
            unbucketed = self.spark.read.schema(self.schema).parquet(partition_path)
        if storage.exists(
            self.spark, partition_path := join_path(folder, _ROWS, "crowded=false")
        ):
            bucketed = self._read_buckets(partition_path, layout["buckets"])
        return unbucketed, bucketed, layout["hot"]

    def _read_buckets(self, folder: str, num_buckets: int) -> DataFrame:
        with _temporary_external_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {num_buckets:d} BUCKETS LOCATION ?",
                [folder],
            )
            return self.spark.table(table)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its files.

    Spark reads bucketing metadata only from the catalog, which may not persist across sessions.
    """
    name = f"spark_catalog.default.fleetmetrics_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
