"""Spark session utilities for configuration, shared storage and concurrent actions."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmetrics.sources import storage

T = TypeVar("T")

# Session settings used by the CLI. They reduce runtime and storage without affecting results.
SESSION_SETTINGS = {
    # Timestamps without an offset are UTC, and parse fastest when the session time zone matches.
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site dominates the cost of building a column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs add no artifacts, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Unattended jobs do not need the Spark UI; the event log provides the same information.
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Rows are several times larger in memory than on disk, and each task should sort without spilling.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, tracking shuffle blocks costs more than an occasional spill.
_MAX_PARTITIONS = 100_000
# Settings that control input size per task for file scans and coalesced shuffle partitions.
_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_folders_to_clean_up: ContextVar[list[str] | None] = ContextVar(
    "folders_to_discard", default=None
)


def shuffle_settings(spark: SparkSession, paths: Iterable[str]) -> dict[str, str]:
    """Return a shuffle partition setting scaled to the size of ``paths``, unless already set.

    Adaptive query execution coalesces small partitions, but does not split Spark's default 200
    partitions when all of them are too large.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return {}
    target_count = (
        sum(storage.size(spark, path) for path in paths) // _INPUT_BYTES_PER_PARTITION
    )
    cores = spark.sparkContext.defaultParallelism
    return {SHUFFLE_PARTITIONS: str(min(max(target_count, cores), _MAX_PARTITIONS))}


def small_task_settings(
    spark: SparkSession, tables: Iterable[DataFrame], task_bytes: int
) -> dict[str, str]:
    """Return settings that target ``task_bytes`` of on-disk ``tables`` per scan or shuffle task.

    Session settings that already yield smaller tasks are kept. Scans cannot split Parquet row groups.
    """
    # Spark only has size statistics for file-backed DataFrames.
    plans = [
        table._jdf.queryExecution().optimizedPlan()
        for table in tables
        if table.inputFiles()
    ]
    target_count = (
        sum(int(str(plan.stats().sizeInBytes())) for plan in plans) // task_bytes
    )
    partitions = max(
        min(target_count, _MAX_PARTITIONS), int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {
        name: str(min(as_bytes(spark.conf.get(name)), task_bytes))
        for name in _TASK_SIZE_CONFIG_KEYS
    }
    return {SHUFFLE_PARTITIONS: str(partitions), **sizes}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder for the life of the process. On a
    cluster that would be lost with its machine, so there the setting is required.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetmetrics-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's intermediate tables."""
    folder = storage.unique_path(shared_folder(spark), prefix)
    if (tracked_folders := _folders_to_clean_up.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def discarding_work(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the work folders created within this context.

    Intended for jobs that write their results elsewhere, so nightly runs leave no temporary data.
    """
    tracked_folders: list[str] = []
    token = _folders_to_clean_up.set(tracked_folders)
    try:
        yield
    finally:
        _folders_to_clean_up.reset(token)
        for folder in tracked_folders:
            storage.delete_folder(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back; preferred to ``checkpoint`` for large, reused data.

    Reads benefit from column and partition pruning, and joins are planned using the actual size.
    """
    spark = df.sparkSession
    path = work_folder(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave the cluster idle.

    Actions inherit the caller's job group and tags. All of them finish before a failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
