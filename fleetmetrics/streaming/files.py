"""Streaming Parquet file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmetrics import schemas

# Maximum files per micro-batch, so that a backlog is processed in checkpointed, resumable steps.
FILES_PER_BATCH = 10_000


def stream_rentals(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rental transactions from a folder or glob pattern."""
    return _read_parquet_stream(spark, path, schemas.RENTALS, files_per_batch)


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rental deliveries from a folder or glob pattern."""
    return _read_parquet_stream(spark, path, schemas.DELIVERIES, files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(path))
