"""Entry points that run the streaming jobs over all available data in a folder of Parquet tables.

Each run writes its table to a new folder under ``spark.checkpoint.dir`` and returns that table.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.session import work_folder
from fleetmetrics.sources.storage import escape_glob, join_path
from fleetmetrics.sources.tables import Tables
from fleetmetrics.streaming import jobs
from fleetmetrics.streaming.files import stream_deliveries, stream_rentals


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from the rentals stream."""
    job = jobs.DailyMetricsStream(spark, work_folder(spark, "daily-stream"))
    return job.catch_up(
        stream_rentals(spark, _table_glob(data_dir, "rental_transactions"))
    )


def stream_city_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly rental counts and revenue per city from the rentals stream."""
    locations = Tables(spark, data_dir).locations
    job = jobs.CityWeeklyRevenueStream(
        spark, work_folder(spark, "city-stream"), locations
    )
    return job.catch_up(
        stream_rentals(spark, _table_glob(data_dir, "rental_transactions"))
    )


def stream_ingest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated rental records from the deliveries stream."""
    job = jobs.RentalIngestStream(spark, work_folder(spark, "ingest-stream"))
    return job.catch_up(
        stream_deliveries(spark, _table_glob(data_dir, "rental_deliveries"))
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rental count, spend and hours from the deliveries stream."""
    job = jobs.UserTotalsStream(spark, work_folder(spark, "user-stream"))
    return job.catch_up(
        stream_deliveries(spark, _table_glob(data_dir, "rental_deliveries"))
    )


def _table_glob(data_dir: str, table: str) -> str:
    """Return a table's path as a glob, since a streaming source rejects a single file path."""
    return join_path(escape_glob(data_dir), f"{{{table}}}.parquet")
