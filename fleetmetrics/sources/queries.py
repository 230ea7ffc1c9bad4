"""Input validation queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.schemas import DATASETS
from fleetmetrics.session import work_folder
from fleetmetrics.sources import raw_inputs, uploads
from fleetmetrics.sources.tables import Tables


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four input datasets."""
    tables = Tables(spark, data_dir)
    return raw_inputs.row_counts({name: tables.read(name) for name in DATASETS})


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded lines with a wrong field count or invalid number, with rejection reasons."""
    lines = Tables(spark, data_dir).upload_lines
    quarantine = uploads.quarantine_malformed_lines(lines, work_folder(spark, "upload"))
    return quarantine.drop("file_name", "line_no")
