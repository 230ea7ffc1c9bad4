"""Sinks for tables and reports.

Each write replaces one named folder under the caller's root, so jobs are safe to rerun. Output is
written to a staging folder and then renamed into place, so a failed write leaves existing data
unchanged. Previous output is archived under ``<root>/_previous``, never deleted. A folder that
contains anything other than job output is not overwritten.
"""

import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.sources import storage
from fleetmetrics.sources.storage import join_path

REPORT_FORMATS = ("csv", "parquet")
PREVIOUS_FOLDER = "_previous"


def write_mart(mart: DataFrame, root: str, name: str) -> str:
    """Replace the Parquet folder ``<root>/<name>`` and return its path."""
    with replacing(mart.sparkSession, root, name) as staging_path:
        mart.write.parquet(staging_path)
    return join_path(root, name)


def export_report(
    report: DataFrame, root: str, name: str, file_format: str = "csv"
) -> DataFrame:
    """Replace the folder ``<root>/<name>`` with a report and read it back, preserving row order.

    CSV output has a header and preserves whitespace, but empty strings are read back as null.
    Parquet is lossless. Duplicate column names get a numeric suffix.
    """
    if file_format not in REPORT_FORMATS:
        raise ValueError(
            f"file_format must be one of {REPORT_FORMATS}, not {file_format!r}"
        )
    report = report.toDF(*_deduplicate_names(report.columns))
    reader = report.sparkSession.read.schema(report.schema)
    if file_format == "parquet":
        return _restore_write_order(reader.parquet(write_mart(report, root, name)))
    with replacing(report.sparkSession, root, name) as staging_path:
        report.write.csv(
            staging_path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return _restore_write_order(
        reader.csv(join_path(root, name), header=True, multiLine=True)
    )


@contextmanager
def replacing(
    spark: SparkSession, root: str, name: str, tables: Iterable[str] = ()
) -> Iterator[str]:
    """Yield a staging path that is renamed to ``<root>/<name>`` if the block succeeds.

    ``tables`` lists the subfolders that the existing output is allowed to contain.
    """
    path = join_path(root, name)
    staging_path = storage.unique_path(root, f"{name}.draft")
    if storage.has_unexpected_files(spark, path, tables):
        raise FileExistsError(
            f"{path} holds files that are not job output; it is left as it is"
        )
    try:
        yield staging_path
    except BaseException:
        storage.delete_folder(spark, staging_path)
        raise
    if storage.exists(spark, path):
        archive_name = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}"
        storage.rename(
            spark,
            path,
            storage.unique_path(join_path(root, PREVIOUS_FOLDER), archive_name),
        )
    storage.rename(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def _deduplicate_names(names: list[str]) -> list[str]:
    """Make ``names`` unique by adding a numeric suffix to case-insensitive duplicates."""
    original_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in itertools.count(2))
            name = next(
                c
                for c in candidates
                if c.lower() not in original_names | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _restore_write_order(df: DataFrame) -> DataFrame:
    """Sort rows back into write order, since Spark reads a folder's largest files first."""

    def extract_file_number(pattern: str) -> Column:
        return F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")

    sort_keys = [
        extract_file_number(r"^part-(\d+)"),
        extract_file_number(r"c(\d+)\."),
        F.col("_metadata.file_block_start"),
    ]
    *_, order_col = _deduplicate_names([*df.columns, "order"])
    indexed_df = df.withColumn(
        order_col, F.struct(*sort_keys, F.monotonically_increasing_id())
    )
    return indexed_df.orderBy(order_col).drop(order_col)
