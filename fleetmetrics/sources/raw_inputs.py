"""Preflight checks that verify the four raw input files exist and count their records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.schemas import DATASETS
from fleetmetrics.sources.csv_files import read_csv
from fleetmetrics.sources.storage import exists, join_path

# Path of each dataset, relative to the upload root.
RAW_PATHS = {name: f"raw-data/{name}/{name}.csv" for name in DATASETS}


class MissingInputsError(FileNotFoundError):
    """Raised when required inputs are missing; ``paths`` lists all of them."""

    def __init__(self, paths: list[str]):
        super().__init__(f"Missing input files: {', '.join(paths)}")
        self.paths = paths


def raw_paths(root: str) -> dict[str, str]:
    """Return the full path of each dataset under the upload root."""
    return {name: join_path(root, path) for name, path in RAW_PATHS.items()}


def require_inputs(spark: SparkSession, root: str) -> dict[str, str]:
    """Return ``raw_paths(root)``, or raise ``MissingInputsError`` if any path is missing."""
    paths = raw_paths(root)
    missing = [path for path in paths.values() if not exists(spark, path)]
    if missing:
        raise MissingInputsError(missing)
    return paths


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``dataset`` and ``row_count`` for each table, computed in a single query."""
    counts = [
        table.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def audit_inputs(
    spark: SparkSession, root: str, *, multiline: bool = False
) -> DataFrame:
    """Return ``dataset``, ``path``, ``present``, ``row_count`` and ``valid`` per required file.

    ``path`` is relative to ``root``, and ``row_count`` is null for a missing file. ``valid`` is the
    same on every row and indicates whether all four files exist. Storage errors are propagated.
    """
    existing_paths = {
        name: path for name, path in raw_paths(root).items() if exists(spark, path)
    }

    def audit_dataset(name: str) -> DataFrame:
        if name in existing_paths:
            records = read_csv(
                spark, existing_paths[name], DATASETS[name], multiline=multiline
            )
            count_df = records.agg(F.count("*").alias("row_count"))
        else:
            count_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS row_count")
        return count_df.select(
            F.lit(name).alias("dataset"),
            F.lit(RAW_PATHS[name]).alias("path"),
            F.lit(name in existing_paths).alias("present"),
            "row_count",
            F.lit(len(existing_paths) == len(DATASETS)).alias("valid"),
        )

    return reduce(DataFrame.unionByName, map(audit_dataset, DATASETS))
