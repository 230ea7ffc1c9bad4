"""DataFrame utilities shared by the corpus operators."""

import itertools
import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.session import (
    discarding_work,
    overriding,
    materialize_as_parquet,
    work_folder,
)
from fleetmetrics.sources.storage import join_path

ROW_KEY = ["id_hash", "text_hash"]

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep row groups small: writers buffer a whole one in memory, and readers cannot split one.
    "parquet.block.size": str(16 * 2**20),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work directory and clean up its upstream shuffle files."""
    with overriding(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize_as_parquet(df, purpose)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = work_folder(spark, purpose)
    with discarding_work(spark):
        df = build()
        with overriding(spark, _LOW_DISK_USAGE_CONF):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns: a non-null composite key hashed from the id and text.

    The key identifies a document even when ``doc_id`` is null or duplicated.
    """
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name not already used in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"{prefix}_{n}") not in existing_names
    )
