"""Column-level profiling of the raw datasets, to avoid inspecting the files manually."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField

from fleetmetrics.session import checkpoint, overriding, small_task_settings

# One value column per type, so integers keep their precision and numbers are not cast to strings.
_VALUE_TYPES = {
    "text": (StringType, "string"),
    "whole": (IntegralType, "long"),
    "real": (DoubleType, "double"),
}
# A task holds every distinct input value in memory: about 100 bytes each, versus a few on disk.
_INPUT_BYTES_PER_TASK = 8 * 2**20


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table in a single scan, returning one row per ``dataset`` and ``column_name``.

    Reports exact counts of rows, nulls, blank strings (empty or only spaces), distinct values and
    occurrences of the most frequent value, plus numeric min/max and maximum string length. Empty
    tables are included. Values are not normalized: timestamps stay strings, and case and padding
    are significant.

    The profile is computed eagerly because it needs smaller tasks than the session's other jobs.
    """
    spark = next(iter(tables.values())).sparkSession
    with overriding(
        spark, small_task_settings(spark, tables.values(), _INPUT_BYTES_PER_TASK)
    ):
        return checkpoint(_compute_profile(spark, tables))


def _compute_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    # Tag values with their column's index in this list; the names would be larger than the values.
    columns = [
        (dataset, name) for dataset, table in tables.items() for name in table.columns
    ]
    unpivoted = [
        _unpivot_table(dataset, table, columns) for dataset, table in tables.items()
    ]
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy("column", *_VALUE_TYPES)
        .agg(F.count("*").alias("rows"))
    )
    # A zero-count placeholder row per column keeps empty tables in the profile.
    placeholders = spark.range(len(columns), numPartitions=1).selectExpr(
        "id AS column", "0 AS rows"
    )
    value_counts = value_counts.unionByName(placeholders, allowMissingColumns=True)
    number = F.coalesce(F.col("whole").cast("double"), "real")
    has_value = F.col("text").isNotNull() | number.isNotNull()

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    profile = value_counts.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(~has_value)).alias("null_count"),
        F.sum(row_count_if(F.trim("text") == "")).alias("blank_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(row_count_if(has_value)).alias("top_value_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.max(F.length("text")).alias("max_length"),
    )
    datasets, names = (F.lit(list(labels))[F.col("column")] for labels in zip(*columns))
    return profile.select(
        datasets.alias("dataset"), names.alias("column_name"), "*"
    ).drop("column")


def _unpivot_table(
    dataset: str, table: DataFrame, columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot a table to one row per cell, with ``column`` as an index into ``columns``."""

    def build_cell_struct(field: StructField) -> Column:
        values = [
            F.lit(
                table[field.name] if isinstance(field.dataType, dtype) else None
            ).cast(sql_type)
            for dtype, sql_type in _VALUE_TYPES.values()
        ]
        index = F.lit(columns.index((dataset, field.name))).alias("column")
        return F.struct(
            index, *[value.alias(name) for value, name in zip(values, _VALUE_TYPES)]
        )

    return table.select(F.inline(F.array(*map(build_cell_struct, table.schema))))
