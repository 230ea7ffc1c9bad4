"""Register, describe and query the data marts as catalog tables."""

import logging
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.sources.sinks import export_report
from fleetmetrics.sources.storage import join_path, qualify_path

log = logging.getLogger(__name__)

DATABASE = "rental"


def register_marts(
    spark: SparkSession, paths: Mapping[str, str], database: str = DATABASE
) -> list[str]:
    """Register each mart directory as an external table and return the qualified table names.

    Tables are recreated with the schema inferred from their files, so re-registering picks up
    overwritten data and new columns. No files are copied or deleted. Dropping a managed table would
    delete its files, so a name conflict with one raises ``ValueError`` before any table is changed.
    """
    table_paths = {f"{database}.{name}": str(path) for name, path in paths.items()}
    stored_schemas = {
        table: spark.read.parquet(path).schema for table, path in table_paths.items()
    }
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    existing_tables = [
        table for table in table_paths if spark.catalog.tableExists(table)
    ]
    for table in existing_tables:
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not an external table; it is left as it is"
            )
    for table, path in table_paths.items():
        if table in existing_tables:
            spark.sql("DROP TABLE IDENTIFIER(?)", [table])
        spark.catalog.createTable(
            table, qualify_path(spark, path), "parquet", stored_schemas[table]
        )
    return list(table_paths)


def describe_tables(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Return one row per table column, with its position, data type and the table's row count."""

    def describe(name: str) -> DataFrame:
        table = spark.table(name)
        columns = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        ]
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(name.rpartition(".")[2]).alias("table_name"),
            F.inline(F.array(*columns)),
            "row_count",
        )

    return reduce(DataFrame.unionByName, map(describe, tables))


def query_marts(
    spark: SparkSession,
    sql: str,
    output_dir: str | None = None,
    *,
    database: str = DATABASE,
    file_format: str = "parquet",
) -> DataFrame:
    """Run an ad hoc SQL query against the marts, using qualified or unqualified table names.

    If ``output_dir`` is set, write the result to a new timestamped subdirectory and return the
    exported copy. The session's current database is restored afterwards.
    """
    original_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(original_database)
    if output_dir is None:
        return result
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    exported = export_report(result, output_dir, name, file_format)
    log.info("Stored the answer in %s", join_path(output_dir, name))
    return exported
