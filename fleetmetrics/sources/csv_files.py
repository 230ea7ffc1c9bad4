"""Permissive readers for the raw CSV files.

The first line of each file is always skipped as a header, and fields are mapped by position.
Empty and space-only lines are ignored; every other line produces one row. Missing, empty and
unparseable fields become null, and extra fields are dropped. For strict validation, use
``fleetmetrics.sources.uploads``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetmetrics import schemas
from fleetmetrics.functions.numbers import parse_number
from fleetmetrics.sources import storage

# Flags lines with an unclosed quote, which usually indicates a record split across lines.
UNCLOSED_QUOTE_COLUMN = "has_open_quote"

# The low bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
_MIN_BLOCK_BYTES = 4 * 2**20


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column typed as a string."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def typed(text: Column, field: StructField) -> Column:
    """Parse a CSV value as the type of ``field`` and alias it to the field's name."""
    value = (
        text
        if isinstance(field.dataType, StringType)
        else parse_number(text, field.dataType)
    )
    return value.alias(field.name)


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains any non-space character."""
    return F.trim(line) != ""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = False,
    mark_open_quotes: bool = False,
) -> DataFrame:
    """Read a CSV file, directory or glob using ``schema``. A missing path raises immediately.

    Set ``multiline`` only if quoted values contain line breaks. Each file is then read by one task
    with Spark's built-in reader, which skips whitespace before the header and between records.
    ``mark_open_quotes`` adds ``UNCLOSED_QUOTE_COLUMN``, which shows whether ``multiline`` is needed.
    """
    if multiline:
        records = spark.read.csv(
            str(path), to_string_schema(schema), header=True, multiLine=True
        )
        records = records.select(
            F.struct("*").alias("fields"), F.lit(False).alias(UNCLOSED_QUOTE_COLUMN)
        )
    else:
        line = F.col("value")
        quote_count = F.length(F.regexp_replace(line, r'\\.|[^"]', ""))
        records = _read_data_lines(spark, str(path)).select(
            F.from_csv(line, to_string_schema(schema).simpleString()).alias("fields"),
            (line.contains('"') & (quote_count % 2 == 1)).alias(UNCLOSED_QUOTE_COLUMN),
        )
    columns = [typed(F.col("fields")[field.name], field) for field in schema]
    return records.select(*columns, *[UNCLOSED_QUOTE_COLUMN] * mark_open_quotes)


def read_transactions(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the rental transactions, leaving timestamps as strings."""
    return read_csv(spark, path, schemas.RENTALS, multiline=multiline)


def read_vehicles(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the vehicle records."""
    return read_csv(spark, path, schemas.VEHICLES, multiline=multiline)


def read_locations(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the rental stations."""
    return read_csv(spark, path, schemas.LOCATIONS, multiline=multiline)


def read_users(spark: SparkSession, path: str, *, multiline: bool = False) -> DataFrame:
    """Read the customer accounts."""
    return read_csv(spark, path, schemas.USERS, multiline=multiline)


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines from text files, skipping each file's first line without a shuffle.

    Spark's CSV reader would skip blank lines before looking for the header. Here each partition is
    a single file split, so the header is the first row of the split at offset 0. A scan uses the
    settings of the session that created it, so split sizes are configured on a cloned session.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = storage.size(spark, path) // spark.sparkContext.defaultParallelism
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    for name in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        scan_session.conf.set(
            name, min(max_partition_bytes, max(bytes_per_core, _MIN_BLOCK_BYTES))
        )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    is_header = (row_index == 0) & (F.col("_metadata.file_block_start") == 0)
    lines = (
        scan_session.read.text(path)
        .filter(~is_header)
        .filter(is_non_blank(F.col("value")))
    )
    # A union runs in its left side's session, so this binds the result to the caller's session.
    return spark.sql("SELECT '' AS value WHERE false").union(lines.select("value"))
