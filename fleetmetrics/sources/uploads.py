"""Strict CSV upload ingestion that quarantines malformed lines a permissive read would hide."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetmetrics.functions.evaluation import optimizer_barrier
from fleetmetrics.schemas import DATASETS, UPLOAD_LINES
from fleetmetrics.session import (
    discarding_work,
    run_concurrently,
    materialize_as_parquet,
)
from fleetmetrics.sources.csv_files import is_non_blank, typed
from fleetmetrics.sources.sinks import write_mart
from fleetmetrics.sources.storage import join_path

QUARANTINE_FOLDER = "quarantine"

# Matches a double-quoted field, which may contain literal commas and backslash escapes.
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"\\]++|\\.)*+"'


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each dataset's CSV files as numbered lines, the input to ``validate_lines``.

    Large files are split into blocks that are read in parallel. Each task numbers its own lines,
    and the line counts of the preceding blocks give the offset to per-file line numbers.
    """
    text_dfs = [
        spark.read.text(str(path)).select(
            F.lit(dataset).alias("dataset"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line_text"),
        )
        for dataset, path in paths.items()
    ]
    lines = reduce(DataFrame.unionByName, text_dfs)
    lines = materialize_as_parquet(
        lines.withColumn("line_id", F.monotonically_increasing_id()), "lines"
    )
    block_keys = ["dataset", "file_name", "block"]
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy(block_keys[:2]).orderBy("block")
    )
    offsets = lines.groupBy(block_keys).agg(
        (last_line_no - F.max("line_id")).alias("offset")
    )
    numbered_df = lines.join(offsets, block_keys).withColumn(
        "line_no", F.col("line_id") + F.col("offset")
    )
    return numbered_df.select(UPLOAD_LINES.names)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of the known datasets once and flag its first validation error.

    ``reason`` is ``too_few_fields``, ``too_many_fields``, ``bad_number`` or null for a valid line.
    ``bad_column`` names the first numeric column that failed to parse. The typed record is in the
    column named after the line's dataset. Headers and blank lines are skipped.
    """
    line = F.col("line_text")
    dataset = F.col("dataset")
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    field_names = [f"field_{n}" for n in range(max(map(len, DATASETS.values())))]
    raw_values = [F.col("fields")[field_name] for field_name in field_names]

    def parse_record(name: str) -> Column:
        return F.when(
            dataset == name, F.struct(*map(typed, raw_values, DATASETS[name]))
        ).alias(name)

    def find_bad_numeric_column(name: str) -> Column:
        cast_errors = [
            F.when(
                raw_value.isNotNull() & F.col("records")[name][field.name].isNull(),
                field.name,
            )
            for raw_value, field in zip(raw_values, DATASETS[name])
            if isinstance(field.dataType, NumericType)
        ]
        return F.when(dataset == name, F.coalesce(*cast_errors))

    # Optimizer barriers make each step run once per line, however often its result is referenced.
    parsed_df = (
        lines.filter(
            dataset.isin(*DATASETS) & (F.col("line_no") != 1) & is_non_blank(line)
        )
        .withColumn("field_count", optimizer_barrier(F.size(F.split(unquoted, ","))))
        .withColumn(
            "fields",
            optimizer_barrier(
                F.from_csv(line, ", ".join(f"{c} STRING" for c in field_names))
            ),
        )
        .withColumn(
            "records", optimizer_barrier(F.struct(*map(parse_record, DATASETS)))
        )
    )
    bad_column = F.coalesce(*map(find_bad_numeric_column, DATASETS))
    expected_counts = [
        F.when(dataset == name, len(schema)) for name, schema in DATASETS.items()
    ]
    field_count_diff = F.col("field_count") - F.coalesce(*expected_counts)
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(bad_column.isNotNull(), "bad_number")
    )
    return parsed_df.select(
        "line_id",
        "dataset",
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.when(field_count_diff == 0, bad_column).alias("bad_column"),
        "line_text",
        "records.*",
    )


def quarantine_malformed_lines(lines: DataFrame, output: str) -> DataFrame:
    """Route each data line of an upload to exactly one table under ``output``.

    Valid lines are written as typed records to ``<output>/<dataset>``. Malformed lines go to
    ``<output>/quarantine`` with their file, line number and reason. A rerun replaces all five
    tables. Returns the stored quarantine table.
    """
    spark = lines.sparkSession
    target_table = F.when(F.col("reason").isNull(), F.col("dataset")).otherwise(
        QUARANTINE_FOLDER
    )
    # Keep the raw text only for malformed lines; valid lines need just the parsed record.
    malformed_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    validated_df = validate_lines(lines).withColumns(
        {"line_text": malformed_text, "outcome": target_table}
    )
    with discarding_work(spark):
        validated_df = materialize_as_parquet(
            validated_df, "checked-lines", partition_by="outcome"
        )
        malformed_df = validated_df.filter(F.col("outcome") == QUARANTINE_FOLDER).drop(
            "outcome", *DATASETS
        )
        writes = [partial(write_mart, malformed_df, output, QUARANTINE_FOLDER)]
        for name in DATASETS:
            valid_df = validated_df.filter(F.col("outcome") == name).select(f"{name}.*")
            writes.append(partial(write_mart, valid_df, output, name))
        run_concurrently(spark, writes)
    return spark.read.schema(malformed_df.schema).parquet(
        join_path(output, QUARANTINE_FOLDER)
    )
