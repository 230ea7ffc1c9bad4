"""Batch jobs that build and write marts from raw CSV files.

Parsing the rental log dominates the cost, so each job does it once. That single pass aggregates the
log at every grain the job's marts need, and the marts and row count are derived from those totals.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.operators import marts
from fleetmetrics.operators.prepare import prepare_rentals
from fleetmetrics.operators.totals import measures
from fleetmetrics.schemas import DATASETS
from fleetmetrics.session import (
    discarding_work,
    run_concurrently,
    materialize_as_parquet,
)
from fleetmetrics.sources.csv_files import UNCLOSED_QUOTE_COLUMN, read_csv
from fleetmetrics.sources.sinks import write_mart

log = logging.getLogger(__name__)

FLEET_MARTS = ("location_metrics", "vehicle_metrics")
CUSTOMER_MARTS = ("daily_metrics", "user_metrics")

_RENTALS = "rental_transactions"
_GRAINS = {
    "location_metrics": ("pickup_location", "vehicle_id"),
    "vehicle_metrics": ("pickup_location", "vehicle_id"),
    "daily_metrics": ("rental_date",),
    "user_metrics": ("user_id",),
}
_DURATION_MARTS = {"vehicle_metrics", "user_metrics"}


@dataclass(frozen=True)
class MartRun:
    """Result of a job run: the row count of each input and the output path of each mart."""

    row_counts: dict[str, int]
    paths: dict[str, str]
    #: Each mart, read back from storage.
    marts: dict[str, DataFrame]
    #: Count of lines with an unclosed quote per input. These may be parts of a multiline record.
    open_quotes: dict[str, int]


def build_fleet_marts(
    spark: SparkSession,
    transactions: str,
    vehicles: str,
    locations: str,
    output: str,
    *,
    multiline: bool = False,
) -> MartRun:
    """Rebuild ``location_metrics`` and ``vehicle_metrics`` under ``output`` from CSV files."""
    paths = {_RENTALS: transactions, "vehicles": vehicles, "locations": locations}
    return store_marts(
        read_inputs(spark, paths, multiline), dict.fromkeys(FLEET_MARTS, output)
    )


def build_customer_marts(
    spark: SparkSession,
    transactions: str,
    users: str,
    output: str,
    *,
    multiline: bool = False,
) -> MartRun:
    """Rebuild ``daily_metrics`` and ``user_metrics`` under ``output`` from CSV files."""
    paths = {_RENTALS: transactions, "users": users}
    return store_marts(
        read_inputs(spark, paths, multiline), dict.fromkeys(CUSTOMER_MARTS, output)
    )


def read_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    multiline: bool = False,
    marked: bool = True,
) -> dict[str, DataFrame]:
    """Read each dataset's CSV files. A missing input raises here, before anything is written.

    If ``marked`` is true, add the flag column that ``store_marts`` uses to count unclosed quotes.
    """
    return {
        name: read_csv(
            spark, path, DATASETS[name], multiline=multiline, mark_open_quotes=marked
        )
        for name, path in paths.items()
    }


def store_marts(inputs: Mapping[str, DataFrame], roots: Mapping[str, str]) -> MartRun:
    """Build each mart named in ``roots`` from ``inputs``, and overwrite its folder under its root.

    The rental log is fully read before any output is modified, and a mart is left unchanged if its
    own write fails. Lines with an unclosed quote are counted and logged as a warning.
    """
    spark = inputs[_RENTALS].sparkSession
    with discarding_work(spark):
        totals, log_counts = _compute_mart_totals(inputs[_RENTALS], list(roots))
        mart_dfs = {name: _build_mart(name, totals[name], inputs) for name in roots}
        write_tasks = [
            partial(write_mart, mart_dfs[name], root, name)
            for name, root in roots.items()
        ]
        count_task = partial(_count_inputs, inputs, log_counts)
        counts, *paths = run_concurrently(spark, [count_task, *write_tasks])
    for name, row_count, open_quotes in counts:
        log.info("Read %d rows of %s", row_count, name)
        if open_quotes:
            log.warning(
                "%d lines of %s leave a quote open; is it multiline?", open_quotes, name
            )
    for path in paths:
        log.info("Wrote %s", path)
    paths = dict(zip(roots, paths))
    return MartRun(
        row_counts={name: row_count for name, row_count, _ in counts},
        paths=paths,
        marts={
            name: spark.read.schema(mart_dfs[name].schema).parquet(paths[name])
            for name in roots
        },
        open_quotes={name: open_quotes for name, _, open_quotes in counts},
    )


def _compute_mart_totals(
    rentals: DataFrame, mart_names: list[str]
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Return the rental totals for each mart, and the log's ``rows`` and ``open_quotes`` counts.

    All are computed with one scan and one shuffle.
    """
    grains = list(dict.fromkeys(_GRAINS[name] for name in mart_names))
    keys = [key for grain in grains for key in grain]
    # Identify each grouping set explicitly, since a key can also be null in the data.
    grain_id = sum(
        index * (1 - F.grouping(grain[0])) for index, grain in enumerate(grains)
    )
    grouped = prepare_rentals(rentals).groupingSets(grains, *keys)
    needs_duration = not _DURATION_MARTS.isdisjoint(mart_names)
    totals = grouped.agg(
        grain_id.alias("grain"),
        *measures(needs_duration),
        _count_unclosed_quotes(rentals),
    )
    grain = F.col("grain")

    def grand_total(column: str) -> Column:
        return zero_if_null(F.sum(F.when(grain == 0, F.col(column))))

    # Observe after the shuffle, where a retried task is still counted only once.
    observation = Observation()
    counts = grand_total("rentals").alias("rows"), grand_total("open_quotes").alias(
        "open_quotes"
    )
    totals = materialize_as_parquet(
        totals.observe(observation, *counts), "totals", "grain"
    )
    return {
        name: totals.filter(grain == grains.index(_GRAINS[name])) for name in mart_names
    }, observation.get


def _build_mart(
    name: str, totals: DataFrame, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    if name == "location_metrics":
        return marts.build_location_mart(
            marts.station_totals(totals), inputs["locations"]
        )
    if name == "vehicle_metrics":
        return marts.build_vehicle_mart(totals, inputs["vehicles"])
    if name == "user_metrics":
        return marts.build_user_mart(
            totals, inputs["users"].drop(UNCLOSED_QUOTE_COLUMN)
        )
    # Rebalance to avoid small files: the few daily rows are spread over all partitions of totals.
    return marts.build_daily_mart(totals).hint("rebalance")


def _count_unclosed_quotes(rows: DataFrame) -> Column:
    has_unclosed_quote = (
        F.col(UNCLOSED_QUOTE_COLUMN)
        if UNCLOSED_QUOTE_COLUMN in rows.columns
        else F.lit(False)
    )
    return F.count_if(has_unclosed_quote).alias("open_quotes")


def _count_inputs(
    inputs: Mapping[str, DataFrame], log_counts: Mapping[str, int]
) -> list[tuple[str, int, int]]:
    """Return (name, row count, unclosed quote count) per input, without rescanning the log."""
    dimension_counts = [
        df.agg(F.lit(name), F.count("*"), _count_unclosed_quotes(df))
        for name, df in inputs.items()
        if name != _RENTALS
    ]
    counts = (
        reduce(DataFrame.union, dimension_counts).collect() if dimension_counts else []
    )
    return [(_RENTALS, log_counts["rows"], log_counts["open_quotes"]), *counts]
