"""End-to-end pipeline from raw files to cataloged marts and the top-station report."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators.marts import REVENUE_COLUMNS
from fleetmetrics.plans.mart_jobs import (
    CUSTOMER_MARTS,
    FLEET_MARTS,
    read_inputs,
    store_marts,
)
from fleetmetrics.reports.leaders import top_revenue_locations
from fleetmetrics.session import checkpoint
from fleetmetrics.sources.catalog import DATABASE, register_marts
from fleetmetrics.sources.raw_inputs import require_inputs
from fleetmetrics.sources.sinks import export_report
from fleetmetrics.sources.storage import is_committed, join_path

log = logging.getLogger(__name__)

# Directories under the warehouse root. Downstream consumers depend on these names.
FLEET_FOLDER = "job1_output"
CUSTOMER_FOLDER = "job2_output"
REPORTS_FOLDER = "reports"

# Standard mart query: each station's revenue share and rentals per trading day.
STATION_SHARE_SQL = """
SELECT pickup_location,
       location_name,
       total_revenue,
       try_divide(total_revenue, (SELECT sum(total_revenue) FROM rental.daily_metrics))
           AS revenue_share,
       try_divide(total_transactions, (SELECT count(rental_date) FROM rental.daily_metrics))
           AS rentals_per_trading_day
FROM location_metrics
"""


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: input row counts, mart table names and the exported report."""

    row_counts: dict[str, int]
    tables: dict[str, str]
    top_location: DataFrame

    def summary(self) -> DataFrame:
        """Return row count and revenue for each mart and the report, with the top station name."""

        def build_aggregates(name: str, revenue_column: str) -> list[Column]:
            return [
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                F.sum(revenue_column).alias("total_revenue"),
            ]

        spark = self.top_location.sparkSession
        station = F.first("location_name").alias("location_name")
        summary = self.top_location.agg(
            *build_aggregates("top_location", "total_revenue"), station
        )
        for name, table in self.tables.items():
            mart_totals = spark.table(table).agg(
                *build_aggregates(name, REVENUE_COLUMNS[name])
            )
            summary = summary.unionByName(mart_totals, allowMissingColumns=True)
        return summary


def mart_roots(output: str) -> dict[str, str]:
    """Return each mart's parent directory in the warehouse at ``output``."""
    return {
        **dict.fromkeys(FLEET_MARTS, join_path(output, FLEET_FOLDER)),
        **dict.fromkeys(CUSTOMER_MARTS, join_path(output, CUSTOMER_FOLDER)),
    }


def mart_paths(output: str) -> dict[str, str]:
    """Return each mart's path in the warehouse at ``output``."""
    return {name: join_path(root, name) for name, root in mart_roots(output).items()}


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    output: str,
    *,
    database: str = DATABASE,
    multiline: bool = False,
) -> RefreshResult:
    """Rebuild the warehouse at ``output`` from the raw files under ``root``.

    The steps are: check that all four files exist, overwrite the four marts, register them, and
    export the top-revenue station from the catalog. A failed step raises and aborts the remaining
    steps. This is a full refresh, so late-arriving rentals are assigned to their rental dates and
    an interrupted run can simply be retried.
    """
    inputs = read_inputs(spark, require_inputs(spark, root), multiline)
    run = store_marts(inputs, mart_roots(output))
    tables = dict(zip(run.paths, register_marts(spark, run.paths, database)))
    log.info("Registered %s", ", ".join(tables.values()))
    report = top_revenue_locations(spark.table(tables["location_metrics"]))
    exported = export_report(report, join_path(output, REPORTS_FOLDER), "top_location")
    return RefreshResult(run.row_counts, tables, exported)


def refresh_with_late_rentals(
    spark: SparkSession,
    root: str,
    output: str,
    *,
    database: str = DATABASE,
    multiline: bool = False,
) -> DataFrame:
    """Refresh an existing warehouse and return the daily metrics before and after.

    This shows which dates were restated by late-arriving rentals. The previous metrics are null for
    new dates, and for all dates if no daily mart was committed, e.g. after an interrupted run.
    """
    before = _snapshot_daily_metrics(spark, output, database)
    run = refresh_warehouse(spark, root, output, database=database, multiline=multiline)
    after = spark.table(run.tables["daily_metrics"])
    comparison = after.join(
        before, F.col("rental_date").eqNullSafe(F.col("date_before")), "left"
    )
    metrics = [
        "transactions_before",
        "revenue_before",
        "total_transactions",
        "total_revenue",
    ]
    return comparison.select("rental_date", *metrics)


def _snapshot_daily_metrics(
    spark: SparkSession, output: str, database: str
) -> DataFrame:
    """Read the daily mart through the catalog and checkpoint it so it survives an overwrite."""
    empty_df = spark.createDataFrame(
        [], "date_before DATE, transactions_before BIGINT, revenue_before DOUBLE"
    )
    path = mart_paths(output)["daily_metrics"]
    if not is_committed(spark, path):
        return empty_df
    (table,) = register_marts(spark, {"daily_metrics": path}, database)
    return checkpoint(spark.table(table).toDF(*empty_df.columns))
