"""Aggregate rentals per key and join the totals to vehicle and station attributes.

A rental counts once per matching vehicle or station row. Joining first would shuffle the whole
rental log and fan out its rows. Instead, the log is pre-aggregated per key, which map-side
aggregation handles regardless of skew, and each total is multiplied by the number of matching rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.prepare import (
    duration_seconds,
    filter_not_null,
    parse_rental_times,
)

_AMOUNT_MEASURES = (
    "count(*) AS rentals",
    "count(total_amount) AS priced_rentals",
    "sum(total_amount) AS revenue",
    "max(total_amount) AS largest",
    "min(total_amount) AS smallest",
)
_ADDITIVE_MEASURES = ("rentals", "priced_rentals", "revenue", "seconds")


def measures(timed: bool) -> list[Column]:
    """Return the base aggregates for all marts, plus total rental ``seconds`` if ``timed``."""
    amount_aggs = [F.expr(measure) for measure in _AMOUNT_MEASURES]
    return (
        [*amount_aggs, F.sum(duration_seconds()).alias("seconds")]
        if timed
        else amount_aggs
    )


def rental_totals(
    rentals: DataFrame, *keys: Column | str, timed: bool = False
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, including null keys. Spark prunes unused measures."""
    return (
        (parse_rental_times(rentals) if timed else rentals)
        .groupBy(*keys)
        .agg(*measures(timed))
    )


def join_vehicle_attributes(
    totals: DataFrame, vehicles: DataFrame, *attributes: str
) -> DataFrame:
    """Join vehicle ``attributes`` to totals on ``vehicle_id``; unmatched rows get nulls."""
    return _join_dimension(totals, vehicles, "vehicle_id", attributes)


def join_station_attributes(
    totals: DataFrame, locations: DataFrame, *attributes: str
) -> DataFrame:
    """Join station ``attributes`` to totals on ``pickup_location``; unmatched rows get nulls."""
    stations = locations.withColumnRenamed("location_id", "pickup_location")
    return _join_dimension(totals, stations, "pickup_location", attributes)


def _join_dimension(
    totals: DataFrame, dimension: DataFrame, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    dimension_counts = (
        filter_not_null(dimension, key)
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("listings"))
    )
    fanout = F.coalesce("listings", F.lit(1))
    return (
        totals.join(dimension_counts, key, "left")
        .withColumns(
            {
                name: F.col(name) * fanout
                for name in _ADDITIVE_MEASURES
                if name in totals.columns
            }
        )
        .drop("listings")
    )
