"""Log-linear model of rental prices.

The log amount is the sum of a linear spline over duration, a vehicle type effect, seasonality and a
one-way surcharge. On the log scale, even a 100x data entry error has little effect on the fit.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import clamp, zero_if_null
from fleetmetrics.functions.times import parse_time
from fleetmetrics.models.linear import (
    indicator,
    solve_ridge,
    compute_gram_matrix,
    weighted_sum,
    yearly_fourier_terms,
)
from fleetmetrics.operators.joins import join_rentals, lookup_join
from fleetmetrics.operators.prepare import filter_not_null, valid_rentals
from fleetmetrics.session import checkpoint, materialize_as_parquet

# Knots of the linear spline over rental duration.
_KNOT_HOURS = (2, 8, 24, 72, 168)
_LENGTH_STEPS = 20
# Keeps the coefficients finite when features are collinear.
_RIDGE_PENALTY = 0.01
# Guards against underflow and overflow in the exponential.
_LOG_AMOUNT_RANGE = (-700.0, 700.0)


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model: the log amount is a shared curve plus a vehicle type intercept."""

    #: An expression on prepared rentals with a positive duration.
    curve: Column
    #: The vehicle type intercept (``price_level``) for each ``vehicle_id`` in the vehicles table.
    levels: DataFrame
    #: The default intercept for unknown vehicles and for types with no chargeable rentals.
    usual_level: float

    @classmethod
    def fit(cls, rentals: DataFrame, vehicles: DataFrame) -> "PriceModel":
        """Fit on prepared rentals with a positive duration and amount; predict 1 if there are none.

        Rentals are scanned once and aggregated before any join: per vehicle, and per bucket of
        month, one-way flag and duration. The Gram matrix of the bucket means minus that of the type
        means is the within-type scatter matrix, which fits the curve for any number of types.
        """
        features = _features()
        names = [*(f"feature_{i}" for i in range(len(features))), "log_amount"]
        bucket = [
            F.month("rental_date"),
            _is_one_way(),
            F.floor(_log_duration() * _LENGTH_STEPS),
        ]
        means = checkpoint(
            rentals.filter(is_chargeable())
            .select("vehicle_id", F.struct(*bucket), *features, F.log("total_amount"))
            .toDF("vehicle_id", "cell", *names)
            .groupingSets([["vehicle_id"], ["cell"]], "vehicle_id", "cell")
            .agg(
                (F.grouping("cell") == 0).alias("is_cell"),
                F.count("*").alias("rentals"),
                *[F.avg(name).alias(name) for name in names],
            )
        )
        vehicle_types = get_latest_vehicle_types(vehicles)
        count = F.col("rentals")
        type_means = checkpoint(
            means.filter("NOT is_cell")
            .join(vehicle_types, "vehicle_id", "left")
            .groupBy("vehicle_type")
            .agg(
                F.sum(count),
                *[F.sum(count * F.col(name)) / F.sum(count) for name in names],
            )
            .toDF("vehicle_type", "rentals", *names)
        )
        signed_df = (
            means.filter("is_cell")
            .select(count, *names)
            .union(type_means.select(-count, *names))
        )
        *inputs, label = map(F.col, names)
        coefs = solve_ridge(
            compute_gram_matrix(signed_df, [*inputs, label], count),
            [_RIDGE_PENALTY] * len(inputs),
        )

        intercept = label - weighted_sum(inputs, coefs)
        (mean_intercept,) = type_means.agg(
            zero_if_null(F.sum(count * intercept) / F.sum(count))
        ).first()
        joined = lookup_join(
            vehicle_types,
            type_means.select("vehicle_type", intercept.alias("level")),
            "vehicle_type",
        )
        intercepts = joined.select(
            "vehicle_id",
            F.coalesce("level", F.lit(mean_intercept)).alias("price_level"),
        )
        return cls(
            weighted_sum(features, coefs),
            materialize_as_parquet(intercepts, "price-levels"),
            mean_intercept,
        )

    def log_amount(self) -> Column:
        """Return the predicted log amount for prepared rentals that are joined to ``levels``."""
        intercept = F.coalesce("price_level", F.lit(self.usual_level))
        return clamp(self.curve + intercept, *_LOG_AMOUNT_RANGE)


def predict_rental_amount(
    rentals: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_amount`` for positive-duration rentals starting on or after ``cutoff``.

    The model is trained only on rentals that start before the cutoff.
    """
    valid_df = valid_rentals(rentals).filter(F.col("rental_duration_hours") > 0)
    is_train = F.col("rental_date") < F.lit(cutoff)
    model = PriceModel.fit(valid_df.filter(is_train), vehicles)
    scoring_df = join_rentals(
        valid_df.filter(~is_train), model.levels, "vehicle_id", log=rentals
    )
    predicted = F.exp(model.log_amount()).alias("predicted_amount")
    return scoring_df.select("rental_id", "vehicle_id", "total_amount", predicted)


def get_latest_vehicle_types(vehicles: DataFrame) -> DataFrame:
    """Return the latest non-null type of each vehicle, trimmed and lowercased."""
    record = F.struct(
        parse_time("last_update_timestamp"),
        _normalize_vehicle_type().alias("vehicle_type"),
    )
    latest = F.max(F.when(F.col("vehicle_type").isNotNull(), record))
    by_vehicle = filter_not_null(vehicles, "vehicle_id").groupBy("vehicle_id")
    return by_vehicle.agg(latest["vehicle_type"].alias("vehicle_type"))


def is_chargeable() -> Column:
    """Check whether a prepared rental has a positive duration and a positive, finite amount."""
    amount = F.col("total_amount")
    return (F.col("rental_duration_hours") > 0) & (amount > 0) & (amount < math.inf)


def _normalize_vehicle_type() -> Column:
    return F.lower(F.trim("vehicle_type"))


def _log_duration() -> Column:
    return F.log1p("rental_duration_hours")


def _is_one_way() -> Column:
    return indicator(F.col("pickup_location") != F.col("dropoff_location"))


def _features() -> list[Column]:
    hinges = [
        F.greatest(_log_duration() - math.log1p(hours), F.lit(0.0))
        for hours in _KNOT_HOURS
    ]
    seasonality = yearly_fourier_terms(F.month("rental_date") / 12, harmonics=1)
    return [_log_duration(), *hinges, *seasonality, _is_one_way()]
