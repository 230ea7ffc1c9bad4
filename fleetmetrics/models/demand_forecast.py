"""Top-down forecast of daily rentals per station.

Most stations have too few rentals to model individually. Weekday, seasonality and trend are fitted
on company-wide daily totals, and the forecast is allocated to stations by their recent share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import clamp, zero_if_null
from fleetmetrics.models.linear import (
    DAYS_PER_YEAR,
    indicator,
    solve_ridge,
    compute_gram_matrix,
    weighted_sum,
    yearly_fourier_terms,
)
from fleetmetrics.operators.prepare import dated_rentals, filter_not_null
from fleetmetrics.session import checkpoint

# The full history is used, with sample weights that decay exponentially at these half-lives.
_CURVE_HALF_LIFE_DAYS = 730
_SHARE_HALF_LIFE_DAYS = 180
# Ridge penalty, equivalent to observing this many days with zero effect. It shrinks seasonality
# and trend towards zero when the history is too short to distinguish them.
_SHRINKAGE_DAYS = 1.0
# Keeps the curve finite when an outlier date extrapolates it centuries into the past.
_LOG_RENTALS_RANGE = (-300.0, 300.0)


def forecast_location_demand(
    rentals: DataFrame, cutoff: date, days: int = 92
) -> DataFrame:
    """Forecast daily ``predicted_rentals`` per station for ``days`` days from ``cutoff``.

    Only rentals before the cutoff are used for training; stations without any get no forecast.
    ``actual_rentals`` is the observed count for the day, so a past cutoff gives a backtest.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    day = F.col("day")
    counts = checkpoint(
        dated_rentals(filter_not_null(rentals, "pickup_location"))
        .groupBy(
            "pickup_location", F.datediff("rental_date", F.lit(cutoff)).alias("day")
        )
        .agg(F.count("*").alias("rentals"))
    )
    # Days with no rentals company-wide are treated as missing data and excluded from training.
    daily_totals = checkpoint(
        counts.filter(day < 0).groupBy("day").agg(F.sum("rentals").alias("rentals"))
    )
    company_demand = _fit_company_demand(daily_totals)

    decay = F.pow(2.0, day / _SHARE_HALF_LIFE_DAYS)
    # One row per possible station opening day: decay-weighted company demand from that day on.
    cumulative_demand = daily_totals.select(
        day.alias("opened"),
        F.sum(decay * company_demand)
        .over(Window.orderBy(day.desc()))
        .alias("company_rentals"),
    )
    forecast = (
        counts.filter(day < 0)
        .groupBy("pickup_location")
        .agg(
            F.min(day).alias("opened"),
            F.sum(decay * F.col("rentals")).alias("station_rentals"),
        )
        .join(cumulative_demand, "opened", "left")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    )
    share = zero_if_null(F.try_divide("station_rentals", "company_rentals"))
    return forecast.join(
        counts.filter(day >= 0), ["pickup_location", "day"], "left"
    ).select(
        "pickup_location",
        F.date_add(F.lit(cutoff), day).alias("forecast_date"),
        zero_if_null("rentals").alias("actual_rentals"),
        (share * company_demand).alias("predicted_rentals"),
    )


def _fit_company_demand(daily_totals: DataFrame) -> Column:
    """Fit company-wide demand and return the expected rentals as an expression of ``day``."""
    day = F.col("day")
    years = day / DAYS_PER_YEAR
    weekday_dummies = [indicator(F.pmod(day, 7) == weekday) for weekday in range(7)]
    regressors = [*weekday_dummies, years, *yearly_fourier_terms(years, harmonics=2)]
    features = [F.lit(1.0), *regressors]
    decay = F.pow(2.0, day / _CURVE_HALF_LIFE_DAYS)
    gram = compute_gram_matrix(daily_totals, [*features, F.log("rentals")], decay)
    coefs = solve_ridge(gram, [0.0] + [_SHRINKAGE_DAYS] * len(regressors))
    return F.exp(clamp(weighted_sum(features, coefs), *_LOG_RENTALS_RANGE))
