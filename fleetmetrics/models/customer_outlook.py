"""Customer churn and spend prediction.

Training data consists of point-in-time snapshots of each customer, taken at every whole horizon
before the cutoff, back to their first rental, and labelled with the following horizon's outcome.
The fitted model scores the snapshots taken at the cutoff, so no data from the cutoff onwards
leaks into a prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import finite_or_null, zero_if_null
from fleetmetrics.models.linear import fit_logistic
from fleetmetrics.operators.prepare import dated_rentals, filter_not_null
from fleetmetrics.session import checkpoint

_ACTIVITY_DECAY_DAYS = 120
# Smoothing priors for short histories: extra days, and extra rentals at the global mean amount.
_PRIOR_DAYS = 90
_PRIOR_RENTALS = 2


def predict_customer_churn(
    rentals: DataFrame, cutoff: date, days: int = 184
) -> DataFrame:
    """Predict each customer's probability of not renting in the ``days`` days from ``cutoff``.

    ``churned`` is the observed outcome for that period, so a past cutoff gives a backtest.
    """
    train_df, scoring_df = _snapshots(rentals, cutoff, days)
    return scoring_df.select(
        "user_id",
        F.date_sub(F.lit(cutoff), "days_since_last").alias("last_rental_date"),
        _is_churned().alias("churned"),
        _fit_churn(train_df).alias("churn_probability"),
    )


def predict_customer_spend(
    rentals: DataFrame, cutoff: date, days: int = 184
) -> DataFrame:
    """Predict each customer's spend in the ``days`` days from ``cutoff``.

    The prediction is the product of retention probability, rental rate and smoothed mean amount,
    calibrated to match total spend over the training horizons. ``actual_spend`` is the observed
    spend for the period, so a past cutoff gives a backtest.
    """
    train_df, scoring_df = _snapshots(rentals, cutoff, days)
    past_spend = F.greatest(finite_or_null("past_spend"), F.lit(0.0))
    global_mean = scoring_df.agg(F.sum(past_spend) / F.sum("rentals")).first()[0] or 0.0
    mean_amount = (past_spend + _PRIOR_RENTALS * global_mean) / (
        F.col("rentals") + _PRIOR_RENTALS
    )
    rental_rate = (F.col("rentals") + 1) / (F.col("days_since_first") + _PRIOR_DAYS)
    expected = (1 - _fit_churn(train_df)) * rental_rate * days * mean_amount
    scale = train_df.agg(
        F.try_divide(F.sum(finite_or_null("actual_spend")), F.sum(expected))
    ).first()[0]
    predicted = expected * (1.0 if scale is None else max(scale, 0.0))
    return scoring_df.select(
        "user_id", "past_spend", "actual_spend", predicted.alias("predicted_spend")
    )


def _snapshots(
    rentals: DataFrame, cutoff: date, days: int
) -> tuple[DataFrame, DataFrame]:
    """Build training snapshots (before the cutoff) and scoring snapshots (at it) in one scan."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")

    age = F.col("age")
    period = F.col("period")
    horizon = F.col("horizon")
    # Period 0 starts at the cutoff and period 1 precedes it. The date range bounds their count.
    period_stats = (
        dated_rentals(filter_not_null(rentals, "user_id"))
        .withColumn("age", F.datediff(F.lit(cutoff), "rental_date"))
        .withColumn("period", F.ceil(age / days).cast("int"))
        .filter(period >= 0)
        .groupBy("user_id", "period")
        .agg(
            F.count("*").alias("rentals"),
            F.min(age).alias("least_age"),
            F.max(age).alias("greatest_age"),
            F.sum(_decay_weight(age - (period - 1) * days)).alias("activity"),
            F.sum("total_amount").alias("spend"),
        )
    )

    def when_before_snapshot(column: Column | str) -> Column:
        return F.when(
            period > horizon, F.col(column) if isinstance(column, str) else column
        )

    def sum_label_period(name: str) -> Column:
        return zero_if_null(F.sum(F.when(period == horizon, F.col(name))))

    decayed_activity = F.col("activity") * _decay_weight((period - 1 - horizon) * days)
    snapshots = checkpoint(
        period_stats.groupBy("user_id")
        .agg(F.collect_list(F.struct(period_stats.columns[1:])).alias("periods"))
        .withColumn(
            "horizon", F.explode(F.sequence(F.lit(0), F.array_max("periods.period")))
        )
        .select("user_id", "horizon", F.inline("periods"))
        .groupBy("user_id", "horizon")
        .agg(
            F.sum(when_before_snapshot("rentals")).alias("rentals"),
            (F.min(when_before_snapshot("least_age")) - horizon * days).alias(
                "days_since_last"
            ),
            (F.max("greatest_age") - horizon * days).alias("days_since_first"),
            F.sum(when_before_snapshot(decayed_activity)).alias("activity"),
            zero_if_null(F.sum(when_before_snapshot("spend"))).alias("past_spend"),
            sum_label_period("rentals").alias("actual_rentals"),
            sum_label_period("spend").alias("actual_spend"),
        )
        .filter(F.col("rentals") > 0)
    )
    return snapshots.filter(horizon > 0), snapshots.filter(horizon == 0)


def _decay_weight(days: Column) -> Column:
    return F.exp(-days / _ACTIVITY_DECAY_DAYS)


def _is_churned() -> Column:
    return F.col("actual_rentals") == 0


def _fit_churn(train_df: DataFrame) -> Column:
    recency = F.col("days_since_last")
    tenure = F.col("days_since_first")
    # Expected number of rentals since the customer's last one, at their historical rental rate.
    missed = recency * F.col("rentals") / (tenure - recency + _PRIOR_DAYS)
    features = [
        F.log(recency),
        F.log(tenure),
        F.log("rentals"),
        F.log1p("activity"),
        F.log1p(missed),
    ]
    return fit_logistic(train_df, features, _is_churned())
