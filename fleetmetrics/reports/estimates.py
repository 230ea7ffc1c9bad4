"""Low-cost approximate metrics for dashboards. Tasks shuffle fixed-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.prepare import dated_rentals, filter_not_null

# 2**12 registers per sketch give distinct counts with a standard error of 1.6%.
_SKETCH_BITS = 12
# Percentiles have a relative rank error of at most 1/1000.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_TRAILING_DAYS = (1, 7, 30)


def approx_location_reach(rentals: DataFrame) -> DataFrame:
    """Count rentals exactly and estimate distinct vehicles and customers per pickup station."""
    return rentals.groupBy("pickup_location").agg(
        F.count("*").alias("total_transactions"),
        F.hll_sketch_estimate(_build_hll_sketch("vehicle_id")).alias("approx_vehicles"),
        F.hll_sketch_estimate(_build_hll_sketch("user_id")).alias("approx_users"),
    )


def approx_rolling_active_users(rentals: DataFrame) -> DataFrame:
    """Estimate distinct customers over the trailing 1, 7 and 30 days for each day with rentals.

    Rentals are scanned once to build one HLL sketch per day. Each sketch is then merged into every
    trailing window that contains its day.
    """
    age_days = F.col("age")

    def estimate_active_users(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(age_days < days, F.col("users")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return (
        dated_rentals(filter_not_null(rentals, "user_id"))
        .groupBy("rental_date")
        .agg(F.count("*").alias("rentals"), _build_hll_sketch("user_id").alias("users"))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(_TRAILING_DAYS) - 1)))
        )
        .groupBy(F.date_add("rental_date", age_days).alias("rental_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("rentals"))).alias("total_transactions"),
            *map(estimate_active_users, _TRAILING_DAYS),
        )
        .filter(F.col("total_transactions").isNotNull())
    )


def approx_amount_percentiles(rentals: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of rental amounts per pickup station."""
    percentiles = F.percentile_approx(
        "total_amount", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_not_null(rentals, "total_amount")
        .groupBy("pickup_location")
        .agg(
            F.count("*").alias("amounts"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )


def _build_hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
    )
