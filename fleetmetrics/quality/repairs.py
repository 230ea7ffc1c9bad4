"""Actionable reports on missing or incorrect data in the rental log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.text import normalize_identifier
from fleetmetrics.functions.times import parse_time, utc_date
from fleetmetrics.operators.joins import lookup_join, salted_join
from fleetmetrics.operators.prepare import START, filter_not_null
from fleetmetrics.operators.totals import rental_totals

_BASELINE_DAYS = 28


def rental_log_gaps(daily_metrics: DataFrame) -> DataFrame:
    """Find date ranges with no rentals, which most likely indicate lost uploads.

    Expected rentals and revenue are extrapolated from the trading-day average over the four weeks
    before each gap. The window is unpartitioned because the input has only one row per day.
    """
    date_window = Window.orderBy(F.unix_date("rental_date"))
    baseline = date_window.rangeBetween(1 - _BASELINE_DAYS, Window.currentRow)
    next_date = F.lead("rental_date").over(date_window)
    gap_days = F.datediff(next_date, "rental_date") - 1
    return (
        filter_not_null(daily_metrics, "rental_date")
        .select(
            F.date_add("rental_date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            gap_days.alias("missing_days"),
            (gap_days * F.avg("total_transactions").over(baseline)).alias(
                "expected_rentals"
            ),
            (gap_days * F.avg(zero_if_null("total_revenue")).over(baseline)).alias(
                "expected_revenue"
            ),
        )
        .filter(F.col("missing_days") > 0)
    )


def orphan_key_repairs(
    rentals: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Find orphan user and vehicle ids that differ from a known id only in case or padding.

    A repair is proposed only if exactly one known id matches. ``rentals`` and ``total_revenue``
    show how much it would reassign from the unknown group.
    """

    def find_repairs(dimension: DataFrame, key: str) -> DataFrame:
        canonical_keys = (
            dimension.groupBy(normalize_identifier(key).alias("spelling"))
            .agg(F.min(key).alias("repaired_key"), F.max(key).alias("rival"))
            .filter(F.col("repaired_key") == F.col("rival"))
        )
        totals = rental_totals(filter_not_null(rentals, key), key).withColumn(
            "spelling", normalize_identifier(key)
        )
        # With a single normalized match, an id is an orphan if and only if it differs from it.
        return (
            lookup_join(totals, canonical_keys, "spelling", how="inner")
            .filter(F.col(key) != F.col("repaired_key"))
            .select(
                F.lit(key).alias("link"),
                F.col(key).alias("found_key"),
                "repaired_key",
                "rentals",
                F.col("revenue").alias("total_revenue"),
            )
        )

    return find_repairs(users, "user_id").unionByName(
        find_repairs(vehicles, "vehicle_id")
    )


def revenue_restatements(rentals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute how upserting ``deliveries`` into the log would change monthly rentals and revenue.

    ``restated`` equals ``logged`` minus ``replaced`` plus ``delivered``, where ``delivered`` uses
    the latest record for each rental id. Undated rentals are grouped under a null month.
    """
    valid = filter_not_null(deliveries, "rental_id")
    record = F.struct("delivered_at", "delivery_id", START, "total_amount")
    latest = valid.groupBy("rental_id").agg(F.max(record).alias("record"))
    delivered_ids = (
        valid.select("rental_id").distinct().withColumn("is_replaced", F.lit(True))
    )
    rental_log = rentals.select("rental_id", START, "total_amount")
    flagged_log = salted_join(rental_log, delivered_ids, "rental_id")
    filters = {
        "logged": F.col("delivery_id").isNull(),
        "replaced": F.col("is_replaced").isNotNull(),
        "delivered": F.col("delivery_id").isNotNull(),
        "restated": F.col("is_replaced").isNull(),
    }

    def build_aggregates(kind: str) -> list[Column]:
        revenue = zero_if_null(F.sum(F.when(filters[kind], F.col("total_amount"))))
        return [
            F.count_if(filters[kind]).alias(f"{kind}_rentals"),
            revenue.alias(f"{kind}_revenue"),
        ]

    return (
        flagged_log.unionByName(latest.select("record.*"), allowMissingColumns=True)
        .groupBy(F.trunc(utc_date(parse_time(START)), "month").alias("month_start"))
        .agg(*[expr for kind in filters for expr in build_aggregates(kind)])
    )
