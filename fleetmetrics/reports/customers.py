"""Customer value and behavior reports. A customer is a non-null user id with rentals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import round_money, zero_if_null
from fleetmetrics.functions.times import month_number, to_hours
from fleetmetrics.operators.prepare import (
    dated_rentals,
    duration_seconds,
    filter_not_null,
    prepare_rentals,
)
from fleetmetrics.operators.running import running_in_blocks
from fleetmetrics.operators.skew import HOT_KEY_ROWS, hot_keys, split_hot_keys
from fleetmetrics.session import checkpoint

# The RFM score cut points have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
_DURATION_BLOCK_SECONDS = 2**16


def customer_spend(rentals: DataFrame) -> DataFrame:
    """Return total ``spend`` per ``user_id``, or null if none of their rentals has an amount."""
    return (
        filter_not_null(rentals, "user_id")
        .groupBy("user_id")
        .agg(F.sum("total_amount").alias("spend"))
    )


def customer_value_segments(
    rentals: DataFrame, low: float = 0.75, high: float = 1.25
) -> DataFrame:
    """Return customer count, spend and revenue share for the high, mid and low spend segments.

    The high segment spends at least ``high`` times the mean. The low segment spends less than
    ``low`` times the mean or has null spend.
    """
    customers = customer_spend(rentals)
    spend = F.col("spend")
    mean_spend = customers.agg(F.avg(spend)).scalar()
    segment = (
        F.when(spend >= high * mean_spend, "high")
        .when(spend >= low * mean_spend, "mid")
        .otherwise("low")
    )
    global_window = Window.partitionBy()
    return (
        customers.withColumn("segment", segment)
        .groupBy("segment")
        .agg(F.count("*").alias("users"), F.sum(spend).alias("total_spent"))
        .withColumn(
            "revenue_share",
            F.try_divide("total_spent", F.sum("total_spent").over(global_window)),
        )
    )


def customer_spend_deciles(rentals: DataFrame) -> DataFrame:
    """Compute exact customer deciles by descending spend, with cumulative revenue share.

    To avoid ranking all customers in one task, a blockwise running count assigns a rank range to
    each distinct spend value. Each range is then split across the deciles it overlaps.
    """
    # Checkpoint because these floating-point sums become shuffle keys and may vary if recomputed.
    customers = checkpoint(
        customer_spend(rentals).select(
            (-zero_if_null("spend")).alias("order"), F.lit(1).alias("users")
        )
    )
    # Log-scale blocks are about 0.1% of the spend wide, regardless of its magnitude.
    block = F.floor(F.signum("order") * F.log1p(F.abs("order")) * 1000)
    rank_ranges = running_in_blocks(
        customers, [], "order", block, {"through": (F.sum, "users")}
    ).select(
        (0 - F.col("order")).alias("spend"),
        (F.col("through") - F.col("users")).alias("before"),
        "through",
        customers.agg(F.count("*")).scalar().alias("everyone"),
    )

    def get_decile(rank_offset: Column) -> Column:
        return (
            F.call_function("div", rank_offset * 10, F.col("everyone")).cast("int") + 1
        )

    def get_last_rank(decile: Column) -> Column:
        return F.call_function("div", decile * F.col("everyone") + 9, F.lit(10))

    decile = F.col("decile")
    overlapping_deciles = F.sequence(
        get_decile(F.col("before")), get_decile(F.col("through") - 1)
    )
    user_count = F.least("through", get_last_rank(decile)) - F.greatest(
        "before", get_last_rank(decile - 1)
    )
    cumulative_spend = F.sum("total_spent").over(Window.orderBy("decile"))
    overall_spend = F.sum("total_spent").over(Window.partitionBy())
    return (
        rank_ranges.withColumn("decile", F.explode(overlapping_deciles))
        .groupBy("decile")
        .agg(
            F.sum(user_count).alias("users"),
            F.sum(user_count * F.col("spend")).alias("total_spent"),
            F.min("spend").alias("min_spent"),
        )
        .withColumn("cumulative_share", F.try_divide(cumulative_spend, overall_spend))
    )


def customer_rfm_scores(rentals: DataFrame) -> DataFrame:
    """Score each customer with a dated rental from 1 to 5 on recency, frequency and spend.

    Each score is the value's quintile across all customers, so equal values get the same score.
    """
    customers = (
        dated_rentals(filter_not_null(rentals, "user_id"))
        .groupBy("user_id")
        .agg(
            F.max("rental_date").alias("last_rental_date"),
            F.count("*").alias("rentals"),
            zero_if_null(F.sum("total_amount")).alias("total_spent"),
        )
    )
    rfm_metrics = {
        "recency_score": F.unix_date("last_rental_date"),
        "frequency_score": F.col("rentals"),
        "monetary_score": round_money("total_spent"),
    }
    # Subtract an epsilon so that rounding cannot move a cut point up by one customer.
    quintiles = [i / 5 - 1e-12 for i in range(1, 5)]
    cut_points = customers.agg(
        F.struct(
            *[
                F.percentile_approx(metric, quintiles, _QUANTILE_ACCURACY).alias(name)
                for name, metric in rfm_metrics.items()
            ]
        )
    ).scalar()

    def compute_score(name: str) -> Column:
        thresholds = F.col("cut_points")[name]
        return 1 + sum(
            (F.col(name) > thresholds[i]).cast("int") for i in range(len(quintiles))
        )

    return (
        customers.withColumns({**rfm_metrics, "cut_points": cut_points})
        .withColumns({name: compute_score(name) for name in rfm_metrics})
        .drop("cut_points")
    )


def cohort_retention(rentals: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first rental month."""
    active_months = (
        dated_rentals(filter_not_null(rentals, "user_id"))
        .groupBy("user_id", F.trunc("rental_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_users"), F.sum("revenue").alias("total_revenue")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_users).alias("retention"),
            "total_revenue",
        )
    )


def customer_behavior_profiles(
    rentals: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Profile customers by active period, longest gap, median duration, top station and one-way share.

    Regular customers are repartitioned by ``user_id``, which is cheaper than shuffling partial
    median aggregates. For hot keys (about ``hot_rows`` rentals or more), only distinct dates and
    stations are shuffled, and the median comes from ``_compute_blockwise_medians``.
    """
    hot_user_ids = hot_keys(rentals, "user_id", hot_rows)
    prepared = prepare_rentals(filter_not_null(rentals, "user_id")).select(
        "user_id",
        "rental_date",
        "pickup_location",
        (F.col("dropoff_location") != F.col("pickup_location"))
        .cast("int")
        .alias("one_way"),
        F.when(duration_seconds() >= 0, duration_seconds()).alias("seconds"),
    )
    regular_rentals, hot_rentals = split_hot_keys(prepared, "user_id", hot_user_ids)
    profile_aggs = [
        F.count("*").alias("rentals"),
        F.sort_array(F.collect_set("rental_date")).alias("dates"),
        F.mode("pickup_location", deterministic=True).alias("usual_location"),
        F.avg("one_way").alias("one_way_share"),
    ]
    median = F.median("seconds").alias("median")
    profiles = (
        regular_rentals.repartition("user_id")
        .groupBy("user_id")
        .agg(*profile_aggs, median)
    )
    if hot_user_ids:
        # Safe to broadcast: there is one row per hot key, and ``hot_keys`` caps the key count.
        medians = F.broadcast(
            _compute_blockwise_medians(filter_not_null(hot_rentals, "seconds"))
        )
        hot_profiles = (
            hot_rentals.groupBy("user_id")
            .agg(*profile_aggs)
            .join(medians, "user_id", "left")
        )
        profiles = profiles.unionByName(hot_profiles)
    gaps = F.transform(
        "dates", lambda date, index: F.datediff(date, F.get("dates", index - 1))
    )
    return profiles.select(
        "user_id",
        "rentals",
        F.array_min("dates").alias("first_rental_date"),
        F.array_max("dates").alias("last_rental_date"),
        F.array_max(gaps).alias("longest_gap_days"),
        to_hours(F.col("median")).alias("median_hours"),
        "usual_location",
        "one_way_share",
    )


def _compute_blockwise_medians(durations: DataFrame) -> DataFrame:
    """Compute the exact ``median`` of ``seconds`` for a few users with a blockwise running count."""
    running_counts = running_in_blocks(
        durations.withColumn("rentals", F.lit(1)),
        ["user_id"],
        "seconds",
        F.floor(F.col("seconds") / _DURATION_BLOCK_SECONDS),
        {"through": (F.sum, "rentals")},
    )
    midpoints = running_counts.groupBy("user_id").agg(
        (F.max("through") / 2).alias("half")
    )
    lower_median = F.min(F.when(F.col("through") >= F.col("half"), F.col("seconds")))
    upper_median = F.min(F.when(F.col("through") > F.col("half"), F.col("seconds")))
    return (
        running_counts.join(F.broadcast(midpoints), "user_id")
        .groupBy("user_id")
        .agg(((lower_median + upper_median) / 2).alias("median"))
    )
