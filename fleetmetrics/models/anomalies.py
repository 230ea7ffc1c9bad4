"""Score and rank anomalous rentals for finance review.

Each rental has two metrics: its amount relative to the expected price, and its duration. Both are
converted to z-scores against other rentals of the same customer, vehicle and station. Rule
violations add a fixed penalty, independent of the peer groups.

The number of vehicles and customers grows with the rental log, so it is shuffled once by each key
and aggregated within those partitions. Group moments are reduced to z-scores before the next
shuffle.
"""

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.times import parse_time, to_hours, utc_date
from fleetmetrics.models.pricing import PriceModel, is_chargeable
from fleetmetrics.operators.joins import partitioned_salted_join, salted_join
from fleetmetrics.operators.prepare import (
    duration_seconds,
    prepare_rentals,
    valid_rentals,
)
from fleetmetrics.operators.running import running_in_blocks
from fleetmetrics.operators.skew import hot_keys
from fleetmetrics.session import overriding, materialize_as_parquet

_PEER_GROUP_KEYS = {
    "customer": "user_id",
    "vehicle": "vehicle_id",
    "station": "pickup_location",
}
_METRICS = ("amount", "duration")
_FACT_COLUMNS = (
    "rental_id",
    *_PEER_GROUP_KEYS.values(),
    "rental_date",
    "seconds",
    "total_amount",
)

# Smooth each peer group with this many typical rentals so small groups don't understate variance.
_PRIOR_RENTALS = 10
# Both metrics are on a log scale, so this floor means a 10% difference is never anomalous.
_MIN_STDDEV = 0.1
_Z_SCORE_THRESHOLD = 3.0
_STEPS_PER_POINT = 1000
# Whole-stage codegen would fuse the scoring step into a method too large for the JVM to JIT-compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# The intermediate tables are mostly IDs, which the default codec compresses poorly.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_GlobalStats = dict[str, tuple[float, float]]


def score_unusual_rentals(
    rentals: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return every rental with a non-negative ``anomaly_score``, its ``reasons`` and ``rank``.

    Rank 1 is the most anomalous, and tied scores share a rank. Typical rentals score about 1.
    ``customer_score``, ``vehicle_score`` and ``station_score`` hold the largest absolute z-score
    against each peer group; the overall score is their mean plus any rule violation penalties.
    """
    price_model = PriceModel.fit(valid_rentals(rentals), vehicles)
    hot_vehicles = hot_keys(rentals, "vehicle_id")
    hot_customers = hot_keys(rentals, "user_id")
    with overriding(rentals.sparkSession, {**_CODEGEN_CONF, **_COMPRESSION_CONF}):
        metrics_df = _with_metrics(
            materialize_as_parquet(
                _with_expected_price(rentals, price_model, hot_vehicles),
                "priced-rentals",
            )
        )
        station_moments = materialize_as_parquet(
            _group_moments(metrics_df, "pickup_location"), "station-moments"
        )
        global_stats = _compute_global_stats(
            station_moments.select("moments.*")
            .agg(*map(_merge_moments, _METRICS))
            .first()
        )

        enriched = _with_hot_moments(metrics_df, metrics_df, "vehicle_id", hot_vehicles)
        enriched = _compare_to_peers(enriched, "vehicle", global_stats)
        enriched = partitioned_salted_join(
            enriched, _summarize_accounts(users), "user_id", hot_customers
        )
        enriched = _with_moments(enriched, "user_id")
        enriched = _with_hot_moments(enriched, metrics_df, "user_id", hot_customers)
        enriched = _compare_to_peers(enriched, "customer", global_stats)
        enriched = salted_join(
            enriched, station_moments, "pickup_location", log=metrics_df
        )
        enriched = _compare_to_peers(enriched, "station", global_stats)
        return _with_rank(materialize_as_parquet(_score(enriched), "scores"))


def _with_expected_price(
    rentals: DataFrame, price_model: PriceModel, hot_vehicles: list
) -> DataFrame:
    """Return each rental's fact columns, expected log amount and per-vehicle ``moments``."""
    facts = prepare_rentals(rentals).withColumn("seconds", duration_seconds())
    facts = facts.select(*_FACT_COLUMNS, "dropoff_location")
    priced = (
        partitioned_salted_join(facts, price_model.levels, "vehicle_id", hot_vehicles)
        .withColumn("rental_duration_hours", to_hours(F.col("seconds")))
        .withColumn("expected_log_amount", price_model.log_amount())
    )
    return _with_moments(priced, "vehicle_id").select(
        *_FACT_COLUMNS,
        "expected_log_amount",
        F.col("price_level").isNotNull().alias("is_listed"),
        "moments",
    )


def _with_metrics(rentals: DataFrame) -> DataFrame:
    """Derive the hours and metric columns, which is cheaper than shuffling or storing them."""
    hours = F.col("rental_duration_hours")
    expected = F.col("expected_log_amount")
    return rentals.withColumn(
        "rental_duration_hours", to_hours(F.col("seconds"))
    ).withColumns(
        {
            "expected_amount": F.when(hours > 0, F.exp(expected)),
            "amount": F.when(is_chargeable(), F.log("total_amount") - expected),
            "duration": F.when(hours >= 0, F.log1p(hours)),
        }
    )


def _moments(window: WindowSpec | None = None) -> Column:
    """Return each metric's count, sum and sum of squares, as an aggregate or over ``window``."""

    def aggregate_metric(side: str) -> Column:
        aggs = F.count(side), F.sum(side), F.sum(F.col(side) * F.col(side))
        n, total, sum_sq = (
            aggs if window is None else (agg.over(window) for agg in aggs)
        )
        return F.struct(
            n.alias("n"),
            zero_if_null(total).alias("total"),
            zero_if_null(sum_sq).alias("squares"),
        ).alias(side)

    return F.struct(*map(aggregate_metric, _METRICS))


def _merge_moments(side: str) -> Column:
    """Sum one metric's ``_moments`` across groups."""
    sums = [zero_if_null(F.sum(f"{side}.{name}")) for name in ("n", "total", "squares")]
    return F.struct(*sums).alias(side)


def _group_moments(metrics_df: DataFrame, key: str) -> DataFrame:
    return metrics_df.groupBy(key).agg(_moments().alias("moments"))


def _with_moments(salted: DataFrame, key: str) -> DataFrame:
    """Add the metrics and their ``moments`` per ``key`` and salt. Null keys get null moments."""
    moments = F.when(F.col(key).isNotNull(), _moments(Window.partitionBy(key, "salt")))
    return _with_metrics(salted).withColumn("moments", moments).drop("salt")


def _with_hot_moments(
    rentals: DataFrame, metrics_df: DataFrame, key: str, hot: list
) -> DataFrame:
    """Replace the partial, per-salt ``moments`` of ``hot`` keys with those of all their rows."""
    if not hot:
        return rentals
    full_moments = materialize_as_parquet(
        _group_moments(metrics_df.filter(F.col(key).isin(hot)), key), "hot-moments"
    )
    joined = salted_join(rentals, full_moments.toDF(key, "whole"), key, log=metrics_df)
    return joined.withColumn("moments", F.coalesce("whole", "moments")).drop("whole")


def _summarize_accounts(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(
        F.lit(True).alias("has_account"),
        F.min(utc_date(parse_time("creation_date"))).alias("signed_up"),
        F.max(utc_date(parse_time("driver_license_expiry"))).alias("licensed_until"),
    )


def _compute_global_stats(company: Row) -> _GlobalStats:
    """Return the mean and mean square of each metric over all rentals."""
    return {
        metric: (total / max(n, 1), sum_sq / max(n, 1))
        for metric, (n, total, sum_sq) in company.asDict().items()
    }


def _peer_baseline(side: str, mean: float, mean_square: float) -> Column:
    """Return a peer group's smoothed means and the ``weight`` for leave-one-out adjustment."""
    moments = F.col("moments")[side]
    weight = 1 / (moments["n"] - 1 + _PRIOR_RENTALS)
    return F.struct(
        (weight * (moments["total"] + _PRIOR_RENTALS * mean)).alias("mean"),
        (weight * (moments["squares"] + _PRIOR_RENTALS * mean_square)).alias(
            "mean_square"
        ),
        weight.alias("weight"),
    )


def _z_score(
    value: Column, baseline: Column, mean: float, mean_square: float
) -> Column:
    """Return the absolute leave-one-out z-score, using global stats if there is no peer group."""

    def standardize(ref_mean: Column, ref_mean_square: Column) -> Column:
        variance = F.greatest(
            ref_mean_square - F.pow(ref_mean, 2), F.lit(_MIN_STDDEV**2)
        )
        return F.abs(value - ref_mean) / F.sqrt(variance)

    contribution = value * baseline["weight"]
    peer_z = standardize(
        baseline["mean"] - contribution, baseline["mean_square"] - contribution * value
    )
    return F.coalesce(peer_z, standardize(F.lit(mean), F.lit(mean_square)), F.lit(0.0))


def _compare_to_peers(
    rentals: DataFrame, group: str, global_stats: _GlobalStats
) -> DataFrame:
    """Replace a peer group's ``moments`` with the largest z-score and per-metric outlier flags."""
    metrics = {f"{group}_{metric}": metric for metric in _METRICS}
    baselines = {
        name: _peer_baseline(metric, *global_stats[metric])
        for name, metric in metrics.items()
    }
    z_scores = {
        name: _z_score(F.col(metric), F.col(name), *global_stats[metric])
        for name, metric in metrics.items()
    }
    return (
        rentals.withColumns(baselines)
        .withColumns(z_scores)
        .withColumn(f"{group}_score", F.greatest(*metrics))
        .withColumns({name: F.col(name) >= _Z_SCORE_THRESHOLD for name in metrics})
        .drop("moments")
    )


def _anomaly_rules() -> dict[str, tuple[Column, float]]:
    """Return each rule's violation condition and its penalty, on the z-score scale."""
    amount = F.col("total_amount")
    hours = F.col("rental_duration_hours")
    return {
        "negative_amount": (amount < 0, 6.0),
        "zero_amount": (amount == 0, 6.0),
        "ends_before_start": (hours < 0, 6.0),
        "zero_duration": (hours == 0, 2.0),
        "missing_amount": (amount.isNull(), 2.0),
        "unreadable_time": (hours.isNull(), 2.0),
        "unknown_customer": (F.col("has_account").isNull(), 1.0),
        "unknown_vehicle": (~F.col("is_listed"), 1.0),
        "before_sign_up": (F.col("rental_date") < F.col("signed_up"), 1.0),
        "expired_licence": (F.col("rental_date") > F.col("licensed_until"), 1.0),
    }


def _score(rentals: DataFrame) -> DataFrame:
    peer_scores = {group: F.col(f"{group}_score") for group in _PEER_GROUP_KEYS}
    outlier_flags = {
        metric: F.greatest(*[f"{group}_{metric}" for group in _PEER_GROUP_KEYS])
        for metric in _METRICS
    }
    rules = _anomaly_rules()
    total_penalty = sum(
        F.when(condition, penalty).otherwise(0.0)
        for condition, penalty in rules.values()
    )
    score = sum(peer_scores.values()) / len(peer_scores) + total_penalty
    reasons = [
        *[
            F.when(is_outlier, f"unusual_{metric}")
            for metric, is_outlier in outlier_flags.items()
        ],
        *[F.when(condition, name) for name, (condition, _) in rules.items()],
    ]
    return rentals.select(
        "rental_id",
        *_PEER_GROUP_KEYS.values(),
        "rental_date",
        "rental_duration_hours",
        "total_amount",
        "expected_amount",
        *[
            _quantize_score(z).alias(f"{group}_score")
            for group, z in peer_scores.items()
        ],
        _quantize_score(score).alias("anomaly_score"),
        F.concat_ws(",", *reasons).alias("reasons"),
    )


def _quantize_score(score: Column) -> Column:
    """Round in floating point, avoiding the per-row decimal conversion that ``round`` performs."""
    return F.rint(score * _STEPS_PER_POINT) / _STEPS_PER_POINT


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add ``rank`` from the cumulative count of higher-scoring rentals, avoiding a global sort."""
    counts = scored.select(
        (-F.col("anomaly_score")).alias("place"), F.lit(1).alias("rentals")
    )
    aggs = {"above": (F.sum, "rentals")}
    cumulative = running_in_blocks(
        counts, [], "place", F.floor("place"), aggs, inclusive=False
    )
    ranks = cumulative.select(F.abs("place"), zero_if_null("above") + 1).toDF(
        "anomaly_score", "rank"
    )
    ranked = salted_join(
        scored, materialize_as_parquet(ranks, "ranks"), "anomaly_score"
    )
    return ranked.select("rank", *scored.columns)
