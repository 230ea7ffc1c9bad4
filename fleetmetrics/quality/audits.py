"""Data quality, referential integrity and mart reconciliation audits for the rental log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.times import parse_time, utc_date
from fleetmetrics.operators.joins import salted_join
from fleetmetrics.operators.marts import COUNT_COLUMNS, REVENUE_COLUMNS
from fleetmetrics.operators.prepare import (
    dated_rentals,
    duration_seconds,
    parse_rental_times,
)
from fleetmetrics.operators.skew import HOT_KEY_ROWS, hot_keys
from fleetmetrics.schemas import RENTALS

_REQUIRED_COLUMNS = (
    "rental_id",
    "user_id",
    "vehicle_id",
    "pickup_location",
    "total_amount",
)

# Revenue totals match if they differ by at most half a cent plus the relative tolerance.
_ABSOLUTE_TOLERANCE = 0.005
_RELATIVE_TOLERANCE = 1e-9


def rental_quality_audit(rentals: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return the count and share of raw rental rows that fail each of ten data quality rules.

    ``repeated_row`` counts exact duplicates, excluding the first occurrence. ``conflicting_id``
    counts all rows of any rental id that has more than one distinct row.

    Both rules share one shuffle by id. To avoid skew, null ids and hot keys (about ``hot_rows``
    rows or more) are instead pre-aggregated map-side and shuffled on all columns.
    """
    row_rules = {
        **{f"missing_{name}": F.col(name).isNull() for name in _REQUIRED_COLUMNS},
        "negative_amount": F.col("total_amount") < 0,
        "unreadable_time": duration_seconds().isNull(),
        "negative_duration": duration_seconds() < 0,
    }
    copies = F.col("copies")
    counts = [
        F.sum(copies).alias("copies"),
        F.count("*").alias("variants"),
        *[
            F.sum(F.when(is_invalid, copies)).alias(rule)
            for rule, is_invalid in row_rules.items()
        ],
    ]

    def count_by_id(df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*RENTALS.names).agg(F.count("*").alias("copies"))
        return parse_rental_times(distinct_rows).groupBy("rental_id").agg(*counts)

    has_id = F.col("rental_id").isNotNull()
    is_unskewed = has_id & ~F.col("rental_id").isin(
        hot_keys(rentals, "rental_id", hot_rows)
    )
    unskewed = rentals.filter(is_unskewed).repartition("rental_id")
    id_counts = count_by_id(unskewed).union(count_by_id(rentals.filter(~is_unskewed)))
    has_conflict = has_id & (F.col("variants") > 1)
    failure_counts = {
        **{rule: F.col(rule) for rule in row_rules},
        "repeated_row": copies - F.col("variants"),
        "conflicting_id": F.when(has_conflict, copies),
    }
    return (
        id_counts.agg(
            F.sum(copies).alias("all_rows"),
            *[
                zero_if_null(F.sum(count)).alias(rule)
                for rule, count in failure_counts.items()
            ],
        )
        .unpivot("all_rows", list(failure_counts), "rule", "failed_rows")
        .select(
            "rule",
            "failed_rows",
            F.try_divide("failed_rows", "all_rows").alias("failed_share"),
        )
    )


def dimension_key_audit(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame
) -> DataFrame:
    """Count null, orphan, duplicate and unused keys for each foreign key in the rentals.

    ``extra_rows`` is the number of rows a join would add through duplicate dimension keys. Both
    sides are counted per key in one aggregation, so the join itself is never executed.
    """
    foreign_keys = {
        "user_id": (users, "user_id"),
        "vehicle_id": (vehicles, "vehicle_id"),
        "pickup_location": (locations, "location_id"),
        "dropoff_location": (locations, "location_id"),
    }

    def tag_key(
        fk: str, key: Column, fact_count: int = 0, dim_count: int = 0
    ) -> Column:
        return F.struct(
            F.lit(fk).alias("link"),
            key.cast("string").alias("key"),
            F.lit(fact_count).alias("uses"),
            F.lit(dim_count).alias("listings"),
        )

    def explode_keys(table: DataFrame, key_structs: list[Column]) -> DataFrame:
        return table.select(F.inline(F.array(*key_structs)))

    key_dfs = [
        # Placeholder rows keep each foreign key in the report even if both its tables are empty.
        explode_keys(
            rentals.sparkSession.sql("SELECT 1"),
            [tag_key(fk, F.lit(None)) for fk in foreign_keys],
        ),
        explode_keys(
            rentals, [tag_key(fk, F.col(fk), fact_count=1) for fk in foreign_keys]
        ),
        *[
            explode_keys(table, [tag_key(fk, F.col(key), dim_count=1)])
            for fk, (table, key) in foreign_keys.items()
        ],
    ]
    fact_count = F.col("uses")
    dim_count = F.col("listings")
    has_key = F.col("key").isNotNull()
    is_orphan = has_key & (dim_count == 0)

    def sum_if(condition: Column, value: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, value)))

    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("link", "key")
        .agg(F.sum(fact_count).alias("uses"), F.sum(dim_count).alias("listings"))
        .groupBy("link")
        .agg(
            sum_if(~has_key, fact_count).alias("null_key_rentals"),
            sum_if(is_orphan, fact_count).alias("orphan_rentals"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.count_if(has_key & (dim_count > 1)).alias("repeated_keys"),
            F.count_if(has_key & (fact_count == 0)).alias("unused_keys"),
            sum_if(has_key & (dim_count > 1), fact_count * (dim_count - 1)).alias(
                "extra_rows"
            ),
        )
    )


def reconcile_marts(
    rentals: DataFrame, marts: Mapping[str, DataFrame], counted_in: str | None = None
) -> DataFrame:
    """Reconcile the rental count and revenue of each mart, keyed by name, against the log.

    A mart fails reconciliation if it is stale or if duplicate keys caused double counting.
    If ``rentals`` is pre-aggregated, ``counted_in`` names its rental count column.
    """

    def aggregate_mart(name: str) -> DataFrame:
        count = (
            zero_if_null(F.sum(COUNT_COLUMNS[name]))
            if name in COUNT_COLUMNS
            else F.lit(None)
        )
        return marts[name].agg(
            F.lit(name).alias("mart"),
            count.cast("long").alias("mart_transactions"),
            zero_if_null(F.sum(REVENUE_COLUMNS[name])).alias("mart_revenue"),
        )

    count_expr = zero_if_null(F.sum(counted_in)) if counted_in else F.count("*")
    source_totals = rentals.agg(
        F.struct(
            count_expr.alias("rentals"),
            zero_if_null(F.sum("total_amount")).alias("revenue"),
        )
    ).scalar()
    comparison = reduce(DataFrame.unionByName, map(aggregate_mart, marts)).select(
        "mart",
        source_totals["rentals"].alias("source_transactions"),
        "mart_transactions",
        source_totals["revenue"].alias("source_revenue"),
        "mart_revenue",
    )
    tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs("source_revenue")
    same_revenue = F.abs(F.col("mart_revenue") - F.col("source_revenue")) <= tolerance
    same_count = F.coalesce(
        F.col("mart_transactions") == F.col("source_transactions"), F.lit(True)
    )
    return comparison.withColumn("balanced", same_revenue & same_count)


def expired_document_rentals(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return rentals that started after the expiry date of the customer's or the vehicle's licence.

    Uses the latest parseable expiry date on record. An unknown expiry is not treated as expired.
    """

    def get_latest_expiry(
        table: DataFrame, key: str, column: str, alias: str
    ) -> DataFrame:
        return table.groupBy(key).agg(F.max(utc_date(parse_time(column))).alias(alias))

    user_expiry = get_latest_expiry(
        users, "user_id", "driver_license_expiry", "driver_expiry"
    )
    vehicle_expiry = get_latest_expiry(
        vehicles, "vehicle_id", "expiration_date", "vehicle_expiry"
    )
    user_expired = F.col("rental_date") > F.col("driver_expiry")
    vehicle_expired = F.col("rental_date") > F.col("vehicle_expiry")
    expired_document = (
        F.when(user_expired & vehicle_expired, "both")
        .when(user_expired, "driver")
        .otherwise("vehicle")
    )
    with_users = salted_join(
        dated_rentals(rentals), user_expiry, "user_id", log=rentals
    )
    return (
        salted_join(with_users, vehicle_expiry, "vehicle_id", log=rentals)
        .filter(user_expired | vehicle_expired)
        .select(
            "rental_id",
            "user_id",
            "vehicle_id",
            "rental_date",
            "driver_expiry",
            "vehicle_expiry",
            expired_document.alias("expired"),
        )
    )
