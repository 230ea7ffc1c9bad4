"""Row-level joins from rentals to their vehicles, stations and customers.

No broadcast hints are used: Spark broadcasts a side whose measured size allows it and shuffles
otherwise. Each join is structured so that a shuffle splits hot keys across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import optimizer_barrier
from fleetmetrics.operators.prepare import filter_not_null, prepare_rentals
from fleetmetrics.operators.skew import HOT_KEY_ROWS, hot_keys
from fleetmetrics.session import SHUFFLE_PARTITIONS, fits_broadcast

_MAX_SALTS = 4096


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. An optimizer barrier on the join key stops Spark from reusing the partitioning of an
    aggregated ``lookup``, which would disable that optimization.
    """
    return rows.join(
        lookup.withColumn(keys[0], optimizer_barrier(keys[0])), list(keys), how
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    log: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``rows`` to ``table`` in one pass, salting null and hot keys if it needs a shuffle.

    AQE alone is not enough: it measures skew in compressed bytes, so it misses large numbers of
    identical rows. If ``rows`` is expensive to compute, pass ``log`` to sample instead.
    The salt blocks predicate pushdown; use ``join_rentals`` if the result will be filtered.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, key)
    skewed_keys = hot_keys(rows if log is None else log, key, hot_rows)
    return _salted_join(rows, table, key, skewed_keys, "left")


def partitioned_salted_join(
    rows: DataFrame, table: DataFrame, key: str, skewed_keys: list
) -> DataFrame:
    """Left-join with the result partitioned by ``key`` and ``salt``, ready for a window over both.

    ``rows`` is shuffled once, before the join widens it. Null keys and ``skewed_keys`` are
    spread over several salts, and every other key has one.
    """
    salted, replicated = _with_salts(rows, table, key, skewed_keys)
    return salted.repartition(key, "salt").join(replicated, [key, "salt"], "left")


def join_rentals(
    rentals: DataFrame, table: DataFrame, key: str, log: DataFrame | None = None
) -> DataFrame:
    """Left-join like ``salted_join``, but allow predicate pushdown.

    Only rentals with a null or hot key are salted, in a separate branch. The rest use an
    unsalted join, so filters on the result are pushed down to their scan.
    """
    if fits_broadcast(table):
        return lookup_join(rentals, table, key)
    skewed_keys = hot_keys(rentals if log is None else log, key)
    is_skewed = F.col(key).isin(skewed_keys)
    unsalted = lookup_join(filter_not_null(rentals, key).filter(~is_skewed), table, key)
    skewed_rentals = rentals.filter(F.col(key).isNull() | is_skewed)
    return unsalted.unionByName(
        _salted_join(skewed_rentals, table.filter(is_skewed), key, skewed_keys, "left")
    )


def join_vehicles(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left-join rentals to vehicles. Duplicate vehicle ids produce one row per match."""
    skewed_keys = [] if fits_broadcast(vehicles) else hot_keys(vehicles, "vehicle_id")
    if not skewed_keys:
        return join_rentals(rentals, vehicles, "vehicle_id")
    # Hot keys in ``vehicles`` always match, and only an inner join can split that side.
    is_skewed = F.col("vehicle_id").isin(skewed_keys).eqNullSafe(True)
    non_skewed = join_rentals(
        rentals.filter(~is_skewed), vehicles.filter(~is_skewed), "vehicle_id"
    )
    skewed_vehicles = vehicles.filter(is_skewed)
    skewed_rentals = rentals.filter(is_skewed)
    return non_skewed.unionByName(
        _salted_join(
            skewed_vehicles, skewed_rentals, "vehicle_id", skewed_keys, "inner"
        )
    )


def join_pickup_locations(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join rentals to pickup stations. Duplicate location ids produce one row per match."""
    return rentals.join(
        locations, F.col("pickup_location") == F.col("location_id"), "left"
    )


def join_users(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join ``per_user`` to ``users``. Duplicate user ids produce one row per match.

    This is normally a single outer join, but Spark can neither split its null-supplying side nor
    broadcast its preserved side. So if ``users`` is skewed, or only ``per_user`` is small enough
    to broadcast, matched and unmatched users are computed separately.
    """
    if skewed_keys := hot_keys(users, "user_id"):
        matched = _salted_join(
            filter_not_null(users, "user_id"), per_user, "user_id", skewed_keys, "inner"
        )
    elif fits_broadcast(per_user) and not fits_broadcast(users):
        matched = lookup_join(users, per_user, "user_id", how="inner")
    else:
        columns = dict.fromkeys(["user_id", *per_user.columns, *users.columns])
        return lookup_join(users, per_user, "user_id", how="right").select(*columns)
    # Spark would push an anti join below the ``per_user`` aggregation and aggregate rentals twice.
    user_ids = users.select("user_id").distinct().withColumn("is_listed", F.lit(True))
    unmatched = per_user.join(user_ids, "user_id", "left").filter(
        F.col("is_listed").isNull()
    )
    return unmatched.drop("is_listed").unionByName(matched, allowMissingColumns=True)


def enriched_rentals(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build a denormalized table of prepared rentals with vehicle and pickup station attributes."""
    prepared = prepare_rentals(rentals)
    vehicle_attributes = vehicles.select("vehicle_id", "brand", "vehicle_type")
    return join_pickup_locations(
        join_vehicles(prepared, vehicle_attributes), locations
    ).select(
        *prepared.columns, "brand", "vehicle_type", "location_name", "city", "state"
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, skewed_keys: list, how: str
) -> DataFrame:
    """Join ``rows`` to ``table``, salting null and skewed keys and replicating their matches."""
    salted, replicated = _with_salts(rows, table, key, skewed_keys)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def _with_salts(
    rows: DataFrame, table: DataFrame, key: str, skewed_keys: list
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to ``rows``, and replicate each row of ``table`` once per salt of its key."""
    max_salts = min(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), _MAX_SALTS)
    num_salts = F.lit(1)
    if skewed_keys:
        # The nth most frequent key has at most 1/n of the rows, which limits ``table`` replication.
        salts_by_rank = F.ceil(
            max_salts / F.array_position(F.lit(skewed_keys), F.col(key))
        ).cast("int")
        num_salts = F.when(F.col(key).isin(skewed_keys), salts_by_rank).otherwise(1)
    # Unlike a random salt, the partition id is stable across task retries.
    salt = F.spark_partition_id() % F.when(F.col(key).isNull(), max_salts).otherwise(
        num_salts
    )
    replicated = table.withColumn(key, optimizer_barrier(key))
    replicated = replicated.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return rows.withColumn("salt", salt), replicated
