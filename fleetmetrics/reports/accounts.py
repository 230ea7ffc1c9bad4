"""Customer account reports: identity resolution and sign-up conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.functions.text import normalize_identifier
from fleetmetrics.functions.times import parse_time, utc_date
from fleetmetrics.operators.components import connected_components
from fleetmetrics.operators.joins import salted_join
from fleetmetrics.operators.prepare import filter_not_null, prepare_rentals
from fleetmetrics.session import checkpoint

_CONVERSION_DAYS = (30, 90)


def linked_customer_accounts(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Resolve each account to a customer, with that customer's account count and total spend.

    Accounts are linked transitively by shared emails or licence numbers, ignoring leading and
    trailing spaces and ASCII case. ``customer_id`` is the minimum user id of the linked accounts.
    """
    accounts = filter_not_null(users, "user_id")
    components = connected_components(_links(accounts)).withColumnRenamed(
        "node", "user_id"
    )
    account_spend = (
        accounts.select("user_id", F.lit(True).alias("is_account"))
        .unionByName(
            rentals.select("user_id", "total_amount"), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            F.max("is_account").alias("is_account"),
            F.sum("total_amount").alias("spend"),
        )
        .filter("is_account")
        .join(components, "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("customer_id"), "spend")
    )
    account_spend = checkpoint(account_spend)
    customer_totals = account_spend.groupBy("customer_id").agg(
        F.count("*").alias("accounts"),
        zero_if_null(F.sum("spend")).alias("customer_spent"),
    )
    return salted_join(account_spend, customer_totals, "customer_id").select(
        "user_id", "customer_id", "accounts", "customer_spent"
    )


def signup_conversion(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Count accounts that rented per monthly sign-up cohort: overall and within 30 and 90 days.

    The sign-up date is the earliest parseable ``creation_date``; accounts without one are grouped
    under a null month. A rental that predates sign-up is treated as made on the sign-up date.
    """
    signup_date = utc_date(parse_time("creation_date")).alias("signed_up")
    accounts = users.select("user_id", signup_date, F.lit(True).alias("is_account"))
    events = prepare_rentals(rentals).select(
        "user_id", "rental_date", F.lit(True).alias("rented")
    )
    lag_days = F.datediff("rental_date", "signed_up")
    return (
        filter_not_null(
            accounts.unionByName(events, allowMissingColumns=True), "user_id"
        )
        .groupBy("user_id")
        .agg(
            *[
                F.min(c).alias(c)
                for c in ("signed_up", "is_account", "rental_date", "rented")
            ]
        )
        .filter("is_account")
        .groupBy(F.trunc("signed_up", "month").alias("signup_month"))
        .agg(
            F.count("*").alias("accounts"),
            F.count("rented").alias("converted"),
            *[
                F.count_if(lag_days <= days).alias(f"converted_{days}d")
                for days in _CONVERSION_DAYS
            ],
            (F.count("rented") / F.count("*")).alias("conversion_rate"),
            F.avg(F.when(lag_days < 0, 0).otherwise(lag_days)).alias(
                "avg_days_to_first_rental"
            ),
        )
    )


def _links(accounts: DataFrame) -> DataFrame:
    """Link accounts sharing an identifier to their minimum user id, avoiding all-pairs edges."""
    values = F.array(
        normalize_identifier("email"), normalize_identifier("driver_license_number")
    )
    identifiers = (
        accounts.select("user_id", F.posexplode(values).alias("kind", "value"))
        .filter(F.col("value") != "")
        .select("user_id", F.concat_ws(" ", "kind", "value").alias("value"))
    )
    shared = (
        identifiers.groupBy("value")
        .agg(F.min("user_id").alias("least"), F.max("user_id").alias("greatest"))
        .filter(F.col("least") != F.col("greatest"))
    )
    return filter_not_null(salted_join(identifiers, shared, "value"), "least").select(
        "user_id", "least"
    )
