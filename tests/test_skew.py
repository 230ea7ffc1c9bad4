"""Test that plans optimized for hot keys and long graph chains match naive implementations."""

import random

import pytest
from pyspark.sql import functions as F

from fleetmetrics.models import anomalies
from fleetmetrics.operators.components import connected_components
from fleetmetrics.operators.joins import (
    join_rentals,
    join_users,
    join_vehicles,
    salted_join,
)
from fleetmetrics.operators.running import (
    running_by_block,
    running_by_key,
    running_by_position,
)
from fleetmetrics.operators.skew import hot_keys
from fleetmetrics.plain_sql import plain_sql
from fleetmetrics.quality import audits, repairs
from fleetmetrics.quality import queries as quality_queries
from fleetmetrics.reports import customers, fleet, logistics, queries, revenue
from fleetmetrics.session import overriding
from fleetmetrics.sources.tables import Tables
from tests.comparison import assert_results_equal, rows, run_sql
from tests.made_up import make_delivery, make_dataframe, make_rental

PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def test_hot_keys_returns_only_frequent_non_null_keys(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 3 == 1, row_id)
    assert hot_keys(spark.range(300_000).select(key.alias("key")), "key") == [-1]


@pytest.mark.parametrize("hot", [[], ["a"], ["a", "b"]])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_brute_force(spark, hot, inclusive):
    rng = random.Random(0)
    values = [None, *range(-5, 9)]
    records = [
        (n, rng.choice("aab"), rng.randint(-20, 20), rng.choice(values))
        for n in range(150)
    ]
    df = spark.createDataFrame(records, "n INT, key STRING, at BIGINT, value INT")
    aggregations = {"total": (F.sum, "value"), "top": (F.max, "n")}
    args = df, "key", "at", aggregations
    per_position_df = running_by_position(
        *args, hot=hot, block_width=7, inclusive=inclusive
    )
    if hot:
        per_row_df = running_by_block(*args, block_width=7, inclusive=inclusive)
    else:
        per_row_df = running_by_key(*args, inclusive)

    def aggregate_naively(key, position):
        frame = [r for r in records if r[1] == key and r[2] < position + inclusive]
        non_null = [r[3] for r in frame if r[3] is not None]
        return (
            key,
            position,
            sum(non_null) if non_null else None,
            max((r[0] for r in frame), default=None),
        )

    expected = [
        (n, *aggregate_naively(key, position)) for n, key, position, _ in records
    ]
    assert rows(per_row_df, "n", "key", "at", *aggregations) == expected
    assert rows(per_position_df, "key", "at", *aggregations) == sorted(
        {row[1:] for row in expected}
    )


def max_task_share(df) -> float:
    partition_sizes = [
        n for (n,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_dataframe(spark, key: str):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    row_id = F.col("id")
    value = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(120_000, numPartitions=16).select(value.alias(key))


@pytest.mark.parametrize("join", [join_rentals, salted_join])
def test_join_distributes_duplicate_rows_and_null_keys_across_partitions(spark, join):
    row_id = F.col("id")
    skewed_df = make_skewed_dataframe(spark, "key")
    dim_df = spark.range(20_000).select(
        (row_id % 10_000).alias("key"), row_id.alias("listing")
    )
    with overriding(spark, PLAIN_SHUFFLE_SETTINGS):
        joined_df = join(skewed_df, dim_df, "key")
        assert max_task_share(joined_df) < 1 / 6
    expected = skewed_df.join(dim_df, "key", "left")
    assert_results_equal(
        *(df.groupBy("key", "listing").count() for df in (joined_df, expected))
    )


@pytest.mark.parametrize(
    "join, key", [(join_users, "user_id"), (join_vehicles, "vehicle_id")]
)
def test_join_distributes_duplicate_dimension_rows_across_partitions(spark, join, key):
    ids_df = spark.range(3000).toDF(key)
    dim_df = make_skewed_dataframe(spark, key).withColumn("listed", F.lit(1))
    with overriding(spark, PLAIN_SHUFFLE_SETTINGS):
        joined_df = join(ids_df, dim_df)
        assert max_task_share(joined_df) < 1 / 4
    assert_results_equal(joined_df, ids_df.join(dim_df, key, "left"))


def test_restatements_distribute_hot_rental_id_across_partitions(spark, monkeypatch):
    task_shares = []

    def salted_join_spy(*args):
        task_shares.append(max_task_share(joined_df := salted_join(*args)))
        return joined_df

    monkeypatch.setattr(repairs, "salted_join", salted_join_spy)
    rentals = make_skewed_dataframe(spark, "id").selectExpr(
        "string(id) AS rental_id",
        "'2024-01-01' AS rental_start_time",
        "1D AS total_amount",
    )
    deliveries = make_dataframe(
        spark, "rental_deliveries", [make_delivery(1, 0, "0", 5.0, start="2024-01-02")]
    )
    with overriding(spark, PLAIN_SHUFFLE_SETTINGS):
        result = repairs.revenue_restatements(rentals, deliveries)
        assert rows(result, "replaced_rentals", "restated_revenue") == [
            (40_000, 80_005.0)
        ]
    assert task_shares[0] < 1 / 6


@pytest.mark.parametrize("hot_rows", [1, 30], ids=["all hot", "one hot"])
@pytest.mark.parametrize(
    "report",
    [
        fleet.vehicle_idle_time,
        fleet.double_booked_rentals,
        fleet.vehicle_metrics_as_of,
        customers.customer_behavior_profiles,
        logistics.empty_vehicle_moves,
    ],
)
def test_splitting_hot_keys_preserves_report_results(
    spark, messy_tables, report, hot_rows
):
    tables = Tables(spark, messy_tables)
    extra_inputs = [tables.vehicles] if report is fleet.vehicle_metrics_as_of else []
    expected = run_sql(plain_sql(getattr(queries, report.__name__)), messy_tables)
    assert_results_equal(
        report(tables.rentals, *extra_inputs, hot_rows=hot_rows), expected
    )


@pytest.mark.parametrize("hot_rows", [1, 3], ids=["all hot", "some hot"])
def test_splitting_hot_ids_preserves_quality_audit_results(
    spark, messy_tables, hot_rows
):
    expected = run_sql(plain_sql(quality_queries.rental_quality_audit), messy_tables)
    rentals = Tables(spark, messy_tables).rentals
    assert_results_equal(audits.rental_quality_audit(rentals, hot_rows), expected)


@pytest.mark.parametrize(
    "hot_rows, settings",
    [(1, {}), (30, PLAIN_SHUFFLE_SETTINGS)],
    ids=["all hot", "one hot"],
)
def test_splitting_hot_peer_groups_preserves_anomaly_scores(
    spark, messy_tables, monkeypatch, hot_rows, settings
):
    tables = Tables(spark, messy_tables)
    inputs = tables.rentals, tables.vehicles, tables.users
    expected = anomalies.score_unusual_rentals(*inputs)
    monkeypatch.setattr(
        anomalies, "hot_keys", lambda df, key: hot_keys(df, key, hot_rows)
    )
    with overriding(spark, settings):
        assert_results_equal(anomalies.score_unusual_rentals(*inputs), expected)


def test_quality_audit_shuffles_non_skewed_ids_once(spark, messy_tables):
    with overriding(spark, PLAIN_SHUFFLE_SETTINGS):
        audit = quality_queries.rental_quality_audit(spark, messy_tables)
        plan = audit._jdf.queryExecution().executedPlan().toString()
    non_skewed_branch = plan[plan.index("Union") : plan.index("FileScan")]
    assert non_skewed_branch.count("Exchange") == 1


@pytest.mark.parametrize("coalesce", ["true", "false"], ids=["one task", "many tasks"])
def test_connected_components_on_chain_star_and_random_graphs(spark, coalesce):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(node, node + 1) for node in range(1000, 1200)],
        *[(500, leaf) for leaf in range(400, 600)],
        *[(rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(70)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )

    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}):
        result = connected_components(spark.createDataFrame(edges * 2, "a INT, b INT"))
    assert rows(result) == expected


def test_revenue_is_prorated_over_every_day_of_very_long_rentals(spark):
    records = [
        make_rental(f"2000-01-{day:02}", "2400-01-01", 1000.0) for day in range(1, 11)
    ]
    daily_df = revenue.earned_revenue_by_day(
        make_dataframe(spark, "rental_transactions", records)
    )
    totals = daily_df.agg(
        F.count("*"), F.max("rentals_on_hire"), F.sum("earned_revenue")
    ).first()
    assert tuple(totals) == (146_097, 10, pytest.approx(10_000.0))


def test_customers_with_tied_spend_are_distributed_across_deciles(spark):
    records = [make_rental(amount=5.0, user_id=f"u{n}") for n in range(23)]
    deciles = customers.customer_spend_deciles(
        make_dataframe(spark, "rental_transactions", records)
    )
    sizes = [user_count for _, user_count in rows(deciles, "decile", "users")]
    assert sizes == [3, 2, 2, 3, 2, 2, 3, 2, 2, 2]
