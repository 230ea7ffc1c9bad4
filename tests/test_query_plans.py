"""Test the physical plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetmetrics.models import queries as model_queries
from fleetmetrics.models.anomalies import score_unusual_rentals
from fleetmetrics.named_queries import get_named_queries, get_module_queries
from fleetmetrics.operators import queries as operator_queries
from fleetmetrics.operators.joins import join_users, lookup_join
from fleetmetrics.quality import queries as quality_queries
from fleetmetrics.reports import queries as report_queries
from fleetmetrics.session import overriding
from fleetmetrics.sources.tables import Tables
from tests import made_up
from tests.comparison import assert_results_equal

QUERIES = get_named_queries()
REPORTS = [
    name
    for module in (operator_queries, report_queries, quality_queries)
    for name in get_module_queries(module)
]
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Make Spark plan queries as if the test tables were large.
LARGE_SCALE_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


@pytest.fixture
def executed_plan(capsys):
    def run(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return run


@pytest.fixture
def all_plans(spark, sample_tables, capsys, monkeypatch):
    """Capture a query's plans, including checkpoints and writes, with auto-broadcast disabled."""

    def patch_with_explain(cls: type, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def explain_and_call(self, *args, **kwargs):
            get_df(self).explain()
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, explain_and_call)

    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
    patch_with_explain(DataFrameWriter, "parquet", lambda writer: writer._df)

    def run(name: str) -> str:
        with overriding(
            spark,
            {**NO_BROADCAST_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"},
        ):
            QUERIES[name](spark, sample_tables).explain()
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("name", [*REPORTS, *get_module_queries(model_queries)])
def test_queries_avoid_python_udfs_cross_joins_and_forced_broadcasts(all_plans, name):
    operators = set(
        re.findall("Python|Pandas|Arrow|Cartesian|Broadcast", all_plans(name))
    )
    # Account linking uses Arrow to merge edges in batches of bounded size.
    assert operators == ({"Arrow"} if name == "linked_customer_accounts" else set())


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("quarantine_malformed_lines", "upload_lines", 1),
        ("reconcile_marts", "rental_transactions", 2),
    ],
)
def test_large_tables_have_no_redundant_scans(all_plans, name, table, scans):
    # A reused subquery runs once but is printed at every use, with the same expression IDs.
    scan_outputs = re.findall(
        rf"FileScan parquet (\S+) .*/{table}.parquet", all_plans(name)
    )
    assert len(set(scan_outputs)) == scans


def test_uploaded_lines_are_parsed_once(all_plans):
    assert all_plans("quarantine_malformed_lines").count("from_csv(") == 1


def test_profiling_does_not_group_by_dataset_or_column_name(all_plans):
    plan = all_plans("profile_inputs")
    assert plan.count("FileScan") == 4
    assert not re.search(r"keys=\[[^]]*(dataset|column_name)", plan)


def test_scoring_joins_rentals_once_per_join_key(all_plans):
    join_keys = re.findall(
        r"Join \[\D*?(\w+)#\d+L?\)*, salt", all_plans("score_unusual_rentals")
    )
    assert sorted(join_keys) == [
        "anomaly_score",
        "pickup_location",
        "user_id",
        "vehicle_id",
    ]


def test_scoring_shuffles_few_columns_and_avoids_partitioning_by_station(
    spark, capsys, monkeypatch
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    trip = made_up.make_rental("2024-01-01", "2024-01-01 05:00")
    records = [
        {**trip, "total_amount": 20.0 + n, "pickup_location": n % 5}
        | {
            "rental_id": f"r{n}",
            "user_id": f"u{n % 5000}",
            "vehicle_id": f"v{n % 3001}",
        }
        for n in range(10_000)
    ]
    tables = {"rental_transactions": records, "vehicles": [], "users": []}
    # Station aggregates fit under this broadcast threshold; vehicle and customer aggregates do not.
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "16KB"}):
        score_unusual_rentals(
            *[made_up.make_dataframe(spark, *table) for table in tables.items()]
        )

    shuffle_pattern = r"\) Exchange\nInput \[(\d+)\]: .*rental_id.*\nArguments: hashpartitioning\((\w+)"
    shuffles = re.findall(shuffle_pattern, capsys.readouterr().out)
    assert [key for _, key in shuffles] == ["vehicle_id", "user_id"]
    assert max(int(column_count) for column_count, _ in shuffles) <= 13


def test_filter_on_enriched_rentals_is_pushed_down(spark, sample_tables, executed_plan):
    with overriding(spark, NO_BROADCAST_SETTINGS):
        enriched_df = QUERIES["enriched_rentals"](spark, sample_tables)
        plan = executed_plan(enriched_df.where("user_id > 'U'"))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(user_id,U\)", plan)


@pytest.mark.parametrize(
    "name", ["top_revenue_locations", "top_spending_users", "most_rented_vehicle_types"]
)
def test_top_n_reports_avoid_a_full_sort(spark, sample_tables, executed_plan, name):
    assert "TakeOrderedAndProject" in executed_plan(QUERIES[name](spark, sample_tables))


def test_top_spenders_are_limited_before_the_shuffle(
    spark, sample_tables, executed_plan
):
    plan = executed_plan(QUERIES["top_spenders_by_location"](spark, sample_tables))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_report_prunes_unused_columns(spark, sample_tables, executed_plan):
    plan = executed_plan(QUERIES["city_revenue"](spark, sample_tables))
    assert "ReadSchema: struct<pickup_location:bigint,total_amount:double>" in plan


def test_time_filter_does_not_reparse_timestamps(spark, sample_tables, executed_plan):
    plan = executed_plan(QUERIES["valid_rentals"](spark, sample_tables))
    assert plan.count("as timestamp)") == 2


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "large"])
@pytest.mark.parametrize("name", ["user_metrics", "top_spending_users"])
def test_user_mart_aggregates_rentals_once(
    spark, sample_tables, executed_plan, name, settings
):
    with overriding(spark, settings):
        plan = executed_plan(QUERIES[name](spark, sample_tables))
    assert len(re.findall(r"FileScan parquet \[\S*total_amount", plan)) == 1


@pytest.mark.parametrize(
    "threshold, joins",
    [("10MB", 1), ("1KB", 2), ("-1", 1)],
    ids=["small", "few renters", "large"],
)
def test_users_are_joined_once_unless_an_extra_join_enables_broadcast(
    spark, messy_tables, executed_plan, threshold, joins
):
    users = Tables(spark, messy_tables).users
    per_user = spark.sql(
        "VALUES (1, NULL), (2, ''), (3, 'u5'), (4, 'u6'), (5, 'u6'), (6, 'unlisted')"
    ).toDF("rentals", "user_id")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert executed_plan(join_users(per_user, users)).count("Join ") == joins
        for accounts in (users.union(users), users.limit(0)):
            assert_results_equal(
                join_users(per_user, accounts),
                per_user.join(accounts, "user_id", "left"),
            )


def test_top_revenue_locations_does_not_count_vehicles(
    spark, sample_tables, executed_plan
):
    assert "vehicle_id" not in executed_plan(
        QUERIES["top_revenue_locations"](spark, sample_tables)
    )


def test_lookup_join_splits_skewed_partitions(spark, executed_plan):
    user_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("user_id")
    )
    skewed_df = spark.range(100_000, numPartitions=8).select(
        user_id, F.rand(0).alias("detail")
    )
    lookup_df = skewed_df.groupBy("user_id").count()
    with overriding(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in executed_plan(
            lookup_join(skewed_df, lookup_df, "user_id")
        )
