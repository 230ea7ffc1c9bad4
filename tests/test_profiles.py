"""Test that column profiles are exact on edge cases and task size stays bounded as inputs grow."""

import re

from fleetmetrics.quality import profiles
from fleetmetrics.quality.queries import profile_inputs
from fleetmetrics.session import SHUFFLE_PARTITIONS, overriding
from fleetmetrics.sources.tables import Tables
from tests.comparison import rows

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


def test_profiles_nulls_blanks_duplicates_and_empty_table(spark):
    # Synthetic data. The two large integers are distinct but cast to the same double.
    records = [
        ("", "a", 2**53, 0.0),
        (" ", "a", 2**53 + 1, -0.0),
        ("a", None, None, None),
    ]
    df = spark.createDataFrame(records * 2, "x STRING, y STRING, n BIGINT, r DOUBLE")
    assert rows(
        profiles.profile_columns({"odd": df, "empty": df.select("x").limit(0)})
    ) == [
        ("empty", "x", 0, 0, 0, 0, 0, None, None, None),
        ("odd", "n", 6, 2, 0, 2, 2, 2.0**53, 2.0**53, None),
        ("odd", "r", 6, 2, 0, 1, 4, 0.0, 0.0, None),
        ("odd", "x", 6, 0, 4, 3, 2, None, None, 1),
        ("odd", "y", 6, 2, 0, 1, 4, None, None, 1),
    ]


def test_partitions_scale_with_input_and_settings_are_restored(
    spark, sample_tables, monkeypatch
):
    partition_counts = []

    def record_partition_counts(profile_df):
        plan = profile_df._jdf.queryExecution().executedPlan().toString()
        partitions = re.search(r"hashpartitioning\(.*real#\d+, (\d+)\)", plan)[1]
        partition_counts.append(
            (
                Tables(spark, sample_tables).rentals.rdd.getNumPartitions(),
                int(partitions),
            )
        )

    monkeypatch.setattr(profiles, "checkpoint", record_partition_counts)
    with overriding(spark, {SHUFFLE_PARTITIONS: "2", SPLIT_SIZE_KEY: "128k"}):
        for task_bytes in (2**30, 2**16, 2**14):
            monkeypatch.setattr(profiles, "_INPUT_BYTES_PER_TASK", task_bytes)
            profile_inputs(spark, sample_tables)
        assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(SPLIT_SIZE_KEY)) == (
            "2",
            "128k",
        )
    (scan_partitions, shuffle_partitions), counts_64k, counts_16k = partition_counts
    assert scan_partitions > 1 and shuffle_partitions == 2
    assert all(
        count_16k >= 3 * count_64k
        for count_64k, count_16k in zip(counts_64k, counts_16k)
    )
