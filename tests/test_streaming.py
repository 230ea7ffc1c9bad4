"""Test streaming jobs with out-of-order batches and failures before the checkpoint commit."""

import random

import pyarrow.parquet as pq
import pytest
from fleetmetrics.sources import storage
from fleetmetrics.streaming import jobs, queries
from fleetmetrics.streaming.files import stream_deliveries, stream_rentals
from tests.comparison import rows
from tests.made_up import make_delivery, make_rental, write_parquet_file

STREAMS = {
    "rental_transactions": stream_rentals,
    "rental_deliveries": stream_deliveries,
}
JOBS = [
    (jobs.DailyMetricsStream, "rental_transactions", queries.stream_daily_metrics),
    (
        jobs.CityWeeklyRevenueStream,
        "rental_transactions",
        queries.stream_city_weekly_revenue,
    ),
    (jobs.RentalIngestStream, "rental_deliveries", queries.stream_ingest_rentals),
    (jobs.UserTotalsStream, "rental_deliveries", queries.stream_user_totals),
]


def fail_after_second_batch(job_class: type) -> type:
    """Return a job subclass that fails after writing its second batch, before Spark commits it."""

    class FailingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1:
                raise OSError("stopped on purpose")

    return FailingJob


def test_running_stream_updates_table_when_new_files_arrive(spark, tmp_path):
    write_parquet_file(
        tmp_path / "in", "rental_transactions", [make_rental("2024-06-01", amount=1.0)]
    )
    job = jobs.DailyMetricsStream(spark, tmp_path / "out")
    query = job.start(
        stream_rentals(spark, tmp_path / "in"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(job.read(), "total_revenue") == [(1.0,)]
        write_parquet_file(
            tmp_path / "next",
            "rental_transactions",
            [make_rental("2019-01-01", amount=2.0)],
        )
        (tmp_path / "in/late.parquet").hardlink_to(tmp_path / "next/part-0.parquet")
        query.processAllAvailable()
        assert rows(job.read(), "total_revenue") == [(1.0,), (2.0,)]
    finally:
        query.stop()


def test_correction_reassigns_rental_to_another_user(spark, tmp_path):
    job = jobs.UserTotalsStream(spark, tmp_path / "out")
    batches = [
        (make_delivery(1, 0, "r1", 10.0, user_id="u1"), [("u1", 1, 10.0, None)]),
        (make_delivery(2, 9, "r1", 12.0, user_id="u2"), [("u2", 1, 12.0, None)]),
        (make_delivery(3, 5, "r1", 99.0, user_id="u3"), [("u2", 1, 12.0, None)]),
    ]
    for record, expected in batches:
        write_parquet_file(tmp_path / "in", "rental_deliveries", [record])
        assert rows(job.catch_up(stream_deliveries(spark, tmp_path / "in"))) == expected


def test_ingest_avoids_listing_prior_batches_and_reads_compacted_files(
    spark, tmp_path, monkeypatch
):
    job = jobs.RentalIngestStream(spark, tmp_path / "out")
    job.batches_per_bundle = 2
    for i in range(5):
        write_parquet_file(
            tmp_path / "in", "rental_deliveries", [make_delivery(i, i, f"r{i}")]
        )
    with monkeypatch.context() as patch:
        patch.delattr(storage, "glob")
        job.start(
            stream_deliveries(spark, tmp_path / "in", files_per_batch=1)
        ).awaitTermination()
    assert rows(job.read(), "rental_id") == [(f"r{i}",) for i in range(5)]
    folders = {
        path.split("/table/")[1].rpartition("/")[0] for path in job.read().inputFiles()
    }
    assert folders == {"bundles/version-0-0", "bundles/version-1-0", "version-4-0"}
