from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetmetrics.session import (
    SHUFFLE_PARTITIONS,
    discarding_work,
    overriding,
    run_concurrently,
    shared_folder,
    shuffle_settings,
    materialize_as_parquet,
    work_folder,
)
from fleetmetrics.sources import storage


def session_without_setting(master: str) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "marts")
    second = work_folder(spark, "marts")
    assert first != second
    assert second.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    )


def test_cleanup_on_failure_removes_only_files_created_in_context(spark):
    existing_df = materialize_as_parquet(spark.range(2), "earlier")
    pattern = storage.join_path(shared_folder(spark), "*")
    paths_before = storage.glob(spark, pattern)
    with pytest.raises(ZeroDivisionError), discarding_work(spark):
        assert materialize_as_parquet(spark.range(3), "passing").count() == 3
        raise ZeroDivisionError
    assert storage.glob(spark, pattern) == paths_before
    assert existing_df.count() == 2


def test_local_session_reuses_one_temp_dir():
    session = session_without_setting("local[2]")
    assert Path(shared_folder(session)).is_dir()
    assert shared_folder(session) == shared_folder(session)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_setting("yarn"))


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetmetrics.session._INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "log.csv").write_text("x" * 50_000)
    assert shuffle_settings(spark, [tmp_path]) == {}

    unconfigured = spark.newSession()
    unconfigured.conf.unset(SHUFFLE_PARTITIONS)
    assert shuffle_settings(unconfigured, [tmp_path]) == {SHUFFLE_PARTITIONS: "5000"}
    cores = str(spark.sparkContext.defaultParallelism)
    assert shuffle_settings(unconfigured, [tmp_path / "absent"]) == {
        SHUFFLE_PARTITIONS: cores
    }


def test_overridden_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(ZeroDivisionError), overriding(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
