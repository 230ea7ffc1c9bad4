import os
import re
import time
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fleetmetrics.session import SESSION_SETTINGS, overriding
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Python converts timestamps using the process time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """About 20,000 realistic rentals with their vehicles, stations and users."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    """Small tables with many nulls, duplicates, ties, hot keys and edge-case strings."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def null_tables(tmp_path_factory) -> str:
    """Two-row tables in which every nullable column is null."""
    return made_up.write_tables(tmp_path_factory.mktemp("nulls"), made_up.null_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def raw_root(tmp_path) -> Path:
    """An upload root with a small sample CSV file for each of the four datasets."""
    return made_up.write_raw_files(tmp_path / "upload", made_up.SAMPLE_CSV_LINES)


@pytest.fixture
def scans(spark, monkeypatch) -> Iterator[Counter]:
    """Scan counts by file or folder name, with automatic broadcast joins disabled."""
    scan_counts = Counter()

    def patch_action(target_class: type, action: str, get_df) -> None:
        original = getattr(target_class, action)

        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().executedPlan().toString()
            # Deduplicate: a subquery is printed at every use, with the same columns, but runs once.
            file_scans = set(
                re.findall(r"FileScan \w+ (\S+) .*Location: [^]]*/([^]/]+)]", plan)
            )
            scan_counts.update(
                [re.sub(r"-[0-9a-f]{32}$", "", name) for _, name in file_scans]
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, wrapper)

    for action in ("collect", "checkpoint"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    full_path_settings = {"spark.sql.maxMetadataStringLength": "1000"}
    with overriding(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **full_path_settings}
    ):
        yield scan_counts
