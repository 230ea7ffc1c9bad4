"""Versioned Parquet storage, for updating tables without affecting concurrent readers."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmetrics.session import empty_dataframe
from fleetmetrics.sources import storage


class VersionStore:
    """Single-writer store that keeps each version in ``<path>/version-<number>-<attempt>``.

    A version becomes visible once Spark commits it and writes its success marker, and is immutable
    afterwards. Readers never see partial output from an interrupted write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._folders: dict[int, str] = {}

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        folders = storage.committed_folders(self.spark, self.path, "version-*")
        self._folders = {int(folder.split("-")[-2]): folder for folder in folders}
        return sorted(self._folders)

    def has(self, number: int) -> bool:
        """Return whether a version is committed. Checks its attempt paths without a listing."""
        if number not in self._folders:
            folder = self._last_attempt(number)
            if storage.is_committed(self.spark, folder):
                self._folders[number] = folder
        return number in self._folders

    def consecutive(self, first: int) -> list[int]:
        """Return the committed version numbers from ``first`` up to the next gap."""
        return list(itertools.takewhile(self.has, itertools.count(first)))

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Return the union of the given versions, or an empty DataFrame if none are given."""
        if missing := [number for number in versions if not self.has(number)]:
            raise FileNotFoundError(f"{self.path} lacks the versions {missing}")
        folders = [self._folders[number] for number in versions]
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, number: int, rows: DataFrame) -> bool:
        """Write a version unless it is already committed, and return whether it was written."""
        if self.has(number):
            # A replayed micro-batch must still be evaluated so that Spark commits its state.
            rows.write.format("noop").mode("append").save()
            return False
        folder = self._last_attempt(number)
        rows.select(self.schema.names).write.parquet(folder)
        storage.require_committed(self.spark, folder)
        self._folders[number] = folder
        return True

    def _last_attempt(self, number: int) -> str:
        """Return the path of a version's committed attempt, or its first unused attempt path."""
        for attempt in itertools.count():
            folder = storage.join_path(self.path, f"version-{number}-{attempt}")
            if not storage.exists(self.spark, folder) or storage.is_committed(
                self.spark, folder
            ):
                return folder


class SnapshotStore(VersionStore):
    """Stores each version as a full table snapshot, so that readers see updates atomically.

    A long-running writer deletes its own older snapshots but retains the last ``KEPT``, which
    readers may still be using. Snapshots from previous runs are listed by ``superseded``.
    """

    KEPT = 3

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._written: list[str] = []

    def latest(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        return self.read(self.committed()[-1:])

    def superseded(self) -> list[str]:
        """List the folders of older snapshots, which can be expired once their readers finish."""
        return [self._folders[number] for number in self.committed()[:-1]]

    def write(self, number: int, rows: DataFrame) -> bool:
        is_new = super().write(number, rows)
        if is_new:
            self._written.append(self._folders[number])
        while len(self._written) > self.KEPT:
            storage.delete_folder(self.spark, self._written.pop(0))
        return is_new
