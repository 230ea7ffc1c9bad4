"""Erase accounts from the stored users, rentals and user mart while preserving revenue totals.

The three tables share a ``generation-<n>-*`` folder, which is committed by its success marker. An
erasure writes the next generation, so readers see all three tables change atomically and an
interrupted erasure has no effect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.operators.joins import salted_join
from fleetmetrics.operators.marts import user_metrics
from fleetmetrics.operators.prepare import filter_not_null
from fleetmetrics.session import discarding_work, materialize_as_parquet
from fleetmetrics.sources import storage
from fleetmetrics.sources.storage import join_path
from fleetmetrics.sources.tables import Tables

_GENERATIONS = "generation-*"


@dataclass(frozen=True)
class ErasureResult:
    """Counts of affected accounts, users rows and rentals. Contains no user identifiers."""

    accounts: int
    users_rows: int
    rentals: int
    #: Folders left by other runs. They still contain the accounts until deleted separately.
    earlier_copies: list[str]


class CustomerStore:
    """The tables ``users``, ``rental_transactions`` and ``user_metrics`` at ``path``.

    A store removes each generation that it has itself written as soon as the next is complete.
    Like all of this library it deletes nothing from another run, and reports those folders instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self._written: list[str] = []

    def load(self, rentals: DataFrame, users: DataFrame) -> None:
        """Initialize the store from ``rentals`` and ``users``, and build the user mart."""
        if self._generations():
            raise FileExistsError(f"{self.path} already holds customers")
        self._write(rentals, users)

    def read(self, name: str) -> DataFrame:
        """Read the named table from the current generation."""
        return self.spark.read.parquet(self._current().path(name))

    def erase(self, accounts: DataFrame) -> ErasureResult:
        """Delete the users rows of each ``user_id`` in ``accounts``, and null that id in rentals.

        The rentals are retained and aggregated under the null id in the mart. Unknown accounts
        are ignored, so rerunning with the same list is a no-op.
        """
        tables = self._current()
        with discarding_work(self.spark):
            ids = filter_not_null(accounts, "user_id").select(
                "user_id", F.lit(True).alias("is_erased")
            )
            ids = materialize_as_parquet(ids.distinct(), "erased-ids")
            affected_counts = _count_affected_records(tables, ids)
            if any(affected_counts):
                is_retained = F.col("is_erased").isNull()
                users = salted_join(tables.users, ids, "user_id").filter(is_retained)
                rentals = salted_join(tables.rentals, ids, "user_id")
                rentals = rentals.withColumn(
                    "user_id", F.when(is_retained, F.col("user_id"))
                )
                self._write(
                    rentals[tables.rentals.columns], users[tables.users.columns]
                )
        folders = storage.glob(
            self.spark, join_path(storage.escape_glob(self.path), _GENERATIONS)
        )
        return ErasureResult(
            *affected_counts, sorted(set(folders) - {self._current().folder})
        )

    def _generations(self) -> dict[int, str]:
        folders = storage.committed_folders(self.spark, self.path, _GENERATIONS)
        return {int(folder.split("-")[-2]): folder for folder in folders}

    def _current(self) -> Tables:
        generations = self._generations()
        if not generations:
            raise FileNotFoundError(f"No customer store at {self.path}")
        return Tables(self.spark, generations[max(generations)])

    def _write(self, rentals: DataFrame, users: DataFrame) -> None:
        next_generation = max(self._generations(), default=-1) + 1
        tables = Tables(
            self.spark, storage.unique_path(self.path, f"generation-{next_generation}")
        )
        self._written.append(tables.folder)
        tables.write({"rental_transactions": rentals, "users": users})
        tables.write({"user_metrics": user_metrics(tables.rentals, tables.users)})
        storage.write_text_file(
            self.spark, join_path(tables.folder, storage.SUCCESS_MARKER), ""
        )
        while len(self._written) > 1:
            storage.delete_folder(self.spark, self._written.pop(0))


def find_closed_accounts(users: DataFrame) -> DataFrame:
    """Return each ``user_id`` whose rows all have ``is_active`` 0. Null does not count as 0."""
    is_closed = F.bool_and(F.col("is_active").eqNullSafe(0)).alias("is_closed")
    accounts = filter_not_null(users, "user_id").groupBy("user_id").agg(is_closed)
    return accounts.filter("is_closed").select("user_id")


def _count_affected_records(tables: Tables, ids: DataFrame) -> tuple[int, int, int]:
    """Count the ``ids`` found in either table, and their matching users rows and rentals."""
    user_references = tables.users.select(
        "user_id", F.lit(True).alias("is_account")
    ).union(tables.rentals.select("user_id", F.lit(False)))
    return tuple(
        user_references.groupBy("user_id")
        .agg(
            F.count_if("is_account").alias("rows"),
            F.count_if(~F.col("is_account")).alias("uses"),
        )
        .join(ids, "user_id")
        .agg(F.count("*"), zero_if_null(F.sum("rows")), zero_if_null(F.sum("uses")))
        .first()
    )
