"""Input datasets, stored as Parquet tables in one folder."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics import schemas
from fleetmetrics.session import run_concurrently
from fleetmetrics.sources.storage import exists, join_path

SCHEMAS = {
    **schemas.DATASETS,
    "rental_deliveries": schemas.DELIVERIES,
    "upload_lines": schemas.UPLOAD_LINES,
}


@dataclass(frozen=True)
class Tables:
    """Reads and writes datasets at ``<folder>/<name>.parquet``, each a file or a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write new tables by name. Raise before writing anything if any already exists."""
        paths = {name: self.path(name) for name in tables}
        if existing_paths := [
            path for path in paths.values() if exists(self.spark, path)
        ]:
            raise FileExistsError(f"Tables exist already: {', '.join(existing_paths)}")
        writes = [partial(df.write.parquet, paths[name]) for name, df in tables.items()]
        run_concurrently(self.spark, writes)

    @property
    def rentals(self) -> DataFrame:
        return self.read("rental_transactions")

    @property
    def vehicles(self) -> DataFrame:
        return self.read("vehicles")

    @property
    def locations(self) -> DataFrame:
        return self.read("locations")

    @property
    def users(self) -> DataFrame:
        return self.read("users")

    @property
    def deliveries(self) -> DataFrame:
        return self.read("rental_deliveries")

    @property
    def upload_lines(self) -> DataFrame:
        return self.read("upload_lines")
