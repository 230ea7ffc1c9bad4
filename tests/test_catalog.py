import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetmetrics.sources.catalog import describe_tables, query_marts, register_marts
from fleetmetrics.sources.sinks import write_mart
from tests.comparison import rows


@pytest.fixture
def database() -> str:
    return f"db_{uuid.uuid4().hex}"


@pytest.fixture
def paths(spark, tmp_path) -> dict[str, str]:
    return {"mart": write_mart(spark.range(3), tmp_path, "mart")}


def test_reregistering_refreshes_data_and_schema(spark, tmp_path, paths, database):
    (table_name,) = register_marts(spark, paths, database)
    assert spark.table(table_name).count() == 3

    write_mart(spark.range(1).withColumn("added", F.lit("x")), tmp_path, "mart")
    files_before = sorted((tmp_path / "mart").iterdir())
    register_marts(spark, paths, database)

    assert rows(spark.table(table_name)) == [(0, "x")]
    assert sorted((tmp_path / "mart").iterdir()) == files_before
    assert rows(describe_tables(spark, [table_name])) == [
        ("mart", "added", 2, "string", 1),
        ("mart", "id", 1, "bigint", 1),
    ]


def test_managed_table_is_not_dropped(spark, paths, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(7).write.saveAsTable(f"{database}.mart")
    with pytest.raises(ValueError, match="not an external table"):
        register_marts(spark, paths, database)
    assert spark.table(f"{database}.mart").count() == 7


def test_missing_path_preserves_registered_table(spark, tmp_path, paths, database):
    (table_name,) = register_marts(spark, paths, database)
    with pytest.raises(AnalysisException):
        register_marts(spark, {"mart": tmp_path / "absent"}, database)
    assert spark.table(table_name).count() == 3


def test_resolves_unqualified_and_qualified_names_and_writes_results(
    spark, tmp_path, paths, database
):
    register_marts(spark, paths, database)
    sql = f"SELECT id FROM mart WHERE id < (SELECT max(id) FROM {database}.mart)"
    assert rows(query_marts(spark, sql, database=database)) == [(0,), (1,)]
    for _ in range(2):
        query_marts(spark, sql, tmp_path / "results", database=database)
    results = [
        rows(spark.read.parquet(str(path))) for path in (tmp_path / "results").iterdir()
    ]
    assert results == [[(0,), (1,)]] * 2
    assert spark.catalog.currentDatabase() == "default"


def test_invalid_sql_preserves_current_database(spark, paths, database):
    register_marts(spark, paths, database)
    with pytest.raises(AnalysisException):
        query_marts(spark, "SELECT absent FROM mart", database=database)
    assert spark.catalog.currentDatabase() == "default"
