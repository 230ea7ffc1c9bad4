"""Small test corpora with synthetic text generated from syllables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi nu pa ti ho ve ra su".split(),
    "bb": "sch ung ber eit zug wal dor üch pfl än".split(),
    "cc": "eau oix gné ille qué jou çai eux ère yon".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "bucket count data draw end fingerprint found held_out host id_hash id_hash_0 ids key matches "
    "matches_0 n_shingles node path rank root row rule score shard start text_hash topic toxic"
).split()


def random_words(seed, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(seed, word_count: int, lang: str = "aa") -> str:
    return " ".join(random_words(seed, word_count, lang))


def to_arrow_table(name: str, records: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in records], pa.schema(schema)
    )


def table(spark: SparkSession, name: str, records: list[tuple]) -> DataFrame:
    """Build a DataFrame with the named schema plus every column in ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(to_arrow_table(name, records)).repartition(2)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "documents", list(enumerate(texts)))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_by_doc_id(docs: DataFrame, column) -> list:
    """Collect the values of a column expression, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(docs.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
