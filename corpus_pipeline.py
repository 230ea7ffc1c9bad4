"""A five-stage pipeline that turns raw documents into training sequences.

Each stage takes the session, the previous stage's output and the table directory. All but the last
return input rows with every input column, so extra columns of any name are preserved. Null ids and
duplicate rows get no special handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.decontamination import drop_contaminated
from fleetmetrics.llm.frames import materialize, read_table
from fleetmetrics.llm.jaccard_join import drop_near_duplicates
from fleetmetrics.llm.language_id import fit_language_model, detect_language
from fleetmetrics.llm.packing import pack_by_retrieval
from fleetmetrics.llm.secret_findings import generate_synthetic_findings
from fleetmetrics.llm.secret_scan import fit_secret_model, detect_secrets
from fleetmetrics.llm.tokens import Encoder, tokenizer_file


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the input's ``lang`` labels.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are still
    classified, but if no document is labeled, no language is known and all rows are dropped.
    """
    return docs.filter(
        ~detect_language(spark, fit_language_model(docs), "text")["rejected"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Null texts stay null."""
    scan_result = detect_secrets(
        fit_secret_model(generate_synthetic_findings(spark)), "text", "source"
    )
    redacted = docs.withColumn("text", scan_result["redacted"])
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments and token ids of 2,048-token sequences. Null text is treated as empty."""
    segments = pack_by_retrieval(
        docs, Encoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
