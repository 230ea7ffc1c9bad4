"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.decontamination import with_benchmark_matches
from fleetmetrics.llm.frames import read_table
from fleetmetrics.llm.jaccard_join import near_duplicate_classes
from fleetmetrics.llm.language_id import fit_language_model, detect_language
from fleetmetrics.llm.packing import pack_by_retrieval
from fleetmetrics.llm.repeated_spans import remove_repeated_spans
from fleetmetrics.llm.secret_findings import generate_synthetic_findings
from fleetmetrics.llm.secret_scan import fit_secret_model, detect_secrets
from fleetmetrics.llm.token_files import read_token_files, write_token_files
from fleetmetrics.llm.tokens import Encoder, tokenizer_file
from fleetmetrics.llm.toxicity import fit_lexicon, score_toxicity
from fleetmetrics.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from fleetmetrics.session import work_folder

TOXICITY_THRESHOLD = 0.3
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = detect_language(
        spark, fit_language_model(docs.filter(~held_out)), "text"
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored_df.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from lexicon fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    lexicon = fit_lexicon(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    toxicity = score_toxicity(spark, lexicon, "text")
    predicted = (
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.alias("found")
    ).select("doc_id", "held_out", "found.score", predicted, "found.n_matches")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("matches", 0)
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        F.size("matches").alias("n_items"),
        best_match["item_id"].alias("best_item"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarize the result for each document.

    ``n_bytes`` is the length before removal, and ``has_repeats`` is true if anything was removed.
    """
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using its ``source`` column as the path."""
    report = detect_secrets(
        fit_secret_model(generate_synthetic_findings(spark)), "text", "source"
    )
    scanned_df = read_table(spark, data_dir, "documents").select(
        "doc_id", report.alias("found")
    )
    return scanned_df.select(
        "doc_id",
        "found.n_candidates",
        F.size("found.secrets").alias("n_secrets"),
        "found.secrets",
        F.sha2("found.redacted", 256).alias("redacted_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    encoder = Encoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    pieces = pack_by_retrieval(read_table(spark, data_dir, "documents"), encoder)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the default URL rules."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and summarize each document."""
    output_dir = work_folder(spark, "token-files")
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, encoder)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test if the CRC-32 of string ``doc_id`` modulo ``of`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
