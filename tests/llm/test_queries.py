"""End-to-end tests for the standard queries and the corpus pipeline, using tables on disk."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from fleetmetrics.llm import queries
from fleetmetrics.llm.frames import materialize, read_table
from fleetmetrics.llm.secret_scan import PLACEHOLDER
from fleetmetrics.plain_sql import plain_sql
from tests.comparison import assert_results_equal, rows, run_sql
from tests.llm.corpus import SYLLABLES, random_text, table, write_corpus

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [
    (n, random_text(n, 80, lang), lang, "web")
    for n, lang in enumerate(list(SYLLABLES) * 20)
]
# A fake credential for testing.
LEAKED_SECRET_TEMPLATE = f'{random_text("leaky", 50)} token = "{{}}"'
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.near_duplicates])
def test_query_matches_reference_sql(spark, sample_tables, query):
    assert_results_equal(
        query(spark, sample_tables), run_sql(plain_sql(query), sample_tables)
    )


def test_language_id_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, sample_tables
):
    docs = read_table(spark, sample_tables, "documents")
    predictions = (
        queries.document_languages(spark, sample_tables).join(docs, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.rejected.mean() <= 0.01


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    spark, sample_tables
):
    larger_data_dir = sample_tables.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, larger_data_dir).where("held_out")
    predictions = scores.join(
        read_table(spark, larger_data_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.95
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.01


def test_flags_all_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        text for (text,) in rows(read_table(spark, sample_tables, "benchmark"), "text")
    ]
    docs = rows(read_table(spark, sample_tables, "documents"), "doc_id", "text")
    contaminated_df = queries.benchmark_contamination(spark, sample_tables).where(
        "contaminated"
    )
    assert rows(contaminated_df, "doc_id") == [
        (n,) for n, text in docs if any(item in text for item in items)
    ]


def test_flags_documents_by_repeated_spans_not_length(spark, tmp_path):
    passage = random_text("passage", 90)[:400]
    short = random_text("short", 90)[:399]
    unique = random_text(0, 900)
    texts = [f"é<{passage}>", f"[{passage}|{passage}]", short, short, unique, None]
    result_df = queries.repeated_passages(
        spark, write_corpus(tmp_path, documents=[*enumerate(texts)])
    )

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert (
        result_df.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats".split()
    )
    assert rows(result_df) == [
        (0, 404, 400, 1, digest("é<>"), True),
        (1, 803, 800, 2, digest("[|]"), True),
        (2, 399, 0, 0, digest(short), False),
        (3, 399, 0, 0, digest(short), False),
        (4, len(unique), 0, 0, digest(unique), False),
        (5, 0, 0, 0, digest(""), False),
    ]


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    edge_case_docs = [
        (100, None, None, None),
        (101, "12345 !!!", "aa", "web"),
        (102, "Съешь же ещё этих мягких булок", None, "web"),
        (103, f"{CLEAN_DOCS[0][1]} kalo", "aa", "web"),
        CLEAN_DOCS[1],
        (104, f"{random_text('quoting', 90)} {BENCHMARK_ITEM}", "aa", "web"),
        (105, LEAKED_SECRET_TEMPLATE.format(FAKE_TOKEN), None, None),
        (None, random_text("nameless", 30_000), "aa", "web"),
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(0, BENCHMARK_ITEM)])
    docs = table(spark, "documents", CLEAN_DOCS + edge_case_docs)
    columns = docs.columns
    clean_ids = [(n,) for n in range(len(CLEAN_DOCS))]
    extra_ids_by_stage = [[1, 103, 104, 105], [104, 105], [105], [105]]
    for (name, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        assert rows(docs, "doc_id") == [
            (None,),
            *sorted(clean_ids + [(n,) for n in extra_ids]),
        ]
    redacted = LEAKED_SECRET_TEMPLATE.format(PLACEHOLDER)
    assert rows(docs.where("doc_id = 105"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    assert (
        rows(docs.where("doc_id < 100"), "doc_id", "text", "lang", "source")
        == CLEAN_DOCS
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert rows(pieces.where("start = 0"), "doc_id") == rows(docs, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
