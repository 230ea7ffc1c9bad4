import numpy as np
import pytest

from fleetmetrics.llm.language_id import fit_language_model, detect_language
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    collect_by_doc_id,
    random_text,
    table,
)

LABELLED_DOCS = [
    (n, random_text(n, 60, lang), lang) for lang in SYLLABLES for n in range(100)
]
UNUSABLE_DOCS = [(None, None, "dd"), (1, "123 ...", "ee"), (2, random_text(0, 9), None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, "documents", LABELLED_DOCS + UNUSABLE_DOCS))


def predict_languages(spark, model, texts: list, **kwargs) -> list:
    return collect_by_doc_id(
        make_documents(spark, texts), detect_language(spark, model, "text", **kwargs)
    )


def test_detects_language_of_unseen_texts(spark, model):
    cases = [(lang, length) for lang in SYLLABLES for length in (3, 30, 300)]
    predictions = predict_languages(
        spark,
        model,
        [random_text("new", length, lang).upper() for lang, length in cases],
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark, model, [f"{random_text(1, 10_000, 'aa')} {random_text(1, 60_000, 'cc')}"]
    )
    assert prediction.lang == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 34 = 46!", "\u0301"]
    )
    assert list(map(tuple, predictions)) == [("und", 0.0, True)] * 5


def test_unseen_script_is_assigned_known_language_but_rejected(spark, model):
    predictions = predict_languages(
        spark, model, ["Съешь же ещё этих мягких булок " * 50, "这是一个句子"]
    )
    assert all(row.rejected and row.lang in model.languages for row in predictions)


def test_scores_are_calibrated_with_noisy_labels(spark):
    # One label in five is deliberately wrong.
    noisy_records = [
        (n, random_text(n, 60, lang), lang if n % 5 else wrong_lang)
        for lang, wrong_lang in (("aa", "bb"), ("bb", "aa"))
        for n in range(500)
    ]
    model = fit_language_model(table(spark, "documents", noisy_records))
    predictions = predict_languages(
        spark, model, [random_text(f"new {n}", 30) for n in range(200)]
    )
    assert np.mean([row.lang == "aa" for row in predictions]) > 0.95
    assert np.mean([row.score for row in predictions]) == pytest.approx(0.8, abs=0.08)


def test_model_is_invariant_to_duplicate_rows_and_partitioning(spark, model):
    duplicated_df = table(
        spark, "documents", LABELLED_DOCS + LABELLED_DOCS[:1] * 5000
    ).repartition(5)
    np.testing.assert_array_equal(
        fit_language_model(duplicated_df).bucket_scores, model.bucket_scores
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(table(spark, "documents", []))
    assert list(map(tuple, predict_languages(spark, model, ["kalo"]))) == [
        ("und", 0.0, True)
    ]
    assert predict_languages(spark, model, []) == []
