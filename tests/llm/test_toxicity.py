"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math

import pytest

from fleetmetrics.llm.toxicity import (
    BASIC_LEXICON,
    Lexicon,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    random_text,
    table,
    random_words,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 1.0, "trash": 0.5, "shut up": 0.5}, ("trash can",)
)


def scores(spark, texts: list, lexicon: Lexicon = LEXICON) -> list:
    return collect_by_doc_id(
        make_documents(spark, texts), score_toxicity(spark, lexicon, "text")
    )


def test_detects_obfuscated_terms(spark):
    texts = [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "i\u0336d\u0336iot",
        "ｉｄｉｏｔ",
        "id\u200biot",
    ]
    texts += ["id!ot", "1o$er$$$", "tr@sh"]
    assert [row.n_matches for row in scores(spark, [*texts, "shut,\n up"])] == [1] * 10


def test_matches_only_whole_words_outside_exception_phrases(spark):
    texts = [
        "idiotype closer",
        "the Trash  can",
        "trash trash can trash",
        "shut",
        "up",
        None,
        "",
    ]
    assert [row.n_matches for row in scores(spark, texts)] == [0, 0, 2, 0, 0, 0, 0]


def test_score_is_weighted_and_normalised_by_length(spark):
    texts = [
        f"{random_text(0, num_words - 2)} idiot trash"
        for num_words in (100, 900, 99_900)
    ]
    expected = [
        1 - math.exp(-1.5 * length_factor) for length_factor in (0.5, 0.1, 0.001)
    ]
    assert [row.score for row in scores(spark, [*texts, None])] == pytest.approx(
        [*expected, 0.0]
    )


def test_handles_empty_lexicon_and_empty_table(spark):
    assert list(map(tuple, scores(spark, ["idiot"], Lexicon({})))) == [(0.0, 0)]
    assert scores(spark, []) == []


def test_fit_lexicon_learns_toxic_terms_but_not_cooccurring_words(spark):
    slurs = ["zorg", "vexo", "quarn"]

    def make_text(n: int) -> str:
        return " ".join(
            random_words(n, 80) + [slurs[n % 3], slurs[n % 2]] * (n % 5 == 0)
        )

    docs = [(n, make_text(n)) for n in range(300)] + [
        (1000 + n, f"{make_text(0)} {n}x") for n in range(20)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in docs]
    docs += [(None, make_text(5)), (2000, None), docs[0]]
    labels += [(None, 1), (1, None), (2000, 0), (0, 0)]
    lexicon = fit_lexicon(
        table(spark, "documents", docs), table(spark, "labels", labels)
    )
    results = scores(
        spark, [make_text(n) for n in range(300, 400)] + [random_text(0, 80)], lexicon
    )
    assert [row.score >= 0.3 for row in results] == [n % 5 == 0 for n in range(100)] + [
        False
    ]


def test_fit_lexicon_keeps_initial_weights_without_labels(spark):
    lexicon = fit_lexicon(make_documents(spark, ["idiot"]), table(spark, "labels", []))
    texts = ["you stupid moron", "keep it simple, stupid"]
    assert scores(spark, texts, lexicon) == scores(spark, texts, BASIC_LEXICON)
