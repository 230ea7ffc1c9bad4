import random

import numpy as np
import pytest

from fleetmetrics.llm.order_minhash import (
    CHARACTERS,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    random_text,
    random_words,
)


def compute_similarities(spark, pairs: list[tuple], **kwargs) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], ["doc_id", "a", "b"]
    )
    return collect_by_doc_id(
        pairs_df,
        fingerprint_similarity(fingerprint("a", **kwargs), fingerprint("b", **kwargs)),
    )


def test_fingerprint_is_deterministic_and_treats_null_as_empty(spark):
    texts = [
        None,
        "",
        "one",
        "one",
        "two",
        random_text(0, 50_000),
        random_text(0, 50_000),
    ]
    fingerprints = collect_by_doc_id(make_documents(spark, texts), fingerprint("text"))
    assert [fingerprints.index(fp) for fp in fingerprints] == [0, 0, 2, 2, 4, 5, 5]
    assert {len(fp) for fp in fingerprints} == {512}
    assert collect_by_doc_id(make_documents(spark, []), fingerprint("text")) == []


def test_similarity_matches_brute_force_collision_probability(spark):
    def number_kmer_occurrences(tokens: list[str]) -> list[tuple]:
        kmers = list(zip(tokens, tokens[1:]))
        return [(kmer, kmers[:i].count(kmer)) for i, kmer in enumerate(kmers)]

    def estimate_collision_rate(
        a: list[tuple], b: list[tuple], rng: random.Random
    ) -> float:
        collisions = 0
        for _ in range(100):
            hashes = {kmer: rng.random() for kmer in a + b}
            sketches = [
                sorted(sorted(kmers, key=hashes.get)[:2], key=kmers.index)
                for kmers in (a, b)
            ]
            collisions += sketches[0] == sketches[1]
        return collisions / 100

    edits = [
        lambda words: words[:150] + random_words("other", 50),
        lambda words: words[100:] + words[:100],
        lambda words: words[:100] * 2,
    ]
    for edit in edits:
        pairs = [(random_words(n, 200), edit(random_words(n, 200))) for n in range(30)]
        expected = [
            estimate_collision_rate(
                number_kmer_occurrences(a),
                number_kmer_occurrences(b),
                random.Random(a[0]),
            )
            for a, b in pairs
        ]
        actual = compute_similarities(
            spark, [(" ".join(a), " ".join(b)) for a, b in pairs]
        )
        assert np.mean(actual) == pytest.approx(np.mean(expected), abs=0.05)


def test_repeated_kmers_count_as_distinct_occurrences(spark):
    text = random_text(0, 500)
    (similarity,) = compute_similarities(
        spark, [(text, f"{text} {text}")], tuple_size=1, slots=256
    )
    assert similarity == pytest.approx(0.5, abs=0.12)


def test_similarity_decreases_with_more_character_edits(spark):
    text = random_text(0, 600)

    def mask_every(step: int) -> str:
        return "".join("#" if i % step == 0 else char for i, char in enumerate(text))

    pairs = [
        (text, other)
        for other in (text, mask_every(200), mask_every(30), random_text(1, 600, "bb"))
    ]
    identical, few_edits, many_edits, unrelated = compute_similarities(
        spark, pairs, k=6, unit=CHARACTERS
    )
    assert 1.0 == identical > few_edits > many_edits > unrelated == 0.0


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_tables, capsys):
    spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        fingerprint("text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
