import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmetrics.llm.decontamination import drop_contaminated, with_benchmark_matches
from fleetmetrics.llm.simhash import HammingIndex, WindowFingerprints
from tests.comparison import rows
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    random_text,
    table,
    random_words,
)

BENCHMARK_ITEMS = [
    random_text(f"item {n}", length) for n, length in enumerate([5, 9, 14, 33, 60, 400])
]


def matches(
    spark, texts: list, items: list = BENCHMARK_ITEMS, **kwargs
) -> list[list[tuple]]:
    benchmark = table(spark, "benchmark", list(enumerate(items)))
    result_df = with_benchmark_matches(
        make_documents(spark, texts), benchmark, **kwargs
    )
    return [
        list(map(tuple, doc_matches))
        for doc_matches in collect_by_doc_id(result_df, "matches")
    ]


def within(passage: str, seed: int = 0, length: int = 40) -> str:
    return f"{random_text(seed, length)} {passage} {random_text(-1 - seed, length)}"


@pytest.mark.parametrize("size", [1, 8, 255, 300])
def test_window_fingerprints_equal_bitwise_majority(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(2001 - size)
    ]
    expected = np.packbits(majorities).view(np.uint64)
    np.testing.assert_array_equal(
        WindowFingerprints(hashes, size).of_size(size), expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    queries = np.tile(fingerprints, 10) ^ np.packbits(
        rng.random((3000, 64)) < 0.1
    ).view(np.uint64)
    actual = {
        pair
        for hits in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*hits)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize(
    "shard_words", [10**6, 100], ids=["one shard", "several shards"]
)
def test_detects_benchmark_items_at_any_position(spark, shard_words):
    texts = [
        *BENCHMARK_ITEMS,
        *map(within, BENCHMARK_ITEMS),
        within(BENCHMARK_ITEMS[3], length=2**15 - 9),
        random_text(7, 5000),
    ]
    item_matches = [[(1.0, item_id)] for item_id in range(len(BENCHMARK_ITEMS))]
    assert matches(spark, texts, shard_words=shard_words) == [
        *item_matches,
        *item_matches,
        [(1.0, 3)],
        [],
    ]


def test_builds_shards_on_executors_and_scans_documents_once(spark, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_rows(text):
        rows_scanned.add(1)
        return text

    items = [random_text(f"sharded {n}", 20) for n in range(12)]
    docs = make_documents(spark, [*map(within, items), " ".join(items)])
    docs = docs.withColumn("text", count_rows.asNondeterministic()("text"))
    benchmark = table(spark, "benchmark", list(enumerate(items)))
    monkeypatch.setattr(
        type(docs), "toLocalIterator", lambda _: pytest.fail("items were fetched")
    )
    result_df = with_benchmark_matches(docs, benchmark, shard_words=50)
    assert rows_scanned.value == 0
    item_matches = [(1.0, item_id) for item_id in range(12)]
    assert collect_by_doc_id(result_df, "matches") == [
        *([match] for match in item_matches),
        item_matches[::-1],
    ]
    assert rows_scanned.value == 13


def test_matching_ignores_case_and_punctuation(spark):
    # The case and separators are deliberately garbled.
    assert matches(
        spark, [within(BENCHMARK_ITEMS[2].upper().replace(" ", "!!\n| "))]
    ) == [[(1.0, 2)]]


def test_threshold_applies_to_shingle_overlap_ratio(spark):
    words = BENCHMARK_ITEMS[2].split()
    variants = [
        words[:12],
        words[:11],
        words[::-1],
        [*words[:9], random_text(3, 50), *words[5:]],
    ]
    assert matches(spark, [within(" ".join(variant)) for variant in variants]) == [
        [(0.8, 2)],
        [],
        [],
        [],
    ]


def test_detects_items_with_one_word_substituted(spark):
    items = [random_words(f"edited {n}", 30 + n % 40) for n in range(100)]
    texts = []
    for n, item in enumerate(items):
        pos = random.Random(n).randrange(len(item))
        texts.append(within(" ".join([*item[:pos], "other", *item[pos + 1 :]]), n))
    results = matches(spark, texts, list(map(" ".join, items)))
    assert (
        sum(
            [item_id for _, item_id in doc_matches] == [n]
            for n, doc_matches in enumerate(results)
        )
        >= 97
    )


def test_shared_instruction_is_downweighted(spark):
    instruction = random_text("instruction", 45)
    items = [f"{instruction} {random_text(n, 10)}" for n in range(30)]
    texts = [within(instruction, 77), within(items[4], 77)]
    assert matches(spark, texts, items) == [[], [(1.0, 4)]]


def test_detects_question_without_shared_instruction(spark):
    instruction = random_text("instruction", 45)
    questions = [random_text(f"question {n}", 50) for n in range(200)]
    texts = [within(question, n) for n, question in enumerate(questions)]
    items = [f"{instruction} {question}" for question in questions]
    *results, instruction_matches = matches(spark, [*texts, within(instruction)], items)
    assert (
        sum(
            [item_id for _, item_id in doc_matches] == [n]
            for n, doc_matches in enumerate(results)
        )
        == 200
    )
    assert (
        all(0.8 <= doc_matches[0][0] < 0.9 for doc_matches in results)
        and instruction_matches == []
    )


def test_detects_item_without_its_repetitive_filler(spark):
    question = random_text("question", 30)
    assert matches(spark, [within(question)], [question + " la" * 200]) == [
        [(0.838709677, 0)]
    ]


def test_duplicate_fingerprints_are_searched_in_bounded_batches():
    fingerprints = np.zeros(1500, np.uint64)
    batch_sizes = [
        len(query_indices)
        for query_indices, _ in HammingIndex(fingerprints, 7).search(fingerprints)
    ]
    assert sum(batch_sizes) == 4 * 1500**2 and max(batch_sizes) <= 2**20


def test_handles_null_empty_and_short_inputs(spark):
    items = [None, "", "?!", "Yes, sir"]
    texts = [None, "", "?!", "yes sir.", "he said yes sir"]
    assert matches(spark, texts, items) == [[], [], [], [(1.0, 3)], []]
    assert matches(spark, texts, []) == [[]] * 5
    assert matches(spark, []) == []


def test_drop_contaminated_preserves_clean_rows(spark):
    records = [
        (None, within(BENCHMARK_ITEMS[1])),
        (None, "clean"),
        (1, BENCHMARK_ITEMS[1]),
        (1, None),
        (1, None),
    ]
    docs = table(spark, "documents", records)
    clean_df = drop_contaminated(
        docs, table(spark, "benchmark", [(None, BENCHMARK_ITEMS[1])] * 2)
    )
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text", "matches") == [
        (None, "clean", "extra"),
        *[(1, None, "extra")] * 2,
    ]
