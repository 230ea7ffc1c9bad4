import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetmetrics.llm import jaccard_join
from fleetmetrics.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similarity_join,
)
from fleetmetrics.session import overriding
from tests.comparison import rows
from tests.llm.brute_force import jaccard_components, shingle_set
from tests.llm.corpus import make_documents, random_text, table, random_words


def assert_matches_brute_force(
    spark, texts: list, threshold_pct: int = 80, shingle_size: int = 5
) -> list[int]:
    components = jaccard_components(texts, threshold_pct, shingle_size)
    expected = [
        (n, len(shingle_set(text, shingle_size)), components[n])
        for n, text in enumerate(texts)
    ]
    assert (
        rows(
            near_duplicate_classes(
                make_documents(spark, texts), threshold_pct / 100, shingle_size
            )
        )
        == expected
    )
    return components


def test_threshold_boundaries_short_texts_and_transitive_matches(spark):
    chain_words = random_words("chain", 200)
    long_doc_words = random_words("long", 30_000)
    texts = [
        random_text(0, 104),
        random_text(0, 84),
        random_text(1, 104),
        random_text(1, 83),
    ]
    texts += ["A\tb\x0bC", " a b c\r\n", "a b", "É", "é", "a\u00a0b"]
    texts += [None, "", " ", "x " * 9, "x " * 5]
    texts += [" ".join(chain_words[start : start + 104]) for start in (0, 10, 20, 30)]
    texts += [" ".join(long_doc_words), " ".join(long_doc_words[3000:])]
    assert assert_matches_brute_force(spark, texts) == [
        0,
        0,
        2,
        3,
        4,
        4,
        *range(6, 14),
        13,
        15,
        15,
        15,
        15,
        19,
        19,
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    variants = [random_words(n, rng.randint(3, 150)) for n in range(12)]
    while len(variants) < 250:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(4)] = random_words(
                rng.randrange(30), rng.randrange(6)
            )
        variants.append(words)
    return [" ".join(words) for words in rng.sample(variants, 200)]


@pytest.mark.parametrize("percent, size", [(80, 5), (50, 1), (100, 2)])
def test_random_near_duplicates_match_brute_force(spark, percent, size):
    assert_matches_brute_force(spark, make_near_duplicate_texts(percent), percent, size)


def test_similarity_join_finds_all_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 3)
    texts = [
        *make_near_duplicate_texts(1),
        *make_near_duplicate_texts(2),
        *make_near_duplicate_texts(3),
        None,
        "",
        " ",
    ]
    shingle_sets = [shingle_set(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    edges = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    members, pairs = similarity_join(make_documents(spark, texts))
    canonical_edges = [
        edge for edge in edges if all(canonical_ids[node] == node for node in edge[:2])
    ]
    assert len(canonical_edges) > 50
    assert rows(pairs) == canonical_edges
    assert rows(members) == [
        (n, len(shingles), canonical_ids[n], sum(n in edge[:2] for edge in edges))
        for n, shingles in enumerate(shingle_sets)
    ]


def test_candidate_pairs_for_skewed_shingle_are_spread_across_partitions(spark):
    postings = spark.range(2000).selectExpr(
        "id div 2000 AS shingle", "id AS node", "id AS root", "9 AS size", "9 AS reach"
    )
    postings = postings.withColumn("holders", F.lit(2000))
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overriding(spark, conf_overrides):
        pairs = jaccard_join._candidates(postings, postings)
        partition_sizes = [
            n for (n,) in rows(pairs.groupBy(F.spark_partition_id()).count(), "count")
        ]
    assert sum(partition_sizes) == 2000 * 1999
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_similarity_join_handles_null_and_duplicate_ids(spark):
    text = random_text(0, 13)
    records = [(None, text), (5, f"{text} more"), (5, f"{text} more"), (None, None)]
    members, pairs = similarity_join(table(spark, "documents", records))
    assert rows(pairs) == [(5, None, 0.9)]
    assert rows(members) == [
        (None, 0, None, 0),
        (None, 9, None, 2),
        *[(5, 10, 5, 2)] * 2,
    ]


def test_large_cluster_and_shared_passage_yield_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    base = random_words("base", 150)
    passage = random_text("passage", 100)
    texts = [
        " ".join([*base[: n % 150], f"w{n}", *base[n % 150 + 1 :]]) for n in range(600)
    ]
    texts += [f"{passage} {random_text(n, 16)}" for n in range(600)]
    actual = rows(
        near_duplicate_classes(make_documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == [(n, 0 if n < 600 else n) for n in range(1200)]
    assert sum(pair_counts) < 5 * 600


def test_deduplication_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(n, 50) for n in range(3))
    records = [
        (None, text_a),
        (5, f"{text_a} more"),
        (None, text_b),
        (5, text_c),
        (5, text_c),
        (9, text_c),
    ]
    docs = table(spark, "documents", [*records, (6, None), (7, None)])
    expected = [(None, None), (None, 5), (5, 5), (5, 5), (5, 5), (6, 6), (7, 7), (9, 5)]
    assert rows(near_duplicate_classes(docs), "doc_id", "component_id") == expected
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        (None, text_b),
        (5, f"{text_a} more"),
        (5, text_c),
        (6, None),
        (7, None),
    ]
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(table(spark, "documents", expected))


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [])
    assert list(map(rows, similarity_join(make_documents(spark, [])))) == [[], []]
