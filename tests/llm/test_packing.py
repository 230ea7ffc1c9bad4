import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetmetrics.llm.bm25 import InvertedIndex, CorpusStatistics
from fleetmetrics.llm.packing import pack_by_retrieval, build_padded_sequences
from fleetmetrics.llm.tokens import Encoder, tokenizer_file
from tests.comparison import rows
from tests.llm.corpus import SYLLABLES, make_documents, random_text, table

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(VOCABULARY_FILE), end_id=1)


def group_pieces(pieces: list, group_key: str, sort_key: str) -> list[list]:
    ordered = sorted(pieces, key=lambda piece: (piece[group_key], piece[sort_key]))
    return [
        list(group) for _, group in groupby(ordered, lambda piece: piece[group_key])
    ]


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_inverted_index_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 30, size, np.uint16) for size in rng.integers(1, 40, 25)]
    statistics = CorpusStatistics(rng.random(30), 17.0)
    offsets = np.array([0, *accumulate(map(len, docs))])

    def compute_bm25(doc: np.ndarray) -> float:
        term_freqs = Counter(doc)
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 17)
        query = set(docs[3])
        return sum(
            statistics.idf[t] * term_freqs[t] * 2.2 / (term_freqs[t] + length_norm)
            for t in query
        )

    actual = InvertedIndex(np.concatenate(docs), offsets, statistics).scores(
        3, query_terms=30
    )
    np.testing.assert_allclose(actual, list(map(compute_bm25, docs)))


@pytest.mark.parametrize(
    "shard_tokens", [2**21, 5000], ids=["one shard", "several shards"]
)
def test_packs_every_token_exactly_once_without_gaps(spark, encoder, shard_tokens):
    texts = [random_text(n, random.Random(n).randrange(150)) for n in range(80)]
    texts += [None, "", random_text("long", 20_000), *["the same"] * 30]
    pieces = pack_by_retrieval(
        make_documents(spark, texts), encoder, 256, shard_tokens
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    for text, group in zip(texts, group_pieces(pieces, "doc_id", "start"), strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids(b"".join(piece.ids for piece in group)) == expected
        assert all(ids(p.ids) == expected[p.start : p.start + p.length] for p in group)
        assert {piece.doc_tokens for piece in group} == {len(expected)}
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for group in sequences:
        ends = list(accumulate(piece.length for piece in group))
        assert [piece.offset for piece in group] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(piece.length for piece in pieces) > 0.97 * 256 * len(sequences)


@pytest.mark.parametrize(
    "shard_tokens", [2**21, 8000], ids=["one shard", "several shards"]
)
def test_packs_same_topic_documents_together(spark, encoder, shard_tokens):
    texts = [random_text(n, 25, list(SYLLABLES)[n % 3]) for n in range(240)]
    pieces = pack_by_retrieval(
        make_documents(spark, texts), encoder, 256, shard_tokens
    ).collect()
    sequences = group_pieces(pieces, "sequence_id", "offset")
    assert (
        np.mean(
            [
                len({piece.doc_id % 3 for piece in sequence}) == 1
                for sequence in sequences
            ]
        )
        > 0.8
    )


def test_sharding_preserves_topic_purity_when_documents_share_top_term(spark, encoder):
    topics = "red blue green black white cold warm dark".split()
    texts = ["water " * 60 + f"{topics[n % 8]} " * 3 for n in range(128)]
    docs = make_documents(spark, [*texts, *[""] * 384])

    def compute_topic_purity(shard_tokens: int) -> float:
        pieces = (
            pack_by_retrieval(docs, encoder, 128, shard_tokens)
            .filter("doc_id < 128")
            .collect()
        )
        sequences = group_pieces(pieces, "sequence_id", "offset")
        return np.mean(
            [
                len({piece.doc_id % 8 for piece in sequence}) == 1
                for sequence in sequences
            ]
        )

    single_shard_purity = compute_topic_purity(2**21)
    assert single_shard_purity > 0.85
    assert compute_topic_purity(2048) >= 0.95 * single_shard_purity


def test_keeps_null_ids_and_spreads_duplicate_rows_across_shards(spark, encoder):
    docs = table(spark, "documents", [(None, "a"), *[(7, "a b")] * 200])
    pieces = pack_by_retrieval(docs, encoder, shard_tokens=10_000).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 2): 1,
        (7, 3): 200,
    }
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 70


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encoder):
    for num_words, expected_lengths in ((10, [8, 8]), (11, [4, 8])):
        pieces = pack_by_retrieval(
            make_documents(spark, ["a " * num_words]), encoder, window=8
        )
        (unpadded_length, last), (_, first) = rows(
            build_padded_sequences(pieces, 8, pad_id=9), "n_tokens", "ids"
        )
        assert [len(ids(last)), len(ids(first))] == expected_lengths
        assert ids(last)[unpadded_length - 1 :] == [1] + [9] * (
            expected_lengths[0] - unpadded_length
        )


def test_short_documents_share_one_sequence(spark, encoder):
    pieces = pack_by_retrieval(
        make_documents(spark, ["a", "b", "c"]), encoder
    ).collect()
    assert len(pieces) == 3 and len({piece.sequence_id for piece in pieces}) == 1


def test_handles_empty_table(spark, encoder):
    assert pack_by_retrieval(make_documents(spark, []), encoder).collect() == []
