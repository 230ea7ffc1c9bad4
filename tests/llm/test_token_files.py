import math
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fleetmetrics.llm import token_files
from fleetmetrics.llm.elias_fano import EliasFano, encode
from fleetmetrics.llm.token_files import Shard, read_token_files, write_token_files
from fleetmetrics.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import make_documents, random_text, table

VOCABULARY_FILE = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *"aAsé× \n\t.,!'1İΣß漢😀\u00a0\u0085\u0301\u2003\x1c",
    "<|endoftext|>",
    " the",
    "'ll",
    "  ",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(VOCABULARY_FILE), end_id=0)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "word_bpe_49k.json"])
def both_ways(request):
    path = tokenizer_file(request.param)
    return Encoder(path, end_id=7), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    encoder, tokenizer = both_ways
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_encoder_matches_tokenizer_on_low_unicode_code_points(both_ways):
    encoder, tokenizer = both_ways
    text = " ".join(f"{char}a{char}{char}. {char}" for char in map(chr, range(0x900)))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids[:-1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encodes_full_text_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"s": 0, " ": 1, "s ": 2}
    Tokenizer(models.BPE(vocabulary, [("s", " ")])).save(str(tmp_path / "across.json"))
    ids, _ = Encoder(tmp_path / "across.json", end_id=70_000).encode(pa.array(["s s"]))
    assert ids.tolist() == [2, 0, 70_000]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trip(values):
    decoder = EliasFano(encode(np.array(values, np.uint64)) + b"what follows")
    assert decoder.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_supports_random_access_in_near_optimal_space():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.geometric(0.001, 100_000))
    encoded = encode(values)
    indices = rng.integers(0, len(values), 500)
    np.testing.assert_array_equal(EliasFano(encoded).take(indices), values[indices])
    assert 8 * len(encoded) / len(values) <= 2.2 + math.log2(values[-1] / len(values))
    with pytest.raises(IndexError):
        EliasFano(encoded).take([len(values)])
    with pytest.raises(ValueError):
        encode(values[::-1])


def test_documents_round_trip_in_id_order_across_shards(spark, encoder, tmp_path):
    records = [(-(2**63), "least"), *[(3 * n, random_text(n, n)) for n in range(120)]]
    records += [
        (400, None),
        (401, ""),
        (402, "twice"),
        (402, "twice"),
        (403, random_text(0, 30_000)),
    ]
    records += [(2**63 - 1, "greatest"), (None, "no id")]
    output_dir = str(tmp_path / "a b%20")
    write_token_files(
        table(spark, "documents", records[::-1]), output_dir, encoder, shard_tokens=2000
    )
    # Simulate a truncated file left behind by a lost executor.
    (tmp_path / "a b%20" / "shard-000000-0000-lost.bin").write_bytes(b"cut short")

    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in records
    ]
    expected = [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), doc_tokens, start in zip(
            records, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    assert len(list(tmp_path.glob("*/*.bin"))) > 5


def test_memory_mapped_shard_supports_random_access(spark, encoder, tmp_path):
    write_token_files(
        make_documents(spark, ["a", "b c", ""]), str(tmp_path / "tokens"), encoder
    )
    (path,) = tmp_path.glob("tokens/*.bin")
    shard = Shard(pa.memory_map(str(path)).read_buffer())
    assert [shard[index].tolist() for index in (2, 1, 0)] == [
        [0],
        [65, 269, 0],
        [64, 0],
    ]


def test_writes_empty_dataset_and_refuses_to_overwrite_it(spark, encoder, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(make_documents(spark, []), output_dir, encoder)
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, ["a"]), output_dir, encoder)
    assert read_token_files(spark, output_dir).collect() == []


@pytest.mark.parametrize(
    "folder, uri",
    [
        ("s3a://corpus/token files", "s3://corpus/token%20files"),
        ("hdfs://name-node:8020/100%/#1", "hdfs://name-node:8020/100%25/%231"),
    ],
)
def test_converts_hadoop_paths_to_pyarrow_uris(monkeypatch, folder, uri):
    monkeypatch.setattr(
        token_files.fs, "FileSystem", SimpleNamespace(from_uri=lambda x: x)
    )
    assert token_files._resolve_path(folder) == uri
