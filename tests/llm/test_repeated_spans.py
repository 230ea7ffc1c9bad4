import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmetrics.llm.repeated_spans import remove_repeated_spans
from fleetmetrics.llm.suffix_sort import (
    build_anchored_segments,
    find_duplicate_suffixes,
)
from tests.comparison import rows
from tests.llm.brute_force import remove_repeated_windows
from tests.llm.corpus import make_documents, random_text, table


def assert_matches_brute_force(spark, texts: list, depth: int, **kwargs) -> None:
    actual = remove_repeated_spans(
        make_documents(spark, texts), depth, **kwargs
    ).collect()
    actual.sort(key=lambda row: row.doc_id)
    assert [(row.kept, len(row.spans)) for row in actual] == remove_repeated_windows(
        texts, depth
    )


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=30, max_size=200), st.integers(1, 20))
def test_find_duplicate_suffixes_matches_brute_force(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    suffixes = np.arange(len(windows))
    actual = find_duplicate_suffixes(
        np.frombuffer(text.encode(), np.uint8), suffixes, 0 * suffixes, depth
    )
    assert sorted(actual) == [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]


def test_periodic_text_yields_few_segments():
    data = np.frombuffer(b"ab" * 500_000, np.uint8)
    assert len(build_anchored_segments(data, np.array([0, len(data)]), 400).text) < 50


def test_repeated_spans_at_and_around_length_threshold(spark):
    exact, short, repeated, split = (
        random_text(size, 200)[:size] for size in (400, 399, 450, 600)
    )
    accented = random_text(9, 100, "cc")
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
        f"{repeated}|{repeated}",
    ]
    texts += [
        split,
        split[:300],
        split[300:],
        f"é{accented}é",
        f"©{accented}è",
        "tiny",
        "tiny",
    ]
    texts += ["x" * 400, "y" * 401, f"({'ab ' * 900})", None, ""]
    texts += [
        f"{random_text(10, 40_000)}{exact}",
        random_text(10, 40_000)[130_000:132_000],
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("depth, bucket_rows", [(1, 1000), (13, 1000), (13, 12)])
def test_random_texts_match_brute_force(spark, depth, bucket_rows):
    rng = random.Random(depth)
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(40)]
    assert_matches_brute_force(spark, [*texts, "q"], depth, bucket_rows=bucket_rows)


def test_skewed_passage_split_across_tasks_matches_brute_force(spark):
    passage = random_text("passage", 70)
    line = random_text("line", 55)
    texts = [
        f"{random_text(n, 9)} {(passage, line)[n % 2]} {random_text(-n, 9)}"
        for n in range(200)
    ]
    assert_matches_brute_force(spark, texts + [texts[1]] * 100, 400, bucket_rows=20)


def test_handles_null_ids_and_duplicate_rows(spark):
    records = [
        (None, "abcdefgh"),
        (None, "..cdef"),
        (1, "same"),
        (1, "same"),
        (1, None),
    ]
    result_df = remove_repeated_spans(table(spark, "documents", records), 4)
    assert rows(result_df) == [
        (None, 6, [(2, 6)], b".."),
        (None, 8, [(2, 6)], b"abgh"),
        (1, 0, [], b""),
        *[(1, 4, [(0, 4)], b"")] * 2,
    ]


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [], 400)
