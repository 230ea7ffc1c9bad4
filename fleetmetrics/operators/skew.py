"""Detect hot keys: skewed keys with too many rows for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.prepare import filter_not_null

HOT_KEY_ROWS = 25_000
MAX_HOT_KEYS = 4096
_SAMPLES_PER_HOT_KEY = 50


class KeySample(NamedTuple):
    rows: int
    hot: list


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the non-null values of ``key`` with approximately ``min_rows`` rows or more.

    The result only selects between two exact plans, so it is estimated from a sample. At most
    ``MAX_HOT_KEYS`` values are returned, most frequent first, so a key dropped by that limit
    accounts for no more than about one row in ``MAX_HOT_KEYS``.
    """
    return sample_keys(df, key, min_rows).hot


def sample_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> KeySample:
    """Estimate the ``hot_keys`` and the non-null row count in one scan of the key column."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    top_keys = (
        filter_not_null(df.select(key), key)
        .sample(fraction=fraction, seed=0)
        .rollup(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") >= fraction * min_rows))
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys.collect())
    return KeySample(rows=round(counts.pop(None, 0) / fraction), hot=list(counts))


def sample_for_hot_keys(
    df: DataFrame, min_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, int]:
    """Return a sample for finding ``hot_keys`` in several columns, and its scaled ``min_rows``."""
    sample_min_rows = min(min_rows, _SAMPLES_PER_HOT_KEY)
    return df.sample(fraction=sample_min_rows / min_rows, seed=0), sample_min_rows


def split_hot_keys(
    df: DataFrame, key: str, hot_values: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys. Keys must not be null."""
    is_hot = F.col(key).isin(list(hot_values))
    return df.filter(~is_hot), df.filter(is_hot)
