"""Language identification using averaged subword embeddings and a linear softmax classifier.

The character n-grams of a text's words are hashed to rows of an embedding table, the rows are
averaged, and a linear layer scores the languages (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). Both layers are trained with stochastic gradient descent.

Rejection is calibrated on held-out documents. Length-dependent temperature scaling converts the
scores to probabilities, and a text is rejected if its top probability is below a threshold.
Embeddings are initialized to zero, so text in an unseen script scores equally for all languages
and is also rejected.
"""

import itertools
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.frames import broadcast, sanitize_text
from fleetmetrics.llm.texts import (
    SPACE,
    map_chunks,
    chunk_ranges,
    normalize_code_points,
    offsets_to_run_ids,
)

UNDETERMINED = "und"

_BUCKET_BITS = 18
_DIMENSIONS = 16
_MAX_NGRAM_LENGTH = 4
_NGRAMS_PER_BATCH = 2**16

# Training passage lengths in characters, varied so that the model also handles short texts.
_PASSAGE_LENGTHS = (8, 24, 72, 216)
_CALIBRATION_FRACTION = 0.2
_EPOCHS = 2
_MIN_STEPS = 5000
_LEARNING_RATE = 1.0


class LanguageModel(NamedTuple):
    """A trained language classifier. Its size depends only on the number of languages."""

    languages: list[str]
    # Embeddings premultiplied by the output layer, since averaging commutes with a linear map.
    bucket_scores: np.ndarray
    # Scores are multiplied by sharpness * (length relative to the longest example) ** growth.
    sharpness: float = 1.0
    growth: float = 0.0


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 4000
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``sample_rows`` rows.

    The sample is balanced across languages and selected by text hash, so duplicate rows count once
    and the result is independent of partitioning. Each sampled text contributes a few passages at
    random offsets. Rows with a null ``lang`` or no letters are ignored; if no rows remain, the
    model has no languages.
    """
    sample = _sample_training_data(labelled_df, sample_rows)
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((2**_BUCKET_BITS, 1), np.float32))
    passages = sample["passages"].combine_chunks().flatten()
    targets = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    is_holdout = np.zeros(len(targets), bool)
    for target in range(len(languages)):
        class_indices = np.flatnonzero(targets == target)
        is_holdout[class_indices[: int(_CALIBRATION_FRACTION * len(class_indices))]] = (
            True
        )
    targets, is_holdout = (
        np.repeat(x, len(_PASSAGE_LENGTHS)) for x in (targets, is_holdout)
    )
    bags = list(_iter_subword_bags(passages.filter(~is_holdout)))
    model = LanguageModel(
        languages, _train_sgd(bags, targets[~is_holdout], len(languages))
    )
    return _calibrate_model(model, passages.filter(is_holdout), targets[is_holdout])


def detect_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    min_score: float = 0.6,
) -> Column:
    """Predict the language of a whole text as a struct of ``lang``, ``score`` and ``rejected``.

    The score is a calibrated probability, and texts scoring below ``min_score`` are rejected.
    Ties are broken alphabetically. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and is rejected. The prediction depends only on
    the text, so identical texts get identical results.
    """
    model_bc = broadcast(spark, model)

    def predict_chunk(texts: pa.Array) -> pa.Array:
        languages = model_bc.value.languages
        probabilities = _probabilities(
            model_bc.value, *_mean_scores(model_bc.value, texts)
        )
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            False
        ) & bool(languages)
        lang_indices = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(languages)
        )
        score = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
        rejected = ~is_classifiable | (score < min_score)
        fields = [
            pa.array([*languages, UNDETERMINED]).take(lang_indices),
            score,
            rejected,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def language(texts: pa.Array) -> pa.Array:
        return map_chunks(predict_chunk, texts)

    return language(sanitize_text(text))


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hash buckets of space-padded words and per-text offsets."""
    code_points, offsets = normalize_code_points(texts, _normalize_char)
    in_word = code_points != SPACE
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    is_valid = in_word
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[n - 1 :]) * np.uint32(
            0x9E3779B1
        )
        if n == 2:
            is_valid = in_word[:-1] | in_word[1:]
        elif n > 2:
            is_valid = in_word[n - 2 : -1] & (is_valid[:-1] if n > 3 else True)
        positions = np.flatnonzero(is_valid)
        yield hashes.take(positions) >> (32 - _BUCKET_BITS), np.searchsorted(
            positions, offsets
        )


def _mean_scores(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean score per language and its subword count."""
    sums = np.zeros((len(texts), model.bucket_scores.shape[1]))
    counts = np.zeros(len(texts), np.int64)
    for buckets, offsets in _hash_subwords(texts):
        counts += np.diff(offsets)
        for start in range(0, len(buckets), _NGRAMS_PER_BATCH):
            batch_scores = model.bucket_scores.take(
                buckets[start : start + _NGRAMS_PER_BATCH], axis=0
            )
            batch_offsets = np.clip(offsets - start, 0, len(batch_scores))
            text_indices = np.flatnonzero(np.diff(batch_offsets))
            sums[text_indices] += np.add.reduceat(
                batch_scores, batch_offsets[text_indices], dtype=np.float64
            )
    return sums / np.maximum(counts, 1)[:, None], counts


def _probabilities(
    model: LanguageModel, scores: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    relative_length = np.minimum(
        counts / (_MAX_NGRAM_LENGTH * max(_PASSAGE_LENGTHS)), 1.0
    )
    return _softmax(scores * model.sharpness * relative_length[:, None] ** model.growth)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def _sample_training_data(labelled_df: DataFrame, sample_rows: int) -> pa.Table:
    """Collect ``lang`` and ``passages`` for up to ``sample_rows`` distinct rows in stable order."""
    valid_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    # Count distinct texts so that heavy duplication does not lower a language's sampling rate.
    lang_counts = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    lang_counts = (
        lang_counts.orderBy(F.desc("texts"), "lang").limit(sample_rows).toArrow()
    )
    rank = F.pmod("draw", F.lit(2**52)) / 2**52 * F.col("texts")

    @F.arrow_udf("array<string>")
    def extract_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_passages(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    return (
        valid_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") < sample_rows / max(len(lang_counts), 1))
        .select("rank", "lang", extract_passages("text").alias("passages"))
        .distinct()
        .orderBy("rank", "lang")
        .limit(sample_rows)
        .toArrow()
    )


def _passages(text: str) -> list[str]:
    """Extract a passage of each length at a random offset, trimming partial words at the ends."""
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    passages = []
    for length in _PASSAGE_LENGTHS:
        start = rng.integers(max(len(text) - length, 0) + 1)
        words = text[start : start + length].split()
        passages.append(
            " ".join(words[1:-1] if len(text) > length and len(words) > 2 else words)
        )
    return passages


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct subword buckets and their relative frequencies."""
    for row_slice in chunk_ranges(texts):
        keys = [
            offsets_to_run_ids(offsets) << 32 | buckets
            for buckets, offsets in _hash_subwords(texts[row_slice])
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_offsets = np.searchsorted(
            keys >> 32, np.arange(row_slice.stop - row_slice.start + 1)
        )
        for start, end in itertools.pairwise(text_offsets):
            frequencies = counts[start:end] / max(counts[start:end].sum(), 1)
            yield keys[start:end].astype(np.int32), frequencies.astype(np.float32)


def _train_sgd(bags: list[tuple], targets: np.ndarray, n_languages: int) -> np.ndarray:
    """Minimize cross-entropy with per-example SGD and return each bucket's language scores."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(_DIMENSIONS, n_languages)).astype(np.float32)
    epochs = max(_EPOCHS, _MIN_STEPS // len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(order.tolist()):
        buckets, frequencies = bags[example_idx]
        bag_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bag_embeddings
        error = _softmax(hidden @ output_weights)
        error[targets[example_idx]] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = bag_embeddings - frequencies[:, None] * (
            output_weights @ error
        )
        output_weights -= hidden[:, None] * error
    # Quantize so that sums are exact and a text's score does not depend on batch boundaries.
    return np.round(embeddings @ output_weights * 2**10) / 2**10


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, targets: np.ndarray
) -> LanguageModel:
    """Return ``model`` with the temperature that minimizes log loss on held-out examples."""
    if not len(texts):
        return model
    scores, counts = _mean_scores(model, texts)
    # Platt's label smoothing avoids overconfidence when a small holdout set has no errors.
    smoothing = 1 / (len(targets) + 2)
    soft_targets = np.eye(len(model.languages))[targets] * (
        1 - smoothing
    ) + smoothing / len(model.languages)

    def log_loss(candidate: LanguageModel) -> float:
        return -(
            soft_targets * np.log(_probabilities(candidate, scores, counts) + 1e-300)
        ).sum()

    param_grid = itertools.product(
        np.geomspace(1 / 8, 8, 19).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0)
    )
    return min(
        (model._replace(sharpness=s, growth=g) for s, g in param_grid), key=log_loss
    )
