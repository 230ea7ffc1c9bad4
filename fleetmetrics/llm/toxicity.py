"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on de-obfuscated text.

A text's exposure to a term is its match count, scaled down by text length. The score is
``1 - exp(-sum(weight * exposure))``: the probability that at least one match makes the text toxic
(a noisy-OR model). The same model is used to learn new terms and weights from labelled texts.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.frames import broadcast, materialize, sanitize_text
from fleetmetrics.llm.texts import (
    SPACE,
    code_points_to_string,
    map_chunks,
    changes,
    chunks,
    normalize_code_points,
)


class Lexicon(NamedTuple):
    """Weighted words and phrases, plus exception phrases within which matches are ignored.

    A term ending in ``*`` is a stem and matches any word with that prefix.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


# Common English insults and some of their harmless uses, mostly of the milder terms.
_INSULTS = "asshole, bastard, bitch, cretin, dumbass, idiot, imbecile, kill yourself, moron, scum"
_MILD_INSULTS = (
    "clown, disgusting, dumb, jerk, loser, pathetic, shut up, stupid, trash, worthless"
)
_HARMLESS_PHRASES = (
    "bastard sword, circus clown, clown fish, dumb luck, idiot proof, jerk chicken, "
    "keep it simple stupid, knee jerk, soap scum, take out the trash, trash bag, trash can"
)
BASIC_LEXICON = Lexicon(
    {
        **dict.fromkeys(_INSULTS.split(", "), 1.0),
        **dict.fromkeys(_MILD_INSULTS.split(", "), 0.35),
    },
    tuple(_HARMLESS_PHRASES.split(", ")),
)

# Cyrillic, Greek and digit homoglyphs of each Latin letter. "1" can represent either "i" or "l",
# so both letters normalize to "i".
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһ",
    "i": "lıіι1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ω",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Symbols treated as letters when followed by a letter, and as punctuation otherwise.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

# Word count at which length normalization halves a match's contribution.
_HALVING_WORDS = 100
# Prior strength, as a pseudo-count of texts. Shrinks each weight toward its base value, or zero.
_PRIOR_TEXTS = 0.5
_STEM_LENGTH = 6
_EM_ITERATIONS = 300
_MIN_WEIGHT = 0.01


def score_toxicity(spark: SparkSession, lexicon: Lexicon, text: Column | str) -> Column:
    """Return a struct with the full text's ``score`` (0 to 1) and ``n_matches`` in ``lexicon``.

    Terms match whole words regardless of case, character width, homoglyphs, digit substitutions
    and invisible characters. The score is 0 for null or empty text, or if the lexicon is empty.
    Terms with the same normalized form are deduplicated, keeping the highest weight. The score
    depends only on the text, so identical texts get identical scores.
    """
    term_weights = _weights_by_normalized_term(lexicon)
    matcher_bc = broadcast(spark, _Matcher(list(term_weights), lexicon.exceptions))
    weights = np.array(list(term_weights.values()))

    def score_chunk(texts: pa.Array) -> pa.Array:
        text_idx, term_idx, exposure = matcher_bc.value.matches(texts)
        rates = np.bincount(text_idx, weights[term_idx] * exposure, len(texts))
        fields = [1 - np.exp(-rates), np.bincount(text_idx, minlength=len(texts))]
        return pa.StructArray.from_arrays(fields, ["score", "n_matches"])

    @F.arrow_udf("score double, n_matches long")
    def toxicity(texts: pa.Array) -> pa.Array:
        return map_chunks(score_chunk, texts)

    return toxicity(sanitize_text(text))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = BASIC_LEXICON,
    max_new_terms: int = 2000,
    max_labels: int = 1_000_000,
    sample_rows: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using documents whose ``doc_id`` has a ``toxic`` label.

    Term counts over at most ``max_labels`` IDs select the ``max_new_terms`` words and stems most
    strongly associated with toxic texts. Weights are then fitted on at most ``sample_rows`` of
    those texts, and terms that only co-occur with stronger predictors are dropped. Both samples
    are hash-based. Texts are deduplicated, and a text is toxic if any copy is labelled toxic.
    Null IDs and labels are ignored; without labels the weights are unchanged.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    # Cap the labels so they can be broadcast, which avoids shuffling unlabelled text.
    doc_labels = (
        _sample_by_hash(doc_labels.dropna(), max_labels, "doc_id")
        .orderBy("draw")
        .limit(max_labels)
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(doc_labels), "doc_id")
        .groupBy(sanitize_text().alias("text"))
        .agg(F.max("toxic").alias("toxic")),
        "labelled-texts",
    )
    priors = {
        **dict.fromkeys(_select_toxic_terms(texts, max_new_terms), 0.0),
        **_weights_by_normalized_term(base_lexicon),
    }
    sample = _sample_matches(
        texts, _Matcher(list(priors), base_lexicon.exceptions), sample_rows
    )
    weights = zip(
        priors, _fit_weights(sample, np.array(list(priors.values()))).tolist()
    )
    return base_lexicon._replace(
        weights={term: w for term, w in weights if w >= _MIN_WEIGHT}
    )


class _Matcher:
    """A single Aho-Corasick automaton over normalized ``terms`` and exception phrases."""

    def __init__(self, terms: list[str], exceptions: tuple[str, ...]):
        self._automaton = ahocorasick.Automaton()
        patterns = [
            *enumerate(terms),
            *((-1, phrase) for phrase in _normalize_phrases(exceptions)),
        ]
        for term_idx, pattern in patterns:
            if pattern:
                key = f" {pattern} ".removesuffix("* ")
                self._automaton.add_word(key, (len(key) - 2, term_idx))
        self._automaton.make_automaton()

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and exposure of matches outside exception phrases."""
        code_points, offsets = _normalize_texts(texts)
        hits = (
            self._automaton.iter(code_points_to_string(code_points))
            if len(self._automaton)
            else ()
        )
        hits = sorted(
            (end - length, -end, term_idx) for end, (length, term_idx) in hits
        )
        start, end, term_idx = np.array(hits, np.int64).reshape(-1, 3).T * [
            [1],
            [-1],
            [1],
        ]
        is_valid = end > np.maximum.accumulate(np.where(term_idx < 0, end, 0))
        text_idx = np.searchsorted(offsets, start[is_valid], "right") - 1
        n_words = (
            np.diff(np.searchsorted(np.flatnonzero(code_points == SPACE), offsets)) - 1
        )
        return (
            text_idx,
            term_idx[is_valid],
            _HALVING_WORDS / (_HALVING_WORDS + n_words[text_idx]),
        )


def _normalize_char(character: str) -> str:
    """Normalize a character for matching, dropping combining marks and format characters.

    Accented letters are preserved because they distinguish words.
    """
    if unicodedata.category(character) in ("Mn", "Cf"):
        return ""
    base = unicodedata.normalize("NFKC", character).lower()[0]
    return _HOMOGLYPH_TO_LETTER.get(
        base, base if base.isalnum() or base in _SYMBOL_TO_LETTER else " "
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points with one space around each word, and per-text offsets."""
    code_points, offsets = normalize_code_points(texts, _normalize_char)
    symbol_idx = np.flatnonzero(
        np.isin(code_points, [ord(symbol) for symbol in _SYMBOL_TO_LETTER])
    )
    symbol_codes = code_points[symbol_idx]
    code_points[symbol_idx] = SPACE
    run_ends = (
        symbol_idx[changes((symbol_idx - np.arange(len(symbol_idx)))[::-1])[::-1]] + 1
    )
    in_word = (
        code_points[run_ends[np.searchsorted(run_ends, symbol_idx, "right")]] != SPACE
    )
    for symbol, letter in _SYMBOL_TO_LETTER.items():
        code_points[symbol_idx[in_word & (symbol_codes == ord(symbol))]] = ord(letter)
    keep_mask = (code_points != SPACE) | changes(code_points)
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _normalize_phrases(phrases: Sequence[str] | pa.Array) -> list[str]:
    code_points, offsets = _normalize_texts(pa.array(phrases, pa.string()))
    return [
        code_points_to_string(code_points[start:end]).strip()
        for start, end in zip(offsets, offsets[1:])
    ]


def _weights_by_normalized_term(lexicon: Lexicon) -> dict[str, float]:
    terms = sorted(lexicon.weights, key=lambda term: (lexicon.weights[term], term))
    return {
        normalized + "*" * term.endswith("*"): lexicon.weights[term]
        for term, normalized in zip(terms, _normalize_phrases(terms))
        if normalized
    }


def _sample_by_hash(df: DataFrame, sample_size: int, key: str) -> DataFrame:
    """Sample about ``sample_size`` rows (all if fewer) by lowest ``draw``, a hash of ``key``."""
    hashed = df.withColumn("draw", F.pmod(F.xxhash64(key), F.lit(2**52)) / 2**52)
    return hashed.filter(F.col("draw") * df.count() < sample_size)


def _select_toxic_terms(texts: DataFrame, limit: int) -> list[str]:
    """Return the terms whose share of toxic texts most significantly exceeds the base rate."""
    columns = ["term", "n", "toxic"]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", 2**22):
            word_lists = pc.split_pattern(
                pa.array(_normalize_phrases(chunk["text"])), " "
            )
            words = word_lists.flatten().dictionary_encode()
            stems = pc.utf8_replace_slice(words.dictionary, _STEM_LENGTH, 2**31, "*")
            stems = stems.dictionary_encode().take(words.indices)
            for terms in (words, stems):
                pairs = np.sort(
                    pc.list_parent_indices(word_lists).to_numpy() << 32 | terms.indices
                )
                text_idx, term_idx = np.divmod(pairs[changes(pairs)], 2**32)
                toxic_counts = np.bincount(
                    term_idx, chunk["toxic"].to_numpy(False)[text_idx]
                )
                yield pa.record_batch(
                    [terms.dictionary, np.bincount(term_idx), toxic_counts], columns
                )

    n_texts, n_toxic = texts.agg(F.count("*"), F.count_if("toxic")).first()
    base_rate = (n_toxic + 1) / (n_texts + 2)
    association_score = (F.sum("toxic") - base_rate * F.sum("n")) / F.sqrt(F.sum("n"))
    top_terms = (
        texts.mapInArrow(count_terms, "term string, n long, toxic double")
        .filter(~F.col("term").endswith("*") | (F.length("term") > _STEM_LENGTH))
        .groupBy("term")
        .agg(association_score.alias("lean"), F.sum("toxic").alias("toxic"))
        .filter("term != '' AND toxic >= 2 AND lean > 0")
        .orderBy(F.desc("lean"), "term")
        .limit(limit)
    )
    # Materialize first: a direct collect would fetch every partition's top terms to the driver.
    return sorted(
        row["term"] for row in materialize(top_terms, "leaning-terms").collect()
    )


def _sample_matches(texts: DataFrame, matcher: _Matcher, sample_rows: int) -> pa.Table:
    """Collect ``toxic``, matched ``terms`` and ``exposures`` for at most ``sample_rows`` texts."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            text_idx, term_idx, exposure = matcher.matches(chunk["text"])
            pairs, pair_idx = np.unique(text_idx << 32 | term_idx, return_inverse=True)
            offsets = np.searchsorted(pairs >> 32, np.arange(len(chunk) + 1))
            exposures = np.bincount(pair_idx, exposure).astype(np.float32)
            lists = [
                pa.ListArray.from_arrays(offsets, x)
                for x in (pairs.astype("i4"), exposures)
            ]
            columns = ["draw", "toxic", "terms", "exposures"]
            yield pa.record_batch([chunk["draw"], chunk["toxic"], *lists], columns)

    return (
        _sample_by_hash(texts, sample_rows, "text")
        .mapInArrow(
            match_partition,
            "draw double, toxic boolean, terms array<int>, exposures array<float>",
        )
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )


def _fit_weights(sample: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit term weights by expectation-maximization (EM).

    Each iteration attributes every toxic label to the matched terms using the current weights.
    """
    labels = sample["toxic"].to_numpy().astype(float)
    text_idx = pc.list_parent_indices(sample["terms"].combine_chunks()).to_numpy()
    term_idx, exposure = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "exposures")
    )
    total_exposure = np.bincount(term_idx, exposure, len(priors))
    weights = np.full(len(priors), 0.1)
    background_rate = 0.01
    for _ in range(_EM_ITERATIONS):
        rates = background_rate + np.bincount(
            text_idx, weights[term_idx] * exposure, len(labels)
        )
        posterior_scale = labels / -np.expm1(-rates)
        expected_counts = weights * np.bincount(
            term_idx, exposure * posterior_scale[text_idx], len(priors)
        )
        weights = (expected_counts + _PRIOR_TEXTS * priors) / (
            total_exposure + _PRIOR_TEXTS
        )
        background_rate = (background_rate * posterior_scale.sum() + 0.1) / (
            len(labels) + 1
        )
    return weights
