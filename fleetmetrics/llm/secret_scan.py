"""Detect and redact credentials using only built-in column functions.

A broad regex extracts candidates. Most are false positives such as checksums, identifiers and
placeholders. A random forest trained on labelled findings classifies each candidate by its length,
character-class transitions, dictionary word coverage, document path and surrounding words. The
scan is a single projection with no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.llm.expressions import bind_once
from fleetmetrics.llm.forest import Forest, fit_forest, vote_share
from fleetmetrics.llm.frames import materialize

PLACEHOLDER = "[SECRET]"

_CANDIDATE_PATTERN = "|".join(
    [
        # A private key block.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++(?:-----END [A-Z ]{0,32}-----)?",
        # The password in a URL.
        r"(?<=:)(?<=://[\w.-]{1,64}:)[^\s@/:]++(?=@)",
        # A quoted or unquoted value in an assignment.
        r"""(?<=["'])(?<=[=:] ?["'])[!#-&(-~]{8,}+(?=["'])""",
        r"(?<=[=:] ?)(?!//)(?=[A-Za-z]*+[\d+/_@#$%-])[\w+/@#$%-]{8,}+(?:[.!][\w-]++)*+={0,2}",
        # Any long token that contains a digit.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+\d)"
        r"[\w+/-]++(?:\.[\w-]{16,}+)*+={0,2}(?![^\W_])",
    ]
)
_CONTEXT_CHARACTERS = 48

# Words that are common in identifiers and placeholders but rare in random strings.
DICTIONARY = (
    "access account admin api app auth build cache change class client code config count create "
    "data date default demo dummy element enter env error event example factory fake field file "
    "form get goes handler here home host image index info input insert item key level list load "
    "local manager message model name node none null number object order output page pass "
    "password path placeholder port private project public query read redacted release replace "
    "request response result sample secret server service session set source state status string "
    "system table test text the time todo token type update user util value version view with your"
).split()

# Lowercase context keywords that indicate the type of a nearby value.
_SECRET_WORD_PATTERN = "auth|bearer|credential|key|passw|pwd|secret|token"
_HARMLESS_WORD_PATTERN = (
    r"\bid\b|_id\b|card|checksum|commit|digest|etag|hash|integrity|md5|order|public|revision|"
    r"sha\d|uuid|version"
)
_SAMPLE_WORD_PATTERN = "dummy|example|fake|placeholder|sample"
# Equivalent patterns for file paths.
_SECRET_PATH_PATTERN = r"\.env|\.pem|config|credential|deploy|secret|settings"
_HARMLESS_PATH_PATTERN = r"\.lock|\.sum|changelog|docs?/|example|fixture|readme|test"


class SecretModel(NamedTuple):
    """A fitted random forest and the dictionary used to extract its features."""

    forest: Forest
    dictionary: list[str]


def fit_secret_model(
    findings: DataFrame,
    dictionary: list[str] = DICTIONARY,
    sample_rows: int = 20_000,
    num_trees: int = 15,
    max_depth: int = 9,
) -> SecretModel:
    """Train a model on at most ``sample_rows`` distinct labelled findings, sampled by hash.

    Each finding has a ``path``, the text ``before`` and ``after`` its ``candidate``, and a boolean
    ``is_secret``. Null strings are treated as empty, and unlabelled rows are ignored. With no
    negative examples, every candidate is classified as a secret; with only negatives, none is.
    """
    input_cols = [
        F.coalesce(name, F.lit("")) for name in ("path", "before", "candidate", "after")
    ]
    training_df = materialize(
        findings.filter("is_secret IS NOT NULL")
        .select(
            F.array(*input_cols).alias("parts"),
            F.col("is_secret").cast("boolean").alias("label"),
        )
        .distinct()
        .orderBy(F.xxhash64("parts", "label"))
        .limit(sample_rows)
        .select(
            _extract_features(*(F.col("parts")[i] for i in range(4)), dictionary),
            "label",
        )
        .toDF("features", "label"),
        "labelled-findings",
    )
    labels = {row["label"] for row in training_df.select("label").distinct().collect()}
    forest = (
        fit_forest(training_df, num_trees, max_depth)
        if len(labels) == 2
        else [int(all(labels))]
    )
    return SecretModel(forest, dictionary)


def detect_secrets(
    model: SecretModel, text: Column | str, path: Column | str
) -> Column:
    """Scan the full text and return a struct of ``n_candidates``, ``secrets`` and ``redacted``.

    Candidates are classified by majority vote of the trees. Each secret is reported with its
    ``length``, ``sha256`` and ``score`` (the vote share), and is replaced by ``PLACEHOLDER`` in the
    redacted text. Null text has no candidates and stays null, and a null path is treated as empty.
    Rows are scored independently.
    """
    text_or_empty, path_or_empty = (
        F.coalesce(column, F.lit("")) for column in (text, path)
    )

    def classify_candidates(candidates: Column, contexts: Column) -> Column:
        def score_candidate(candidate: Column, index: Column) -> Column:
            after = F.get(contexts, index + 1)
            features = _extract_features(
                path_or_empty,
                F.get(contexts, index),
                candidate,
                after,
                model.dictionary,
            )
            score = bind_once(features, lambda col: vote_share(model.forest, col))
            return F.struct(
                candidate.alias("value"), after.alias("after"), score.alias("score")
            )

        return bind_once(
            F.transform(candidates, score_candidate),
            lambda col: _build_report(col, F.get(contexts, 0)),
        )

    def split_and_classify(candidates: Column) -> Column:
        # Splitting reruns the regex, so skip it when there are no candidates (the common case).
        contexts = F.when(
            F.size(candidates) > 0, F.split(text, _CANDIDATE_PATTERN)
        ).otherwise(F.array(text))
        return bind_once(contexts, lambda col: classify_candidates(candidates, col))

    return bind_once(
        F.regexp_extract_all(text_or_empty, F.lit(_CANDIDATE_PATTERN), 0),
        split_and_classify,
    )


def _build_report(candidates: Column, leading_text: Column) -> Column:
    def is_secret(candidate: Column) -> Column:
        return candidate["score"] > 0.5

    def summarize(candidate: Column) -> Column:
        value = candidate["value"]
        score = candidate["score"].alias("score")
        return F.struct(
            F.length(value).alias("length"), F.sha2(value, 256).alias("sha256"), score
        )

    def redact(candidate: Column) -> Column:
        value = F.when(is_secret(candidate), PLACEHOLDER).otherwise(candidate["value"])
        return F.concat(value, candidate["after"])

    return F.struct(
        F.size(candidates).alias("n_candidates"),
        F.transform(F.filter(candidates, is_secret), summarize).alias("secrets"),
        F.concat(leading_text, F.array_join(F.transform(candidates, redact), "")).alias(
            "redacted"
        ),
    )


def _extract_features(
    path: Column,
    before: Column,
    candidate: Column,
    after: Column,
    dictionary: list[str],
) -> Column:
    length = F.greatest(F.length(candidate), F.lit(1))
    before = F.lower(F.right(before, F.lit(_CONTEXT_CHARACTERS)))
    after = F.lower(F.left(after, F.lit(_CONTEXT_CHARACTERS)))
    preceding_word = F.regexp_extract(before, r"([\w-]+)\W*$", 1)
    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    features = [
        length,
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[g-zG-Z]"),
        match_ratio("[^0-9A-Za-z]"),
        # Digit/letter transitions, case transitions and consecutive repeated characters.
        match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length,
        F.lower(path).rlike(_SECRET_PATH_PATTERN),
        F.lower(path).rlike(_HARMLESS_PATH_PATTERN),
        preceding_word.rlike(_SECRET_WORD_PATTERN),
        preceding_word.rlike(_HARMLESS_WORD_PATTERN),
        before.rlike(_SECRET_WORD_PATTERN),
        before.rlike(r"""[=:] ?["']?$"""),
        F.concat(before, after).rlike(_SAMPLE_WORD_PATTERN),
        after.startswith("@"),
    ]
    return F.array(*(feature.cast("double") for feature in features))
