"""Allow or block URLs using an arbitrarily large table of host and path rules.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix.
Candidates are equi-joined to the rules on a SHA-256 prefix, each match is verified against the
full digest, and the longest verified rule determines the verdict.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of (verdict, host, path) rules whose size is known to the optimizer."""
    schema = pa.schema(
        {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
    )
    rows = [dict(zip(schema.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, and a verdict.

    The host runs from the first ``://`` to a ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path runs from there to a ``?``, ``#`` or the end. Both are empty if the URL is null or has
    no ``://``. Each row of ``rules`` has a ``verdict``, ``host`` and ``path``, and matches URLs on
    that host or its subdomains with that path prefix. The longest match sets the ``verdict`` and
    is returned as ``rule`` (host plus path). Ties prefer block over allow, then the longer host.
    If nothing matches, ``rule`` is null and the verdict is ``default``.

    Each row of ``pages`` produces one output row, even with a null or duplicate ID. A rule with a
    null path matches all paths; rules with no host or an unknown verdict are ignored. Either table
    may be empty, and other columns are ignored. ``prefix_bytes`` (1 to 7) does not affect results.
    """
    rules = rules.select(
        "verdict",
        _lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    url = F.coalesce("url", F.lit(""))
    # Salt the key with the ID hash to spread pages with the same URL across partitions.
    join_keys = ["id_hash", "host", "path"]
    parsed = pages.select(
        "page_id",
        F.xxhash64("page_id").alias("id_hash"),
        _lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    rule_index = rules.select(
        *_digest("host", "path", prefix_bytes), precedence.alias("precedence")
    )
    rule_index = rule_index.groupBy("prefix").agg(
        F.collect_set(F.struct("digest", "precedence")).alias("listed")
    )
    verified_matches = F.filter(
        "listed", lambda entry: entry["digest"] == F.col("digest")
    )
    best_matches = (
        _expand_url_expressions(parsed.select(join_keys), rules)
        .select(*join_keys, *_digest("host_suffix", "path_prefix", prefix_bytes))
        .join(rule_index, "prefix")
        .groupBy(join_keys)
        .agg(F.max(F.array_max(verified_matches["precedence"])).alias("deciding"))
    )
    verdict = F.coalesce("deciding.verdict", F.lit(default)).alias("verdict")
    classified = lookup_join(parsed, best_matches, *join_keys)
    return classified.select("page_id", "host", "path", "deciding.rule", verdict)


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into (``host_suffix``, ``path_prefix``) rows at the lengths the rules use."""
    # Safe to collect: the number of distinct lengths is bounded by the longest rule's length.
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    def explode_lengths(lengths: list[int], max_length: Column) -> Column:
        return F.explode(
            F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= max_length)
        )

    return (
        urls.withColumn(
            "labels", explode_lengths(label_counts, F.size(F.split("host", r"\.")))
        )
        .withColumn("host_suffix", F.expr("substring_index(host, '.', -labels)"))
        .withColumn("characters", explode_lengths(path_lengths, F.length("path")))
        .withColumn("path_prefix", F.left("path", "characters"))
    )


def _digest(host_col: str, path_col: str, prefix_bytes: int) -> list[Column]:
    # "?" is an unambiguous delimiter because it never appears in a URL's host or path.
    digest = F.sha2(F.concat_ws("?", host_col, path_col), 256)
    prefix = F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return [prefix.alias("prefix"), F.unhex(digest).alias("digest")]


def _lower(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
