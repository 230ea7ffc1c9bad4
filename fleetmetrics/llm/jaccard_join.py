"""Exact Jaccard similarity self-join of documents on their word n-grams (shingles).

Overlaps are computed by vertical partitioning (Rong et al., "Fast and Scalable Distributed Set
Similarity Joins for Big Data Analytics", 2017). The global shingle order, rarest first, is
partitioned into fragments. Each set is split into one segment per fragment, a pair's overlap is
counted independently in each fragment, and the partial counts are summed per pair.

The following optimizations prune only pairs that cannot affect the result:

* Identical sets are deduplicated into a single *node* before the join.
* A node with too many shingles unique to it is dropped after checking only a prefix of its set.
* Prefix filtering: a pair must share a shingle early enough in both sets to reach the threshold.
* When only connected components are needed, the nodes sharing a prefix shingle are first compared
  with one leader among them. After that, only nodes in different components are paired, so a
  cluster of near-duplicates costs one comparison per member.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import zero_if_null
from fleetmetrics.llm.frames import (
    ROW_KEY,
    materialize_with_cleanup,
    materialize,
    row_key,
    unique_column_name,
)
from fleetmetrics.llm.texts import (
    bounds,
    changes,
    chunks,
    flatten_bytes,
    concat_ranges,
    find_true_runs,
    pad_with_spaces,
    span_hashes,
)
from fleetmetrics.operators.components import connected_components
from fleetmetrics.operators.joins import lookup_join

# Shingles are ordered globally by the bit length of their frequency, then by hash. A new fragment
# starts wherever that bit length or any of this many leading hash bits changes.
_FRAGMENT_BITS = 2
# Extend each prefix by one shingle per this many in the set, so chance matches fail the filter.
_PREFIX_MARGIN = 8
# Nodes that share a shingle are paired in tiles of roughly this many nodes per side.
_TILE_SIDE = 256


class SimilarityJoin(NamedTuple):
    """All matches in a corpus. Documents with equal sets form a class keyed by their minimum id."""

    #: Per input row: ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links`` (other rows matched).
    members: DataFrame
    #: Per matching pair of classes: the smaller ``class_id``, ``other_id`` and ``similarity``.
    pairs: DataFrame


def similarity_join(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarityJoin:
    """Find all matches as defined in ``near_duplicate_classes``, collapsing identical sets.

    The cost grows with the number of matches, so prefer components when they are sufficient.

    A null or wordless text forms its own class with no matches. Every row counts as a document,
    and null or duplicate ids are passed through; a null id sorts last within a pair. Empty input
    produces no rows, and other columns are ignored.
    """
    min_similarity = _threshold_fraction(threshold)
    rows, sets, segmented = _build_nodes(docs, shingle_words, min_similarity)
    postings = _build_prefix_index(segmented, min_similarity).withColumn(
        "root", F.col("node")
    )
    edges = _links(
        _candidates(postings, postings).filter("node < other"),
        segmented,
        min_similarity,
    )

    non_empty_docs = rows.filter("n_shingles > 0")
    class_stats = F.struct(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")
    ).alias("own")
    classes = materialize(non_empty_docs.groupBy("set_key").agg(class_stats), "classes")
    nodes = classes.join(sets, "set_key").select("node", "own")
    symmetric_edges = edges.union(edges.select("other", "node", "similarity"))
    neighbours = symmetric_edges.join(nodes.toDF("other", "partner"), "other")
    match_counts = neighbours.groupBy("node").agg(
        F.sum("partner.copies").alias("linked")
    )
    match_counts = match_counts.join(sets.select("node", "set_key"), "node").drop(
        "node"
    )
    members = lookup_join(
        non_empty_docs, classes.join(match_counts, "set_key", "left"), "set_key"
    ).select(
        "doc_id",
        "n_shingles",
        F.col("own.id").alias("class_id"),
        (F.col("own.copies") - 1 + zero_if_null("linked")).alias("n_links"),
    )
    empty_docs = rows.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", "doc_id", F.lit(0)
    )
    sorted_ids = F.array_sort(F.array("own.id", "partner.id"))
    pairs = neighbours.filter("node < other").join(nodes, "node")
    pairs = pairs.select(
        sorted_ids[0].alias("class_id"), sorted_ids[1].alias("other_id"), "similarity"
    )
    return SimilarityJoin(members.union(empty_docs), pairs)


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter document yields a single shingle.
    Shingles are compared by 64-bit hash. Two documents match if their Jaccard similarity is at
    least ``threshold``.

    A null or wordless text has an empty set and forms its own component. Every row counts as a
    document, even if its id is duplicated or null. A component containing only null ids has a null
    id. Empty input produces no rows, and other columns are ignored.
    """
    classes = _classes(docs, threshold, shingle_words)
    return classes.select(
        "doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` component, preserving all columns.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by the smallest text
    hash. Rows with the same id and text are deduplicated. Other wordless texts are always kept.
    """
    canonical_keys = (
        _classes(docs, threshold, shingle_words).select("keeper.*").select(ROW_KEY)
    )
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    keyed_docs = docs.withColumns(dict(zip(key_cols, row_key()))).dropDuplicates(
        key_cols
    )
    return keyed_docs.join(
        canonical_keys.distinct().toDF(*key_cols), key_cols, "left_semi"
    ).drop(*key_cols)


def _threshold_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_nodes(
    docs: DataFrame, shingle_words: int, bar: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ``_flag_candidates`` rows, the distinct candidate sets, and their segments."""
    texts = docs.select(
        "doc_id", *row_key(), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _flag_candidates(texts, shingle_words, bar),
        "set-sizes",
    )
    first_row = F.min(F.struct(F.col("row").alias("node"), *ROW_KEY)).alias("first")
    nodes = rows.filter("may_link").groupBy("set_key").agg(first_row).select("first.*")
    # Hash the small, narrow side and stream the texts; a sort-merge join would have to sort them.
    node_texts = texts.join(nodes.hint("shuffle_hash"), ROW_KEY).dropDuplicates(ROW_KEY)
    node_texts = node_texts.select("node", "text")
    sets = materialize(_with_shingle_sets(node_texts, shingle_words), "sets")
    return rows, sets, materialize(_build_segments(sets, bar), "segments")


def _classes(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and its component's canonical row ``keeper``."""
    min_similarity = _threshold_fraction(threshold)
    rows, sets, segmented = _build_nodes(docs, shingle_words, min_similarity)
    roots = _find_components(segmented, min_similarity)

    set_roots = sets.select("node", "set_key").join(roots, "node", "left")
    set_roots = set_roots.select("set_key", F.coalesce("root", "node").alias("root"))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    members = rows.select("doc_id", "n_shingles", "set_key", sort_key.alias("keeper"))
    non_empty_docs = members.filter("n_shingles > 0")
    min_by_set = non_empty_docs.groupBy("set_key").agg(F.min("keeper").alias("keeper"))
    set_roots = min_by_set.join(set_roots, "set_key")
    min_by_root = set_roots.groupBy("root").agg(F.min("keeper").alias("keeper"))
    reassigned_sets = lookup_join(set_roots.drop("keeper"), min_by_root, "root").drop(
        "root"
    )
    canonical_rows = (
        min_by_set.unionByName(reassigned_sets)
        .groupBy("set_key")
        .agg(F.min("keeper").alias("keeper"))
    )
    return lookup_join(
        non_empty_docs.drop("keeper"), canonical_rows, "set_key"
    ).unionByName(members.filter("n_shingles = 0"))


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, heads_for: Fraction | None = None
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a ``set_key`` digest, and the sorted ``shingles``.

    If ``heads_for`` is given, truncate each set to its prefix for that similarity threshold.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            sets = _shingle_sets(chunk["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            set_keys = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
            if heads_for:
                sets = [
                    shingles[: _prefix_length(len(shingles), heads_for)]
                    for shingles in sets
                ]
            shingle_lists = pa.ListArray.from_arrays(
                bounds(list(map(len, sets))), np.concatenate(sets)
            )
            passthrough = chunk.drop_columns("text")
            names = [*passthrough.column_names, "n_shingles", "set_key", "shingles"]
            yield pa.record_batch(
                [*passthrough.columns, sizes, set_keys, shingle_lists], names
            )

    shingle_schema = "n_shingles long, set_key binary, shingles array<long>"
    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, {shingle_schema}"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    data, offsets = flatten_bytes(pad_with_spaces(pc.ascii_lower(texts)))
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    word_bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(word_bounds)
    widths = np.clip(n_words, 1, shingle_words)
    counts = n_words - widths + 1
    shingle_starts = concat_ranges(word_bounds[:-1], counts)
    word_hashes = span_hashes(data, starts, ends)
    hashes = span_hashes(
        word_hashes, shingle_starts, shingle_starts + np.repeat(widths, counts)
    ).view(np.int64)
    return [
        shingles[changes(shingles)]
        for shingles in map(np.sort, np.split(hashes, bounds(counts)[1:-1]))
    ]


def _prefix_length(size: int, bar: Fraction) -> int:
    """Return the number of shingles a match may lack at threshold ``bar``, plus 1 and a margin."""
    return (
        size * (bar.denominator - bar.numerator) // bar.denominator
        + 1
        + size // _PREFIX_MARGIN
    )


def _floor_multiply(size: Column, factor: Fraction) -> Column:
    return F.call_function("div", size * factor.numerator, F.lit(factor.denominator))


def _flag_candidates(texts: DataFrame, shingle_words: int, bar: Fraction) -> DataFrame:
    """Replace ``text`` with a ``row`` id, its shingle set's size and key, and a ``may_link`` flag.

    The prefixes of two matching sets share more shingles than the smaller of their margins, and a
    match is at least ``bar`` times as large. A prefix with fewer shared shingles cannot match.
    """
    prefixes = _with_shingle_sets(texts, shingle_words, heads_for=bar)
    prefixes = materialize(
        prefixes.withColumn("row", F.monotonically_increasing_id()), "set-heads"
    )
    unshared_counts = (
        prefixes.select("row", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    prefix_length = F.least(
        size,
        _floor_multiply(size, 1 - bar)
        + 1
        + _floor_multiply(size, Fraction(1, _PREFIX_MARGIN)),
    )
    is_candidate = prefix_length - F.coalesce("private", F.lit(0)) > _floor_multiply(
        size, bar / _PREFIX_MARGIN
    )
    return (
        prefixes.drop("shingles")
        .join(unshared_counts, "row", "left")
        .withColumn("may_link", is_candidate)
    )


def _build_segments(sets: DataFrame, bar: Fraction) -> DataFrame:
    """Return each node's ``size`` and its (fragment, shingles) ``segments`` in global order.

    Shingles unique to one node sort first. They cannot contribute to an overlap, so they are
    omitted, and ``shared`` counts the rest.
    """
    node_shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = node_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_bucket = F.length(F.bin("count"))
    fragment = F.shiftleft(frequency_bucket, _FRAGMENT_BITS) + F.shiftright(
        "shingle", 64 - _FRAGMENT_BITS
    )
    return (
        lookup_join(node_shingles, frequencies, "shingle", how="inner")
        .select("node", fragment.cast("int").alias("fragment"), "shingle")
        .repartition("node")
        .groupBy("node", "fragment")
        .agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
        .groupBy("node")
        .agg(
            F.sum(F.size("shingles")).alias("shared"),
            F.sort_array(F.collect_list(F.struct("fragment", "shingles"))).alias(
                "segments"
            ),
        )
        .join(sets.select("node", F.col("n_shingles").alias("size")), "node")
        .filter(
            F.col("size") - F.col("shared") <= _floor_multiply(F.col("size"), 1 - bar)
        )
    )


def _build_prefix_index(segmented: DataFrame, bar: Fraction) -> DataFrame:
    """Build an inverted index from prefix shingles to nodes, with one ``leader`` per shingle."""
    size = F.col("size")
    n_unshared = F.col("size") - F.col("shared")
    prefix_length = (_floor_multiply(size, 1 - bar) + 1 - n_unshared).cast("int")
    prefix = F.slice(F.flatten("segments.shingles"), 1, prefix_length)
    # Positional filter: if this is a pair's first common shingle, the overlap cannot exceed the
    # number of shingles from this position on. That bounds the size of a matching set.
    max_match_size = (
        _floor_multiply(F.col("shared") - F.col("place"), (1 + bar) / bar) - size
    )
    postings = segmented.select(
        "node", "size", "shared", F.posexplode(prefix).alias("place", "shingle")
    ).select("shingle", "node", "size", max_match_size.alias("reach"))

    leader_rank = F.struct(
        (F.col("reach") / size).alias("centrality"), "node", "size", "reach"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.max(leader_rank).alias("leader"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("holders"),
    )
    return materialize(
        lookup_join(
            postings, shingle_stats.filter("holders > 1"), "shingle", how="inner"
        )
        .filter("reach >= least_size AND size <= most_reach")
        .select("shingle", "node", "size", "reach", "leader", "holders"),
        "prefix-holders",
    )


def _find_components(segmented: DataFrame, bar: Fraction) -> DataFrame:
    """Map each matched ``node`` to the ``root`` of its connected component."""
    postings = _build_prefix_index(segmented, bar)
    leader_pairs = postings.filter(
        "node != leader.node AND reach >= leader.size AND size <= leader.reach"
    )
    edges = _links(
        leader_pairs.select("node", F.col("leader.node").alias("other")), segmented, bar
    )
    roots = connected_components(edges.drop("similarity"))
    remaining_pairs = materialize(
        _cross_component_pairs(postings, roots).distinct(), "open-pairs"
    )
    if (
        remaining_pairs.isEmpty()
        or (new_edges := _links(remaining_pairs, segmented, bar)).isEmpty()
    ):
        return roots
    return connected_components(roots.union(new_edges.drop("similarity")))


def _cross_component_pairs(holders: DataFrame, roots: DataFrame) -> DataFrame:
    """Return candidate pairs that share a prefix shingle but belong to different components.

    At least one node is outside the leader's component, so pairs within it are never generated.
    """
    leader_roots = roots.toDF("leader", "leader_root")
    holders = holders.withColumn("leader", F.col("leader.node"))
    holders = holders.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unmerged_postings = holders.join(leader_roots, "leader", "left")
    unmerged_postings = unmerged_postings.filter(
        F.col("root") != F.coalesce("leader_root", "leader")
    )
    return _candidates(materialize(unmerged_postings, "outsiders"), holders)


def _candidates(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Join ``probes`` to the prefix index ``holders`` to get candidate pairs with different roots.

    To mitigate skew, each shingle's pairs are salted into a grid of tiles spread across tasks.
    """
    grid_sizes = probes.groupBy("shingle").agg(
        F.ceil(F.count("*") / _TILE_SIDE).alias("rows"),
        F.ceil(F.max("holders") / _TILE_SIDE).alias("columns"),
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        return lookup_join(df, grid_sizes, "shingle", how="inner").select(
            *df.columns,
            F.pmod(F.xxhash64("node"), F.col(f"{salt_axis}s")).alias(salt_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )

    return (
        assign_tiles(probes, "row", "column")
        .alias("a")
        .join(
            assign_tiles(holders, "column", "row").alias("b"),
            ["shingle", "row", "column"],
        )
        .filter("a.root != b.root AND a.reach >= b.size AND b.reach >= a.size")
        .select("a.node", F.col("b.node").alias("other"))
    )


def _links(pairs: DataFrame, segmented: DataFrame, bar: Fraction) -> DataFrame:
    """Sum per-fragment overlaps and keep the ``pairs`` whose ``similarity`` is at least ``bar``."""
    segments = segmented.select("node", "size", F.inline("segments"))
    other_segments = segments.toDF("other", "other_size", "fragment", "other_shingles")
    fragment_overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    union_size = F.col("size") + F.col("other_size") - F.col("overlap")
    return materialize(
        pairs.select(F.least("node", "other"), F.greatest("node", "other"))
        .toDF("node", "other")
        .distinct()
        .join(segments, "node")
        .join(other_segments, ["other", "fragment"])
        .groupBy("node", "other", "size", "other_size")
        .agg(F.sum(fragment_overlap).alias("overlap"))
        .filter(F.col("overlap") * bar.denominator >= union_size * bar.numerator)
        .select("node", "other", (F.col("overlap") / union_size).alias("similarity")),
        "links",
    )
