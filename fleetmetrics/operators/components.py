"""Connected components of a graph represented as an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of the longest
path and the number of edges never grows. Neighbourhoods are only ever aggregated to their minimum,
so the neighbours of a high-degree node are never collected in a single task.

Two optimizations reduce the work between iterations. Leaves are pruned, and later inherit their
parent's root. Each task also runs union-find on its own partition, so the algorithm terminates
as soon as the remaining edges fit in one partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.joins import lookup_join
from fleetmetrics.session import checkpoint

# Arrow batches buffered per task: a million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = (F.col(name) for name in edges.columns)
    graph = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    graph = checkpoint(_local_components(graph.distinct()))
    inner_nodes = _inner_nodes(graph)
    if inner_nodes.isEmpty():
        return graph
    graph = checkpoint(
        lookup_join(graph, inner_nodes.withColumn("is_inner", F.lit(True)), "node")
    )
    inner_edges = graph.filter("is_inner").drop("is_inner")
    leaf_edges = graph.filter(F.col("is_inner").isNull())
    roots = connected_components(_small_star(checkpoint(_large_star(inner_edges))))
    return checkpoint(roots.unionByName(_remap_roots(leaf_edges, roots)))


def _local_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable through edges in the same partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _BATCHES_IN_MEMORY)):
            nodes, roots = pa.Table.from_batches(buffered).columns
            ids = pc.unique(pa.chunked_array(nodes.chunks + roots.chunks)).sort()
            src, dst = (
                pc.index_in(endpoints, ids).to_numpy() for endpoints in (nodes, roots)
            )
            parent = np.arange(len(ids))
            while (unmerged := parent[src] != parent[dst]).any():
                src = parent[src[unmerged]]
                dst = parent[dst[unmerged]]
                np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            children = np.flatnonzero(parent != np.arange(len(ids)))
            yield pa.record_batch(
                {"node": ids.take(children), "root": ids.take(parent[children])}
            )

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(union_find, f"node {node_type}, root {node_type}")


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with degree above 1 and a smaller neighbour. A star forest has none."""
    adjacency = F.stack(F.lit(2), "node", "root", "root", "node").alias(
        "node", "neighbour"
    )
    return (
        edges.select(adjacency)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
        .filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        .select("node")
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _remap_roots(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each edge's root using the two-column ``root_mapping``, keeping unmapped roots."""
    joined = lookup_join(edges, root_mapping.toDF("root", "next"), "root")
    return joined.select("node", F.coalesce("next", "root").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if that is smaller than the root."""
    return _remap_roots(edges, _min_roots(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other roots, to its minimum root."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, _min_roots(edges), "node").select(
        new_node.alias("node"), F.col("least").alias("root")
    )
