"""A random forest trained with MLlib and evaluated as native column expressions.

As an expression, the forest can score array elements in place. MLlib's ``transform`` would
require exploding the array into rows, and a shuffle to regroup them.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the split and leaf lines of MLlib's toDebugString, which lists nodes depth first.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal tree node. Leaves are represented by their predicted class, 0 or 1."""

    feature: int
    threshold: float
    at_most: "Split | int"
    above: "Split | int"


Forest = Sequence[Split | int]


def fit_forest(train_df: DataFrame, trees: int, depth: int) -> Forest:
    """Train on a ``features`` array and a boolean ``label``. Both classes must be present."""
    train_df = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0).fit(train_df)
    node_matches = _NODE_PATTERN.finditer(model.toDebugString)
    return [_parse_tree(node_matches) for _ in range(trees)]


def vote_share(forest: Forest, features: Column) -> Column:
    """Return the fraction of trees that predict 1. ``features`` should be cheap to evaluate."""
    feature_cols: dict[int, Column] = {}
    class_literals = (F.lit(0), F.lit(1))

    def predict(node: Split | int) -> Column:
        if not isinstance(node, Split):
            return class_literals[node]
        if node.feature not in feature_cols:
            feature_cols[node.feature] = features[node.feature]
        goes_left = feature_cols[node.feature] <= node.threshold
        return F.when(goes_left, predict(node.at_most)).otherwise(predict(node.above))

    return reduce(add, map(predict, forest)) / len(forest)


def _parse_tree(node_matches: Iterator[re.Match]) -> Split | int:
    feature, threshold, prediction = next(node_matches).groups()
    if prediction is not None:
        return int(float(prediction))
    return Split(
        int(feature),
        float(threshold),
        _parse_tree(node_matches),
        _parse_tree(node_matches),
    )
