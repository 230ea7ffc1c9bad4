"""Running sums and maxima per key that stay parallel under data skew.

A window sends all rows of a key to one task, which is the cheapest plan for non-skewed keys. The
few hot keys are split into ordered blocks instead: each block is aggregated by its own task,
seeded with the aggregate of the preceding blocks. Both plans give the same, exact result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.operators.joins import lookup_join
from fleetmetrics.operators.skew import split_hot_keys

# Output name -> (aggregate function, input column). The function must also be able to merge its
# own partial results, as ``F.sum``, ``F.min`` and ``F.max`` do.
Aggregations = Mapping[str, tuple[Callable[[str], Column], str]]


def running_by_position(
    df: DataFrame,
    key: str,
    position: str,
    aggs: Aggregations,
    *,
    hot: Sequence,
    block_width: int,
    inclusive: bool = True,
) -> DataFrame:
    """Compute running ``aggs`` per key, returning one row per key and integer ``position``.

    Rows at the current position are included unless ``inclusive`` is false. Each input column of
    ``aggs`` keeps its name and holds the aggregate for that position only. Keys and positions must
    not be null. The ``hot`` keys are processed in blocks of ``block_width`` positions.
    """
    regular_rows, hot_rows = split_hot_keys(df, key, hot)
    per_position = (
        regular_rows.repartition(key)
        .groupBy(key, position)
        .agg(*_aggregate_expressions(aggs))
    )
    regular_result = running_by_key(per_position, key, position, aggs, inclusive)
    if not hot:
        return regular_result
    block = F.floor(F.col(position) / block_width)
    hot_result = running_in_blocks(
        hot_rows, [key], position, block, aggs, inclusive=inclusive
    )
    return regular_result.unionByName(hot_result)


def running_by_key(
    df: DataFrame, key: str, position: str, aggs: Aggregations, inclusive: bool = True
) -> DataFrame:
    """Add running ``aggs`` to each row, using one window partition per non-skewed key."""
    running_window = (
        Window.partitionBy(key)
        .orderBy(position)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return df.withColumns(
        {
            name: agg_fn(source).over(running_window)
            for name, (agg_fn, source) in aggs.items()
        }
    )


def running_by_block(
    df: DataFrame,
    key: str,
    position: str,
    aggs: Aggregations,
    block_width: int,
    inclusive: bool = True,
) -> DataFrame:
    """Like ``running_by_key``, for hot keys: aggregate once per position, then join back."""
    block = F.floor(F.col(position) / block_width)
    per_position = running_in_blocks(
        df, [key], position, block, aggs, inclusive=inclusive
    )
    return lookup_join(df, per_position.select(key, position, *aggs), key, position)


def running_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block: Column,
    aggs: Aggregations,
    *,
    inclusive: bool = True,
    besides: Sequence[Column] = (),
) -> DataFrame:
    """Compute running ``aggs`` by block, returning one row per ``keys`` and non-null ``position``.

    Each input column keeps its name and holds the aggregate for that position only; ``besides``
    lists additional per-position aggregates. ``block`` must be a non-decreasing function of the
    position. A task processes either the distinct positions of one block, or one row per block.
    """
    agg_exprs = _aggregate_expressions(aggs)
    per_position = (
        df.groupBy(*keys, position).agg(*agg_exprs, *besides).withColumn("block", block)
    )

    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_seeds = (
        per_position.groupBy(*keys, "block")
        .agg(*agg_exprs)
        .withColumns(
            {
                source: agg_fn(source).over(prior_blocks)
                for agg_fn, source in aggs.values()
            }
        )
    )
    # Seed rows have a null position, so each sorts first in its block.
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.asc_nulls_first(position))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        per_position.unionByName(block_seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(source).over(running_window)
                for name, (agg_fn, source) in aggs.items()
            }
        )
        .filter(F.col(position).isNotNull())
        .drop("block")
    )


def _aggregate_expressions(aggs: Aggregations) -> list[Column]:
    return [agg_fn(source).alias(source) for agg_fn, source in aggs.values()]
