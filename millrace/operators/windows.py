"""Ordered window functions for heavily skewed keys.

``Window.partitionBy(key)`` sorts each key in a single task. `apply_blocked_window` computes the same results in two
steps: it splits each key's ordered rows into blocks and evaluates the window on all blocks in parallel, then evaluates
it again over one summary row per block to get the contribution of the other blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.numbers import coalesce_zero

RANGE_BLOCK = "_range_block"


class Measure(NamedTuple):
    """A window function that can be computed per block and then combined."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """Applies the window function to a value over an ordered window."""
    summary: Callable[[Column], Column]
    """Aggregates a whole block into a single value."""
    combine: Callable[[Column, Column], Column]
    """Combines the result within a row's block with the result over the other blocks."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous_row(*columns: str) -> Measure:
    """Return a measure for these columns of the previous row, as a struct that is null for a key's first row."""
    return Measure(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.last,
        F.coalesce,
    )


def next_row(*columns: str) -> Measure:
    """Return a measure for these columns of the next row, as a struct that is null for a key's last row."""
    return Measure(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.first,
        F.coalesce,
    )


def max_before(column: str) -> Measure:
    return Measure(
        F.col(column),
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        F.max,
        F.greatest,
    )


def sum_before(column: str) -> Measure:
    def over(value: Column, window: WindowSpec) -> Column:
        return coalesce_zero(F.sum(value).over(_preceding_frame(window)))

    return Measure(
        F.col(column), over, F.sum, lambda in_block, cross_block: in_block + cross_block
    )


def sum_after(column: str) -> Measure:
    def over(value: Column, window: WindowSpec) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so subtract the running sum from the total.
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return coalesce_zero(F.sum(value).over(full_frame)) - coalesce_zero(
            F.sum(value).over(_running_frame(window))
        )

    return sum_before(column)._replace(over=over)


def apply_blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | str,
    **measures: Measure
) -> DataFrame:
    """Add a column for each named measure, computed per key in ascending ``order_by`` order.

    ``block`` must be non-decreasing in that order, and should keep both the rows per block and the blocks per key
    moderate. Examples are the high bits of an offset, a timestamp truncated to the minute, or `RANGE_BLOCK`.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    partition_key = F.struct(*keys, F.struct(block).alias("_block")).alias("_place")
    blocks = df.select(partition_key, *order_by, *other_columns).repartition("_place")

    def map_measures(build_column: Callable[[str, Measure], Column]) -> list[Column]:
        return [
            build_column(name, measure).alias(name)
            for name, measure in measures.items()
        ]

    # Sort by the other columns too so that neither step can prune them, which lets both reuse one shuffle.
    block_window = Window.partitionBy("_place").orderBy(*order_by, *other_columns)
    block_results = blocks.select(
        "*",
        "_place.*",
        F.struct(
            map_measures(lambda _, measure: measure.over(measure.value, block_window))
        ).alias("_inside"),
        F.struct(
            map_measures(
                lambda _, measure: measure.summary(measure.value).over(
                    _running_frame(block_window)
                )
            )
        ).alias("_summary"),
        F.lead(F.lit(False), default=True).over(block_window).alias("_ends_block"),
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    cross_block_values = F.struct(
        map_measures(
            lambda name, measure: measure.over(
                F.col("_summary")[name], cross_block_window
            )
        )
    )
    cross_block_results = block_results.where("_ends_block").select(
        "_place", cross_block_values.alias("_outside")
    )
    combined = map_measures(
        lambda name, measure: measure.combine(
            F.col("_inside")[name], F.col("_outside")[name]
        )
    )
    return block_results.join(cross_block_results.hint("merge"), "_place").select(
        *df.columns, *combined
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `RANGE_BLOCK` by range partitioning on ``order_by``, giving evenly sized blocks for any distribution.

    The range boundaries are sampled, so the result is staged to keep them consistent for every reader.
    """
    return storage.stage(
        df.repartitionByRange(*order_by).withColumn(RANGE_BLOCK, F.spark_partition_id())
    )
