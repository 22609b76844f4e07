"""Count item pair co-occurrences across baskets.

For a basket-by-item indicator matrix X, the counts are ``X.T @ X``. Each task computes the product for its own baskets
and Spark sums the partial results, so per-basket pairs are never materialized and a 400-item basket costs the same as a
two-item one. The item catalogue is split into tiles so that each matrix product has a fixed size.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.numbers import floor_div
from millrace.operators.ranking import number_rows

ITEMS_PER_TILE = 1024
_BASKETS_PER_PRODUCT = 4096


def count_pairs(
    baskets: DataFrame, min_baskets: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` found in at least ``min_baskets`` baskets, with pair and per-item counts.

    ``baskets`` has one row per ``basket`` with its distinct ``items``. It is read twice, so pass a staged table.
    """
    basket_items = baskets.select("basket", F.explode("items").alias("item"))
    item_index = F.col("number")
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_baskets)
    )
    items = storage.stage(number_rows(frequent_items, [], "item", "number"))
    grouped = basket_items.join(items, "item").groupBy(
        "basket", floor_div(item_index, items_per_tile).alias("tile")
    )
    basket_tiles = storage.stage(
        grouped.agg(F.collect_list(item_index % items_per_tile).alias("places"))
    )
    blocks = basket_tiles.toDF("basket", "row", "left").join(
        basket_tiles.toDF("basket", "column", "right"), "basket"
    )
    blocks = (
        blocks.where(F.col("row") <= F.col("column"))
        .drop("basket")
        .hint("rebalance", "row", "column")
    )
    multiply = partial(_multiply_blocks, width=items_per_tile)
    partial_counts = blocks.sortWithinPartitions("row", "column").mapInArrow(
        multiply, "one long, other long, baskets long"
    )

    pairs = partial_counts.groupBy("one", "other").agg(
        F.sum("baskets").alias("baskets")
    )
    item_lookup = items.select(item_index, F.struct("item", "count"))
    pairs = pairs.where(F.col("baskets") >= min_baskets).join(
        item_lookup.toDF("one", "a"), "one"
    )
    a, b = F.least("a", "b"), F.greatest("a", "b")
    result = pairs.join(item_lookup.toDF("other", "b"), "other").select(
        a.item, b.item, "baskets", a["count"], b["count"]
    )
    return result.toDF("item_a", "item_b", "baskets", "baskets_a", "baskets_b")


def _indicator_matrix(indices: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(indices), width), np.float32)
    matrix[
        np.repeat(np.arange(len(indices)), indices.value_lengths()),
        indices.flatten().to_numpy(),
    ] = 1
    return matrix


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        rows, columns = batch["row"].to_numpy(), batch["column"].to_numpy()
        block_ends = (
            np.flatnonzero(np.diff(rows, append=-1) | np.diff(columns, append=-1)) + 1
        )
        bounds = np.union1d(np.arange(0, len(batch), _BASKETS_PER_PRODUCT), block_ends)
        yield from (
            ((rows[start], columns[start]), batch[start:end])
            for start, end in zip(bounds, bounds[1:])
        )


def _multiply_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum each block's matrix product over the partition and yield the nonzero entries above the main diagonal."""
    for (row, column), parts in itertools.groupby(
        _split_by_block(batches), lambda part: part[0]
    ):
        product = np.zeros((width, width))
        for _, batch in parts:
            product += _indicator_matrix(batch["left"], width).T @ _indicator_matrix(
                batch["right"], width
            )
        left_idx, right_idx = np.nonzero(
            np.triu(product, 1) if row == column else product
        )
        counts = product[left_idx, right_idx].astype(np.int64)
        yield pa.record_batch(
            {
                "one": left_idx + row * width,
                "other": right_idx + column * width,
                "baskets": counts,
            }
        )
