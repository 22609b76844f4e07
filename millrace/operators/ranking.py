"""Latest-record, top-N and ranking operators for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.windows import (
    RANGE_BLOCK,
    apply_blocked_window,
    sum_after,
    sum_before,
    with_range_blocks,
)

NUMBERING_BLOCK_BITS = 12


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Each task shuffles only one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_kept")
    )
    return latest.select(
        *(name if name in keys else f"_kept.{name}" for name in df.columns)
    )


def top(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based ``rank``.

    Spark also applies a row-number limit before the shuffle, so each task shuffles at most ``n`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def with_cumulative_weights(
    value_counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add cumulative weights per key, for computing exact quantiles without sorting a whole key in one task.

    ``value_counts`` has one row per key and value, with the value's frequency in ``weight``. The result adds
    ``below``, the total weight of the key's smaller values, and ``out_of``, the total weight of the key.
    """
    blocks = with_range_blocks(value_counts, [*keys, value_column])
    cumulative = apply_blocked_window(
        blocks,
        keys,
        [value_column],
        RANGE_BLOCK,
        below=sum_before("weight"),
        above=sum_after("weight"),
    )
    return cumulative.select(
        *value_counts.columns, "below", F.expr("below + weight + above AS out_of")
    )


def contains_rank(rank: Column) -> Column:
    """Check whether a row from `with_cumulative_weights` holds the value at this 1-based ascending rank."""
    return (F.col("below") < rank) & (rank <= F.col("below") + F.col("weight"))


def number_rows(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Number each key's rows consecutively from 0, in an order determined only by their unique ``id_column``."""
    hashed = df.select(
        "*", F.xxhash64(id_column).alias("_hash"), F.lit(1).alias("_one")
    )
    block = F.shiftright("_hash", 64 - NUMBERING_BLOCK_BITS)
    return apply_blocked_window(
        hashed, keys, ["_hash", id_column], block, **{output_column: sum_before("_one")}
    ).drop("_hash", "_one")
