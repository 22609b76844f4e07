"""Streaming deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    table = pa.Table.from_struct_array(keys)
    indexed_table = table.append_column("_row", pa.array(np.arange(len(table))))
    first_rows = indexed_table.group_by(
        table.column_names, use_threads=False
    ).aggregate([("_row", "min")])
    is_first = np.zeros(len(table), bool)
    is_first[first_rows["_row_min"].to_numpy()] = True
    return pa.array(is_first)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys`` (all columns by default), with no time limit and across restarts.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a key would be shuffled to one
    task. Rows are therefore deduplicated within each Arrow batch first, before the shuffle. Only the keys are sent
    to Python, and only the keys are kept as state.
    """
    keys = list(keys or stream_df.columns)
    is_first_udf = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return stream_df.where(is_first_udf(F.struct(*keys))).dropDuplicates(keys)
