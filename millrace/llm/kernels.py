"""Helpers for running NumPy and Arrow text kernels inside Spark tasks, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.texts import iter_slices

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024
# A kernel's arrays are tens of times larger than its input. At this slice size they still fit in the CPU cache.
SLICE_BYTES = 256 * 1024


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The setting is not restored, because DataFrames are evaluated lazily and it must still apply when they run.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch[text_column], SLICE_BYTES)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_kernel_columns(
    df: DataFrame,
    kernel: Callable[..., dict],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add or replace the columns in ``schema`` by running ``kernel`` as an Arrow UDF.

    ``kernel`` takes one Arrow array per input, the first of which holds the texts, and returns a dict of values keyed
    by column name. Only the input columns are transferred from the JVM to Python.
    """
    limit_arrow_batches(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for rows in iter_slices(columns[0], slice_bytes):
            outputs = kernel(*(column[rows] for column in columns))
            values = [pa.array(outputs[field.name], field.type) for field in fields]
            parts.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.concat_arrays(parts)

    # Marked as non-deterministic only to prevent filter pushdown, which would evaluate the UDF twice.
    result = F.arrow_udf(apply_kernel, struct).asNondeterministic()(*inputs)
    temp_name = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_name, result)
        .withColumns({field: F.col(temp_name)[field] for field in struct.names})
        .drop(temp_name)
    )
