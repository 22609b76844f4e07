"""Reshaping of nested records, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def with_evaluated(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter it pushes down, so a payload would be reparsed for
    each predicate on its fields. Predicates on the output of a generator are never pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def select_paths(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select fields by dotted path, naming each column after the last path segment."""
    names = [path.rpartition(".")[2] for path in paths]
    if len(set(names)) < len(names):
        raise ValueError(f"paths end in the same name: {', '.join(paths)}")
    return df.select(*paths)


def unnest(
    df: DataFrame,
    array_column: str,
    element_column: str,
    position_column: str | None = None,
) -> DataFrame:
    """Explode an array into one row per element, including null elements.

    Null or empty arrays produce no rows. ``position_column`` is 1-based.
    """
    if position_column is None:
        return df.withColumn(element_column, F.explode(array_column)).drop(array_column)
    exploded = df.select(
        "*", F.posexplode(array_column).alias(position_column, element_column)
    ).drop(array_column)
    return exploded.withColumn(position_column, F.col(position_column) + 1)


def promote(
    df: DataFrame, struct_column: str, fields: Sequence[str] = ("*",)
) -> DataFrame:
    """Flatten a struct column, replacing it with its fields."""
    return df.select(
        *(name for name in df.columns if name != struct_column),
        *(f"{struct_column}.{field}" for field in fields),
    )


def prune_schema(schema: DataType, paths: Sequence[str]) -> DataType:
    """Prune a schema to the given dotted paths, which may traverse arrays. With no paths, return the full schema."""
    if not paths or "" in paths:
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths.setdefault(name, []).append(rest)
    return StructType(
        [
            StructField(name, prune_schema(schema[name].dataType, rest))
            for name, rest in subpaths.items()
        ]
    )
