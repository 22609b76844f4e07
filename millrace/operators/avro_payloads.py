"""Decode and encode raw Avro datums (no header or schema id) in batch and streaming DataFrames.

When spark-avro is on the classpath, its JVM functions are used and any schema is supported. Otherwise this falls
back to the Arrow kernels in `millrace.functions.avro_batches`, which support flat records of primitives.
Per-field expressions are built as SQL strings so they reach the JVM in one call regardless of record width.
"""

import functools
import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.types import StringType

from millrace.functions.avro_batches import EXTRA_BYTES, decode_batch, encode_batch
from millrace.functions.avro_schema import SPARK_TYPES, AvroField, parse_flat_fields
from millrace.operators.nested import promote, with_evaluated


@functools.cache
def has_spark_avro(spark: SparkSession) -> bool:
    try:
        return bool(spark.range(0).select(to_avro(F.col("id"))).schema)
    except AnalysisException:
        return False


def decode_avro(
    df: DataFrame,
    schema: str,
    column: str = "msg_value",
    into: str = "value",
    *,
    tolerant: bool = False,
) -> DataFrame:
    """Decode each payload into a struct column. Null payloads decode to null.

    A corrupt payload fails the job, or produces a struct of null fields if ``tolerant`` is set. Trailing bytes
    are ignored, and invalid UTF-8 is replaced with U+FFFD.
    """
    payload = F.col(column)
    if has_spark_avro(df.sparkSession):
        mode = "PERMISSIVE" if tolerant else "FAILFAST"
        decoded = with_evaluated(
            df, "_datum", from_avro(payload, schema, {"mode": mode})
        )
        field_exprs = [
            _field_expr(field.name, field.dataType == StringType())
            for field in decoded.schema["_datum"].dataType
        ]
    else:
        decoded, field_exprs = _with_datum(df, schema, column, None)
    record = F.expr(f"struct({', '.join(field_exprs)})")
    if not tolerant:
        error = F.raise_error(F.concat(F.lit("corrupt Avro datum: "), F.hex(payload)))
        record = F.when(F.isnull("_datum"), error).otherwise(record)
    return with_evaluated(decoded, into, F.when(payload.isNotNull(), record)).drop(
        "_datum"
    )


def with_avro_fields(
    df: DataFrame, schema: str, fields: Sequence[str], column: str = "msg_value"
) -> DataFrame:
    """Add the named fields as columns. All are null where the payload is null or corrupt."""
    if has_spark_avro(df.sparkSession):
        return promote(
            decode_avro(df, schema, column, "_record", tolerant=True), "_record", fields
        )
    decoded, field_exprs = _with_datum(df, schema, column, fields)
    return decoded.selectExpr("*", *field_exprs).drop("_datum")


def inspect_avro(df: DataFrame, schema: str, column: str = "msg_value") -> DataFrame:
    """Add ``extra_bytes``, the trailing byte count, which is null if and only if the payload is null or corrupt.

    spark-avro does not report trailing bytes, so this always uses the Arrow kernel.
    """
    decoded, _ = _with_datum(df, schema, column, [])
    return decoded.selectExpr("*", f"int(_datum.{EXTRA_BYTES}) AS extra_bytes").drop(
        "_datum"
    )


def _with_datum(
    df: DataFrame, schema: str, column: str, field_names: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    fields = parse_flat_fields(schema)
    avro_types = {field.name: field.kind for field in fields}
    field_names = list(avro_types if field_names is None else field_names)
    raw_types = SPARK_TYPES | {"string": "binary"}
    return_type = ", ".join(
        [
            *(f"`{name}` {raw_types[avro_types[name]]}" for name in field_names),
            f"{EXTRA_BYTES} bigint",
        ]
    )

    @F.arrow_udf(return_type)
    def avro_datum(payloads: pa.Array) -> pa.Array:
        return decode_batch(payloads, fields, field_names)

    return with_evaluated(df, "_datum", avro_datum(column)), [
        _field_expr(name, avro_types[name] == "string") for name in field_names
    ]


def _field_expr(name: str, is_string: bool) -> str:
    value = f"_datum.`{name}`"
    return (
        f"make_valid_utf8(string({value})) AS `{name}`"
        if is_string
        else f"{value} AS `{name}`"
    )


def split_encodable(df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows that conform to the schema and invalid rows with a ``reason`` column.

    The predicate is a plain disjunction, so a scan for invalid rows can skip row groups that have no nulls.
    """
    violations = _violation_conditions(df, schema)
    is_invalid = F.expr(" OR ".join(violations.values()))
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        "reason", _first_violation_reason(violations)
    )


def encode_avro(df: DataFrame, schema: str, into: str = "value") -> DataFrame:
    """Encode the columns named in the schema into an Avro datum column. A schema violation fails the job."""
    if has_spark_avro(df.sparkSession):
        return df.withColumn(into, to_avro(_native_record(df, schema), schema))
    fields = parse_flat_fields(schema)

    @F.arrow_udf("binary")
    def avro_bytes(records: pa.Array) -> pa.Array:
        return encode_batch(records, fields)

    return df.withColumn(into, avro_bytes(_validated_record(df, schema)))


def _cast_field_expr(field: AvroField) -> str:
    return f"try_cast(`{field.name}` AS {SPARK_TYPES[field.kind]})"


def _violation_conditions(df: DataFrame, schema: str) -> dict[str, str]:
    """Map each possible schema violation to the SQL condition that detects it."""
    types, violations = dict(df.dtypes), {}
    for field in parse_flat_fields(schema):
        name = field.name
        needs_cast = types.get(field.name) != SPARK_TYPES[field.kind]
        cast_failed = f"`{name}` IS NOT NULL AND {_cast_field_expr(field)} IS NULL"
        violations[f"{name} is null"] = (
            f"`{name}` IS NULL" if field.null_branch is None else "false"
        )
        violations[f"{name} does not fit {field.kind}"] = (
            cast_failed if needs_cast else "false"
        )
    return violations


def _first_violation_reason(violations: dict[str, str]) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in violations.items()
    )
    return F.expr(f"CASE {cases} END")


def _validated_record(df: DataFrame, schema: str) -> Column:
    violation = _first_violation_reason(_violation_conditions(df, schema))
    values = ", ".join(
        f"{_cast_field_expr(field)} AS `{field.name}`"
        for field in parse_flat_fields(schema)
    )
    error = F.raise_error(F.concat(F.lit("row violates the Avro schema: "), violation))
    return F.when(violation.isNull(), F.expr(f"struct({values})")).otherwise(error)


def _native_record(df: DataFrame, schema: str) -> Column:
    try:
        return _validated_record(df, schema)
    except ValueError:
        # Not a flat record: spark-avro validates the nested values itself.
        return F.struct(*(field["name"] for field in json.loads(schema)["fields"]))
