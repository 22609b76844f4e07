"""Decoding of JSON payloads against a fixed schema, for batch and streaming DataFrames."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from millrace.operators.nested import with_evaluated

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_PARSER_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches through the end of the next decimal fraction that is outside a string literal and has no exponent.
_UP_TO_PLAIN_FRACTION = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^".]++|\.\d++[eE])*+\.\d++'


def decode_json(
    df: DataFrame,
    schema: StructType,
    column: str = "msg_value",
    output_column: str = "value",
) -> DataFrame:
    """Parse a column of JSON text or UTF-8 bytes and add the result as a struct column.

    The struct is null if and only if the payload is not a single well-formed JSON object. Field names are
    case-sensitive, and fields not in the schema are ignored. A missing or mistyped field becomes null without
    affecting its siblings, and any value in a string field is read as its JSON text. Payloads that match the schema
    are parsed only once.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    options = _PARSER_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = with_evaluated(
        df,
        output_column,
        F.from_json(F.col(column).cast("string"), parse_schema, options),
    )

    # Spark marks both type mismatches and malformed JSON as corrupt, so reparse only those payloads to tell them apart.
    value = F.col(output_column)
    corrupt_text = value[_CORRUPT_RECORD_COLUMN]
    is_object = corrupt_text.isNull() | (
        corrupt_text.rlike(r"\A\s*\{") & F.try_parse_json(corrupt_text).isNotNull()
    )
    record = value.dropFields(_CORRUPT_RECORD_COLUMN)
    for field in filter(_is_array_of_structs, schema):
        record = record.withField(
            field.name,
            F.coalesce(value[field.name], _parse_array_leniently(corrupt_text, field)),
        )
    return with_evaluated(parsed, output_column, F.when(is_object, record))


def may_be_reformatted_number(columns: Iterable[str]) -> Column:
    """Check whether any of these decoded string fields looks like a number that Spark has reformatted."""
    return F.concat_ws("|", F.lit(""), *columns, F.lit("")).rlike(
        r"\|-?(?:\d++\.\d|Infinity|0\|)"
    )


def quote_numbers(payload: Column, field_names: Iterable[str]) -> Column:
    """Quote the numeric values of the given JSON fields, so that decoding them as strings preserves their formatting.

    Spark would otherwise reformat fractions and exponents as doubles, turning 1.50 into 1.5, for example.
    """
    name_pattern = "|".join(
        "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in name)
        for name in field_names
    )
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
    return F.regexp_replace(
        payload.cast("string"),
        rf'([{{,]\s*+"(?:{name_pattern})"\s*+:\s*+)({number_pattern})',
        '$1"$2"',
    )


def with_members(df: DataFrame, json_text: Column) -> DataFrame:
    """Add the ``members`` of a well-formed JSON object: each decoded ``name`` with its raw ``key`` and ``value``."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_delimiter = (depth == 1) & token.isin(":", ",") | (
            F.least(depth, state.depth) == 0
        )
        parts = F.when(
            is_delimiter & (state.part != ""), F.array_append(state.parts, state.part)
        ).otherwise(state.parts)
        part = F.when(is_delimiter, "").otherwise(F.concat(state.part, token))
        return F.struct(depth.alias("depth"), part.alias("part"), parts.alias("parts"))

    def build_member(key: Column, index: Column) -> Column:
        value = F.get("members", 2 * index + 1)
        return F.struct(
            F.get_json_object(key, "$").alias("name"),
            key.alias("key"),
            value.alias("value"),
        )

    tokens = F.regexp_extract_all(
        json_text, F.lit(r'"(?:[^"\\]++|\\.)*+"|[-+.\w]++|\S'), 0
    )
    parts = F.aggregate(
        tokens,
        F.expr("struct(0 AS depth, '' AS part, array()::array<string> AS parts)"),
        consume_token,
    ).parts
    keys = F.filter("members", lambda _, index: index % 2 == 0)
    return with_evaluated(
        with_evaluated(df, "members", parts), "members", F.transform(keys, build_member)
    )


def _is_array_of_structs(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, StructType
    )


def _parse_array_leniently(json_text: Column, field: StructField) -> Column:
    """Parse an array of structs, setting non-object elements to null where Spark would discard the whole array."""
    # Append an exponent, or 2.0 would round-trip through a variant as 2 and be accepted as an integer.
    parsed = F.try_parse_json(
        F.regexp_replace(json_text, _UP_TO_PLAIN_FRACTION, "$0e0")
    )
    objects = F.try_variant_get(
        parsed, f"$['{field.name}']", "array<map<string,variant>>"
    )
    return F.from_json(F.to_json(objects), field.dataType, _PARSER_OPTIONS)
