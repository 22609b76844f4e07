"""Avro record schemas and their mapping to Spark schemas."""

import json
from pathlib import Path
from typing import NamedTuple

from pyspark.sql.types import StructType

# Maps Avro primitive types to Spark SQL types.
SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "bytes": "binary",
}


class AvroField(NamedTuple):
    name: str
    kind: str
    null_branch: int | None
    """Index of the null branch in the field's union, or None if the field is required."""


def build_avro_schema(name: str, spark_schema: StructType, *, nullable: bool) -> str:
    """Build the Avro schema for a flat struct. Nullable fields are unions with the value type first and null second."""
    avro_types = {
        spark_type: avro_type for avro_type, spark_type in SPARK_TYPES.items()
    }
    avro_fields = []
    for field in spark_schema:
        avro_type = avro_types[field.dataType.simpleString()]
        avro_fields.append(
            {"name": field.name, "type": [avro_type, "null"] if nullable else avro_type}
        )
    return json.dumps({"type": "record", "name": name, "fields": avro_fields})


def load_schema(schema_file: str | None, default: str) -> str:
    """Read an ``.avsc`` file, or return ``default`` if no file is given."""
    return Path(schema_file).read_text(encoding="utf-8") if schema_file else default


def parse_flat_fields(schema: str) -> list[AvroField]:
    """Parse a record schema of required or nullable primitive fields. Raise ValueError for any other schema."""
    parsed = json.loads(schema)
    if (
        not isinstance(parsed, dict)
        or parsed.get("type") != "record"
        or not parsed.get("fields")
    ):
        raise ValueError("the Avro schema must be a record with at least one field")
    return [
        _parse_flat_field(field["name"], field["type"]) for field in parsed["fields"]
    ]


def _parse_flat_field(name: str, field_type: str | list | dict) -> AvroField:
    branches = [
        (
            branch["type"]
            if isinstance(branch, dict) and "logicalType" not in branch
            else branch
        )
        for branch in (field_type if isinstance(field_type, list) else [field_type])
    ]
    non_null_types = [branch for branch in branches if branch != "null"]
    is_union = isinstance(field_type, list)
    if (
        len(non_null_types) != 1
        or len(branches) != 1 + is_union
        or non_null_types[0] not in list(SPARK_TYPES)
    ):
        raise ValueError(
            f"Avro field {name} of type {json.dumps(field_type)} needs the spark-avro package"
        )
    return AvroField(
        name, non_null_types[0], branches.index("null") if is_union else None
    )
