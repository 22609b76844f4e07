"""Expressions for string and binary columns."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD and preserving nulls."""
    return F.make_valid_utf8(payload.cast("string"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def literal_map(mapping: Mapping[str, str | int]) -> Column:
    """Build a map literal from a small lookup table, so a lookup evaluates its key expression only once."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
