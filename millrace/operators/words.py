"""Text decoding, tokenization and counting, for batch and streaming DataFrames."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import decode_utf8


def decode_text(
    df: DataFrame, column: str = "msg_value", output_column: str = "value"
) -> DataFrame:
    """Decode a binary column into a string column. Invalid UTF-8 is replaced with U+FFFD and never raises an error."""
    return df.withColumn(output_column, decode_utf8(F.col(column)))


def tokenize(
    df: DataFrame, column: str = "line_text", separator: str = " "
) -> DataFrame:
    """Split text on every occurrence of the separator and return one row per ``word``.

    Nothing is trimmed or normalised, so leading, trailing and repeated separators produce empty words, as does an
    empty line. A null line produces no rows.
    """
    return df.withColumn("word", F.explode(F.split(column, re.escape(separator)))).drop(
        column
    )


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` per key, cumulative on a stream. Rows are partially aggregated before the shuffle."""
    return df.groupBy(*keys).count()
