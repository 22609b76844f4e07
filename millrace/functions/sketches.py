"""Sketch aggregates that summarise any number of rows in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct value combinations in ``columns``.

    The columns are hashed first because the sketch accepts a single value and ignores empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(*columns), REGISTER_BITS)
