"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefilter to this multiple of the sample size before sorting, leaving headroom for duplicates.
OVERSAMPLING_FACTOR = 2


def draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bottom_k_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the lowest ``place`` (a `draw` times the total row count)."""
    candidates = df.where(F.col("place") < OVERSAMPLING_FACTOR * sample_size).distinct()
    return candidates.orderBy(
        "place", *(name for name in df.columns if name != "place")
    ).limit(sample_size)
