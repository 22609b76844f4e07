"""Detection of hot keys, which have too many rows for a single task and skew a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import get_shuffle_partitions

BUCKETS_PER_TASK = 8
# A bucket is hot if its row count exceeds this multiple of the average.
HOT_FACTOR = 2


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows that would skew a shuffle by ``keys``. It is never null and is constant per key.

    Rows are counted per hash bucket in a single pass over the key columns, and only the IDs of the hot buckets are
    collected. Keys that share a bucket with a hot key are also flagged as hot.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.hash(*keys), F.lit(num_buckets))
    bucket_counts = df.groupBy(bucket).count()
    threshold = HOT_FACTOR * bucket_counts.agg(F.sum("count")).scalar() / num_buckets
    return bucket.isin(
        [
            bucket_id
            for bucket_id, _ in bucket_counts.where(
                F.col("count") > threshold
            ).collect()
        ]
    )
