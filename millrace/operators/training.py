"""Preparation of training data for Spark MLlib."""

import sys
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLES_PER_TASK = 50_000
MAX_TASKS = 8192


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform that maps 0 to 0 and accepts negative and infinite values."""
    return F.signum(value) * F.log1p(
        F.least(F.abs(value.cast("double")), F.lit(sys.float_info.max))
    )


def num_training_tasks(num_examples: int) -> int:
    """Return the task count. Training makes many passes, so each task needs enough examples to justify its overhead."""
    return min(MAX_TASKS, 1 + num_examples // EXAMPLES_PER_TASK)


def repartition_deterministically(
    examples: DataFrame, keys: Sequence[str], num_examples: int
) -> DataFrame:
    """Partition and sort examples by their unique keys, so that seeded training is reproducible on any cluster."""
    return examples.repartition(
        num_training_tasks(num_examples), *keys
    ).sortWithinPartitions(*keys)
