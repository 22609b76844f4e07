"""Find the heavy hitters of an unbounded stream using fixed-size state.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each batch is
unioned with the stored counters and summed per key in a regular distributed aggregation. Subtracting the weight of
the first key beyond the limit then prunes the summary back to its fixed size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.streaming.listed_tables import SnapshotTable


class HeavyHitters(SnapshotTable):
    """A table that merges batches of keys with a positive ``weight`` and retains at most ``counters`` keys.

    A key's counter never overestimates its true weight and underestimates it by at most ``total / (counters + 1)``,
    regardless of row order and batch boundaries. One extra row holds the exact total.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, counters: int = 10_000
    ):
        super().__init__(spark, path, f"{key_schema}, is_total boolean, weight bigint")
        self._keys = self.schema.names[:-2]
        self._counters = counters

    def heaviest(self, share: float) -> DataFrame:
        """Return the keys that may account for at least ``share`` of the total weight, with no false negatives.

        Each row includes the key's ``estimate`` and the overall ``total``.
        """
        if share * self._counters <= 1:
            raise ValueError(
                f"{self._counters} counters are too few to find every key with a share of {share}"
            )
        summary_df = self.read()
        grand_total = summary_df.where("is_total").select("weight").scalar()
        estimates_df = summary_df.where("NOT is_total").select(
            *self._keys, F.col("weight").alias("estimate"), grand_total.alias("total")
        )
        return estimates_df.where(
            F.col("estimate") >= F.col("total") * (share - 1 / self._counters)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        is_total = F.col("is_total")
        weight = F.col("weight")
        exploded_df = batch_df.withColumn(
            "is_total", F.explode(F.lit([False, True]))
        ).select(
            *(F.when(~is_total, F.col(key)).alias(key) for key in self._keys),
            is_total,
            weight,
        )
        merged_df = (
            exploded_df.unionByName(self.read())
            .groupBy(*self._keys, is_total)
            .agg(F.sum(weight).alias("weight"))
        )

        # Take a fixed number of rows: the total, the top `counters` keys and the first key beyond the limit.
        max_rows = self._counters + 2
        top_df = merged_df.orderBy(is_total.desc(), weight.desc()).limit(max_rows)
        decrement = F.when(F.count("*") == max_rows, F.min(weight)).otherwise(0)
        collected_df = top_df.agg(
            F.collect_list(F.struct(*self.schema.names)).alias("rows"),
            decrement.alias("overflow"),
        )
        decremented_df = collected_df.select(F.inline("rows"), "overflow").withColumn(
            "weight", F.when(is_total, weight).otherwise(weight - F.col("overflow"))
        )
        super()._add(decremented_df.where(weight > 0), batch_id)
