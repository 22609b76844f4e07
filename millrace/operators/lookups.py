"""Many-to-one lookup joins that stay balanced regardless of table size and key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import storage

BROADCAST_LIMIT_SETTING = "spark.millrace.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 32


@dataclass(frozen=True)
class Lookup:
    """A staged lookup table with one row per key, and whether its measured size is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        table, metrics = storage.stage_with_metrics(
            df, size=F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
        )
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return cls(table, (metrics["size"] or 0) <= broadcast_limit)

    def where(self, condition: Column) -> "Lookup":
        """Filter the lookup. A large table is measured again, since the result may be small enough to broadcast."""
        filtered = self.table.where(condition)
        return Lookup(filtered, True) if self.is_small else Lookup.of(filtered)

    def attach(
        self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Left join a batch or streaming DataFrame to the lookup table. Unmatched rows get null lookup columns.

        A small table is broadcast. A large one uses a sort-merge join, salted by a hash of the ``spread_by`` columns,
        which should have high cardinality. Salting replicates the table `SALTS` times, so omit ``spread_by`` for a
        batch that isn't much larger than the table; AQE then handles its skewed keys.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(keys), "left")
        if not spread_by:
            return df.join(self.table.hint("merge"), list(keys), "left")
        salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(SALTS)))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop(
            "_salt"
        )
