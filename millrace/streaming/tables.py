"""Parquet result tables that commit each batch ID exactly once.

Spark's file sink can only append to a single directory. These tables support jobs that upsert rows or write to
multiple outputs. Each batch is written to its own subdirectory and is committed once its ``_SUCCESS`` file exists, so
partial writes are invisible and replayed batches are detected. Write cost scales with the batch size, not the table
size: subdirectories are merged on read, and compacted at increasing intervals to keep their number low. Each table
supports a single writer at a time.
"""

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.operators.ranking import get_latest_records

# Tiered compaction: the last 8 batches are compacted after every 8th, the last 64 after every 64th, and so on.
FOLD_SPANS = (4096, 512, 64, 8)
# How long a superseded subdirectory is retained for in-flight readers.
GRACE_SECONDS = 3600

_PART_NAME = re.compile(r"(.*/batches-(\d+)-(\d+)-\w+)/_SUCCESS")


class _Part(NamedTuple):
    first: int
    last: int
    path: str


class Table(ABC):
    """A directory of Parquet files to which batches are committed in batch ID order."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @abstractmethod
    def next_batch(self) -> int:
        """Return the ID following the last committed batch ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's rows."""

    @abstractmethod
    def _add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a new batch."""

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch, using the next batch ID by default. Replaying a committed batch leaves the table unchanged."""
        next_batch_id = self.next_batch()
        if batch_id is None or batch_id >= next_batch_id:
            self._add(df, next_batch_id if batch_id is None else batch_id)
        else:
            # Force evaluation even on replay: a stateful query saves its state only when the batch is computed.
            df.write.format("noop").mode("append").save()

    def _empty(self) -> DataFrame:
        return self.spark.range(0).select(
            [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
        )


class AppendTable(Table):
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._own: dict[_Part, storage.OwnPath] = {}
        self._superseded_at: dict[_Part, float] = {}
        self._current: list[_Part] | None = None

    def next_batch(self) -> int:
        return max((part.last + 1 for part in self._parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's rows. Pass the current batch ID as ``before`` to exclude it if already committed."""
        return self._read(
            [part for part in self._parts() if before is None or part.last < before]
        )

    def write_missing(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert only the rows whose keys are not already in the table."""
        self.write(
            df.join(self.read(), list(keys), "left_anti") if self.next_batch() else df,
            batch_id,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches. Subclasses may override this; the default keeps all rows."""
        return df

    def _add(self, df: DataFrame, batch_id: int) -> None:
        span = next((span for span in FOLD_SPANS if batch_id % span == 0), 0)
        parts_to_compact = [
            part for part in self._parts() if part.first >= batch_id - span
        ]
        if len(parts_to_compact) > 1:
            self._commit(
                self._read(parts_to_compact),
                parts_to_compact[0].first,
                parts_to_compact[-1].last,
            )
        self._commit(df, batch_id, batch_id)
        self._remove_superseded()

    def _commit(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        part_dir = storage.OwnPath(
            self.spark, self.path, f"batches-{first_batch_id:010d}-{last_batch_id:010d}"
        )
        earlier_parts = [part for part in self._parts() if part.first < first_batch_id]
        writer = df.select(*self.schema.names).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(part_dir.path)
        storage.touch(self.spark, f"{part_dir.path}/_SUCCESS")
        for part in self._own:
            if part.first >= first_batch_id:
                self._superseded_at.setdefault(part, time.monotonic())
        self._current = [
            *earlier_parts,
            _Part(first_batch_id, last_batch_id, part_dir.path),
        ]
        self._own[self._current[-1]] = part_dir

    def _parts(self) -> list[_Part]:
        """Return committed parts not superseded by compaction, oldest first. Cached after the writer's first commit."""
        if self._current is not None:
            return self._current
        matches = map(
            _PART_NAME.fullmatch,
            storage.glob(self.spark, f"{self.path}/batches-*/_SUCCESS"),
        )
        committed_parts = [
            _Part(int(match[2]), int(match[3]), match[1]) for match in matches if match
        ]
        active_parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return self._empty()
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        return self.combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def _remove_superseded(self) -> None:
        """Delete this instance's superseded parts after the grace period. Parts from previous runs are never deleted."""
        for part, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= GRACE_SECONDS:
                self._own.pop(part).remove()
                del self._superseded_at[part]


class MergeTable(AppendTable):
    """A table whose batches are merged by a schema-preserving function.

    ``merge`` must be associative and commutative, like sum or max, so that batching and order don't affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def combine(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self.schema.names)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        super()._add(self.combine(df), batch_id)


class UpdateTable(AppendTable):
    """A table that upserts rows by key, used as the sink for update-mode aggregations."""

    _BATCH = "_batch"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, {self._BATCH} bigint")
        self._keys = keys

    def combine(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._keys, [self._BATCH])

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).drop(self._BATCH)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        super()._add(df.withColumn(self._BATCH, F.lit(batch_id).cast("long")), batch_id)
