"""Parquet tables that support overwriting rows and are readable with plain ``spark.read.parquet``.

When a directory has a ``_spark_metadata`` manifest, as file sink output does, Spark reads only the files it lists.
These tables write new files alongside the old ones and then commit a new manifest, so readers switch atomically and
files from previous runs never have to be deleted. Each table supports a single writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.session import changed_settings, with_cloned_session
from millrace.streaming.tables import Table

# Spark treats every tenth metadata log file of a file sink as a compacted, complete manifest.
_FILE_LOG_STEP = 10
# Required manifest entry fields other than path and size.
_FILE_ENTRY_DEFAULTS = {
    "isDir": False,
    "modificationTime": 0,
    "blockReplication": 1,
    "blockSize": 128 * 1024**2,
    "action": "add",
}
# These settings let Spark read row counts from Parquet footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


class _ManifestTable(Table):
    def next_batch(self) -> int:
        manifests = storage.glob(self.spark, f"{self.path}/_spark_metadata/*.compact")
        return max(
            (
                int(path.rpartition("/")[2].partition(".")[0]) // _FILE_LOG_STEP + 1
                for path in manifests
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(self.path)
            if self.next_batch()
            else self._empty()
        )

    def _listing(self, batch_id: int) -> str:
        return (
            f"{self.path}/_spark_metadata/{_FILE_LOG_STEP * (batch_id + 1) - 1}.compact"
        )

    def _listed(self) -> list[storage.FileInfo]:
        if not (next_batch_id := self.next_batch()):
            return []
        _, *entries = storage.read_text(
            self.spark, self._listing(next_batch_id - 1)
        ).split("\n")
        return [
            storage.FileInfo(entry["path"], entry["size"])
            for entry in map(json.loads, entries)
        ]

    def _list(
        self, files: Iterable[storage.FileInfo], batch_id: int
    ) -> storage.OwnPath:
        entries = (
            json.dumps({"path": file.uri, "size": file.size, **_FILE_ENTRY_DEFAULTS})
            for file in files
        )
        manifest = storage.OwnPath(self.spark, self.path, "_listing")
        manifest.write_text("\n".join(["v1", *entries]))
        return manifest.moved_to(self._listing(batch_id))

    def _new_files(self, df: DataFrame, pattern: str) -> list[storage.OwnPath]:
        staging_dir = storage.OwnPath(self.spark, self.path, "_staged")
        try:
            self._save(df.select(*self.schema.names), staging_dir.path)
            return [
                file.moved_to(f"{self.path}/{name}")
                for name, file in staging_dir.contents(pattern).items()
            ]
        finally:
            staging_dir.remove()

    def _save(self, df: DataFrame, output_dir: str) -> None:
        df.write.parquet(output_dir)


class SnapshotTable(_ManifestTable):
    """A table that is fully overwritten by each batch.

    A run deletes its own superseded snapshots, retaining only the most recent one for in-flight readers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._own: list[list[storage.OwnPath]] = []

    def _add(self, df: DataFrame, batch_id: int) -> None:
        files = self._new_files(df, "*.parquet")
        self._own.append(
            [self._list((file.described() for file in files), batch_id), *files]
        )
        for path in self._own.pop(0) if len(self._own) > 2 else ():
            path.remove()


class PartitionedTable(_ManifestTable):
    """A table partitioned by its last column, where each batch is a dynamic partition overwrite.

    A batch is committed only if the written row count matches the input row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        rows_per_file: int = 0,
    ):
        super().__init__(spark, path, schema)
        self._column = self.schema.names[-1]
        self._rows_per_file = rows_per_file

    def _add(self, df: DataFrame, batch_id: int) -> None:
        existing_files = self._listed()
        new_files = [file.described() for file in self._new_files(df, "*/*.parquet")]
        overwritten_partitions = {file.uri.split("/")[-2] for file in new_files}
        self._list(
            [
                file
                for file in existing_files
                if file.uri.split("/")[-2] not in overwritten_partitions
            ]
            + new_files,
            batch_id,
        )

    def _save(self, df: DataFrame, output_dir: str) -> None:
        # Use a cloned session: in Spark 4.1, models trained in a session that has used an Observation can't be sent to tasks.
        observation = Observation()
        observed_df = with_cloned_session(df).observe(
            observation, F.count("*").alias("rows")
        )
        # Rebalancing assigns each small partition to one task and splits skewed partitions across many.
        writer = observed_df.hint("rebalance", self._column).write.partitionBy(
            self._column
        )
        writer.option("maxRecordsPerFile", self._rows_per_file).parquet(output_dir)
        with changed_settings(observed_df.sparkSession, _AGGREGATE_PUSHDOWN_SETTINGS):
            written_count = (
                observed_df.sparkSession.read.schema(self.schema)
                .parquet(output_dir)
                .count()
            )
        if written_count and observation.get["rows"] == written_count:
            return
        # Recount the input: the observed count is missing for empty input and too high after a stage retry.
        if (input_count := df.count()) != written_count:
            raise RuntimeError(
                f"{input_count} rows were given but {written_count} written; the table stays as it was"
            )


class ErasableTable(_ManifestTable):
    """An append table with copy-on-write deletes, which rewrite only the affected files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._own: dict[str, storage.OwnPath] = {}

    def erase(self, flag_rows: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Delete rows where the ``erased`` column added by ``flag_rows`` is true. Safe to retry if interrupted.

        Superseded files are deleted if this run wrote them. Those from previous runs are no longer read but still
        contain the erased rows, so every call returns their paths until the caller deletes them.
        """
        if not self.next_batch():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        with_file_df = self.read().withColumn("_file", F.col("_metadata.file_name"))
        if affected_names := {
            name
            for (name,) in flag_rows(with_file_df)
            .where("erased")
            .select("_file")
            .distinct()
            .collect()
        }:
            affected_df = self.spark.read.schema(self.schema).parquet(
                *(f"{self.path}/{name}" for name in affected_names)
            )
            self._add(
                flag_rows(affected_df).where("erased IS NOT TRUE"),
                self.next_batch(),
                replaced=affected_names,
            )
        active_names = {_basename(file.uri) for file in self._listed()}
        for name in self._own.keys() - active_names:
            self._own[name].remove()
            del self._own[name]
        return [
            path
            for path in storage.glob(self.spark, f"{self.path}/*.parquet")
            if _basename(path) not in active_names
        ]

    def _add(
        self, df: DataFrame, batch_id: int, replaced: Collection[str] = ()
    ) -> None:
        retained_files = [
            file for file in self._listed() if _basename(file.uri) not in replaced
        ]
        new_files = self._new_files(df, "*.parquet")
        self._own |= {_basename(file.path): file for file in new_files}
        self._list(retained_files + [file.described() for file in new_files], batch_id)
