"""Naming, triggers, checkpointing and execution of streaming queries."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace import storage
from millrace.session import default_settings, is_local

# Named triggers. Any other string is a processing-time interval, such as "20 seconds".
ASAP = "asap"
DRAIN = "drain"
CONTINUOUS = "continuous"

# No job drops late rows, so state is unbounded: keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Renames on a mounted disk are already atomic; the default manager spawns several processes for each one.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_CHECKPOINT_MARKER_PREFIX = "_paired-"


@dataclass(frozen=True)
class Run:
    """The name, checkpoint location and trigger of a streaming query."""

    name: str
    checkpoint: str
    trigger: str = ASAP

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, outputs: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start the query. ``outputs`` lists the directories it writes to."""
        if outputs:
            _bind_outputs_to_checkpoint(spark, self.checkpoint, outputs)
        writer = writer.queryName(self._free_name(spark)).option(
            "checkpointLocation", self.checkpoint
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if all(storage.is_mounted(spark, path) for path in (self.checkpoint, *outputs)):
            settings |= _MOUNTED_DISK_SETTINGS
        if is_local(spark):
            # Each partition has its own state store, and Spark's default of 200 would overload a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer.trigger(**parse_trigger_options(self.trigger)).start()

    def _free_name(self, spark: SparkSession) -> str:
        """Return an unused query name. Spark rejects duplicates, but a job may run concurrently on different topics."""
        name_in_use = any(query.name == self.name for query in spark.streams.active)
        return f"{self.name}_{uuid.uuid4().hex[:8]}" if name_in_use else self.name


def parse_trigger_options(trigger: str) -> dict:
    """Parse a trigger string into keyword arguments for ``DataStreamWriter.trigger``."""
    if trigger == DRAIN:
        return {"availableNow": True}
    if trigger.startswith(CONTINUOUS):
        return {"continuous": trigger.removeprefix(CONTINUOUS).strip() or "1 second"}
    return {"processingTime": "0 seconds" if trigger == ASAP else trigger}


def _bind_outputs_to_checkpoint(
    spark: SparkSession, checkpoint: str, outputs: Sequence[str]
) -> None:
    """Bind the output directories to the checkpoint by writing the same marker file to all of them.

    Sinks detect replays by batch ID. With a different checkpoint, an output would mistake new batches for
    replays and drop them; a new output with an existing checkpoint would be missing all earlier batches.
    """

    def find_marker(directory: str) -> str | None:
        return next(
            (
                path.rpartition("/")[2]
                for path in storage.glob(
                    spark, f"{directory}/{_CHECKPOINT_MARKER_PREFIX}*"
                )
            ),
            None,
        )

    checkpoint_marker = find_marker(checkpoint)
    has_commits = bool(
        checkpoint_marker and storage.glob(spark, f"{checkpoint}/commits/[0-9]*")
    )
    for output in outputs:
        output_marker = find_marker(output)
        if output_marker != checkpoint_marker and (output_marker or has_commits):
            raise ValueError(
                f"output {output} and checkpoint {checkpoint} don't belong together"
            )
        if not output_marker and storage.glob(
            spark, f"{output}/{{*.parquet,*.json,batches-*}}"
        ):
            raise ValueError(
                f"output {output} already holds rows that this job didn't write"
            )
    marker = checkpoint_marker or _CHECKPOINT_MARKER_PREFIX + uuid.uuid4().hex
    for directory in (checkpoint, *outputs):
        storage.touch(spark, f"{directory}/{marker}")


def drain(
    start_job: Callable[..., StreamingQuery],
    spark: SparkSession,
    *inputs,
    into: str = "output",
    **options,
) -> str:
    """Run a job over all that its inputs hold now, with a new checkpoint, and return the folder that it wrote.

    ``into`` is the job's parameter for that folder. The folder lasts as long as the application.
    """
    work_dir = storage.create_work_folder(spark, start_job.__name__)
    output = f"{work_dir}/output"
    query = start_job(
        spark,
        *inputs,
        checkpoint=f"{work_dir}/checkpoint",
        trigger=DRAIN,
        **{into: output},
        **options,
    )
    query.awaitTermination()
    return output
