"""File system helpers and DataFrame staging on the cluster's shared storage."""

import copy
import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import is_local, get_shuffle_partitions

Stage = Callable[[DataFrame], DataFrame]

ROWS_PER_FILE = 1_000_000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


class FileInfo(NamedTuple):
    uri: str
    size: int


def read_text(spark: SparkSession, path: str) -> str:
    """Read an entire file into a string. Intended for small files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system rather than in HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


class OwnPath:
    """A uniquely named file or directory that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def contents(self, pattern: str) -> dict[str, "OwnPath"]:
        """Return the entries under this directory that match a glob pattern, keyed by relative path."""
        matches = glob(self._spark, f"{self.path}/{pattern}")
        return {
            "/".join(path.split("/")[-1 - pattern.count("/") :]): self._at(path)
            for path in matches
        }

    def moved_to(self, path: str) -> "OwnPath":
        """Move to ``path``, which must not already exist, and return the new location."""
        destination = self._at(path)
        target_path = destination._hadoop_path
        self._file_system.mkdirs(target_path.getParent())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            self._hadoop_path, target_path
        ):
            raise FileExistsError(path)
        return destination

    def described(self) -> FileInfo:
        status = self._file_system.getFileStatus(self._hadoop_path)
        return FileInfo(status.getPath().toUri().toString(), status.getLen())

    def _at(self, path: str) -> "OwnPath":
        clone = copy.copy(self)
        clone.path, clone._hadoop_path = (
            path,
            _resolve_hadoop_path(self._spark, path)[1],
        )
        return clone

    def keep_until_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    work_dir = OwnPath(spark, get_shared_folder(spark), f"millrace-{label}")
    work_dir.keep_until_exit()
    return work_dir.path


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage. The result has no lineage and survives executor loss."""
    return _materialise_to_parquet(df, create_work_folder(df.sparkSession, "stage"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a `stage` function for large intermediate results, whose files are deleted when the context exits."""
    scratch_dir = OwnPath(spark, get_shared_folder(spark), "millrace-scratch")
    table_ids = itertools.count()
    try:
        yield lambda df: _materialise_to_parquet(
            df, f"{scratch_dir.path}/{next(table_ids)}"
        )
    finally:
        scratch_dir.remove()


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """Repartition a DataFrame of up to roughly ``rows`` rows if a wide shuffle would produce many small files.

    Round-robin partitioning depends on the rows' bytes, so a task retried after executor loss must produce identical
    rows: sort collected lists before this step, and add generated IDs after it.
    """
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_FILE
    )
    return (
        df.repartition(num_files)
        if 10 * num_files < get_shuffle_partitions(df.sparkSession)
        else df
    )


def make_sized_stage(rows: int, stage_fn: Stage) -> Stage:
    """Wrap ``stage_fn`` to first repartition its input with `gathered`, assuming up to roughly ``rows`` rows."""
    return lambda df: stage_fn(gathered(df, rows))


def stage_with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return the given aggregates over all rows."""
    staged_df = stage(df)
    return (
        staged_df,
        staged_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the row count."""
    staged_df, metrics = stage_with_metrics(df, rows=F.count("*"))
    return staged_df, metrics["rows"]
