"""Read and write indexed WARC archives.

Writing produces the archives and an index table with the file, offset, length, URL and digest of every record.
Readers select index rows with any filter or join, and only those byte ranges are fetched, after sorting and coalescing
nearby ranges. Tasks open archives through Arrow, which supports mounted disks, HDFS, S3 and GCS.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace import storage
from millrace.llm.kernels import limit_arrow_batches
from millrace.llm.warc_format import Record, decode_record, encode_record, scan_records
from millrace.operators.lookups import Lookup
from millrace.session import get_shuffle_partitions

_HEADER_SCHEMA = (
    "record_id string, record_type string, original_id string, page_id long, url string"
)
RECORD_SCHEMA = f"{_HEADER_SCHEMA}, payload binary"
INDEX_SCHEMA = f"{_HEADER_SCHEMA}, digest string, file string, offset long, length long"

ARCHIVE_BYTES = 1024**3
TASK_BYTES = 128 * 1024 * 1024
# Each request fetches one contiguous byte range, reading through gaps when that is cheaper than another request.
MAX_REQUEST_BYTES = 2 * 1024 * 1024
MAX_GAP_BYTES = 64 * 1024
INDEX_ROWS_PER_BATCH = 4096


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to an Arrow file system and path."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema,
    )


def _iter_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, INDEX_ROWS_PER_BATCH)):
        yield _batch(batch_rows, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _record_id() -> Column:
    """Build a name-based UUID so that a revisit can reference its original before either is written."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Convert pages to `RECORD_SCHEMA` rows, plus the ``digest`` of each full payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    eligible = pages.where(
        F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    first_record = F.min(F.struct("page_id", "record_id")).alias("first")
    duplicates = (
        eligible.groupBy("digest")
        .agg(first_record, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages = Lookup.of(duplicates.drop("copies")).attach(
        pages, ["digest"], spread_by=["record_id"]
    )
    is_revisit = F.col("page_id") > F.col("first.page_id")
    return pages.select(
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, F.col("first.record_id")).alias("original_id"),
        "page_id",
        "url",
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        "digest",
    )


def _write_files(
    rows: Iterator[tuple], output_dir: str, date: str, archive_bytes: int
) -> Iterator[tuple]:
    """Write records to new archive files and yield their index rows."""
    file_system, path = _file_system(output_dir)
    for first_row in rows:
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=MAX_REQUEST_BYTES
        ) as archive:
            for *header, payload, digest in itertools.chain([first_row], rows):
                length = archive.write(
                    encode_record(Record(*header, payload), bytes.fromhex(digest), date)
                )
                yield *header, digest, f"{output_dir}/{name}", offset, length
                if (offset := offset + length) >= archive_bytes:
                    break


def write_archives(
    pages: DataFrame,
    base_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the lowest ``page_id`` are written as responses, and the rest as revisits of the first
    response. A row with a null ``page_id`` is always a response. ``date`` is the capture timestamp.

    Each task attempt writes its own files, and Spark commits the index rows of only one attempt, so the index never
    references orphaned files from a lost executor.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    archive_dir = storage.qualify_path(spark, f"{base_dir}/archives")
    schema = _arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            _write_files(_iter_rows(batches), archive_dir, date, archive_bytes), schema
        )

    _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{base_dir}/index")
    return read_index(spark, base_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the index from a directory written by `write_archives`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{base_dir}/index")


def index_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Index external ``.warc.gz`` files, scanning each once in a single task. Revisits get a null digest."""
    schema = _arrow_schema(INDEX_SCHEMA)

    def iter_index_rows(files: Iterator[tuple]) -> Iterator[tuple]:
        for (file,) in files:
            file_system, path = _file_system(file)
            with file_system.open_input_stream(path, compression=None) as archive:
                for offset, length, record in scan_records(archive):
                    digest = (
                        None
                        if record.record_type == "revisit"
                        else hashlib.sha256(record.payload).hexdigest()
                    )
                    yield *record[:-1], digest, file, offset, length

    files = spark.read.format("binaryFile").load(pattern).select("path")
    return files.mapInArrow(
        lambda batches: _iter_batches(iter_index_rows(_iter_rows(batches)), schema),
        INDEX_SCHEMA,
    )


def coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]], max_gap: int
) -> Iterator[list[tuple[str, int, int]]]:
    """Coalesce sorted (file, offset, length) ranges into requests, with a soft limit of `MAX_REQUEST_BYTES`."""
    request, size, end = [], 0, 0
    for file, offset, length in ranges:
        if request and (
            file != request[0][0] or offset - end > max_gap or size >= MAX_REQUEST_BYTES
        ):
            yield request
            request, size = [], 0
        size += length + (max(offset - end, 0) if request else 0)
        request.append((file, offset, length))
        end = offset + length
    if request:
        yield request


def read_records(index_rows: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
    """Read one `RECORD_SCHEMA` row per index row. A corrupt record raises an error."""
    schema = _arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, requests in itertools.groupby(
            coalesce_ranges(_iter_rows(batches), max_gap), lambda ranges: ranges[0][0]
        ):
            file_system, path = _file_system(file)
            with file_system.open_input_file(path) as archive:
                for request in requests:
                    spans = [
                        (offset - request[0][1], length)
                        for _, offset, length in request
                    ]
                    data = archive.read_at(sum(spans[-1]), request[0][1])
                    yield _batch(
                        [
                            decode_record(data[start : start + length])
                            for start, length in spans
                        ],
                        schema,
                    )

    # By default, Spark would size partitions by the index rows rather than the much larger records they reference.
    ranges, metrics = storage.stage_with_metrics(
        index_rows.select("file", "offset", "length"), size=F.sum("length")
    )
    total_bytes = metrics["size"] or 0
    num_partitions = max(
        total_bytes // TASK_BYTES,
        min(
            1 + total_bytes // MAX_REQUEST_BYTES,
            get_shuffle_partitions(index_rows.sparkSession),
        ),
    )
    sorted_ranges = ranges.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(read_partition, RECORD_SCHEMA)


def with_originals(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Extend ``index_rows`` with the index entries of any originals referenced by its revisits."""
    missing_ids = index_rows.select(F.col("original_id").alias("record_id")).subtract(
        index_rows.select("record_id")
    )
    return index_rows.unionByName(
        index.join(missing_ids, "record_id", "left_semi").dropDuplicates(["record_id"])
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, and add the original's ``page_id`` as ``refers_to``.

    These are null if the original is not in ``records``. The input is read several times, so stage it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.drop("refers_to")
    revisits = records.where(is_revisit).drop(*columns)
    originals = records.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    referenced = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    ).dropDuplicates(["original_id"])
    resolved = Lookup.of(referenced).attach(
        revisits, ["original_id"], spread_by=["record_id"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
