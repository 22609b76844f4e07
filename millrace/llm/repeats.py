"""Duplicate key detection for large record sets in which most keys are unique.

Most hashes in a corpus occur only once. As Spark rows they would cost far more than their source text, so tasks
shuffle them as packed arrays, one row per key bucket, and only records with duplicate keys are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.kernels import slice_batches, limit_arrow_batches
from millrace.llm.texts import mix64
from millrace.session import get_shuffle_partitions

RECORDS_PER_FLUSH = 500_000
RECORDS_PER_BUCKET = 250_000
BUCKETS_PER_TASK = 4
MAX_BROADCAST_IDS = 2_000_000


def _hash_records(records: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for name in records.dtype.names:
        hashes = mix64(hashes + records[name].astype(np.uint64))
    return hashes


def _find_duplicate_keys(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the distinct records sorted by key, and two masks aligned with those indices.

    The first marks records with the same key as the previous one; the second marks all records that share a key.
    """

    def flag_duplicates(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = records["key"][order]
        matches_previous = np.append(False, keys[1:] == keys[:-1])
        return matches_previous, matches_previous | np.roll(matches_previous, -1)

    order = np.argsort(records["key"])
    shared_positions = np.flatnonzero(flag_duplicates(order)[1])
    distinct_indices = np.unique(
        _hash_records(records[order[shared_positions]]), return_index=True
    )[1]
    order = np.delete(order, np.delete(shared_positions, distinct_indices))
    return order, *flag_duplicates(order)


def _buffer_records(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + len(chunk)) >= RECORDS_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def find_records_with_shared_keys(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    fields: np.dtype,
    estimated_records: int,
) -> DataFrame:
    """Return the records that share their ``key`` with a different record. A record may appear twice.

    ``kernel`` maps a batch with a ``text`` column to an array of dtype ``fields``; ``estimated_records`` is the
    approximate total number of records it produces. Each flush sends one record per key to that key's bucket. Any
    others are already known to share the key and are spread across arbitrary buckets, so a hot key doesn't skew one
    task. ``docs`` should be read from files, so that a retried task sees its rows in the same order.
    """
    limit_arrow_batches(docs.sparkSession)
    num_buckets = np.uint64(
        max(
            BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
            estimated_records // RECORDS_PER_BUCKET,
        )
    )
    packed_dtype = np.dtype([("record", fields), ("shared", bool)])

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _buffer_records(map(kernel, slice_batches(batches))):
            order, matches_previous, is_shared = _find_duplicate_keys(records)
            bucket_ids = records["key"][order].view(np.uint64)
            bucket_ids[matches_previous] = _hash_records(
                records[order[matches_previous]]
            )
            bucket_ids %= num_buckets
            # Preserve input order within each bucket: records from the same text stay adjacent and compress well.
            bucket_order = np.argsort(
                bucket_ids.astype(np.int64) * len(records) + order
            )
            packed = np.empty(len(bucket_order), packed_dtype)
            packed["record"], packed["shared"] = (
                records[order[bucket_order]],
                is_shared[bucket_order],
            )
            unique_buckets, starts = np.unique(
                bucket_ids[bucket_order], return_index=True
            )
            payloads = [chunk.tobytes() for chunk in np.split(packed, starts[1:])]
            yield pa.record_batch(
                {
                    "bucket": unique_buckets.astype(np.int64),
                    "records": pa.array(payloads, pa.binary()),
                }
            )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(bucket["records"].to_pylist()), packed_dtype)
        order, _, is_shared = _find_duplicate_keys(packed["record"])
        already_flagged = np.isin(
            packed["record"]["key"][order], packed["record"]["key"][packed["shared"]]
        )
        duplicates = packed["record"][order[is_shared | already_flagged]]
        return pa.table(
            {name: np.ascontiguousarray(duplicates[name]) for name in fields.names}
        )

    schema = from_arrow_schema(
        pa.schema((name, pa.from_numpy_dtype(fields[name])) for name in fields.names)
    )
    return (
        docs.mapInArrow(partition_records, "bucket long, records binary")
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, schema)
    )


def build_records(
    fields: np.dtype, key: np.ndarray, **columns: np.ndarray
) -> np.ndarray:
    records = np.empty(len(key), fields)
    for name, values in {"key": key, **columns}.items():
        records[name] = values
    return records


def select_doc_ids(staged_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` for filtering documents, broadcasting up to `MAX_BROADCAST_IDS` rows to avoid shuffling text."""
    doc_ids = staged_df.select("doc_id")
    return F.broadcast(doc_ids) if doc_ids.count() <= MAX_BROADCAST_IDS else doc_ids
