"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Spark counts the chunks by length, `patterns` turns that histogram into a packing plan of bounded size, and each chunk
is assigned a slot in the plan by its rank among chunks of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm.kernels import limit_arrow_batches
from millrace.llm.patterns import Pack, plan_packs
from millrace.llm.texts import counts_to_offsets, enumerate_groups, iter_slices
from millrace.llm.tokens import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 2 * 1024 * 1024
# Above this capacity, lengths are grouped into multi-token buckets to keep the number of patterns under 100,000.
MAX_STEPS = 1024


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenise each row of ``doc_id`` and ``text``, append ``end_id``, and split it into chunks that fit a sequence.

    All chunks except a document's first are full. Each has a zero-based index ``piece``, the ``start`` and ``length``
    of its tokens, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``. Every row is treated as a separate document, regardless of its id.
    """
    limit_arrow_batches(docs.sparkSession)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_file or default_tokenizer())
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        rows, chunk_indices = enumerate_groups(-(-token_counts // capacity))
        ends = (token_counts[rows] - 1) % capacity + 1 + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer((4 * counts_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
        columns = [
            batch["doc_id"].take(rows),
            chunk_indices.astype(np.int32),
            ends - lengths,
            lengths,
            binary_ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            tokenize_batch(batch[rows])
            for batch in batches
            for rows in iter_slices(batch["text"], ENCODE_BYTES)
        )
        pa.default_memory_pool().release_unused()

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


def _build_slot_table(packs: Sequence[Pack]) -> pa.Table:
    """Build a lookup table from chunk rank ranges to sequences, with one row per pack and chunk size."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pack in packs:
        for size, per_sequence in Counter(pack.lengths).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * pack.sequences,
                    per_sequence,
                    first_sequence,
                )
            )
            next_rank[size] += per_sequence * pack.sequences
        first_sequence += pack.sequences
    names = ["size", "first_rank", "end_rank", "each", "first_sequence"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _places(
    chunks: DataFrame, block_counts: DataFrame, packs: Sequence[Pack]
) -> DataFrame:
    """Rank the chunks of each size block by block, then assign each a ``sequence_id`` and ``offset`` from the plan."""
    block_offset = F.sum("pieces").over(
        Window.partitionBy("size").orderBy("block")
    ) - F.col("pieces")
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("size", "block").orderBy("serial"))
        - 1
    )
    ranked = chunks.join(
        block_counts.withColumn("before", block_offset), ["size", "block"]
    ).withColumn("rank", rank)
    slots = F.broadcast(chunks.sparkSession.createDataFrame(_build_slot_table(packs)))
    assigned = ranked.join(slots, "size").where(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned = assigned.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV each")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "serial")
    )
    return assigned.select(
        "serial", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    A sequence's chunks are contiguous from offset 0, longest first. Sequence ids are unique but not consecutive. A full
    chunk gets its own sequence and is never shuffled. Raises ValueError unless every ``length`` is between 1 and
    ``capacity``.
    """
    bucket_width = -(-capacity // MAX_STEPS)
    length = F.col("row.length")
    size = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    ).alias("size")
    row = F.struct("*").alias("row")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_chunks = storage.stage(
        chunks.drop("sequence_id", "offset").select(row, size, row_id)
    )
    # Blocks hold up to 2**20 consecutive chunks from one task, which avoids ranking a whole length in one partition.
    short_chunks = indexed_chunks.where(~length.eqNullSafe(capacity)).withColumn(
        "block", F.shiftright("serial", 20)
    )
    invalid_count = F.count_if(F.isnull(length) | ~length.between(1, capacity)).alias(
        "misfits"
    )
    block_counts = storage.stage(
        short_chunks.groupBy("size", "block").agg(
            F.count("*").alias("pieces"), invalid_count
        )
    )
    if not block_counts.where("misfits > 0").isEmpty():
        raise ValueError(f"every length must be from 1 to {capacity}")

    histogram = np.zeros(capacity // bucket_width + 1, np.int64)
    for bucket, count in block_counts.groupBy("size").agg(F.sum("pieces")).collect():
        histogram[bucket] = count
    packs = plan_packs(histogram)

    assignments = _places(
        short_chunks.select("serial", "size", "block", length), block_counts, packs
    )
    packed_chunks = short_chunks.join(assignments, "serial").select(
        "row", "sequence_id", "offset"
    )
    full_chunks = indexed_chunks.where(length == capacity).select(
        "row", F.col("serial") + sum(pack.sequences for pack in packs)
    )
    return packed_chunks.union(full_chunks.withColumn("offset", F.lit(0))).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its chunks' ``doc_ids`` and ``lengths`` for the attention mask."""
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
