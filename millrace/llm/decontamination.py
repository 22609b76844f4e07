"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a suffix automaton of the benchmark items, which tracks the longest match. A
match qualifies once it has ``min_words`` words or covers ``min_coverage`` of an item. The corpus is read once and never
shuffled: tasks build the automaton in size-bounded shards, and the tasks that scan the documents load those one at a
time from the shared folder, which must be accessible through Arrow's file systems.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace import storage
from millrace.llm.kernels import SLICE_BYTES, limit_arrow_batches, unique_column_name
from millrace.llm.suffix_automaton import WindowMatcher
from millrace.llm.texts import (
    Texts,
    Words,
    build_word_byte_table,
    span_mask,
    mix64,
    find_true_runs,
    iter_slices,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. A-Z are lowercased first.
WORD_BYTES = build_word_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# An automaton uses about 100 times as much memory as the text of its items.
SHARD_BYTES = 2 * 1024 * 1024
# Amount of text a task buffers at a time, to amortize the cost of loading each shard.
BLOCK_BYTES = 32 * 1024 * 1024
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass
class Hits:
    """Matches in one document: word spans, matched benchmark item IDs, and the longest match length."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set = field(default_factory=set)
    longest: int = 0

    def add(self, other: "Hits") -> None:
        self.spans += other.spans
        self.spans = self.merged_spans()
        self.item_ids |= other.item_ids
        self.longest = max(self.longest, other.longest)

    def merged_spans(self) -> list[tuple[int, int]]:
        starts, ends = np.array(self.spans).T
        return list(
            zip(
                *(
                    bounds.tolist()
                    for bounds in find_true_runs(span_mask(ends.max(), starts, ends))
                )
            )
        )


def _tokenize(texts: Texts) -> Words:
    return texts.ascii_lower().words(WORD_BYTES)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix64(tokens[:-1]) ^ tokens[1:]


class ItemIndex:
    """Suffix automaton over one shard of benchmark items, using 64-bit word hashes as tokens."""

    def __init__(
        self, item_ids: Sequence, texts: pa.Array, min_words: int, min_coverage: float
    ):
        words = _tokenize(Texts.of(texts))
        tokens = words.digests()
        widths = [
            min(min_words, math.ceil(min_coverage * count))
            for count in words.counts.tolist()
        ]
        self._item_ids = item_ids
        self._shortest = min(filter(None, widths), default=min_words)
        self._matcher = WindowMatcher(
            [item.tolist() for item in np.split(tokens, words.bounds[1:-1])], widths
        )
        self._pairs = pd.Index(np.unique(_pairs(tokens)))
        self._lone_words = pd.Index(
            np.unique(tokens[np.repeat(np.equal(widths, 1), words.counts)])
        )

    def _stretches(
        self, tokens: np.ndarray, doc_bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate token ranges to run through the automaton.

        A match cannot span a bigram that appears in no item, so the token stream is split at those bigrams. Ranges
        too short for any window are then dropped with a vectorized filter.
        """
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = self._pairs.get_indexer(_pairs(tokens)) < 0
        is_boundary[doc_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        is_candidate = ends - starts >= max(self._shortest, 2)
        if len(self._lone_words):
            is_candidate |= self._lone_words.get_indexer(tokens[starts]) >= 0
        return zip(starts[is_candidate].tolist(), ends[is_candidate].tolist())

    def search(self, words: Words) -> dict[int, Hits]:
        """Return the hits keyed by row index, omitting texts with no matches."""
        tokens = words.digests()
        hits_by_row = defaultdict(Hits)
        windows = set()
        for start, stop in self._stretches(tokens, words.bounds):
            row = int(np.searchsorted(words.bounds, start, "right")) - 1
            offset = start - int(words.bounds[row])
            for end, match_length, (state, width) in self._matcher.find(
                tokens[start:stop].tolist()
            ):
                hits_by_row[row].spans.append((offset + end - width, offset + end))
                hits_by_row[row].longest = max(hits_by_row[row].longest, match_length)
                windows.add((row, state, width))
        for row, state, width in windows:
            hits_by_row[row].item_ids.update(
                self._item_ids[owner] for owner in self._matcher.owners[state, width]
            )
        return hits_by_row


def _assign_shards(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each item a ``shard`` so that no shard exceeds ``shard_bytes``, excluding its largest item."""
    items = storage.stage(
        benchmark.select("item_id", "text").where(F.col("text") != "").distinct()
    )
    item_bytes, num_shards = F.octet_length("text"), 1
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("load")).first()[0] or 0
        if largest_shard_bytes <= shard_bytes:
            return items.withColumn("shard", shard)
        num_shards = math.ceil(num_shards * largest_shard_bytes / shard_bytes)


def _write_indexes(shards: DataFrame, min_words: int, min_coverage: float) -> list[str]:
    """Build each shard's `ItemIndex` on the executors and return the file URIs, with at most one index per file."""

    def build_index(items: pa.Table) -> pa.Table:
        index = ItemIndex(
            items["item_id"].to_pylist(),
            items["text"].combine_chunks(),
            min_words,
            min_coverage,
        )
        return pa.table({"index": pa.array([cloudpickle.dumps(index)], pa.binary())})

    spark = shards.sparkSession
    indexes = shards.groupBy("shard").applyInArrow(build_index, "index binary")
    folder = storage.create_work_folder(spark, "indexes")
    indexes.write.option("maxRecordsPerFile", 1).mode("append").parquet(folder)
    return spark.read.schema(indexes.schema).parquet(folder).inputFiles()


def _read_indexes(uri: str) -> list[ItemIndex]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        return [
            pickle.loads(index.as_buffer())
            for index in pq.ParquetFile(file).read(use_threads=False)["index"]
        ]


def _iter_blocks(
    batches: Iterator[pa.Array], block_bytes: int
) -> Iterator[list[pa.Array]]:
    """Slice the text batches and group the slices into blocks of about ``block_bytes``, preserving order."""
    block, size = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch, SLICE_BYTES)
    ):
        block.append(chunk)
        if (size := size + chunk.nbytes) >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _accumulate_matches(
    uri: str, block: list[pa.Array], found: list[dict[int, Hits]]
) -> None:
    """Add one index file's matches in each slice to ``found``. The automaton is freed before the next is loaded."""
    for index in _read_indexes(uri):
        for chunk, hits_by_row in zip(block, found):
            for row, hits in index.search(_tokenize(Texts.of(chunk))).items():
                hits_by_row[row].add(hits)


def _summarize_matches(column: pa.Array, found: dict[int, Hits]) -> list[tuple]:
    texts = Texts.of(column)
    words = _tokenize(texts)
    results = [(count, 0, 0, [], [], None) for count in words.counts.tolist()]
    for row, hits in found.items():
        clean_text, removed_spans = texts.without(row, words, hits.spans)
        n_hit = sum(end - start for start, end in hits.spans)
        results[row] = (
            results[row][0],
            n_hit,
            hits.longest,
            sorted(hits.item_ids - {None}),
            removed_spans,
            clean_text,
        )
    return results


def _scan(index_uris: Sequence[str], block: list[pa.Array]) -> Iterator[list[tuple]]:
    """Search a block against all shards and return the per-text results for each slice."""
    hits_by_slice = [defaultdict(Hits) for _ in block]
    for uri in index_uris:
        _accumulate_matches(uri, block, hits_by_slice)
    return map(_summarize_matches, block, hits_by_slice)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each row's ``text`` and the ``text`` of the benchmark items.

    * ``n_words`` and ``n_hit``: the total word count and the number of words in qualifying matches.
    * ``longest_match`` and ``item_ids``: the longest match in words, and the sorted, distinct IDs of all matched items.
    * ``clean_text`` and ``removed``: the text without the matches, and the removed spans as 0-based code point offsets.

    An item with no words matches nothing. An item with a null ``item_id`` is matched and removed, but not listed. A
    null text has no words and stays null.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    temp_col = unique_column_name(docs, "outcome")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"n_words long, n_hit long, longest_match long, item_ids array<{id_type}>, removed {SPANS_TYPE}, text string"
    )
    index_uris = _write_indexes(
        _assign_shards(benchmark, shard_bytes), min_words, min_coverage
    )
    arrow_type = to_arrow_type(schema)
    block_bytes = BLOCK_BYTES

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_blocks(batches, block_bytes):
            yield from (
                pa.array(results, arrow_type) for results in _scan(index_uris, block)
            )

    limit_arrow_batches(docs.sparkSession)
    # The UDF is marked non-deterministic only to prevent filter pushdown, which would evaluate it twice.
    docs = docs.withColumn(
        temp_col, F.arrow_udf(scan, schema).asNondeterministic()("text")
    )
    result = F.col(temp_col)
    match_cols = {
        column: result[column]
        for column in ("n_words", "n_hit", "longest_match", "item_ids", "removed")
    }
    return docs.withColumns(
        match_cols | {"clean_text": F.coalesce(result.text, "text")}
    ).drop(temp_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_ratio: float = 0.5, **options: float
) -> DataFrame:
    """Remove the matches of `find_contamination` from ``text``, keeping the input columns.

    A document is dropped entirely if its fraction of matched words exceeds ``max_hit_ratio``.
    """
    annotated = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    filtered = annotated.where(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    return filtered.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")
