"""Deduplication of lines, paragraphs and passages.

Each unit of text is normalized to lowercase words and hashed. The hashes are grouped across the corpus, the
earliest-ranked occurrence is kept, and the rest are removed and reported with their original offsets.

Matching whole lines or paragraphs misses passages pasted into the middle of one, so sliding windows of
``passage_words`` words go through the same steps. Only a few windows need to be hashed, because identical windows share
their minimum sub-window hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). These fingerprints, called anchors,
are a tenth as numerous as the windows and are grouped together with the lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.numbers import total
from millrace.llm.kernels import with_kernel_columns
from millrace.llm.repeats import (
    select_doc_ids,
    build_records,
    find_records_with_shared_keys,
)
from millrace.llm.texts import (
    RollingHash,
    Texts,
    Words,
    counts_to_offsets,
    span_mask,
    enumerate_groups,
    find_true_runs,
)

LINE_BREAKS = {"line": 1, "paragraph": 2}
SPANS_TYPE = "array<struct<start: long, end: long>>"
BYTES_PER_RECORD = 40

# The variant is a hash of the text that distinguishes rows with the same ID.
_DOCUMENT = ["rank", "doc_id", "variant"]
_UNIT = np.dtype(
    {
        "names": ["key", *_DOCUMENT, "start", "end", "anchor"],
        "formats": "i8 i8 i8 i4 i4 i4 ?".split(),
    }
)


def _normalized_words(batch: pa.RecordBatch) -> Words:
    return Texts.of(pc.utf8_lower(batch["text"])).words()


def _build_unit_records(
    batch: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    spans: tuple,
    anchor: bool = False,
) -> np.ndarray:
    row_indices = np.searchsorted(words.bounds, spans[0], "right") - 1
    start, end = (offsets - words.bounds[row_indices] for offsets in spans)
    doc_columns = {name: batch[name].to_numpy()[row_indices] for name in _DOCUMENT}
    return build_records(
        _UNIT, keys, start=start, end=end, anchor=anchor, **doc_columns
    )


def _span_word_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words covered by their document's spans."""
    doc_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    flat_spans = spans.flatten()
    return span_mask(
        len(words.starts),
        *(doc_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class DedupRules:
    """Deduplication settings, with methods that apply them to document batches on the executors.

    ``unit`` is "line", or "paragraph" for text separated by blank lines. By default, every occurrence of a unit after
    the first is removed, regardless of length. Raise ``min_words`` to preserve headings and common phrases: a run of
    consecutive duplicate units is then removed only if it has at least that many words. Duplicate passages of
    ``passage_words`` words are removed regardless of unit boundaries; set it to None to disable this.
    """

    unit: str = "line"
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self):
        if self.unit not in LINE_BREAKS:
            raise ValueError(f"unit must be one of {', '.join(LINE_BREAKS)}")

    def lines_and_anchors(self, batch: pa.RecordBatch) -> np.ndarray:
        words = _normalized_words(batch)
        rolling_hash = RollingHash(words.digests())
        newlines_before = np.bincount(
            words.starts.searchsorted(np.flatnonzero(words.data == ord("\n")))
        )
        bounds = np.union1d(
            words.bounds, np.flatnonzero(newlines_before >= LINE_BREAKS[self.unit])
        )
        lines = _build_unit_records(
            batch,
            words,
            rolling_hash.digests(bounds[:-1], bounds[1:]),
            (bounds[:-1], bounds[1:]),
        )
        return (
            np.concatenate([lines, self._anchors(batch, words, rolling_hash)])
            if self.passage_words
            else lines
        )

    def _anchors(
        self, batch: pa.RecordBatch, words: Words, rolling_hash: RollingHash
    ) -> np.ndarray:
        """Build one record per run of overlapping windows with the same anchor, spanning their start positions."""
        width = self.passage_words
        subwindow_width = -(-2 * self.passage_words // 3)
        row_indices, positions = enumerate_groups(
            np.maximum(words.counts - width + 1, 0)
        )
        window_starts = words.bounds[row_indices] + positions
        starts = np.arange(max(len(words.starts) - subwindow_width + 1, 0))
        anchors = ~_sliding_minimum(
            rolling_hash.digests(starts, starts + subwindow_width),
            width - subwindow_width + 1,
        )[window_starts]
        change_points = np.flatnonzero(
            (positions == 0) | (anchors != np.roll(anchors, 1))
        )
        run_starts = np.flatnonzero(
            enumerate_groups(np.diff(change_points, append=len(window_starts)))[1]
            % width
            == 0
        )
        spans = window_starts[run_starts], window_starts[run_starts] + np.diff(
            run_starts, append=len(window_starts)
        )
        return _build_unit_records(
            batch, words, anchors[run_starts], spans, anchor=True
        )

    def _in_removed_lines(
        self, words: Words, duplicate_lines: pa.ListArray
    ) -> np.ndarray:
        is_duplicate = _span_word_mask(words, duplicate_lines)
        run_bounds = np.union1d(
            words.bounds, np.concatenate(find_true_runs(is_duplicate))
        )
        return is_duplicate & np.repeat(
            np.diff(run_bounds) >= self.min_words, np.diff(run_bounds)
        )

    def windows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build records for windows with a duplicate anchor, skipping those fully covered by removed lines."""
        words = _normalized_words(batch)
        cumulative_removed = counts_to_offsets(
            self._in_removed_lines(words, batch["lines"])
        )
        starts = np.flatnonzero(_span_word_mask(words, batch["anchored"]))
        starts = starts[
            cumulative_removed[starts + self.passage_words] - cumulative_removed[starts]
            < self.passage_words
        ]
        spans = starts, starts + self.passage_words
        return _build_unit_records(
            batch, words, RollingHash(words.digests()).digests(*spans), spans
        )

    def cut(
        self,
        text_array: pa.Array,
        duplicate_lines: pa.ListArray,
        duplicate_windows: pa.ListArray,
    ) -> dict:
        texts = Texts.of(text_array)
        words = texts.words()
        removal_masks = np.split(
            self._in_removed_lines(words, duplicate_lines)
            | _span_word_mask(words, duplicate_windows),
            words.bounds[1:-1],
        )
        clean_texts, removed_spans = zip(
            *(
                texts.without(row, words, list(zip(*find_true_runs(mask))))
                for row, mask in enumerate(removal_masks)
            )
        )
        return {
            "clean_text": clean_texts,
            "removed": removed_spans,
            "n_removed_words": [int(mask.sum()) for mask in removal_masks],
        }


def _find_later_occurrences(units: DataFrame, stage: storage.Stage) -> DataFrame:
    """Return the units that start at or after the end of the earliest unit with the same hash."""

    def corpus_position(offset_col: str) -> Column:
        return F.struct(*_DOCUMENT, F.col(offset_col).alias("word"))

    # Stage the earliest positions so they are a plain join input and AQE can split partitions skewed by hot keys.
    earliest = stage(
        units.groupBy("key").agg(F.min(corpus_position("end")).alias("earliest"))
    )
    return (
        units.join(earliest, "key")
        .where(corpus_position("start") >= F.col("earliest"))
        .drop("earliest")
    )


def _collect_spans(name: str, condition: Column) -> Column:
    """Collect the spans matching ``condition``, sorted so that task retries produce identical rows."""
    return F.sort_array(
        F.collect_list(F.when(condition, F.struct("start", "end")))
    ).alias(name)


def _find_candidate_docs(
    units: DataFrame, rules: DedupRules, stage: storage.Stage
) -> DataFrame:
    """Return documents that may need text removed, with their duplicate ``lines`` and candidate windows.

    ``anchored`` spans the start positions of windows with a duplicate anchor, and ``windows`` counts them.
    """
    is_anchor = F.col("anchor")
    span_length = F.col("end") - F.col("start")
    candidate_units = _find_later_occurrences(
        units.where(~is_anchor), stage
    ).unionByName(units.where(is_anchor))
    doc_spans = candidate_units.groupBy(*_DOCUMENT).agg(
        _collect_spans("lines", ~is_anchor),
        _collect_spans("anchored", is_anchor),
        F.sum(F.when(~is_anchor, span_length)).alias("line_words"),
        F.sum(F.when(is_anchor, span_length)).alias("windows"),
    )
    return doc_spans.where(
        (F.col("line_words") >= rules.min_words) | (F.col("windows") > 0)
    )


def _with_removal_spans(
    docs: DataFrame, rules: DedupRules, rank: str | None
) -> DataFrame:
    """Return each input row as a ``row`` struct, alongside the result columns of `find_repeats`."""
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(rank or F.lit(0), F.lit(np.iinfo(np.int64).max))
        .cast("long")
        .alias("rank"),
        F.col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
    )
    text = F.make_valid_utf8("row.text").alias("text")
    ranked_docs = keyed_docs.where(F.isnotnull("doc_id")).select(*_DOCUMENT, text)
    estimated_records = (
        docs.agg(total(F.octet_length("text"))).first()[0] // BYTES_PER_RECORD
    )
    with storage.scratch(docs.sparkSession) as stage:
        stage, stage_output = storage.make_sized_stage(
            estimated_records, stage
        ), storage.make_sized_stage(estimated_records, storage.stage)
        units = stage(
            find_records_with_shared_keys(
                ranked_docs, rules.lines_and_anchors, _UNIT, estimated_records
            )
        )
        candidates = stage(_find_candidate_docs(units, rules, stage))
        candidate_ids = select_doc_ids(stage_output(candidates.select("doc_id")))
        candidate_docs = stage_output(
            keyed_docs.join(candidate_ids, "doc_id", "left_semi").join(
                candidates, _DOCUMENT, "left"
            )
        )

        anchored_docs = candidate_docs.where("windows > 0").select(
            *_DOCUMENT, text, "lines", "anchored"
        )
        windows = stage(
            find_records_with_shared_keys(
                anchored_docs,
                rules.windows,
                _UNIT,
                candidates.agg(total("windows")).first()[0],
            )
        )
        passages = stage_output(
            _find_later_occurrences(windows, stage)
            .groupBy(*_DOCUMENT)
            .agg(_collect_spans("passages", F.lit(True)))
        )

    result_schema = f"clean_text string, removed {SPANS_TYPE}, n_removed_words long"
    cleaned_docs = with_kernel_columns(
        candidate_docs.join(passages, _DOCUMENT, "left"),
        rules.cut,
        result_schema,
        text,
        "lines",
        "passages",
    )
    clean_text = F.when(F.col("n_removed_words") > 0, F.col("clean_text")).otherwise(
        F.col("row.text")
    )
    unchanged_docs = keyed_docs.join(candidate_ids, "doc_id", "left_anti").select(
        "row", "row.text", F.array().cast(SPANS_TYPE), F.lit(0)
    )
    return cleaned_docs.select(
        "row", clean_text.alias("clean_text"), "removed", "n_removed_words"
    ).union(unchanged_docs)


def find_repeats(
    docs: DataFrame, rules: DedupRules = DedupRules(), rank: str | None = None
) -> DataFrame:
    """Annotate rows of ``doc_id`` and ``text`` with duplicates of earlier text, within or across documents.

    Adds ``clean_text`` (the deduplicated text), ``removed`` (the removed spans, as zero-based code point offsets into
    the original) and ``n_removed_words``. Occurrences are ordered by the optional integer column ``rank`` (nulls
    last), then by ``doc_id``, then by position in the text.

    Rows with a null ``doc_id`` are excluded from matching. Rows with the same ID and text count as one document and
    get the same result; rows that share only the ID are ordered by a hash of their text. Null text stays null. Hashes
    are 64-bit, so among a trillion units about one in twenty million collides with another.
    """
    result_columns = "clean_text", "removed", "n_removed_words"
    return _with_removal_spans(docs.drop(*result_columns), rules, rank).select(
        "row.*", *result_columns
    )


def remove_repeats(
    docs: DataFrame, rules: DedupRules = DedupRules(), rank: str | None = None
) -> DataFrame:
    """Remove the duplicates detected by `find_repeats` from ``text``, preserving the input columns.

    Documents that lose all their words are dropped.
    """
    retained_docs = _with_removal_spans(docs, rules, rank).where(
        (F.col("n_removed_words") == 0) | F.col("clean_text").rlike(r"\S")
    )
    return retained_docs.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")
