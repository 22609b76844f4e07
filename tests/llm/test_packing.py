"""Tests for token IDs against the reference tokenizer, packing plan bounds and the sequence round trip."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import tokens
from millrace.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    default_tokenizer,
    pack_chunks,
)
from millrace.llm.patterns import (
    pack_best_fit,
    enumerate_exact_patterns,
    fit_pattern_counts,
    plan_packs,
)
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support.builders import make_df

EDGE_CASE_FRAGMENTS = [
    *"aZ9 '.,\n\t\x00\x1f\x85\xa0 é×ßя中😀́²",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def _load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.Encoder(path)
    tokenizer = _load_reference_tokenizer(path)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            max_size=5,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    check()


def _count_sequences(packs) -> int:
    return sum(pack.sequences for pack in packs)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_packing_plan_matches_length_histogram(counts):
    planned_counts = Counter()
    for pack in plan_packs(np.array([0, *counts])):
        assert 0 < sum(pack.lengths) <= len(counts) and pack.sequences > 0
        for length in pack.lengths:
            planned_counts[length] += pack.sequences
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_pattern_counts_solve_nonnegative_least_squares():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 1000, 48))
    patterns, pattern_counts = fit_pattern_counts(histogram)
    residual = histogram - np.bincount(patterns.ravel(), pattern_counts.repeat(3), 49)
    residual[0] = 0
    assert pattern_counts.min() >= 0
    assert residual[enumerate_exact_patterns(48)].sum(axis=1).max() < 0.1
    assert np.abs(residual[patterns[pattern_counts > 0]].sum(axis=1)).max() < 0.1


def test_pattern_packing_beats_best_fit_on_three_chunk_sequences():
    lengths = np.random.default_rng(1).integers(250, 430, 100_000)
    histogram = np.bincount(lengths, minlength=1025)
    assert (
        _count_sequences(plan_packs(histogram))
        < 1.01 * lengths.sum() / 1024
        < _count_sequences(pack_best_fit(histogram, 1024))
    )


@pytest.mark.parametrize("capacity", [64, 2051])
def test_sequences_contain_every_token_exactly_once(spark, many_partitions, capacity):
    rows = [(seed, generate_text(seed, seed**2 % 90)) for seed in range(200)] + [
        (7, "tie")
    ] * 100
    rows += [
        (200, None),
        (None, "no id"),
        (201, generate_text(1, 20_000)),
        (202, " a" * 63),
        (203, " a" * 64),
    ]
    chunks = tokenize_into_chunks(
        make_df(spark, rows, DOCUMENT_SCHEMA).withColumn("ids", F.lit(0)),
        capacity=capacity,
    )
    packed = pack_chunks(
        chunks.withColumns({"offset": F.lit("old"), "size": F.lit("own")}), capacity
    )

    tokenizer = _load_reference_tokenizer(default_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes(), "own"
            ] += 1
    actual = packed.collect()
    sequences = defaultdict(bytes)
    assert Counter(row[:6] for row in actual) == expected
    for row in sorted(actual, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= capacity
        )
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= math.ceil(
        1.01 * sum(row.length for row in actual) / capacity
    )
    assert (
        dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
        == sequences
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(make_df(spark, [(3,), (length,)], "length long"), 8)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_chunks(tokenize_into_chunks(make_df(spark, [], DOCUMENT_SCHEMA))).count()
        == 0
    )
