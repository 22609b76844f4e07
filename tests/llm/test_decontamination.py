"""Tests comparing the suffix automaton and decontamination with a brute-force n-gram search on synthetic text."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.decontamination import decontaminate, find_contamination
from millrace.llm.suffix_automaton import SuffixAutomaton, WindowMatcher
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, generate_words
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(1, 5),
)
def test_automaton_tracks_longest_matches_and_finds_every_window(
    items, text, max_width
):
    def get_longest_match_length(end):
        return max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in item for item in items)
            ),
            default=0,
        )

    ends = range(1, len(text) + 1)
    widths = [min(max_width, len(item)) for item in items]
    assert [
        match_length for _, match_length in SuffixAutomaton(items).stream(text)
    ] == list(map(get_longest_match_length, ends))
    matcher = WindowMatcher(items, widths)
    assert {
        (end, item_index)
        for end, _, window in matcher.find(text)
        for item_index in matcher.owners[window]
    } == {
        (end, item_index)
        for end in ends
        for item_index, width in enumerate(widths)
        if 0 < width <= end and text[end - width : end] in items[item_index]
    }


def _split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _brute_force_search(
    text: str | None, items: list[tuple], min_coverage: float
) -> tuple[set, list]:
    words = _split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, _split_words(item_text)) for item_id, item_text in items
    ):
        width = min(10, math.ceil(min_coverage * len(item_words)))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words)) if item_words else ():
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return matched_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("min_coverage, shard_bytes", [(1.0, 10**6), (0.5, 500)])
def test_contamination_matches_brute_force_with_one_or_many_shards(
    spark, min_coverage, shard_bytes
):
    rng = random.Random(3)
    items = list(
        enumerate(
            " ".join(generate_words(rng, count, 60))
            for count in [1, 2, 9, 10, 11, 25, 40] * 3
        )
    )
    items += [
        (30, None),
        (31, "?"),
        (None, "No ID É"),
        items[4],
        (32, items[5][1]),
        (5, "same id"),
    ]

    def sample_fragment():
        words = (rng.choice(items)[1] or "").split()
        return rng.choice(
            [words, words[rng.randint(0, 20) :][:14], generate_words(rng, 20, 200)]
        )

    texts = [
        rng.choice([" ", ", ", "\n"])
        .join(sample_fragment() + sample_fragment() + sample_fragment())
        .title()
        for _ in range(150)
    ]
    rows = [
        *enumerate([*texts, None, "", f"{generate_text(1, 30_000)} {items[6][1]}"]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    results = find_contamination(
        docs_df, benchmark_df, min_coverage=min_coverage, shard_bytes=shard_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        matched_positions, item_ids = _brute_force_search(row.text, items, min_coverage)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(_split_words(row.text)),
            len(matched_positions),
            item_ids,
        )
        assert _split_words(row.clean_text) == [
            word
            for pos, word in enumerate(_split_words(row.text))
            if pos not in matched_positions
        ]
        assert sum(end - start for start, end in row.removed) == len(
            row.text or ""
        ) - len(row.clean_text or "")


def test_many_shards_are_searched_without_collecting_items_or_copying_documents(
    spark, tmp_path, monkeypatch
):
    items = [(seed, generate_text(seed, 12)) for seed in range(20)]
    rows = [
        (seed, f"{item_text} {generate_text(100 + seed, 5000)} {items[0][1]}")
        for seed, item_text in items[1:]
    ]
    make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df), "toArrow", lambda _: pytest.fail("items were collected")
        )
        patch.setattr(
            type(spark.sparkContext),
            "broadcast",
            lambda *_: pytest.fail("items were broadcast"),
        )
        patch.setattr(
            "millrace.llm.decontamination.BLOCK_BYTES", 300_000, raising=False
        )
        result_df = find_contamination(docs_df, benchmark_df, shard_bytes=300)
    assert result_df.inputFiles() == docs_df.inputFiles()
    actual = sorted(
        map(
            tuple,
            result_df.select("doc_id", "n_hit", "longest_match", "item_ids").collect(),
        )
    )
    assert actual == [(seed, 24, 12, [0, seed]) for seed, _ in rows]


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item_text = generate_text(1, 12)
    clean_text = generate_text(2, 20)
    docs_df = make_df(
        spark,
        [
            (1, f"{clean_text} {item_text}\nend"),
            (2, f"so {item_text}"),
            (3, clean_text),
            (4, None),
            (5, ""),
        ],
        DOCUMENT_SCHEMA,
    )
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["n_hit", "outcome", "row"], F.lit(7))
    )
    expected = [(1, f"{clean_text}\nend"), (3, clean_text), (4, None), (5, "")]
    assert_same_rows(
        decontaminate(conflicting_df, make_df(spark, [(1, item_text)], ITEM_SCHEMA)),
        [(*row, 7, 7, 7) for row in expected],
    )
    assert_same_rows(decontaminate(docs_df, make_df(spark, [], ITEM_SCHEMA)), docs_df)
    assert (
        decontaminate(
            docs_df.limit(0), make_df(spark, [(1, item_text)], ITEM_SCHEMA)
        ).count()
        == 0
    )
