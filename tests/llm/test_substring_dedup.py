"""Tests for substring deduplication on synthetic texts, against a reference that stores every line and window."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from millrace.llm.substring_dedup import DedupRules, find_repeats, remove_repeats
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, generate_words
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows


def _make_corpus() -> list[tuple]:
    rng = random.Random(5)

    def generate_line(max_words):
        return " ".join(generate_words(rng, rng.randint(1, max_words)))

    shared_lines = [
        f"É {generate_line(max_words)}" for max_words in [3, 8, 15, 30, 60, 90, 150] * 3
    ]
    texts = []
    for _ in range(150):
        parts = [
            rng.choice(shared_lines) if rng.random() < 0.4 else generate_line(40)
            for _ in range(rng.randint(1, 6))
        ]
        text = "".join(
            part + rng.choice([" ", "\n", "\r\n", "\n \n"]) for part in parts
        )
        texts.append(
            rng.choice([text, text, text.swapcase().replace(" ", "  "), *texts[:1]])
        )
    return list(
        enumerate(
            [
                *texts,
                "ha " * 400,
                "ha ho " * 30,
                "",
                None,
                generate_text(1, 50_000) + " " + shared_lines[-1],
            ]
        )
    )


def _compute_expected_words(
    rows: list[tuple], rules: DedupRules
) -> dict[int, list[str]]:
    seen_units = set()
    seen_windows = {}
    words_by_doc = {}
    for doc_id, text in rows:
        text, is_duplicate = text or "", []
        for unit in re.split(
            r"\n" if rules.unit == "line" else r"\n\s*\n", text.lower()
        ):
            is_duplicate += [tuple(unit.split()) in seen_units] * len(unit.split())
            seen_units.add(tuple(unit.split()))
        runs = [list(run) for _, run in itertools.groupby(is_duplicate)]
        in_removed_unit = [
            flag and len(run) >= rules.min_words for run in runs for flag in run
        ]
        removal_mask, words, window_size = (
            list(in_removed_unit),
            text.lower().split(),
            rules.passage_words,
        )
        for start in range(len(words) - window_size + 1) if window_size else ():
            if not all(in_removed_unit[start : start + window_size]):
                first_end = seen_windows.setdefault(
                    tuple(words[start : start + window_size]),
                    (doc_id, start + window_size),
                )
                if (doc_id, start) >= first_end:
                    removal_mask[start : start + window_size] = [True] * window_size
        words_by_doc[doc_id] = [
            word
            for word, is_removed in zip(text.split(), removal_mask)
            if not is_removed
        ]
    return words_by_doc


@pytest.mark.parametrize(
    "rules",
    [
        DedupRules(),
        DedupRules(min_words=20),
        DedupRules("paragraph", 1, 7),
        DedupRules("line", 1, None),
    ],
)
def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark, rules):
    rows = _make_corpus()
    expected = _compute_expected_words(rows, rules)
    actual = find_repeats(make_df(spark, rows[::-1], DOCUMENT_SCHEMA), rules).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.clean_text or "").split() == expected[row.doc_id]
        assert row.n_removed_words == len((row.text or "").split()) - len(
            expected[row.doc_id]
        )
        rebuilt = row.text
        for start, end in reversed(row.removed):
            rebuilt = rebuilt[:start] + rebuilt[end:]
        assert rebuilt == row.clean_text


def test_removes_duplicate_lines_of_any_length(spark):
    lengths = [1, 2, 3, 4, 9, 13, 19]
    shared_lines = [generate_text(length, length) for length in lengths]
    rows = [(0, "\n".join(shared_lines)), (20, "again\nbetween\nAgain")]
    expected = [(*rows[0], 0), (20, "again\nbetween", 1)]
    for length, line in zip(lengths, shared_lines):
        rows.append((length, f"before{length}\n{line}\nafter{length}"))
        expected.append((length, f"before{length}\nafter{length}", length))
    actual = find_repeats(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert_same_rows(actual.select("doc_id", "clean_text", "n_removed_words"), expected)


def test_prioritises_rank_over_id_and_preserves_columns_of_edge_case_rows(spark):
    line = generate_text(1, 25)
    passage = generate_text(2, 50)
    rows = [
        (1, f"one\n{line}", None),
        (2, f"{line}\ntwo", 5),
        (2, f"{line}\ntwo", 5),
        (3, line, 7),
        (None, line, 0),
    ]
    rows += [
        (4, f"a {passage} b", 1),
        (5, f"c {passage} d", 1),
        (5, "same id", 1),
        (6, None, 1),
        (7, "", 1),
    ]
    docs = make_df(spark, rows, f"{DOCUMENT_SCHEMA}, rank int").withColumns(
        {"row": F.lit(0), "removed": F.lit(0)}
    )
    expected = [(1, "one", None), *rows[1:3], *rows[4:6], (5, "c d", 1), *rows[7:]]
    assert_same_rows(
        remove_repeats(docs, rank="rank"), [(*row, 0, 0) for row in expected]
    )


def test_empty_input_produces_no_repeats(spark):
    assert find_repeats(make_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
