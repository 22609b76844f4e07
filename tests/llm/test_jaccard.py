"""Tests for the Jaccard join against a brute-force all-pairs comparison on synthetic texts."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm import set_join
from millrace.llm.jaccard import jaccard_classes, jaccard_join, deduplicate_by_jaccard
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    find_connected_components,
    generate_text,
    generate_words,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows


def _make_corpus() -> list[tuple]:
    """Build a corpus with incrementally edited texts, many near-duplicates, a shared passage and edge cases."""
    rng, texts = random.Random(7), []
    for length in [2, 3, 5, 6, 8, 10, 12, 15, 20, 30, 45, 70, 120, 300] * 2:
        variants = [generate_words(rng, length, rng.choice([4, 30, 10**6]))]
        for _ in range(9):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 25)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 1)] = generate_words(
                    rng, rng.randint(0, 2), 30
                )
            variants.append(words)
        texts += variants
    base_words = generate_words(rng, 80)
    passage = generate_words(rng, 60)
    texts += [
        [f"x{i}" if rng.random() < 0.025 else word for word in base_words]
        for i in range(120)
    ]
    texts += [passage + generate_words(rng, rng.randint(2, 30)) for _ in range(60)]
    rng.shuffle(texts)
    long_text = generate_text(1, 60_000)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, None),
        (-5, "ÉA b"),
        (-6, "Éa\vB"),
        (-7, "éa b"),
        (-5, "ÉA b"),
    ]
    return [
        *enumerate(map(" ".join, texts)),
        *edge_cases,
        (None, "ÉA b"),
        (-6, "other"),
        (900, long_text),
        (901, f"{long_text} end"),
    ]


def _build_shingle_sets_and_edges(
    rows: list[tuple], ngram: int, threshold: Fraction
) -> tuple[list[set], list[tuple]]:
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + ngram])
            for start in range(max(len(words) - ngram + 1, bool(words)))
        }

    def is_similar(left, right):
        return (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        )

    sets = [build_shingles(text) for _, text in rows]
    indices_with_id = [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None]
    return sets, [
        (i, j)
        for i, j in itertools.combinations(indices_with_id, 2)
        if is_similar(sets[i], sets[j])
    ]


def _brute_force_clusters(
    rows: list[tuple], ngram: int, threshold: Fraction
) -> list[tuple]:
    sets, edges = _build_shingle_sets_and_edges(rows, ngram, threshold)
    components = find_connected_components(range(len(rows)), edges)
    return [
        (rows[i][0], len(sets[i]), min(rows[j][0] for j in members))
        for i, members in components.items()
    ]


@pytest.mark.parametrize(
    "ngram, threshold, boundary", [(4, "0.85", None), (5, "0.8", 40), (2, "0.5", 9)]
)
def test_clusters_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, ngram, threshold, boundary
):
    monkeypatch.setattr(set_join, "TILE_ROWS", 7)
    rows = _make_corpus()
    actual = jaccard_classes(
        make_df(spark, rows, DOCUMENT_SCHEMA), ngram, float(threshold), boundary
    )
    assert_same_rows(actual, _brute_force_clusters(rows, ngram, Fraction(threshold)))


def test_join_finds_all_pairs_without_expanding_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(set_join, "TILE_ROWS", 7)
    rows = _make_corpus()
    sets, edges = _build_shingle_sets_and_edges(rows, 3, Fraction("0.7"))
    similarities = {
        (i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in edges
    }
    duplicate_groups = find_connected_components(
        range(len(rows)), (edge for edge in edges if similarities[edge] == 1)
    )
    group_ids = {
        i: min(rows[j][0] for j in group) for i, group in duplicate_groups.items()
    }
    group_edges = [
        edge for edge in edges if all(i == min(duplicate_groups[i]) for i in edge)
    ]
    degrees = Counter(itertools.chain(*edges))

    pairs, members = jaccard_join(
        make_df(spark, rows, DOCUMENT_SCHEMA), 3, 0.7, boundary=20
    )
    assert_same_rows(
        pairs,
        [
            (*sorted(group_ids[i] for i in edge), similarities[edge])
            for edge in group_edges
        ],
    )
    assert_same_rows(
        members,
        [(doc_id, group_ids[i], degrees[i]) for i, (doc_id, _) in enumerate(rows)],
    )


def test_large_groups_near_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    rng = random.Random(1)
    pair_counts = []
    verify = set_join._links
    monkeypatch.setattr(set_join, "_links", count_and_verify)
    short_doc = generate_words(rng, 150)
    long_doc = generate_words(rng, 400)
    texts = []
    for _ in range(400):
        edit_positions = set(rng.sample(range(4, 146, 4), 3))
        texts.append(
            " ".join(
                f"x{rng.random()}" if pos in edit_positions else word
                for pos, word in enumerate(short_doc)
            )
        )
    for variant in (long_doc, long_doc[:360] + generate_words(rng, 40)):
        texts += [" ".join([*variant, f"x{rng.random()}"]) for _ in range(300)]
    clusters = jaccard_classes(
        make_df(spark, enumerate(texts), DOCUMENT_SCHEMA), 4, 0.85
    )
    assert (
        clusters.where("doc_id >= 400").select("component_id").distinct().count() == 2
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_size_boundary_separates_sets_of_frequent_elements_from_large_sets(spark):
    rng = random.Random(1)
    small_sets = [rng.sample(range(25), 6) for _ in range(2000)]
    large_sets = [
        list(range(1000 * (i // 2 + 1), 1000 * (i // 2 + 1) + 300 + i % 2))
        for i in range(20)
    ]
    sets = make_df(
        spark, enumerate(small_sets + large_sets), "set_id long, elements array<long>"
    )
    assert (
        set_join.choose_size_boundary(
            set_join.build_prefixes(sets, Fraction("0.8"), storage.stage)
        )
        == 6
    )


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (1, text),
        (1, other_text),
        (3, None),
        (3, None),
        (4, ""),
        (None, text),
        (5, "alone"),
    ]
    docs = make_df(
        spark,
        [*expected, (1, text), (2, f"{text} more"), (6, other_text.upper())],
        DOCUMENT_SCHEMA,
    )
    conflicting_columns = ["row", "variant", "wins", "high", "computed"]
    result = deduplicate_by_jaccard(
        docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("own")))
    )
    assert result.columns == ["doc_id", "text", *conflicting_columns]
    assert_same_rows(
        result, [(*row, *["own"] * len(conflicting_columns)) for row in expected]
    )


def test_empty_input_produces_no_clusters_or_pairs(spark):
    assert jaccard_classes(make_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
    assert [df.count() for df in jaccard_join(make_df(spark, [], DOCUMENT_SCHEMA))] == [
        0,
        0,
    ]
