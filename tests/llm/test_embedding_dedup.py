"""Tests for embedding clusters against a brute-force all-pairs comparison, and for the search's statistical assumptions."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm.binary_codes import BinaryEncoder, normalize_rows
from millrace.llm.embedding_dedup import SimilaritySearch, cosine_classes
from tests.llm.support import find_connected_components
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def _make_pairs_with_cosine(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    base, noise = (
        normalize_rows(sample)
        for sample in np.random.default_rng(1).normal(size=(2, count, 64))
    )
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.93])
def test_cosine_estimates_are_unbiased_with_predicted_stddev(cosine):
    encoder, (left, right) = BinaryEncoder(64), _make_pairs_with_cosine(cosine, 2000)
    codes, factors = encoder.encode(left)
    z_scores = (
        np.diag(encoder.estimates(codes, factors, right)) - cosine
    ) / encoder.deviations(factors, cosine)
    assert abs(z_scores.mean()) < 0.1 and 0.85 < z_scores.std() < 1.15
    assert z_scores.min() > -SimilaritySearch().confidence


@pytest.mark.parametrize("scale", [14, 15, 16, 20, 30])
def test_lsh_has_full_recall_at_threshold_for_large_label_groups(scale):
    encoder = BinaryEncoder(64)
    layout = SimilaritySearch().layout(64, scale)
    left_keys, right_keys = (
        encoder.band_keys(encoder.encode(vectors)[0], *layout)
        for vectors in _make_pairs_with_cosine(0.93, 20_000)
    )
    assert (left_keys == right_keys).any(axis=1).all()


@pytest.mark.parametrize(
    "search, scale",
    [(SimilaritySearch(miss_rate=1e-3), scale) for scale in (15, 20, 30)]
    + [(SimilaritySearch(), scale) for scale in (16, 20, 30)],
)
def test_lsh_has_high_recall_and_few_false_positives_for_large_label_groups(
    search, scale
):
    encoder = BinaryEncoder(64)
    layout = search.layout(64, scale)

    def measure_collision_rate(cosine):
        left_keys, right_keys = (
            encoder.band_keys(encoder.encode(vectors)[0], *layout)
            for vectors in _make_pairs_with_cosine(cosine, 4000)
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert measure_collision_rate(0.93) > 0.995
    assert 2 ** (scale - layout[0]) <= SimilaritySearch().tile_rows
    assert measure_collision_rate(0.0) < 1.2 * layout[1] / 2 ** layout[0] + 0.001


@pytest.mark.parametrize(
    "search",
    [SimilaritySearch(tile_rows=300), SimilaritySearch(tile_rows=8, miss_rate=1e-6)],
)
def test_edge_counts_and_clusters_match_brute_force(spark, search):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 64))[np.maximum(rng.integers(-20, 60, 500), 0)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.1, 0.4, (500, 1)
    )
    vectors[:30], labels = vectors[30:40].repeat(3, axis=0), rng.random(500) < 0.1
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    cluster_ids = {
        vec_id: min(members)
        for vec_id, members in find_connected_components(
            range(500), np.argwhere(adjacency).tolist()
        ).items()
    }
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            cluster_ids[vec_id],
            cluster_ids[vec_id] == vec_id,
        )
        for vec_id in range(500)
    ]
    rows = zip(range(500), vectors.tolist(), labels.astype(int).tolist())
    assert (search.layout(64, 9)[0] > 0) == (search.tile_rows == 8)
    assert_same_rows(
        cosine_classes(make_df(spark, rows, VECTOR_SCHEMA), search), expected
    )


def test_tile_output_is_independent_of_input_order():
    search = SimilaritySearch()
    vectors = pa.array(np.concatenate(_make_pairs_with_cosine(0.99, 5)).tolist())
    encoded = search.encode(vectors, pa.array([0] * 10))
    constant_cols = {
        name: [0] * 10 for name in ("band", "scale", "block", "left", "right")
    } | {"copies": [1] * 10}
    vector_cols = {
        "node": range(10),
        "vector": vectors,
        "code": encoded.field("code"),
        "factor": encoded.field("factor"),
    }
    for tile in (
        pa.table(constant_cols | vector_cols),
        pa.table(constant_cols | vector_cols)[::-1],
    ):
        assert search.link(tile).to_pydict() == {
            "node": [*range(10)],
            "links": [1] * 10,
            "mate": [*range(5)] * 2,
        }


def test_invalid_or_incomparable_vectors_are_singletons_and_duplicates_cluster(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (31, [1e-200, 0.0], 1),
        (30, [1e200, 0.0], 1),
        (30, [1e200, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    expected += [
        (31, 3, 30, False),
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"kept": F.lit(1), "vector": F.lit(1)}
    )
    assert_same_rows(cosine_classes(vectors_df), expected)


def test_empty_input_yields_no_clusters(spark):
    assert cosine_classes(make_df(spark, [], VECTOR_SCHEMA)).count() == 0
