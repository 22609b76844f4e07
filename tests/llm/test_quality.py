"""Tests for each quality model step against a direct computation, and end to end on held-out synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import quality
from millrace.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import generate_text
from tests.support.builders import make_df

LABELLED_SCHEMA = "text string, label int"


def test_text_statistics_match_manual_counts():
    stats, *empty_stats = text_statistics(pa.array(["Ab ab, 12 #\nab", None, ""]))
    ratios = dict(zip(STATISTICS, stats**2))
    assert [
        ratios[name] * 14 for name in ("letters", "capitals", "digits", "symbols")
    ] == pytest.approx([5, 1, 2, 1])
    assert [
        ratios[name] * 5 for name in ("repeated_words", "repeated_pairs")
    ] == pytest.approx([1, 0])
    assert not np.any(empty_stats)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = quality.FourierFeatures.draw(np.ones(4), 20_000, bandwidth=2.0)(points)
    assert (
        np.abs(
            features @ features.T
            - np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
        ).max()
        < 0.04
    )


def test_distributed_normal_equations_match_local_computation(spark):
    points = (
        np.random.default_rng(1).normal(size=(50, len(STATISTICS))).astype(np.float32)
    )
    feature_map = quality.FourierFeatures.draw(np.ones(len(STATISTICS)), 12, 3.0)
    labels = 1.0 * (points[:, 0] > 0)
    examples = make_df(
        spark, zip(points.tolist(), labels), "statistics array<float>, label double"
    ).repartition(3)
    gram, moments = quality.normal_equations(examples, feature_map, 0.25)
    assert np.allclose(gram, feature_map(points).T @ feature_map(points))
    assert np.allclose(moments, feature_map(points).T @ (labels - 0.25))


def test_isotonic_regression_pools_by_weight():
    assert quality.fit_isotonic(
        np.array([0, 0.9, 0.6, 0.1, 1]), np.array([1, 1, 1, 3, 1])
    ) == pytest.approx([0, 0.36, 0.36, 0.36, 1])


def test_held_out_scores_are_calibrated_probabilities(spark):
    def generate_rows(seeds):
        for seed in seeds:
            text = generate_text(seed, 30 + seed % 50)
            yield from [(text, int(seed % 5 > 0)), (text.replace(" ", "### "), 0)]

    edge_cases = [(None, 0), ("", None), ("label out of range", 7)]
    model = quality.fit_quality_model(
        quality.with_statistics(
            make_df(spark, [*generate_rows(range(400)), *edge_cases], LABELLED_SCHEMA)
        )
    )
    test_df = make_df(
        spark,
        [*generate_rows(range(400, 500)), *edge_cases, (generate_text(1, 100_000), 1)],
        LABELLED_SCHEMA,
    )
    conflicting_df = test_df.withColumns(
        {"score": F.lit("old"), "statistics": F.lit("old")}
    )
    scores = (
        quality.score_quality(quality.with_statistics(conflicting_df), model)
        .toArrow()["score"]
        .to_numpy()
    )
    assert (
        scores[:200:2].mean() == pytest.approx(0.8, abs=0.05)
        and scores[1:200:2].max() < 0.05
    )
    assert len(scores) == 204 and ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("examples, score", [([], 0.5), ([("only", 1)] * 2, 1.0)])
def test_scores_are_constant_for_empty_or_single_class_training_data(
    spark, examples, score
):
    model = quality.fit_quality_model(
        quality.with_statistics(make_df(spark, examples, LABELLED_SCHEMA))
    )
    assert (
        model.score(text_statistics(pa.array(["any text", None]))).tolist()
        == [score] * 2
    )
