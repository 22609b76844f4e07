"""Tests for the byte CNN's gradients and its held-out accuracy on two synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm.byte_cnn import WINDOW_BYTES, ByteNetwork, split_into_windows
from millrace.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from millrace.llm.texts import Texts
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"
# Both languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"ka": ["ka", "lo", "mi"], "ak": ["ko", "li", "ma"]}


def _text(seed: int, lang: str, num_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (_text(seed, lang), lang)
        for lang, count in (("ka", 900), ("ak", 30))
        for seed in range(count)
    ]
    edge_cases = [(None, "none"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        make_df(spark, rows + edge_cases, LABELLED_SCHEMA), sample_size=100, steps=100
    )


def test_windows_cover_every_byte_once():
    texts = [b"", b"ab", bytes(range(WINDOW_BYTES)), bytes(range(150))]
    windows, row_indices, new_byte_counts = split_into_windows(
        Texts.of(pa.array(texts))
    )
    assert (row_indices.tolist(), new_byte_counts.tolist()) == (
        [1, 2, 3, 3, 3],
        [2, 64, 64, 64, 22],
    )
    assert (
        windows[0].tobytes() == b"ab".ljust(WINDOW_BYTES)
        and windows[-1].tobytes() == texts[3][-WINDOW_BYTES:]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = ByteNetwork.untrained(3, rng).parameters()
    embeddings, *filters, filter_biases, weights, biases = (
        param.astype(float) for param in initial_params
    )
    network = ByteNetwork(embeddings, filters, filter_biases, weights, biases)
    windows = rng.integers(256, size=(5, WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(5), labels].astype(float)
        ).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        initial_loss = compute_loss()
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        param += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )
        param -= step


def test_classifies_held_out_texts_using_all_windows(spark, model):
    rows = [
        (_text(seed, lang, 1 + seed % 30), lang)
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    rows.append((f"{_text(1, 'ka', 20_000)} {_text(2, 'ak', 40_000)}", "ak"))
    predictions = identify_language(
        make_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("ak", "ka")
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert max(predictions, key=lambda row: len(row.text))[2:] == (
        "ak",
        pytest.approx(2 / 3, abs=0.03),
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    valid_row = (_text(1, "ka"), None)
    rows = [(None, "ka"), ("", "ka"), ("12 ½ …", "ka"), valid_row, valid_row]
    docs = make_df(spark, rows, LABELLED_SCHEMA).withColumn("score", F.lit(9))
    predictions = identify_language(docs.dropna(subset="lang"), model)
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)] * 3)
    assert_same_rows(filter_by_language_score(docs, model), [(*valid_row, 9)] * 2)


def test_model_without_training_examples_drops_only_texts_without_letters(spark):
    docs = make_df(spark, [("words", None), ("1", "digits")], LABELLED_SCHEMA)
    assert fit_language_model(docs.limit(0)) == (model := fit_language_model(docs))
    assert_same_rows(identify_language(docs, model).select("lang_pred"), [("und",)] * 2)
    assert_same_rows(filter_by_language_score(docs, model), [("words", None)])
