"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import byte_cnn, samples
from millrace.llm.kernels import with_kernel_columns
from millrace.llm.texts import Texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOWS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label for each of its classes. An untrained model has neither."""

    languages: tuple[str, ...] = ()
    network: byte_cnn.ByteNetwork | None = None

    def predict(self, column: pa.Array) -> dict:
        """Return ``lang_pred`` and ``score`` for each text."""
        predictions = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        windows, rows, weights = byte_cnn.split_into_windows(
            Texts.of(column).ascii_lower()
        )
        if self.network and len(windows):
            scored_rows, offsets = np.unique(rows, return_index=True)
            votes = np.add.reduceat(
                self.network.probabilities(windows) * weights[:, None], offsets
            )
            predictions[scored_rows] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[scored_rows] = votes.max(axis=1) / votes.sum(axis=1)
        return {"lang_pred": predictions, "score": scores}


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def fit_language_model(
    labelled: DataFrame, sample_size: int = 20_000, steps: int = 600
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``sample_size`` documents, balanced by language where possible.

    Each document contributes a passage of a few windows at a hash-derived offset, so the sample is about 5 MB by
    default and independent of partitioning and row order. Duplicates count once. Rows with a null language or no
    letters are ignored.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel()

    encoded = F.col("text").cast("binary")
    length = WINDOWS_PER_DOCUMENT * byte_cnn.WINDOW_BYTES
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length(encoded) - length + 1, F.lit(1))
    )
    scale_by_lang = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, count * len(counts))
        )
    )
    passages = labelled.where(_has_letter()).select(
        (samples.draw("text") * scale_by_lang[F.col("lang")]).alias("place"),
        F.substring(encoded, start, length).alias("passage"),
        "lang",
    )
    sample = samples.bottom_k_sample(passages, sample_size).collect()
    if not sample:
        return LanguageModel()
    languages, classes = np.unique([row.lang for row in sample], return_inverse=True)
    windows, rows, _ = byte_cnn.split_into_windows(
        Texts.of(pa.array([row.passage for row in sample])).ascii_lower()
    )
    return LanguageModel(
        tuple(languages.tolist()), byte_cnn.train(windows, classes[rows], steps)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability of that language over all windows of the ``text``.

    Ties go to the first language in order. Texts that are null or have no letters get ``und`` with score 0, as do
    all texts if the model is untrained. Requires no shuffle.
    """
    return with_kernel_columns(
        docs,
        model.predict,
        "lang_pred string, score double",
        F.when(_has_letter(), F.col("text")),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text is in a known language with a score of at least ``min_score``, unchanged.

    An untrained model cannot score texts, so in that case only rows with no letters are dropped.
    """
    if not model.network:
        return docs.where(_has_letter())
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
