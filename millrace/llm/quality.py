"""Quality scores from kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007). This reduces the fit to a fixed-size linear system summed across partitions, so all labelled rows are
used regardless of dataset size. Isotonic regression then calibrates the ridge scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm.kernels import with_kernel_columns
from millrace.llm.text_statistics import STATISTICS, text_statistics
from millrace.llm.texts import list_array

CALIBRATION_STEPS = 200
# Lower bound on the standard deviation, so that standardisation doesn't amplify near-constant statistics.
MIN_SCALE = 0.05


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, count: int, bandwidth: float, seed: int = 0
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(stddevs), count)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    """Ascending ridge scores that map to `probabilities`. Scores in between are interpolated."""
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column computed over the full ``text``. It is the only input to the quality score."""

    def compute_statistics(texts: pa.Array) -> dict:
        return {"statistics": _to_list_array(text_statistics(texts).astype(np.float32))}

    return with_kernel_columns(
        docs, compute_statistics, "statistics array<float>", "text"
    )


def fit_quality_model(
    examples: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit the model on every row's ``statistics`` and ``label`` (1 for good, 0 for bad).

    Rows with a null or any other label are ignored. With no valid examples, every score is 0.5.
    """
    with storage.scratch(examples.sparkSession) as stage:
        examples = stage(
            examples.select("statistics", F.col("label").cast("double")).where(
                "label IN (0, 1)"
            )
        )
        stddevs = [
            F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
        ]
        label_mean, *stddevs = examples.agg(
            F.avg("label"),
            *(F.greatest(stddev, F.lit(MIN_SCALE)) for stddev in stddevs)
        ).first()
        features = FourierFeatures.draw(np.array(stddevs), feature_count, bandwidth)
        if label_mean is None:
            return QualityModel(
                features, np.zeros(feature_count), np.zeros(1), np.full(1, 0.5)
            )
        gram, moments = normal_equations(examples, features, label_mean)
        # Avoid LU factorisation: it deadlocks in some OpenBLAS builds once the process has forked, as PySpark's has.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
        weights = inverse @ moments
        scores, positive_rates, counts = _fit_leave_one_out_calibration(
            examples, features, inverse, weights, label_mean
        )
    return QualityModel(features, weights, scores, fit_isotonic(positive_rates, counts))


def normal_equations(
    examples: DataFrame, features: FourierFeatures, label_mean: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for the feature matrix Z and the mean-centred labels y.

    Each partition computes partial sums. Spark then merges them, keyed by equation, so that only the final system is
    collected to the driver.
    """
    feature_count = len(features.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((feature_count, feature_count + 1))
        for batch in batches:
            feature_matrix = features(_to_matrix(batch["statistics"]))
            sums += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy() - label_mean]
            )
        if sums.any():
            yield pa.record_batch(
                {
                    "equation": np.arange(feature_count),
                    "terms": _to_list_array(np.triu(sums)),
                }
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, feature_count + 1)
        )
        return pa.table(
            {
                "equation": partial_sums["equation"][:1],
                "terms": _to_list_array(terms.sum(axis=0, keepdims=True)),
            }
        )

    schema = "equation long, terms array<double>"
    equations = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
    )
    system = np.array([terms for _, terms in sorted(equations.collect())])
    return system[:, :-1] + np.triu(system[:, :-1], 1).T, system[:, -1]


def _fit_leave_one_out_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    label_mean: float,
) -> np.ndarray:
    """Return ascending ridge score bins, with the positive rate and example count of each bin.

    Each example gets its leave-one-out score, which has a closed form for ridge regression, so that the calibration
    isn't optimistically biased by in-sample predictions.
    """

    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        feature_matrix = features(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        return pa.array(
            np.clip(
                (feature_matrix @ weights - leverage * (labels.to_numpy() - label_mean))
                / (1 - leverage),
                -2,
                2,
            )
        )

    scored = examples.select(
        F.arrow_udf(score_leave_one_out, "double")("statistics", "label").alias(
            "score"
        ),
        "label",
    )
    bins = scored.groupBy(
        F.round(F.col("score") * CALIBRATION_STEPS) / CALIBRATION_STEPS
    )
    return np.array(sorted(bins.agg(F.avg("label"), F.count("*")).collect())).T


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, length = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, length = (
                previous + current
                for previous, current in zip(pools.pop(), (total, weight, length))
            )
        pools.append((total, weight, length))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [length for *_, length in pools]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to rows with ``statistics``. Empty texts are also scored."""

    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_matrix(statistics)))

    return docs.withColumn("score", F.arrow_udf(score_batch, "double")("statistics"))
