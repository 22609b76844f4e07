"""A small convolutional network that classifies byte windows.

It consists of a byte embedding, convolution filters of several widths, global max pooling and a softmax output layer
(Kim, "Convolutional neural networks for sentence classification", 2014).
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.texts import Texts, enumerate_groups

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
INFERENCE_BATCH_SIZE = 1024
TRAIN_BATCH_SIZE = 128


def split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return windows covering every byte of the texts, with each window's text index and count of newly covered bytes.

    A text's last window overlaps the previous one as needed to be full. Only texts shorter than one window are padded,
    using spaces.
    """
    text_indices, window_indices = enumerate_groups(
        -(-np.diff(texts.bounds) // WINDOW_BYTES)
    )
    text_starts = texts.bounds[text_indices]
    text_ends = texts.bounds[text_indices + 1]
    aligned_starts = text_starts + window_indices * WINDOW_BYTES
    window_starts = np.maximum(
        text_starts, np.minimum(aligned_starts, text_ends - WINDOW_BYTES)
    )
    padded = np.concatenate([texts.data, np.zeros(WINDOW_BYTES, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[
        window_starts
    ]
    windows[np.arange(WINDOW_BYTES) >= (text_ends - window_starts)[:, None]] = ord(" ")
    return windows, text_indices, np.minimum(text_ends - aligned_starts, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    """One weight matrix per filter width. Each row holds one filter's weights, ordered by byte position."""
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        def init_weights(n_rows: int, n_cols: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (n_rows, n_cols)).astype(np.float32)

        sizes = [width * EMBEDDING_SIZE for width in FILTER_WIDTHS]
        n_features = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
        return cls(
            embeddings=init_weights(EMBEDDING_SIZE, 256, EMBEDDING_SIZE),
            filters=[init_weights(FILTERS_PER_WIDTH, size, size) for size in sizes],
            filter_biases=np.zeros(n_features, np.float32),
            class_weights=init_weights(n_features, n_classes, n_features),
            class_biases=np.zeros(n_classes, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            *self.filters,
            self.filter_biases,
            self.class_weights,
            self.class_biases,
        ]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, with shape (position, filter, window)."""
        embedded = np.ascontiguousarray(
            self.embeddings.take(windows.T, axis=1).transpose(1, 0, 2)
        )
        # In position-major layout, each receptive field is a contiguous block of rows.
        stacked = embedded.reshape(-1, len(windows))
        unfold = np.lib.stride_tricks.sliding_window_view
        return [
            bank @ unfold(stacked, (bank.shape[1], len(windows)))[::EMBEDDING_SIZE, 0]
            for bank in self.filters
        ]

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.concatenate(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        ).T
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities, one row per window."""
        probs = np.empty((len(windows), len(self.class_biases)), np.float32)
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch = slice(start, start + INFERENCE_BATCH_SIZE)
            probs[batch] = self._classify(self._responses(windows[batch]))[1]
        return probs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the `parameters`."""
        feature_maps = self._responses(windows)
        rows = np.arange(len(windows))
        features, d_logits = self._classify(feature_maps)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_features = (d_logits @ self.class_weights.T) * (features > 0)
        d_embeddings = np.zeros_like(self.embeddings)
        d_filters = []
        for bank, feature_map, d_pool in zip(
            self.filters, feature_maps, np.split(d_features.T, len(self.filters))
        ):
            # Max pooling backpropagates only to the bytes at each filter's argmax position.
            weights = bank.reshape(len(bank), -1, EMBEDDING_SIZE)
            byte_ids = windows[
                rows[:, None],
                feature_map.argmax(axis=0)[..., None] + np.arange(weights.shape[1]),
            ]
            inputs = self.embeddings.T[byte_ids].reshape(*d_pool.shape, -1)
            d_filters.append((d_pool[:, None] @ inputs)[:, 0])
            for dim, gradient in enumerate(d_embeddings):
                gradient += np.bincount(
                    byte_ids.ravel(),
                    (d_pool[..., None] * weights[:, None, :, dim]).ravel(),
                    256,
                )
        return [
            d_embeddings,
            *d_filters,
            d_features.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]


def train(
    windows: np.ndarray, labels: np.ndarray, steps: int, lr: float = 0.02, seed: int = 0
) -> ByteNetwork:
    """Train a network on windows and zero-based class labels, using Adam with linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(int(labels.max()) + 1, rng)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=TRAIN_BATCH_SIZE)
        # Randomly truncate some windows so the network also learns to classify very short texts.
        lengths = rng.integers(8, 4 * WINDOW_BYTES, size=(TRAIN_BATCH_SIZE, 1))
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths,
            windows[batch_indices],
            np.uint8(ord(" ")),
        )
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradients(batch, labels[batch_indices])
        for param, gradient, (first_moment, second_moment) in zip(
            network.parameters(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
