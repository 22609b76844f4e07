"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from millrace.llm.texts import RollingHash, Texts, enumerate_groups, mix64

# Byte categories measured as a fraction of each text. All other bytes are counted as symbols.
BYTE_KINDS = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
}
_BYTE_TO_KIND = bytes(
    next(
        (kind for kind, members in enumerate(BYTE_KINDS.values()) if byte in members),
        len(BYTE_KINDS),
    )
    for byte in range(256)
)
STATISTICS = (
    *BYTE_KINDS,
    "symbols",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_phrases",
    "word_length",
    "line_length",
    "length",
)


def _count_repeated_ngrams(
    rolling_hash: RollingHash, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of earlier ``width``-word n-grams per text, returning the total and the maximum for any n-gram."""
    num_texts = len(bounds) - 1
    row_indices, positions = enumerate_groups(
        np.maximum(np.diff(bounds) - width + 1, 0)
    )
    starts = bounds[row_indices] + positions
    row_bits = np.uint64(num_texts.bit_length())
    keys = mix64(
        rolling_hash.digests(starts, starts + width).view(np.uint64)
    ) << row_bits | row_indices.astype(np.uint64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_rows = (unique_keys - (unique_keys >> row_bits << row_bits)).astype(np.int64)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, key_rows, counts - 1)
    return np.bincount(key_rows, counts - 1, num_texts), max_repeats


def text_statistics(text_array: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` per text, with square-root-scaled ratios and log-scaled lengths. Empty text gives all zeros."""
    texts = Texts.of(text_array)
    num_kinds = len(BYTE_KINDS) + 1
    text_sizes = np.diff(texts.bounds)
    words = texts.ascii_lower().words()
    bin_indices = np.repeat(
        np.arange(len(text_sizes)) * num_kinds, text_sizes
    ) + texts.translated(_BYTE_TO_KIND)
    kind_counts = np.bincount(
        bin_indices, minlength=len(text_sizes) * num_kinds
    ).reshape(-1, num_kinds)

    row_indices = enumerate_groups(words.counts)[0]
    word_lengths = words.ends - words.starts
    rolling_hash = RollingHash(words.digests())
    word_stats = [
        np.bincount(row_indices, word_lengths <= 3, len(text_sizes)),
        np.bincount(row_indices, word_lengths > 20, len(text_sizes)),
        *_count_repeated_ngrams(rolling_hash, words.bounds, 1),
        _count_repeated_ngrams(rolling_hash, words.bounds, 2)[0],
        _count_repeated_ngrams(rolling_hash, words.bounds, 5)[0],
    ]
    word_counts = np.maximum(words.counts, 1)
    line_counts = 1 + kind_counts[:, list(BYTE_KINDS).index("line_breaks")]
    ratios = [
        *(kind_counts.T / np.maximum(text_sizes, 1)),
        *(count / word_counts for count in word_stats),
    ]
    length_stats = [
        np.bincount(row_indices, word_lengths, len(text_sizes)) / word_counts,
        words.counts / line_counts,
        text_sizes,
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(length_stats)])
