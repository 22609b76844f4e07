"""Vectorized word splitting and hashing for Arrow text columns."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def build_word_byte_table(separators: bytes) -> bytes:
    """Build a translation table that maps separator bytes to 0 and word bytes to 1."""
    return bytes(byte not in separators for byte in range(256))


NOT_WHITE_SPACE = build_word_byte_table(WHITE_SPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within the group, given consecutive group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive bounds."""
    return np.diff(counts_to_offsets(values)[bounds])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words(NamedTuple):
    """The words of a batch of texts, stored as ordered spans over a single byte array."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Word offsets: text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(windows[starts] & _BYTE_MASKS[np.minimum(ends - starts, 8)])

        digests = hash_blocks(self.starts, self.ends)
        lengths = self.ends - self.starts
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, block_idx = enumerate_groups((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * (block_idx + 1)
        np.add.at(
            digests,
            word_idx,
            mix64(
                hash_blocks(self.starts[word_idx] + offsets, self.ends[word_idx])
                + offsets.astype(np.uint64)
            ),
        )
        return mix64(digests + lengths.astype(np.uint64))


class RollingHash:
    """Polynomial rolling hash that computes a 64-bit digest of any span of words in constant time."""

    def __init__(self, word_digests: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_digests) + 1, base, np.uint64))

        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_digests * powers(_BASE)[:-1])]
        )
        self._shifts = powers(pow(_BASE, -1, 1 << 64))

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        ).view(np.int64)


class Texts(NamedTuple):
    """A batch of texts stored in a single UTF-8 byte array."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def ascii_lower(self) -> "Texts":
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
        """Split the texts into words, defined as maximal runs of bytes marked in ``word_bytes``."""
        in_word = self.translated(word_bytes).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def without(
        self, row: int, words: Words, spans: Sequence[tuple[int, int]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Remove sorted, disjoint word spans from a text, returning the result and the removed code point spans.

        Each span is removed along with one adjacent separator: the one with fewer line breaks, to avoid merging
        lines, or the inner one if the span is at the start or end of the text.
        """
        text = self.text(row)
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        starts = words.starts[word_slice] - self.bounds[row]
        ends = words.ends[word_slice] - self.bounds[row]
        byte_offsets = [0]
        for start_word, end_word in spans:
            start, end = starts[start_word], ends[end_word - 1]
            gap_start = ends[start_word - 1] if start_word else start
            gap_end = starts[end_word] if end_word < len(starts) else end
            more_newlines_after = start_word and text.count(
                b"\n", end, gap_end
            ) > text.count(b"\n", gap_start, start)
            byte_offsets += (
                (gap_start, end)
                if more_newlines_after or end_word == len(starts)
                else (start, gap_end)
            )
        parts = [
            text[start:end].decode(errors="replace")
            for start, end in zip(byte_offsets, [*byte_offsets[1:], len(text)])
        ]
        char_offsets = np.cumsum([len(part) for part in parts]).tolist()
        return "".join(parts[::2]), list(zip(char_offsets[::2], char_offsets[1::2]))


def iter_slices(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices of about ``target_bytes`` each, keeping every text intact."""
    slice_ids = (Texts.of(column).bounds[:-1] + np.arange(len(column))) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])
