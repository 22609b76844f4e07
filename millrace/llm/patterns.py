"""Build sequence packing plans from a histogram of chunk lengths.

All patterns that fill a sequence exactly with up to three chunks are enumerated, and non-negative least squares finds
how often to repeat each one to match the histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The counts are rounded, and the remaining chunks are packed by best fit. The cost depends
only on the capacity, not on the number of chunks.
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 60
DESCENT_STEPS = 150


class Pack(NamedTuple):
    """A combination of chunk lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def enumerate_exact_patterns(capacity: int) -> np.ndarray:
    """Return one row per sorted triple of lengths that sums to ``capacity``, where 0 marks an empty slot."""
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack([shortest, middle, capacity - shortest - middle])
    return patterns[patterns[:, 1] <= patterns[:, 2]]


def _compute_residual(
    histogram: np.ndarray, patterns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the number of unpacked chunks of each length, negative where the patterns use too many."""
    residual = histogram - np.bincount(
        patterns.ravel(), np.repeat(counts, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _run_projected_gradient(
    histogram: np.ndarray, patterns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum. Row sums of the Gram matrix bound the step sizes."""
    gram_row_sums = -_compute_residual(
        np.zeros(len(histogram)), patterns, np.ones(len(patterns))
    )[patterns].sum(axis=1)
    lookahead = counts
    for step in range(DESCENT_STEPS):
        updated = np.maximum(
            lookahead
            + _compute_residual(histogram, patterns, lookahead)[patterns]
            @ np.ones(3)
            / gram_row_sums,
            0,
        )
        counts, lookahead = updated, updated + step / (step + 3) * (updated - counts)
    return counts


def fit_pattern_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their repeat counts, fitted to the histogram by non-negative least squares.

    This is a working-set method, starting from the one- and two-chunk patterns. Each pass solves for the active
    patterns, drops those with a zero count, and adds those with the steepest gradient, using each length in at most
    one new pattern. This keeps the solution sparse, which rounding requires.
    """
    all_patterns = enumerate_exact_patterns(len(histogram) - 1)
    active = np.flatnonzero(all_patterns[:, 0] == 0)
    counts = _run_projected_gradient(
        histogram, all_patterns[active], np.zeros(len(active))
    )
    for _ in range(PRICING_PASSES):
        active = active[counts > 0]
        counts = counts[counts > 0]
        gains = _compute_residual(histogram, all_patterns[active], counts)[
            all_patterns
        ] @ np.ones(3)
        gains[active] = 0
        candidates = np.flatnonzero(gains > 0.05)
        added = []
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        used_lengths = set()
        for candidate, pattern in zip(
            candidates.tolist(), all_patterns[candidates].tolist()
        ):
            if used_lengths.isdisjoint(pattern):
                added.append(candidate)
                used_lengths.update(filter(None, pattern))
        if not added:
            break
        active = np.append(active, added)
        counts = _run_projected_gradient(
            histogram, all_patterns[active], np.append(counts, np.zeros(len(added)))
        )
    return all_patterns[active], counts


def pack_best_fit(histogram: np.ndarray, capacity: int) -> list[Pack]:
    """Pack by best-fit decreasing, processing equal-length chunks and identically filled sequences in bulk."""
    packs_by_free_space: dict[int, list[Pack]] = defaultdict(
        list, {capacity: [Pack((), int(histogram.sum()) + 1)]}
    )
    free_spaces = [capacity]

    def add_pack(pack: Pack, free_space: int) -> None:
        if not packs_by_free_space[free_space]:
            bisect.insort(free_spaces, free_space)
        packs_by_free_space[free_space].append(pack)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[bisect.bisect_left(free_spaces, length)]
            pack = packs_by_free_space[free_space].pop()
            if not packs_by_free_space[free_space]:
                free_spaces.remove(free_space)
            per_sequence = min(free_space // length, remaining)
            n_filled = min(pack.sequences, remaining // per_sequence)
            add_pack(
                Pack(pack.lengths + (length,) * per_sequence, n_filled),
                free_space - per_sequence * length,
            )
            if n_filled < pack.sequences:
                add_pack(Pack(pack.lengths, pack.sequences - n_filled), free_space)
            remaining -= n_filled * per_sequence
    return [
        pack for packs in packs_by_free_space.values() for pack in packs if pack.lengths
    ]


def _build_packs(
    histogram: np.ndarray, patterns: np.ndarray, counts: np.ndarray
) -> list[Pack]:
    """Apply each pattern up to its count, limited by the available chunks, then pack the remainder by best fit."""
    remaining, packs = histogram.astype(np.int64), []
    for index in np.lexsort((-counts, -patterns[:, 2])).tolist():
        required = Counter(filter(None, patterns[index, ::-1].tolist()))
        count = min(
            int(counts[index]),
            *(
                int(remaining[length]) // per_sequence
                for length, per_sequence in required.items()
            )
        )
        if count > 0:
            packs.append(Pack(tuple(required.elements()), count))
            np.subtract.at(remaining, list(required.elements()), count)
    return packs + pack_best_fit(remaining, len(histogram) - 1)


def plan_packs(histogram: np.ndarray) -> list[Pack]:
    """Return packs that hold exactly ``histogram[n]`` chunks of each length n, from 1 to the capacity.

    The pattern counts are rounded three ways (nearest, floor, and floor minus one), and the plan with the fewest
    sequences is returned. In a small corpus, where most counts are fractional, rounding up consumes short chunks that
    are needed to pair with long ones.
    """
    patterns, counts = fit_pattern_counts(histogram)
    plans = (
        _build_packs(histogram, patterns, np.floor(counts + offset))
        for offset in (0.5, 0, -1)
    )
    return min(plans, key=lambda packs: sum(pack.sequences for pack in packs))
