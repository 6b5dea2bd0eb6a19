"""The subsequence string kernel (Lodhi et al., 2002) on words, and a support vector machine that uses it.

Two words are similar if they share subsequences, each down-weighted for every character it skips.
An inserted or deleted character therefore weakens a match but does not break it. The SVM operates in
the span of a few landmark words (the Nystrom method; Williams and Seeger, 2001).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from runledger.llm.arrays import find_equal_runs, sizes_to_run_ids, concat_ranges

MAX_WORD_CHARS = 16

_TABLE_BITS = 22
_CELLS_PER_BATCH = 2**17
_BOUNDARY_MARKER = ord(" ")
_POSITION_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32
)


@dataclass(frozen=True)
class SubsequenceKernel:
    """The normalised sum of the subsequence kernels for the given `lengths`, each at most 5.

    Words are truncated to `MAX_WORD_CHARS` characters and padded with a boundary marker at each end. Each
    subsequence is identified by a hash and weighted by `decay` raised to the number of characters it skips.
    """

    lengths: tuple[int, ...] = (3, 4)
    decay: float = 0.6

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between `words` (rows) and `landmarks` (columns)."""
        parts = [
            (keys.ravel(), np.tile(rows, len(keys)), np.outer(weights, scales).ravel())
            for rows, keys, weights, scales in self._features(landmarks)
        ]
        keys, columns, values = map(np.concatenate, zip(*parts))
        cells, cell_idx = np.unique(
            keys.astype(np.int64) * len(landmarks) + columns, return_inverse=True
        )
        (keys, columns), values = np.divmod(cells, len(landmarks)), np.bincount(
            cell_idx, values
        )
        offsets = np.zeros(2**_TABLE_BITS + 1, np.int32)
        np.cumsum(np.bincount(keys, minlength=2**_TABLE_BITS), out=offsets[1:])

        result = np.zeros((len(words), len(landmarks)))
        for rows, keys, weights, scales in self._features(words):
            subsequence, word = np.nonzero(sizes := offsets[keys + 1] - offsets[keys])
            sizes = sizes[subsequence, word]
            matches = concat_ranges(offsets[keys[subsequence, word]], sizes)
            run_ids = sizes_to_run_ids(sizes)
            products = values[matches] * (weights[subsequence] * scales[word])[run_ids]
            sums = np.bincount(
                word[run_ids] * len(landmarks) + columns[matches],
                products,
                len(rows) * len(landmarks),
            )
            result[rows] = sums.reshape(len(rows), -1)
        return result

    def weight_table(
        self, landmarks: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Precompute a weighted sum of kernels over `landmarks` as a lookup table of subsequence weights."""
        table = np.zeros(2**_TABLE_BITS, np.float32)
        for rows, keys, weights, scales in self._features(landmarks):
            np.add.at(
                table,
                keys.ravel(),
                np.outer(weights, scales * coefficients[rows])
                .astype(np.float32)
                .ravel(),
            )
        return table

    def weighted_sums(self, words: Sequence[str], table: np.ndarray) -> np.ndarray:
        """Score each word using a table from `weight_table`. The cost is independent of the number of landmarks."""
        sums = np.zeros(len(words))
        for rows, keys, weights, scales in self._features(words):
            sums[rows] = (weights @ table.take(keys)) * scales
        return sums

    def _features(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (row indices, subsequence hashes by word, weights, inverse norms) per batch of equal-length words."""
        word_array = np.asarray(words, f"U{MAX_WORD_CHARS}")
        sizes = np.strings.str_len(word_array)
        characters = word_array.view(np.uint32).reshape(-1, MAX_WORD_CHARS)
        order = np.argsort(sizes, kind="stable")
        for start, count in zip(*find_equal_runs(sizes[order])):
            size = sizes[order[start]] + 2
            positions = [
                np.array(list(combinations(range(size), n)), int).reshape(-1, n)
                for n in self.lengths
            ]
            gaps = np.concatenate(
                [pos[:, -1] - pos[:, 0] + 1 - pos.shape[1] for pos in positions]
            )
            weights = (self.decay**gaps).astype(np.float32)
            batch_size = _CELLS_PER_BATCH // max(len(gaps), 64)
            for batch_start in range(start, start + count, batch_size):
                rows = order[batch_start : min(batch_start + batch_size, start + count)]
                padded = np.full((size, len(rows)), _BOUNDARY_MARKER, np.uint32)
                padded[1:-1] = characters[rows, : size - 2].T
                keys = np.concatenate(
                    [_hash_subsequences(padded, pos) for pos in positions]
                )
                yield rows, keys, weights, 1 / np.sqrt(
                    self._with_itself(padded).clip(1e-9)
                )

    def _with_itself(self, padded: np.ndarray) -> np.ndarray:
        """Compute the unnormalised self-similarity of each word (a column of `padded`) by dynamic programming."""
        size = len(padded)
        gaps = np.subtract.outer(np.arange(size), np.arange(size)) - 1
        decay_matrix = np.tril(self.decay ** gaps.clip(0), -1).astype(np.float32)
        dp = char_matches = (padded[:, None] == padded[None, :]).astype(np.float32)
        total = np.zeros(padded.shape[1], np.float32)
        for length in range(1, max(self.lengths) + 1):
            if length > 1:
                dp = char_matches * (
                    decay_matrix
                    @ (decay_matrix @ dp.reshape(size, -1)).reshape(char_matches.shape)
                )
            if length in self.lengths:
                total += dp.sum(axis=(0, 1))
        return total


def fit_nystrom_svm(
    kernel: SubsequenceKernel,
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> tuple[np.ndarray, float]:
    """Return the landmark coefficients and bias that minimise the squared hinge loss.

    `labels` are +1 or -1, and `costs` are the per-sample loss weights.
    """
    similarities = kernel.matrix([*landmarks, *words], landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(similarities[: len(landmarks)])
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [similarities[len(landmarks) :] @ whitening, np.ones(len(words))]
    )
    weights = _minimise_squared_hinge(features * labels[:, None], costs)
    return whitening @ weights[:-1], float(weights[-1])


def _minimise_squared_hinge(signed_x: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Solve the primal by Newton's method (Chapelle, 2007), halving steps that would overshoot."""

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ (1 - signed_x @ weights).clip(0) ** 2

    weights = np.zeros(signed_x.shape[1])
    for _ in range(50):
        is_active = signed_x @ weights < 1
        weighted = signed_x[is_active].T * costs[is_active]
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + weighted @ signed_x[is_active],
                weighted.sum(axis=1),
            )
            - weights
        )
        best = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
        if loss(best) > loss(weights) * (1 - 1e-4):
            break
        weights = best
    return weights


def _hash_subsequences(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash the subsequence selected by each row of `positions`, for every word (a column of `padded`)."""
    keys = np.zeros((len(positions), padded.shape[1]), np.uint32)
    for char_idx, multiplier in zip(positions.T, _POSITION_MULTIPLIERS):
        mixed = padded * multiplier
        keys += ((mixed ^ (mixed >> np.uint32(15))) * multiplier)[char_idx]
    return keys >> np.uint32(32 - _TABLE_BITS)
