"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. The remaining
ties share long prefixes, on which quicksort is slow. Each tied group is sorted with a blind trie, which
stores only the depth of each branching node and the first byte of each edge.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runledger.llm.arrays import (
    uint64_windows,
    find_equal_runs,
    sizes_to_run_ids,
    concat_ranges,
)

SHALLOW_DEPTH = 24

_COMPARISON_BATCH_SIZE = 2**12

# Takes suffixes and, for each one, its group's pivot and known common prefix length.
# Returns ranks below 2**32 that order the suffixes within a group, and the common prefix length of equal ranks.
_SplitFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `suffixes` (offsets into `data`) by bucket and then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long.
    Returns the suffix array, as indices into `suffixes`, and the sizes of its runs of equal suffixes.
    """
    order = np.argsort(buckets, kind="stable")
    starts, sizes = find_equal_runs(buckets[order])
    is_run_start = np.zeros(len(order), bool)
    is_run_start[starts] = True
    prefix_lengths = np.zeros(len(order), np.int64)

    def refine_groups(split: _SplitFunction, limit: int) -> None:
        """Split groups until each has a single suffix or a common prefix of `limit` bytes."""
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(order))
        while (needs_split := (sizes > 1) & (prefix_lengths[starts] < limit)).any():
            starts = starts[needs_split]
            sizes = sizes[needs_split]
            positions = concat_ranges(starts, sizes)
            group_ids = sizes_to_run_ids(sizes)
            members = order[positions]
            pivots = suffixes[order[starts + sizes // 2]]
            ranks, depths = split(
                suffixes[members], pivots[group_ids], prefix_lengths[starts][group_ids]
            )
            keys = (group_ids << 32) + ranks
            key_order = np.argsort(keys, kind="stable")
            order[positions] = members[key_order]
            run_starts, sizes = find_equal_runs(keys[key_order])
            starts = positions[run_starts]
            is_run_start[starts], prefix_lengths[starts] = (
                True,
                depths[key_order[run_starts]],
            )

    shallow_depth = min(SHALLOW_DEPTH, depth - depth % 8)
    refine_groups(_quicksort_step(data), shallow_depth)
    refine_groups(_blind_trie_step(data, shallow_depth, depth), depth)
    return order, np.diff(np.flatnonzero(is_run_start), append=len(order))


def common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes at `left` and `right`, capped at `limit` bytes."""
    windows = sliding_window_view(data, limit)
    lengths = np.full(len(left), limit)
    pairs_to_compare = np.flatnonzero(left != right)
    for start in range(0, len(pairs_to_compare), _COMPARISON_BATCH_SIZE):
        batch = pairs_to_compare[start : start + _COMPARISON_BATCH_SIZE]
        mismatches = windows[left[batch]] != windows[right[batch]]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[batch] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, limit
        )
    return lengths


def _quicksort_step(data: np.ndarray) -> _SplitFunction:
    """Return a three-way partition step on the next 8 bytes. Only suffixes equal to the pivot advance in depth."""
    keys = uint64_windows(data).copy().byteswap(inplace=True)

    def split(
        suffixes: np.ndarray, pivots: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_keys = keys[suffixes + prefix_lengths]
        pivot_keys = keys[pivots + prefix_lengths]
        is_equal = suffix_keys == pivot_keys
        return is_equal + 2 * (suffix_keys > pivot_keys), prefix_lengths + 8 * is_equal

    return split


def _blind_trie_step(
    data: np.ndarray, shallow_depth: int, depth: int
) -> _SplitFunction:
    """Return a step that ranks suffixes by where they branch off the path to one leaf of their trie.

    A single comparison with the leaf finds a suffix's branching node, at any depth. Suffixes that branch
    at the same node with the same byte form a subtrie, which the next iteration splits. Ranks follow a
    left-to-right traversal: down the edges less than the path, then the leaf, then up the greater edges.
    """

    def split(
        suffixes: np.ndarray, leaves: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node_depths = shallow_depth + common_prefix_lengths(
            data,
            suffixes + shallow_depth,
            leaves + shallow_depth,
            depth - shallow_depth,
        )
        branch_offsets = np.minimum(node_depths, depth - 1)
        edge_bytes = data[suffixes + branch_offsets]
        visit_order = np.where(
            edge_bytes > data[leaves + branch_offsets],
            2 * depth - node_depths,
            node_depths,
        )
        return 256 * visit_order + edge_bytes, node_depths + 1

    return split
