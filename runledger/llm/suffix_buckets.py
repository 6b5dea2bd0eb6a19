"""Per-task step of substring deduplication: build suffix arrays over the task's buckets and find repeats."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from runledger.llm.anchors import PIECE_SCHEMA, extract_piece_contents
from runledger.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    flatten_texts,
    hash_spans,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
)
from runledger.llm.suffix_sort import sort_suffixes

# A row with `content` is a piece for the next round; a row with null `content` is a run of repeated windows.
MATCH_SCHEMA = f"{PIECE_SCHEMA}, content BINARY"

_PIECES_PER_SORT = 2048


def sort_buckets(
    length: int, next_width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated runs and next-round pieces as `MATCH_SCHEMA` batches. Input must be sorted by `bucket`."""
    for pieces in _rebatch_by_bucket(batches):
        suffix_array = _SuffixArray(pieces, length)
        yield suffix_array.repeated_runs()
        yield suffix_array.forwarded_pieces(next_width)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup `batches` into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _PIECES_PER_SORT):
            pieces = pa.concat_batches([*pending, batch.slice(start, _PIECES_PER_SORT)])
            last_bucket_start = find_equal_runs(pieces["bucket"].to_numpy())[0][-1]
            pending = [pieces.slice(last_bucket_start)]
            if last_bucket_start:
                yield pieces.slice(0, last_bucket_start)
    yield from pending


class _SuffixArray:
    """The windows of a batch of pieces, sorted by key, distance to the anchor, and their `length` bytes.

    Pieces are deduplicated by content. The suffixes of each distinct piece (a **kind**) are sorted once
    and weighted by its occurrence count.
    """

    def __init__(self, pieces: pa.RecordBatch, length: int):
        self._pieces = pieces.drop_columns("content")
        self._length = length
        encoded = pieces["content"].dictionary_encode()
        self._data, bounds = flatten_texts(encoded.dictionary)
        self._kind_of_piece = encoded.indices.to_numpy()
        self._kinds = self._pieces.take(
            np.unique(self._kind_of_piece, return_index=True)[1]
        )
        window_counts, anchor_offsets, keys = (
            self._kinds[name].to_numpy() for name in ("windows", "lead", "key")
        )

        # The arrays below have one element per suffix.
        self._positions = concat_ranges(bounds[:-1], window_counts)
        self._kind = sizes_to_run_ids(window_counts)
        self._within_piece = self._positions - bounds[self._kind]
        self._to_anchor = anchor_offsets[self._kind] - self._within_piece
        buckets = (
            np.unique(keys, return_inverse=True)[1][self._kind] * length
            - self._to_anchor
        )
        self._order, self._ties = sort_suffixes(
            self._data, self._positions, buckets, length
        )

    def repeated_runs(self) -> pa.RecordBatch:
        """Return the runs of repeated windows in each piece."""
        copies = self._pieces["copies"].to_numpy()
        occurrences = np.bincount(self._kind_of_piece, copies).astype(np.int64)[
            self._kind
        ]
        is_repeated = np.empty(len(self._order), bool)
        is_repeated[self._order] = np.repeat(
            sum_runs(occurrences[self._order], self._ties) > 1, self._ties
        )

        starts, sizes = _find_marked_runs(is_repeated, self._kind)
        runs_per_kind = np.bincount(self._kind[starts], minlength=len(self._kinds))
        runs_per_piece = runs_per_kind[self._kind_of_piece]
        rows = sizes_to_run_ids(runs_per_piece)
        runs = concat_ranges(
            sizes_to_offsets(runs_per_kind)[self._kind_of_piece], runs_per_piece
        )
        null_keys = pa.nulls(len(rows), pa.int64())
        null_contents = pa.nulls(len(rows), pa.binary())
        return self._findings(
            self._pieces.take(rows),
            starts[runs],
            sizes[runs] * copies[rows],
            null_keys,
            null_contents,
        )

    def forwarded_pieces(self, width: int) -> pa.RecordBatch:
        """Return the distinct windows of each salted bucket as next-round pieces of at most `width` windows.

        Pieces are split at fixed distances from the anchor. All windows between two split points share a
        core substring that covers nearly their full length, and its hash is the key for the next round.
        """
        is_representative = np.zeros(len(self._order), bool)
        is_representative[self._order[sizes_to_offsets(self._ties)[:-1]]] = True
        is_salted = self._kinds["parts"].to_numpy() > 1
        bin_ids, core_offsets = np.divmod(self._to_anchor, width)
        starts, sizes = _find_marked_runs(
            is_representative & is_salted[self._kind], self._kind, bin_ids
        )

        core_pos = self._positions[starts] + core_offsets[starts]
        keys = (
            hash_spans(self._data, core_pos, core_pos + self._length - width + 1).view(
                np.int64
            )
            ^ bin_ids[starts]
        )
        contents = extract_piece_contents(
            self._data, self._positions[starts], sizes, self._length
        )
        return self._findings(
            self._kinds.take(self._kind[starts]),
            starts,
            sizes,
            pa.array(keys),
            contents,
        )

    def _findings(
        self,
        pieces: pa.RecordBatch,
        starts: np.ndarray,
        window_counts: np.ndarray,
        keys: pa.Array,
        contents: pa.Array,
    ) -> pa.RecordBatch:
        """Build a `MATCH_SCHEMA` batch from each run's source piece, first suffix index and window count."""
        columns = {
            "start": pieces["start"].to_numpy() + self._within_piece[starts],
            "windows": window_counts,
            "lead": self._to_anchor[starts],
            "copies": np.ones_like(starts),
        }
        int32_columns = {
            name: values.astype(np.int32) for name, values in columns.items()
        }
        return pa.record_batch(
            {
                "doc_id": pieces["doc_id"],
                **int32_columns,
                "key": keys,
                "content": contents,
            }
        )


def _find_marked_runs(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the runs where `mask` is true and all `group_keys` are constant."""
    starts, sizes = find_equal_runs(mask, *group_keys)
    return starts[mask[starts]], sizes[mask[starts]]
