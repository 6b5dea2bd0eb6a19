"""Content-defined chunking that assigns the same key to identical byte windows.

A window's **anchor** is its minimizer, the short substring with the smallest hash (Roberts et al., 2004).
Identical windows have the same anchor at the same offset. Adjacent windows usually share an anchor and
are grouped into one **piece**, so a text has far fewer pieces than windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm.arrays import (
    find_equal_runs,
    flatten_texts,
    hash_spans,
    sizes_to_run_ids,
    sliding_windows,
    split_batches,
)
from runledger.llm.suffix_sort import common_prefix_lengths

# A piece covers `windows` windows from byte offset `start`. `lead` is the anchor's offset in the first window,
# and `key` is its hash. Periodic text is run-length encoded: one row represents `copies` consecutive equal pieces.
PIECE_SCHEMA = "doc_id BIGINT, start INT, windows INT, lead INT, copies INT, key BIGINT"


def find_pieces(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each (`doc_id`, `text`) row into pieces, so every window of `length` bytes belongs to exactly one."""
    anchor_bytes = 2 ** (max(length // 3, 1).bit_length() - 1)
    for batch in batches:
        data, offsets = flatten_texts(batch["text"])
        for block_offset, block, starts, row_ids in sliding_windows(
            data, offsets, length
        ):
            anchors = _sliding_argmin(
                _rolling_hashes(block, anchor_bytes), length - anchor_bytes + 1
            )[starts]
            run_starts, window_counts = find_equal_runs(anchors)
            starts = starts[run_starts]
            row_ids = row_ids[run_starts]
            anchors = anchors[run_starts].astype(np.int64)
            keys = hash_spans(block, anchors, anchors + anchor_bytes).view(np.int64)
            is_new_text = np.diff(row_ids, prepend=-1) > 0
            keep_indices = np.flatnonzero(
                is_new_text
                | ~_equals_previous_piece(block, starts, window_counts, keys, length)
            )
            columns = {
                "start": (block_offset + starts - offsets[row_ids])[keep_indices],
                "windows": window_counts[keep_indices],
                "lead": (anchors - starts)[keep_indices],
                "copies": np.diff(keep_indices, append=len(keys)),
            }
            int32_columns = {
                name: values.astype(np.int32) for name, values in columns.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_ids[keep_indices]),
                    **int32_columns,
                    "key": keys[keep_indices],
                }
            )


def fill_pieces(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each (`doc_id`, `text`, `pieces`) row into one row per piece, with its bytes as `content`."""
    for batch in split_batches(batches):
        data, offsets = flatten_texts(batch["text"])
        row_ids = sizes_to_run_ids(pc.list_value_length(batch["pieces"]).to_numpy())
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        contents = extract_piece_contents(
            data,
            offsets[row_ids] + pieces["start"].to_numpy(),
            pieces["windows"].to_numpy(),
            length,
        )
        yield pieces.add_column(
            0, "doc_id", batch["doc_id"].take(row_ids)
        ).append_column("content", contents)


def extract_piece_contents(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> pa.Array:
    """Copy each piece's bytes from `data`, given its start offset and window count."""
    text = data.tobytes()
    ends = starts + window_counts + length - 1
    return pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of `width` bytes by repeated doubling. `width` must be a power of two."""
    hashes, span = data.astype(np.uint32), 1
    while span < width:
        hashes = hashes[:-span] * np.uint32(0x9E3779B1) + hashes[span:] * np.uint32(
            0x85EBCA77
        )
        hashes ^= hashes >> np.uint32(15)
        span *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes."""
    minima = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)


def _equals_previous_piece(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    keys: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag pieces equal to their predecessor, comparing the first and last windows, which together cover a piece."""
    is_candidate = (
        (keys[1:] == keys[:-1])
        & (window_counts[1:] == window_counts[:-1])
        & (np.diff(starts) == window_counts[1:])
    )
    candidates = np.flatnonzero(is_candidate) + 1
    for shift in (np.zeros_like(window_counts), window_counts - 1):
        positions = starts[candidates] + shift[candidates]
        candidates = candidates[
            common_prefix_lengths(
                data, positions, positions - window_counts[candidates], length
            )
            == length
        ]
    is_repeat = np.zeros(len(keys), bool)
    is_repeat[candidates] = True
    return is_repeat
