"""NumPy steps over many texts at once, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
IS_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
IS_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER_CASE = np.where(IS_UPPER, _BYTES | 0x20, _BYTES)
# Every byte beyond ASCII counts as part of a letter.
IS_LETTER = ((LOWER_CASE >= ord("a")) & (LOWER_CASE <= ord("z"))) | (_BYTES >= 0x80)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_SPAN_BYTES = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut `batches` between rows, so that each holds `max_bytes` of text and one more row at most."""
    for batch in batches:
        _, bounds = flatten_texts(batch[column])
        for start, size in zip(*find_equal_runs(bounds[:-1] // max_bytes)):
            yield batch.slice(start, size)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all `texts` end to end, and the bounds between them. Null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View the bytes of `data` between consecutive `bounds` as Arrow values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Cut `values` into consecutive lists of the given `sizes`."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where consecutive runs of these `sizes` begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Give each element of consecutive runs of these `sizes` the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of integers with these `starts` and `sizes`."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the runs in which all `columns` stay the same."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum integer `values` over consecutive runs of these `sizes`, modulo 2**64."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return np.diff(totals[sizes_to_offsets(sizes)])


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Tell which `values` occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def find_tokens(
    kinds: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of bytes of one non-zero kind in each text: their starts, ends, and count per text."""
    changes = np.ones(len(kinds) + 1, bool)
    changes[1:-1] = kinds[1:] != kinds[:-1]
    changes[bounds] = True
    edges = np.flatnonzero(changes)
    wanted = np.flatnonzero(kinds[edges[:-1]])
    starts = edges[wanted]
    return starts, edges[wanted + 1], np.diff(np.searchsorted(starts, bounds))


def sliding_windows(
    data: np.ndarray, bounds: np.ndarray, width: int, step: int = 2**16
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Visit every window of `width` bytes that lies within one text, about `step` at a time.

    Yields the offset of a stretch of `data`, its bytes, the starts of its windows, and their texts.
    """
    for offset in range(0, len(data), step):
        first, last = (
            np.searchsorted(bounds[:-1], [offset, offset + step - 1], "right") - 1
        )
        starts = np.maximum(bounds[first : last + 1] - offset, 0)
        sizes = (
            np.minimum(bounds[first + 1 : last + 2] - offset - width + 1, step) - starts
        ).clip(0)
        if sizes.any():
            yield offset, data[offset : offset + step + width - 1], concat_ranges(
                starts, sizes
            ), first + sizes_to_run_ids(sizes)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes from each position of `data` as a little-endian number, with zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, by the output function of SplitMix64."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `data` to 64 bits."""
    sizes, loads = ends - starts, uint64_windows(data)
    hashes = splitmix64(
        (loads[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * _GOLDEN_RATIO
    )
    pending = np.flatnonzero((sizes > 8) & (sizes <= _MAX_SHORT_SPAN_BYTES))
    done = 8
    while len(pending):
        left = sizes[pending] - done
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ (loads[starts[pending] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        pending, done = pending[left > 8], done + 8
    for span in np.flatnonzero(sizes > _MAX_SHORT_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_ngrams(
    tokens: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every `n` consecutive hashed `tokens` of texts with these `counts`; also count them per text."""
    total = max(len(tokens) - n + 1, 0)
    grams = tokens[:total].copy()
    for place in range(1, n):
        grams *= _GOLDEN_RATIO
        grams += tokens[place : place + total]
    sizes = (counts - n + 1).clip(0)
    return splitmix64(grams[concat_ranges(sizes_to_offsets(counts)[:-1], sizes)]), sizes
