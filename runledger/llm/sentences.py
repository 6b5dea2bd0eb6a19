"""Sentence splitting and word normalisation that reverses common obfuscations of toxic words."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm.arrays import (
    IS_DIGIT,
    IS_LETTER,
    IS_SPACE,
    binary_array,
    sizes_to_offsets,
    find_tokens,
    flatten_texts,
    sizes_to_run_ids,
    concat_ranges,
)
from runledger.llm.string_kernel import MAX_WORD_CHARS

_IS_ALPHANUMERIC = IS_LETTER | IS_DIGIT
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_MIN_SPACED_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """The dictionary-encoded words of a batch of texts, in order, with sentence boundaries.

    Words are lower-cased and stripped of ASCII punctuation, so `I.d.i.o.t` is one word. Three or more
    space-separated single characters are also merged into one word. A word that is too long for the
    kernel, as in a script without spaces, is split into overlapping chunks.

    Attributes:
        vocabulary: The distinct words.
        words: The vocabulary index of each word.
        starts: The index of each sentence's first word. A sentence ends with `.`, `!`, `?` or a line end.
        texts: The index of the text that each sentence belongs to.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[pa.Array]) -> Self:
        """Tokenize one or more arrays of texts, indexing the texts consecutively across arrays."""
        words, starts, rows = zip(*map(_split_sentences, texts))
        starts = np.concatenate(
            [
                idx + offset
                for idx, offset in zip(starts, sizes_to_offsets(list(map(len, words))))
            ]
        )
        rows = np.concatenate(
            [
                idx + offset
                for idx, offset in zip(rows, sizes_to_offsets(list(map(len, texts))))
            ]
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        vocabulary = encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        return cls(
            vocabulary.astype(f"U{MAX_WORD_CHARS}"),
            encoded.indices.to_numpy(),
            starts,
            rows,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each sentence."""
        return np.diff(self.starts, append=len(self.words))

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value in each sentence, given one value per vocabulary entry."""
        return np.maximum.reduceat(values[self.words], self.starts)

    def greatest_words(self, values: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each sentence's highest-valued word, given one value per vocabulary entry."""
        order = np.argsort(values, kind="stable")
        return order[self.greatest(np.argsort(order))]


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, the index of each sentence's first word, and the row index of each sentence."""
    data, bounds = flatten_texts(pc.utf8_lower(texts))
    starts, ends, counts = find_tokens(~IS_SPACE.take(data), bounds)
    is_start = np.ones(len(starts) + 1, bool)
    is_start[1:] = _IS_SENTENCE_END[data[ends - 1]]
    is_start[
        np.searchsorted(
            starts, np.concatenate([bounds, np.flatnonzero(data == ord("\n"))])
        )
    ] = True

    is_alnum = _IS_ALPHANUMERIC.take(data)
    sizes = np.add.reduceat(is_alnum, starts, dtype=np.int32)
    rows, sentence_ids, sizes = (
        arr[sizes > 0]
        for arr in (sizes_to_run_ids(counts), np.cumsum(is_start[:-1]), sizes)
    )
    word_starts = np.flatnonzero(~_continues_spaced_word(sizes, rows))
    words, source_idx = _split_long_words(
        binary_array(
            data[is_alnum], sizes_to_offsets(sizes)[np.append(word_starts, len(sizes))]
        )
    )
    sentence_starts = np.flatnonzero(
        np.diff(sentence_ids[word_starts[source_idx]], prepend=0)
    )
    return words, sentence_starts, rows[word_starts[source_idx[sentence_starts]]]


def _continues_spaced_word(sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Flag all but the first token in each run of at least `_MIN_SPACED_LETTERS` single-character tokens."""
    is_continuation = np.zeros(len(sizes), bool)
    is_continuation[1:] = (sizes[1:] == 1) & (sizes[:-1] == 1) & (rows[1:] == rows[:-1])
    run_ids = np.cumsum(~is_continuation)
    return is_continuation & (np.bincount(run_ids)[run_ids] >= _MIN_SPACED_LETTERS)


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long words into chunks with 50% overlap. Also return the source index of each output word."""
    step = MAX_WORD_CHARS // 2
    long_idx = np.flatnonzero(pc.binary_length(words).to_numpy() > MAX_WORD_CHARS)
    chunks_by_word = [
        [
            word[start : start + MAX_WORD_CHARS]
            for start in range(0, max(len(word) - step, 1), step)
        ]
        for word in words.take(long_idx).cast(pa.string()).to_pylist()
    ]
    starts = np.arange(len(words))
    counts = np.ones(len(words), np.int64)
    counts[long_idx] = [len(chunks) for chunks in chunks_by_word]
    starts[long_idx] = len(words) + sizes_to_offsets(counts[long_idx])[:-1]
    all_chunks = pa.array(
        [chunk for chunks in chunks_by_word for chunk in chunks], pa.binary()
    )
    return pa.concat_arrays([words, all_chunks]).take(
        concat_ranges(starts, counts)
    ), sizes_to_run_ids(counts)
