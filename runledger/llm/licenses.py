"""Detection of license texts and notices in documents, tolerant of reflowing and minor edits.

Winnowing (Schleimer et al., 2003) reduces each template to a few word-trigram fingerprints, which are
stored in an inverted index. Where enough of them occur in a document at consistent relative offsets,
the candidate is verified by a banded local alignment of the template against the document's words.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runledger.llm.arrays import (
    IS_DIGIT,
    IS_LETTER,
    LOWER_CASE,
    sizes_to_offsets,
    find_equal_runs,
    find_tokens,
    flatten_texts,
    hash_ngrams,
    hash_spans,
    isin_sorted,
    split_batches,
)
from runledger.llm.corpus import repartition_if_small, valid_text
from runledger.llm.license_templates import TEMPLATES, LicenseTemplate
from runledger.llm.workers import map_batches

GRAM_WORDS = 3
# Any GRAM_WORDS + WINNOW_GRAMS - 1 consecutive template words contain at least one fingerprint.
WINNOW_GRAMS = 4

_MAX_BAND = 24
_MIN_FINGERPRINT_SHARE = 0.2
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_PREFILTER_SLOTS = 2**18

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class Alignment(NamedTuple):
    """A local alignment's `score` and the (template index, document index) `pairs` of its matching words."""

    score: int
    pairs: list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return `doc_id` and all license `matches` in each document's full text, ordered by position.

    A match has its template's `license` and `form`, its `coverage` (the fraction of template words
    matched), and the character span [`start`, `end`). Matching ignores case, line breaks and punctuation.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then template
    order. Each row is scanned independently and without a shuffle, so duplicate rows and null ids are
    preserved. A null or empty text has no matches.
    """
    index = TemplateIndex(templates, min_coverage)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": index.scan(batch["text"])},
                _SCAN_SCHEMA,
            )

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), valid_text())
    )
    return map_batches(texts, scan_batches, from_arrow_schema(_SCAN_SCHEMA))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window of size `window`."""
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def align(
    template: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Run banded Smith-Waterman alignment, keeping template word i within `band` of word `diagonal` + i."""
    # Each cell stores its score and its matched pairs, as a linked list of (i, j, previous node).
    best_cell = empty_cell = (0, None)
    prev_row = [empty_cell] * (2 * band + 2)
    for i, template_word in enumerate(template):
        band_start = diagonal + i - band
        row = [empty_cell] * (2 * band + 2)
        for col in range(
            max(-band_start, 0), min(2 * band + 1, len(words) - band_start)
        ):
            score, path = prev_row[col]
            if words[band_start + col] == template_word:
                score = score + _MATCH
                path = (i, band_start + col, path)
            else:
                score += _MISMATCH
            for neighbour in (prev_row[col + 1], row[col - 1]):
                if neighbour[0] + _GAP > score:
                    score, path = neighbour[0] + _GAP, neighbour[1]
            if score > 0:
                row[col] = score, path
            if score > best_cell[0]:
                best_cell = score, path
        prev_row = row
    (score, path), pairs = best_cell, []
    while path:
        i, j, path = path
        pairs.append((i, j))
    return Alignment(score, pairs[::-1])


class TemplateIndex:
    """Inverted index of template fingerprints. It is serialized with each task and does not grow with the corpus."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = [_hash_words(template.text) for template in templates]
        self._key_words = [
            set(_hash_words(template.key_words)) for template in templates
        ]
        self._postings = defaultdict(list)
        self._fingerprint_counts = []
        for template_id, words in enumerate(self._words):
            if len(words) < GRAM_WORDS:
                raise ValueError(
                    f"A template of {templates[template_id].license} has fewer than {GRAM_WORDS} words"
                )
            ngrams, _ = hash_ngrams(
                np.array(words, np.uint64), np.array([len(words)]), GRAM_WORDS
            )
            # Use a smaller window for short notices, which have too few n-grams to discard any.
            positions = winnow(ngrams, min(WINNOW_GRAMS, 1 + len(ngrams) // 8)).tolist()
            self._fingerprint_counts.append(len(positions))
            for position in positions:
                self._postings[int(ngrams[position])].append((template_id, position))
        self._fingerprints = np.array(sorted(self._postings), np.uint64)
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self._sieve[self._fingerprints % _PREFILTER_SLOTS] = True

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text."""
        data, offsets = flatten_texts(texts)
        words, starts, ends, word_counts = _tokenize_words(data, offsets)
        ngrams, ngram_counts = hash_ngrams(words, word_counts, GRAM_WORDS)
        hits = np.flatnonzero(
            self._sieve.take(ngrams.view(np.int64) & (_PREFILTER_SLOTS - 1))
        )
        hits = hits[isin_sorted(ngrams[hits], self._fingerprints)]
        ngram_offsets = sizes_to_offsets(ngram_counts)
        word_offsets = sizes_to_offsets(word_counts)
        rows = np.searchsorted(ngram_offsets, hits, "right") - 1

        matches = [[] for _ in range(len(texts))]
        for first_hit, num_hits in zip(*find_equal_runs(rows)):
            row = rows[first_hit]
            doc_hits = hits[first_hit : first_hit + num_hits]
            doc_slice = slice(word_offsets[row], word_offsets[row + 1])
            candidates = self._candidates(
                ngrams[doc_hits].tolist(), (doc_hits - ngram_offsets[row]).tolist()
            )
            continuation_positions = np.flatnonzero(
                data[offsets[row] : offsets[row + 1]] >> 6 == 0b10
            )
            for first_word, last_word, template_id, coverage in self._matches(
                words[doc_slice], candidates
            ):
                byte_span = (
                    np.array(
                        [starts[doc_slice][first_word], ends[doc_slice][last_word]]
                    )
                    - offsets[row]
                )
                start, end = (
                    byte_span - np.searchsorted(continuation_positions, byte_span)
                ).tolist()
                name, form = self._templates[template_id][:2]
                matches[row].append(
                    {
                        "license": name,
                        "form": form,
                        "coverage": coverage,
                        "start": start,
                        "end": end,
                    }
                )
        return matches

    def _band(self, template_id: int) -> int:
        return min(_MAX_BAND, len(self._words[template_id]) // 4)

    def _candidates(
        self, fingerprints: list[int], positions: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the (template id, diagonal) pairs with enough fingerprint votes, one per band."""
        votes_by_template = defaultdict(list)
        for fingerprint, position in zip(fingerprints, positions):
            for template_id, template_position in self._postings[fingerprint]:
                votes_by_template[template_id].append(position - template_position)
        for template_id, votes in votes_by_template.items():
            band = self._band(template_id)
            min_votes = _MIN_FINGERPRINT_SHARE * self._fingerprint_counts[template_id]
            if len(votes) < min_votes:
                continue
            diagonals, counts = np.unique(votes, return_counts=True)
            prefix_sums = sizes_to_offsets(counts)
            covered = set()
            band_votes = np.diff(
                prefix_sums[
                    np.searchsorted(diagonals, [diagonals - band, diagonals + band + 1])
                ],
                axis=0,
            )[0]
            for diagonal in diagonals[band_votes >= min_votes][
                np.argsort(-counts[band_votes >= min_votes], kind="stable")
            ].tolist():
                if diagonal not in covered:
                    covered.update(range(diagonal - band, diagonal + band + 1))
                    yield template_id, diagonal

    def _matches(
        self, words: np.ndarray, candidates: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int, int, float]]:
        """Align candidates and resolve overlaps; return (first word, last word, template id, coverage) per match."""
        alignments = []
        for template_id, diagonal in candidates:
            template, band = self._words[template_id], self._band(template_id)
            offset = max(diagonal - band, 0)
            window_words = words[offset : diagonal + len(template) + band].tolist()
            score, pairs = align(template, window_words, diagonal - offset, band)
            coverage = len(pairs) / len(template)
            if coverage >= self._min_coverage and self._key_words[template_id] <= {
                template[i] for i, _ in pairs
            }:
                alignments.append(
                    (
                        -score,
                        -coverage,
                        template_id,
                        offset + pairs[0][1],
                        offset + pairs[-1][1],
                    )
                )
        covered, matches = np.zeros(len(words), bool), []
        for _, negative_coverage, template_id, first_word, last_word in sorted(
            alignments
        ):
            if covered[first_word : last_word + 1].mean() < 0.5:
                covered[first_word : last_word + 1] = True
                matches.append((first_word, last_word, template_id, -negative_coverage))
        return sorted(matches)


def _tokenize_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the hashes, start offsets and end offsets of alphanumeric tokens, and the token count per text."""
    is_word_byte = (IS_LETTER | IS_DIGIT).take(data)
    # Treat characters with these UTF-8 lead bytes (symbols, quotation marks, dashes and spaces) as separators.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.add.outer(np.flatnonzero(data == lead_byte), np.arange(num_bytes))
        ] = False
    starts, ends, counts = find_tokens(is_word_byte, offsets)
    return hash_spans(LOWER_CASE.take(data), starts, ends), starts, ends, counts


def _hash_words(text: str) -> list[int]:
    return _tokenize_words(*flatten_texts(pa.array([text])))[0].tolist()
