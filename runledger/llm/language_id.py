"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its characteristic byte n-grams. All filters use the same hash
functions and are stored side by side, so that a slot holds one bit per language. The AND of an
n-gram's slots is then the bitmask of all languages that contain it. A text is assigned the language
with the highest hit rate, after correcting for each filter's false positive rate.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import (
    IS_LETTER,
    uint64_windows,
    flatten_texts,
    splitmix64,
    sliding_windows,
    split_batches,
)
from runledger.llm.corpus import repartition_if_small, valid_text
from runledger.llm.workers import map_batches
from runledger.session import materialize_to_parquet

UNDETERMINED = "und"

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_LETTERS_ONLY = np.where(IS_LETTER, np.arange(256), ord(" ")).astype(np.uint8)
_HASH_FUNCTIONS = 3
_SLOTS_PER_NGRAM = 8
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Attributes:
        languages: Language labels, in descending order of training data size.
        lengths: N-gram lengths, in bytes.
        slots: Bit `b` of `slots[p, s]` is slot `s` of the filter for language `8 * p + b`.
        false_positive_rates: The probability that each filter matches an n-gram that was never inserted.
    """

    languages: list[str]
    lengths: tuple[int, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.slots), 8))
        totals = np.zeros(len(texts))
        for ngrams, rows in _extract_ngrams(texts, self.lengths):
            first_row = rows[0]
            num_rows = rows[-1] - rows[0] + 1
            slot_indices = _hash_slots(ngrams, self.slots.shape[1])
            bin_offsets = (rows - first_row) * 256
            for plane, slots in enumerate(self.slots):
                masks = np.bitwise_and.reduce(slots.take(slot_indices))
                histogram = np.bincount(
                    bin_offsets + masks, minlength=num_rows * 256
                ).reshape(num_rows, 256)
                hits[first_row : first_row + num_rows, plane] += (
                    histogram @ _BITS_OF_BYTE
                )
            totals[first_row : first_row + num_rows] += histogram.sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / totals.clip(1)[:, None]
        )
        return (
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)
        ).clip(0, 1)


def train_language_filters(
    examples: DataFrame,
    lengths: tuple[int, ...] = (3, 5),
    min_frequency: float = 2e-6,
    min_ratio: float = 0.2,
    max_languages: int = 512,
) -> LanguageFilters:
    """Train the filters on the `text` and `lang` columns of `examples`, skipping rows that lack either.

    An n-gram (up to 7 bytes) is added to a language's filter if its relative frequency there is at least
    `min_frequency` and at least `min_ratio` times its frequency in any other language. This keeps quotations
    and mislabelled rows from saturating the filters, and caps each at 1 / `min_frequency` n-grams regardless
    of corpus size. Raises ValueError if there are more than `max_languages` languages.
    """
    labelled = repartition_if_small(
        examples.where(F.col("lang").isNotNull() & _has_letter()).select(
            "lang", valid_text()
        )
    )
    counts = materialize_to_parquet(
        map_batches(
            labelled,
            partial(_count_ngrams, lengths),
            "lang STRING, ngram BIGINT, n BIGINT",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds")
    )
    language_stats = (
        totals.orderBy(F.desc("total"), "lang").limit(max_languages + 1).collect()
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")
    max_ngrams = min(
        max((row.kinds for row in language_stats), default=1), 1 / min_frequency
    )
    num_slots = 2 ** math.ceil(math.log2(_SLOTS_PER_NGRAM * max_ngrams))

    frequency = F.col("n") / F.col("total")
    threshold = F.greatest(
        F.lit(min_frequency),
        min_ratio * F.max(frequency).over(Window.partitionBy("ngram")),
    )
    flagged = counts.join(F.broadcast(totals), "lang").withColumn(
        "typical", frequency >= threshold
    )

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(num_slots, bool)
        bits[_hash_slots(ngrams["ngram"].to_numpy(), num_slots)] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = (
        flagged.where("typical")
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang STRING, bits BINARY")
    )
    languages = [row.lang for row in language_stats] or [UNDETERMINED]
    slots = np.zeros((math.ceil(len(languages) / 8), num_slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed_bits in filters.collect():
        index, bits = languages.index(language), np.unpackbits(
            np.frombuffer(packed_bits, np.uint8)
        )
        slots[index // 8] |= bits << (index % 8)
        fp_rates[index] = bits.mean() ** _HASH_FUNCTIONS
    return LanguageFilters(languages, lengths, slots, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score`, the predicted language's corrected n-gram hit rate.

    Each row is classified independently on its full text, so duplicate rows and null ids are preserved.
    A text that is null or has no letters gets `und` and a score of 0, as does every text if the filters
    were trained on no languages. Ties go to the language with more training data.
    """

    def classify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(filters.languages)
        for batch in split_batches(batches):
            hit_rates = filters.shares(batch["text"])
            predictions = pc.if_else(
                batch["has_letter"], labels.take(hit_rates.argmax(axis=1)), UNDETERMINED
            )
            scores = pc.if_else(batch["has_letter"], hit_rates.max(axis=1), 0.0)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), valid_text())
    ).withColumn("has_letter", _has_letter())
    return map_batches(
        texts, classify_batches, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_ngrams(
    texts: pa.Array, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded n-grams and their row indices, after lowercasing and replacing non-letters with spaces."""
    data, offsets = flatten_texts(pc.utf8_lower(texts))
    padded = np.insert(_LETTERS_ONLY[data], np.repeat(offsets, 2)[1:-1], ord(" "))
    for length in lengths:
        for _, chunk, starts, rows in sliding_windows(
            padded, offsets + 2 * np.arange(len(offsets)), length
        ):
            yield (uint64_windows(chunk) & np.uint64(256**length - 1)).view(np.int64)[
                starts
            ], rows


def _hash_slots(ngrams: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute each n-gram's slot indices by double hashing, with one row per hash function."""
    start, stride = splitmix64(ngrams).view(np.uint32).reshape(-1, 2).T
    return (
        start + np.arange(_HASH_FUNCTIONS, dtype=np.uint32)[:, None] * (stride | 1)
    ) & np.uint32(num_slots - 1)


def _count_ngrams(
    lengths: tuple[int, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a task's n-grams by language, flushing partial counts when the buffer grows too large."""
    buffer, buffered_rows = [], 0
    for batch in split_batches(batches, 2**22):
        for language in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language)), lengths
            ):
                distinct, counts = pc.value_counts(ngrams).flatten()
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "ngram": distinct,
                            "n": counts,
                        }
                    )
                )
                buffered_rows += len(counts)
                if buffered_rows > _MAX_BUFFERED_COUNTS:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                        yield from buffer.pop().to_batches()
                    buffered_rows = sum(map(len, buffer))
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by(["lang", "ngram"], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
