"""Word shingle sets and the global term ordering used by the similarity join.

A shingle unique to one document contributes to no overlap, and shingles that occur in exactly the
same documents always count together. Each set is therefore reduced to its size and a few **terms**: one
per such group of shared shingles, weighted by the group's size. Overlaps remain exact, barring
64-bit hash collisions. Terms are sorted by ascending document frequency, and that ordering is
split into **fragments** at fixed frequency thresholds.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import (
    IS_SPACE,
    LOWER_CASE,
    sizes_to_offsets,
    find_equal_runs,
    find_tokens,
    flatten_texts,
    hash_ngrams,
    hash_spans,
    isin_sorted,
    list_array,
    splitmix64,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
    split_batches,
)
from runledger.llm.parcels import PARCEL_SCHEMA, ShuffleRouter, concat_records
from runledger.llm.workers import map_batches

PARITY_WORDS = 16

# The maximum document frequency in each fragment except the last.
FRAGMENT_PIVOTS = (4, 64, 1024)

# A shingle is hot if it would fill about 1/64 of a shard, which corresponds to this many sampled postings.
_HOT_SAMPLES = 16
_MAX_HOT_SHINGLES = 2**19
_HOT_FREQUENCY = 2**62

_SET_SUMMARY_SCHEMA = "doc_id BIGINT, size BIGINT, digest BINARY, parity ARRAY<BIGINT>, sample ARRAY<BIGINT>"
_TERMS_SCHEMA = """
    doc_id BIGINT, commonness DOUBLE,
    terms ARRAY<STRUCT<term: BIGINT, weight: BIGINT, rest: BIGINT, fragment: BIGINT>>"""


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the size of each set.

    ASCII letters are lower-cased. A text with at least one word but fewer than `shingle_size` yields one shingle.
    """
    data, bounds = flatten_texts(texts)
    starts, ends, counts = find_tokens(~IS_SPACE.take(data), bounds)
    tokens = hash_spans(LOWER_CASE.take(data), starts, ends)
    pad_counts = np.where(counts > 0, shingle_size - counts, 0).clip(0)
    padded = np.insert(tokens, np.repeat(np.cumsum(counts), pad_counts), 0)
    shingles, sizes = hash_ngrams(padded, counts + pad_counts, shingle_size)
    bounds = sizes_to_offsets(sizes)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_idx, _ = find_equal_runs(shingles, sizes_to_run_ids(sizes))
    return shingles[distinct_idx].view(np.int64), np.diff(
        np.searchsorted(distinct_idx, bounds)
    )


def summarize_sets(
    texts: DataFrame, shingle_size: int, postings_per_shard: int
) -> DataFrame:
    """Summarize the shingle set of each (`doc_id`, `text`) as its `size`, 128-bit `digest`, `parity` and `sample`.

    Every shingle flips one bit of `parity`, so the Hamming distance between two parities is a lower bound on
    the size of the sets' symmetric difference. The sample only detects hot shingles and does not affect results.
    """
    sampling_interval = np.uint64(max(postings_per_shard // (64 * _HOT_SAMPLES), 1))
    n_bits = 64 * PARITY_WORDS

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = build_shingle_sets(batch["text"], shingle_size)
            rows = sizes_to_run_ids(sizes)
            rehashed = splitmix64(shingles)
            digests = np.stack(
                [sum_runs(shingles.view(np.uint64), sizes), sum_runs(rehashed, sizes)],
                axis=1,
            )
            flips = np.zeros(len(batch) * n_bits, np.uint8)
            np.add.at(flips, rows * n_bits + (shingles & (n_bits - 1)), np.uint8(1))
            is_sampled = (
                rehashed + splitmix64(batch["doc_id"].to_numpy())[rows]
            ) <= np.uint64(2**64 - 1) // sampling_interval
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": [digest.tobytes() for digest in digests],
                    "parity": list_array(
                        np.packbits(flips & 1).view(np.int64),
                        np.full(len(batch), PARITY_WORDS),
                    ),
                    "sample": list_array(
                        shingles[is_sampled],
                        np.bincount(rows[is_sampled], minlength=len(batch)),
                    ),
                }
            )

    return map_batches(texts, summarize, _SET_SUMMARY_SCHEMA)


def build_ordered_terms(
    texts: DataFrame, summaries: DataFrame, shingle_size: int, postings_per_shard: int
) -> DataFrame:
    """Return `doc_id` and the globally ordered `terms` of each document that shares a shingle.

    Each term has a `weight`, a `fragment` and `rest`, the total weight of that term and all later ones.
    `commonness` is the sum of the shingles' log document frequencies.

    The (shingle, document) postings are partitioned by shingle into shards of about `postings_per_shard`.
    To avoid skew, hot shingles are partitioned by document instead; each becomes its own term and sorts last.
    """
    total = summaries.agg(F.sum("size")).first()[0] or 1
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(
        max(total / postings_per_shard, min(cores, cores * total / postings_per_shard))
    )
    hot_shingles = _find_hot_shingles(summaries)
    router = ShuffleRouter.to(n_shards)
    postings = map_batches(
        texts,
        lambda batches: router.send(
            _emit_postings(shingle_size, hot_shingles, n_shards, batches)
        ),
        PARCEL_SCHEMA,
    )
    terms = router.deliver(
        postings,
        lambda parcels: router.send(
            _aggregate_postings(hot_shingles, n_shards, parcels)
        ),
        PARCEL_SCHEMA,
    )
    return router.deliver(terms, _merge_and_sort_terms, _TERMS_SCHEMA)


def _find_hot_shingles(summaries: DataFrame) -> np.ndarray:
    """Return the hottest shingles, up to `_MAX_HOT_SHINGLES`. The rest are partitioned normally, with more skew."""
    counts = (
        summaries.select(F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hottest = (
        counts.where(F.col("count") >= _HOT_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_SHINGLES)
    )
    return np.sort(hottest.toArrow()["shingle"].to_numpy())


def _emit_postings(
    shingle_size: int,
    hot_shingles: np.ndarray,
    n_shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield the (shingle, document) postings of the texts with their destination shards."""
    for batch in split_batches(batches, 2**21):
        shingles, sizes = build_shingle_sets(batch["text"], shingle_size)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        keys = shingles.view(np.uint64).copy()
        is_hot = isin_sorted(shingles, hot_shingles)
        keys[is_hot] = splitmix64(doc_ids[is_hot])
        yield keys % np.uint64(n_shards), shingles, doc_ids


def _aggregate_postings(
    hot_shingles: np.ndarray, n_shards: int, parcels: Iterable[np.ndarray]
) -> Iterator[tuple]:
    """Aggregate a shard's postings into (document, term, frequency, weight). A term is a hash of its document ids."""
    shingles, doc_ids = concat_records(parcels, 2)
    is_hot = isin_sorted(shingles, hot_shingles)
    term_doc_ids = doc_ids[is_hot]
    ones = np.ones(np.count_nonzero(is_hot), np.int64)
    yield splitmix64(term_doc_ids) % np.uint64(n_shards), term_doc_ids, shingles[
        is_hot
    ], ones * _HOT_FREQUENCY, ones

    order = np.flatnonzero(~is_hot)[np.argsort(shingles[~is_hot])]
    starts, frequencies = find_equal_runs(shingles[order])
    starts, frequencies = starts[frequencies > 1], frequencies[frequencies > 1]
    doc_ids = doc_ids[order[concat_ranges(starts, frequencies)]]
    terms, first_idx, weights = np.unique(
        sum_runs(splitmix64(doc_ids), frequencies),
        return_index=True,
        return_counts=True,
    )
    term_doc_ids = doc_ids[
        concat_ranges(sizes_to_offsets(frequencies)[first_idx], frequencies[first_idx])
    ]
    fields = (
        np.repeat(field, frequencies[first_idx])
        for field in (terms, frequencies[first_idx], weights)
    )
    yield splitmix64(term_doc_ids) % np.uint64(n_shards), term_doc_ids, *fields


def _merge_and_sort_terms(parcels: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sum the per-shard weights of each (document, term), and sort each document's terms."""
    records = concat_records(parcels, 4)
    doc_ids, terms, frequencies, weights = records[
        :, np.lexsort((records[1], records[2], records[0]))
    ]
    starts, sizes = find_equal_runs(doc_ids, terms)
    doc_ids = doc_ids[starts]
    terms = terms[starts]
    frequencies = frequencies[starts]
    weights = sum_runs(weights, sizes)
    starts, sizes = find_equal_runs(doc_ids)
    prefix_sums = sizes_to_offsets(weights)
    suffix_sums = np.repeat(prefix_sums[starts + sizes], sizes) - prefix_sums[:-1]
    fields = [
        terms,
        weights,
        suffix_sums,
        np.searchsorted(FRAGMENT_PIVOTS, frequencies),
    ]
    commonness = np.bincount(
        sizes_to_run_ids(sizes), weights * np.log(frequencies)
    ).astype(float)
    term_lists = list_array(
        pa.StructArray.from_arrays(fields, ["term", "weight", "rest", "fragment"]),
        sizes,
    )
    yield pa.record_batch(
        {"doc_id": doc_ids[starts], "commonness": commonness, "terms": term_lists}
    )
