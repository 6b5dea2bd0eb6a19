"""Document selection by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one to text of the target quality and one to the raw corpus.
A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to weight.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small
from runledger.distributed.ordered import row_number, scan_groups
from runledger.llm.arrays import (
    IS_UPPER,
    IS_DIGIT,
    IS_LETTER,
    IS_SPACE,
    find_tokens,
    flatten_texts,
    hash_ngrams,
    hash_spans,
    splitmix64,
    sizes_to_run_ids,
    split_batches,
)
from runledger.llm.corpus import deduplicate_by_key, repartition_if_small, uniform
from runledger.llm.parcels import PARCEL_SCHEMA, ShuffleRouter
from runledger.llm.workers import map_batches
from runledger.session import run_concurrently, materialize_to_parquet

_WORD, _PUNCTUATION = 1, 2
_BYTE_CLASSES = np.select(
    [IS_SPACE, IS_LETTER | IS_DIGIT], [0, _WORD], _PUNCTUATION
).astype(np.uint8)
_BUCKETS_PER_TASK = 2**15


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, buckets: int = 2**18, prior: float = 20
) -> np.ndarray:
    """Return log(target probability / raw probability) per n-gram bucket, using all `text` in both inputs.

    `prior` is a pseudocount added to each bucket's target count and to its expected count under the raw
    model, so sparse buckets stay near 0. If there is no target text, all log ratios are 0.
    """
    target_counts, raw_counts = run_concurrently(
        raw_docs.sparkSession,
        *(
            partial(_count_ngrams_by_bucket, docs, buckets)
            for docs in (target_docs, raw_docs)
        )
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior) / (expected_counts + prior))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's `doc_id` and the `log_weight` of its full text, which is 0 for null or empty text."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            log_weights = np.zeros(len(batch))
            for bucket_ids, counts in _features(batch["text"], len(log_ratios)):
                log_weights += np.bincount(
                    sizes_to_run_ids(counts), log_ratios[bucket_ids], len(batch)
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "log_weight": log_weights}
            )

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    )
    return map_batches(texts, score_batches, "doc_id BIGINT, log_weight DOUBLE")


def resample(
    docs: DataFrame,
    target_docs: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_odds: float = 100,
) -> DataFrame:
    """Return each document's `doc_id`, `log_weight`, sampling `rank`, and a `kept` flag for the top `k`.

    `k` defaults to the number of documents whose raw-to-target likelihood ratio is at most `max_odds`,
    so the number dropped roughly matches the number of low-quality documents. The noise depends only on
    `seed` and `doc_id`, and ties go to the smaller id. Rows with a null id are dropped; for duplicate
    ids, the row with the greatest text is used.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    weights = materialize_to_parquet(
        compute_importance_weights(docs, fit_log_ratios(target_docs, docs))
    )
    if k is None:
        k = weights.where(F.col("log_weight") >= -np.log(max_odds)).count()
    gumbel_noise = -F.log(-F.log(uniform(F.lit(seed), "doc_id")))
    perturbed = weights.withColumn("lateness", -(F.col("log_weight") + gumbel_noise))
    ranked = scan_groups(perturbed, [], ["lateness", "doc_id"], rank=row_number())
    return ranked.select(
        "doc_id", (F.col("rank") <= k).alias("kept"), "log_weight", "rank"
    )


def filter_resampled(
    docs: DataFrame, target_docs: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows of `docs` selected by `resample`, preserving all columns."""
    docs = deduplicate_by_key(docs)
    rejected_ids = (
        resample(docs, target_docs, k, seed).where(~F.col("kept")).select("doc_id")
    )
    return docs.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")


def filter_high_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have at least one label with a `quality` of 1."""
    high_quality_ids = labels.where(F.col("quality") == 1).select("doc_id")
    return docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text counts for token unigrams, token bigrams and shape trigrams.

    A token is a word or a run of punctuation. Its shape encodes only its type, its capitalisation and
    whether it repeats either of the previous two tokens, so it generalises to unseen words.
    """
    data, offsets = flatten_texts(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    starts, ends, token_counts = find_tokens(byte_classes, offsets)
    tokens = hash_spans(data, starts, ends)
    row_ids = sizes_to_run_ids(token_counts)
    shapes = (
        byte_classes[starts] + 4 * IS_UPPER[data[starts]] + 8 * IS_UPPER[data[ends - 1]]
    )
    for lag in (1, 2):
        is_repeat = (tokens[lag:] == tokens[:-lag]) & (row_ids[lag:] == row_ids[:-lag])
        shapes[lag:] += 16 * lag * is_repeat
    for hashes, n in ((tokens, 1), (tokens, 2), (splitmix64(shapes), 3)):
        ngrams, ngram_counts = hash_ngrams(hashes, token_counts, n)
        yield (ngrams % np.uint64(buckets)).view(np.int64), ngram_counts


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Each map task emits partial counts, and each reducer sums a range of buckets."""
    router = ShuffleRouter.to(
        max(
            -(-buckets // _BUCKETS_PER_TASK),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in split_batches(batches):
            for bucket_ids, _ in _features(batch["text"], buckets):
                totals += np.bincount(bucket_ids, minlength=buckets)
        nonzero_buckets = np.flatnonzero(totals)
        yield from router.send(
            [
                (
                    nonzero_buckets * router.parts // buckets,
                    nonzero_buckets,
                    totals[nonzero_buckets],
                )
            ]
        )

    def merge_counts(payloads: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for bucket_ids, counts in payloads:
            totals[bucket_ids] += counts
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = map_batches(
        repartition_if_small(docs.select(F.col("text").cast("binary"))),
        count_partition,
        PARCEL_SCHEMA,
    )
    bucket_counts = router.deliver(
        partial_counts, merge_counts, "bucket BIGINT, n BIGINT"
    ).toArrow()
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), buckets
    )
