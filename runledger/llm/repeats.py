"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A global suffix array would require shuffling many times the corpus size. Instead, suffixes are
bucketed by the anchor of their first `length` bytes, which identical strings share, and each task builds
the suffix array of its buckets by deep-shallow sorting. A suffix with a unique anchor cannot have a
match, so its text is never shuffled. Hashes only assign buckets; duplicates are found by comparing bytes.

Oversized buckets are salted. Each sub-bucket is sorted independently and forwards its distinct suffixes
to the next round, where longer keys separate them. This keeps the cost linear even for a passage that
appears in every document.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.llm.anchors import PIECE_SCHEMA, fill_pieces, find_pieces
from runledger.llm.arrays import sizes_to_offsets
from runledger.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    unique_column_name,
)
from runledger.llm.suffix_buckets import MATCH_SCHEMA, sort_buckets
from runledger.llm.workers import map_batches
from runledger.session import materialize_to_parquet

# `parts` is the number of tasks over which a piece's bucket is spread.
_PIECE_CONTENT_SCHEMA = f"{PIECE_SCHEMA}, parts INT, content BINARY"

# A bucket with more pieces than this is salted.
_PIECES_PER_BUCKET = 1024
# Each round divides the windows per piece by this factor, so they share a longer substring to use as the key.
_WIDTH_REDUCTION_FACTOR = 15


def find_repeated_spans(
    docs: DataFrame, length: int = 200, max_bucket_size: int = _PIECES_PER_BUCKET
) -> DataFrame:
    """Return `doc_id` and the `spans` of each document that has bytes to remove.

    A byte is removed if it lies in a substring of `length` bytes that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including the first. Substrings never cross document
    boundaries. Spans are the maximal runs of such bytes, as sorted half-open [`start`, `end`) intervals.
    Null text is treated as empty. Rows with a null id are ignored; for duplicate ids, the greatest text is used.
    """
    return _find_repeated_spans(
        _select_text_bytes(deduplicate_by_key(docs)), length, max_bucket_size
    )


def strip_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `spans` (see `find_repeated_spans`) and remaining bytes as `kept`."""
    texts = _select_text_bytes(deduplicate_by_key(docs))
    with_spans = texts.join(
        broadcast_if_small(_find_repeated_spans(texts, length)), "doc_id", "left"
    )
    return with_spans.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.arrow_udf(_remove_spans_as_bytes, "binary")("text", "spans").alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated spans (see `find_repeated_spans`) from `text`, dropping documents that become blank.

    A multi-byte character split by a span is removed entirely. Other columns are unchanged, as are
    documents without repeats, even if their text is null or empty.
    """
    docs, spans_col = deduplicate_by_key(docs), unique_column_name(docs, "spans")
    repeated_spans = _find_repeated_spans(_select_text_bytes(docs), length).toDF(
        "doc_id", spans_col
    )
    with_spans = docs.join(broadcast_if_small(repeated_spans), "doc_id", "left")
    has_no_repeats = F.col(spans_col).isNull()
    # Mark the UDF as nondeterministic so the filter below does not evaluate it a second time.
    remove_spans_udf = F.arrow_udf(_remove_spans_as_text, "string").asNondeterministic()
    remaining_text = remove_spans_udf(
        F.when(~has_no_repeats, F.col("text").cast("binary")), spans_col
    )
    stripped = with_spans.withColumn(
        "text", F.when(has_no_repeats, F.col("text")).otherwise(remaining_text)
    )
    return stripped.where(has_no_repeats | F.col("text").rlike(r"\S")).drop(spans_col)


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_bucket_size: int = _PIECES_PER_BUCKET
) -> DataFrame:
    if length < 1 or max_bucket_size < 2:
        raise ValueError("length must be at least 1, and bucket_pieces at least 2")
    texts = repartition_if_small(texts)
    candidates = _filter_shared_buckets(
        materialize_to_parquet(
            map_batches(texts, partial(find_pieces, length), PIECE_SCHEMA)
        ),
        max_bucket_size,
    )
    pieces_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct(*candidates.columns[1:])).alias("pieces")
    )
    pieces = map_batches(
        texts.join(materialize_to_parquet(pieces_by_doc), "doc_id"),
        partial(fill_pieces, length),
        _PIECE_CONTENT_SCHEMA,
    )

    runs, width = [], length
    while True:
        width = -(-width // _WIDTH_REDUCTION_FACTOR)
        salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
        partitioned = pieces.withColumn("bucket", F.xxhash64("key", salt)).repartition(
            "bucket"
        )
        sort = partial(sort_buckets, length, width)
        matches = materialize_to_parquet(
            map_batches(partitioned.sortWithinPartitions("bucket"), sort, MATCH_SCHEMA)
        )
        runs.append(
            matches.where(F.col("content").isNull()).select(
                "doc_id", "start", "windows"
            )
        )
        forwarded = matches.where(F.col("content").isNotNull())
        if forwarded.isEmpty():
            return materialize_to_parquet(
                _merge_spans(reduce(DataFrame.unionByName, runs), length)
            )
        pieces = _filter_shared_buckets(forwarded, max_bucket_size)


def _filter_shared_buckets(pieces: DataFrame, max_bucket_size: int) -> DataFrame:
    """Keep pieces whose key occurs more than once, and add `parts`, the number of salt values for their bucket."""
    counts = pieces.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("all")
    )
    shared = counts.where("all > 1").select(
        "key", F.ceil(F.col("rows") / max_bucket_size).cast("int").alias("parts")
    )
    return skew_join(pieces, shared, ["key"]).select(*pieces.columns, "parts")


def _merge_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge overlapping or adjacent runs of windows into spans.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    starts, ends = F.col("starts"), F.col("ends")
    bounds = runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(
            F.collect_list(F.col("start") + F.col("windows") + (length - 1))
        ).alias("ends"),
    )

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(F.get(ends, i - 1) < F.get(starts, i), F.lit(True))

    span_starts = F.filter(starts, lambda _, i: has_gap_before(i)).alias("start")
    span_ends = F.filter(ends, lambda _, i: has_gap_before(i + 1)).alias("end")
    return bounds.select("doc_id", F.arrays_zip(span_starts, span_ends).alias("spans"))


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the segments of each text that lie outside its spans."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    endpoints = (
        np.stack([field.to_numpy() for field in spans.flatten().flatten()], axis=1)
        .ravel()
        .tolist()
    )
    for text, offset, count in zip(
        texts.fill_null(b""), 2 * sizes_to_offsets(counts), 2 * counts
    ):
        content, bounds = text.as_py(), [0, *endpoints[offset : offset + count], None]
        yield [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_segments(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_segments(texts, spans)
    )
    return pa.array(decoded, pa.string())
