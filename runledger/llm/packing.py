"""Packing documents into fixed-length training sequences with balanced compute cost.

Attention is restricted to each piece of a document, so a piece of n tokens costs about `n + n**2 / c`.
Two full sequences can differ widely in cost, and a training step waits for the most expensive one. Pieces
are therefore assigned longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import split_batches
from runledger.llm.corpus import most_rows_per, valid_text
from runledger.llm.tokenizing import Encoder, read_tokenizer
from runledger.llm.workers import map_batches

PIECE_SCHEMA = """
    doc_id BIGINT, copy BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, cost DOUBLE, token_ids BINARY"""

# A corpus too small to fill this many pools uses smaller pools, to preserve parallelism.
_MIN_POOLS = 8
_PIECES_PER_BATCH = 1024
_COPIES_PER_ARRAY = 10_000
# Number of consecutive copies of a row that are assigned to the same pool.
_BUNDLE_COPIES = 4


class Piece(NamedTuple):
    """Tokens `start` to `start + length` of a document, placed at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    parity_tokens: float = 4096,
    pool_bytes: int = 24 * 2**20,
) -> DataFrame:
    """Tokenize `docs` and return one row per piece, with its position in a sequence of `capacity` tokens.

    Each text is tokenized in full and followed by `end_id`, so a null or empty text yields one token.
    `token_ids` holds a piece's ids as little-endian unsigned 32-bit integers. `parity_tokens` is the
    length at which attention costs as much as the rest of the model.

    Every row is packed, including rows with a null id; duplicates get a zero-based `copy` index. Rows are
    hash-partitioned into pools of about `pool_bytes` of text, so a large source or a heavily duplicated
    row is spread across all pools. Each task packs one pool and leaves less than one sequence of padding.
    Ties go to the smaller id. The result does not depend on how the input is partitioned.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_text())
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 1
    )
    full_pools = total_bytes / pool_bytes
    pools = math.ceil(max(full_pools, min(_MIN_POOLS * full_pools, _MIN_POOLS)))
    pack = partial(
        _pack_pool,
        Encoder(read_tokenizer(tokenizer_file)),
        capacity,
        end_id,
        parity_tokens,
        pools,
    )
    return map_batches(
        _partition_into_pools(texts, pools).sortWithinPartitions(
            "doc_id", "copy", "text"
        ),
        pack,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `token_ids` padded to `capacity`, `piece_lengths` and `cost`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
        sorted_pieces["length"].alias("piece_lengths"),
        F.sum("cost").alias("cost"),
    )


def attention_cost(
    length: int | np.ndarray, parity_tokens: float
) -> float | np.ndarray:
    """Estimate a piece's compute cost, relative to the cost of one token without attention."""
    return length + length * length / parity_tokens


def pack_sequences(
    lengths: Sequence[int], capacity: int, parity_tokens: float
) -> Iterator[Piece]:
    """Pack documents of the given `lengths` into the minimum number of sequences.

    A document is split only if it is longer than a sequence, or if no sequence has room for it. It then
    fills the sequence with the most free space, and the remainder is requeued by its length.
    """
    piece_heap = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(piece_heap)
    candidate_heap = [
        (0.0, sequence_id, 0) for sequence_id in range(-(-sum(lengths) // capacity))
    ]
    deferred_heap = []
    while piece_heap:
        negative_length, doc_index, start = heapq.heappop(piece_heap)
        length = -negative_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            used, sequence_id, cost = heapq.heappop(deferred_heap)
            heapq.heappush(candidate_heap, (cost, sequence_id, used))
        while candidate_heap and candidate_heap[0][2] + length > capacity:
            cost, sequence_id, used = heapq.heappop(candidate_heap)
            heapq.heappush(deferred_heap, (used, sequence_id, cost))
        if candidate_heap:
            cost, sequence_id, used = heapq.heappop(candidate_heap)
        else:
            used, sequence_id, cost = heapq.heappop(deferred_heap)
            free_space = capacity - used
            heapq.heappush(
                piece_heap, (free_space - length, doc_index, start + free_space)
            )
            length = free_space
        yield Piece(doc_index, start, length, sequence_id, used)
        if used + length < capacity:
            heapq.heappush(
                candidate_heap,
                (
                    cost + attention_cost(length, parity_tokens),
                    sequence_id,
                    used + length,
                ),
            )


def _partition_into_pools(texts: DataFrame, pools: int) -> DataFrame:
    """Add `copy` and `pool` columns, and repartition to one partition per pool.

    A mixture repeats a row only a few times. Up to `_BUNDLE_COPIES` copies hash to the same pool, so they can
    be numbered after repartitioning. This gives the same rows as numbering first, but shuffles the text only once.
    """

    def repartition_by_pool(rows: DataFrame) -> DataFrame:
        row_hash = F.xxhash64("doc_id", F.floor(F.col("copy") / _BUNDLE_COPIES), "text")
        return rows.withColumn(
            "pool", F.pmod(row_hash, F.lit(pools)).cast("int")
        ).repartitionById(pools, "pool")

    max_copies = most_rows_per(texts, "doc_id")
    if max_copies > _BUNDLE_COPIES:
        return repartition_by_pool(_number_duplicates(texts))
    partitioned = repartition_by_pool(texts.withColumn("copy", F.lit(0).cast("bigint")))
    if max_copies <= 1:
        return partitioned
    row_number = F.row_number().over(
        Window.partitionBy("pool", "doc_id", "text").orderBy("doc_id")
    )
    return partitioned.withColumn("copy", row_number.cast("bigint") - 1)


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Number duplicate rows from 0. They are counted map-side, so no task has to receive every copy."""
    last_copy = F.col("count") - 1
    return (
        texts.groupBy("doc_id", "text")
        .count()
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_ARRAY))),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    "first", F.least(last_copy, F.col("first") + _COPIES_PER_ARRAY - 1)
                )
            ),
        )
        .select("doc_id", "text", "copy")
    )


def _pack_pool(
    encoder: Encoder,
    capacity: int,
    end_id: int,
    parity_tokens: float,
    pools: int,
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(split_batches(rows))
    if not batches:
        return
    pool = pa.Table.from_batches(batches)
    end_token = np.array([end_id], "<u4")
    token_ids = [
        np.concatenate([tokens, end_token])
        for tokens in encoder.encode(pool["text"].chunks)
    ]
    doc_lengths = np.array([len(tokens) for tokens in token_ids])
    for pieces in batched(
        pack_sequences(doc_lengths.tolist(), capacity, parity_tokens), _PIECES_PER_BATCH
    ):
        doc_indices, starts, piece_lengths, sequence_ids, offsets = np.array(pieces).T
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(doc_indices).combine_chunks(),
                "copy": pool["copy"].take(doc_indices).combine_chunks(),
                "start": starts,
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids * pools + pool["pool"][0].as_py(),
                "offset": offsets,
                "cost": attention_cost(piece_lengths, parity_tokens),
                "token_ids": [
                    token_ids[piece.document][piece.start :][: piece.length].tobytes()
                    for piece in pieces
                ],
            }
        )
