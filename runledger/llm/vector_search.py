"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of `length * ((mean - mean')**2 + (stddev - stddev')**2)`. The bound tightens as the
segments shrink (Hwang, Han and Ahn, 2012). Since `2 q.x = |q|**2 + |x|**2 - distance**2`, this gives
an upper bound on the inner product. A pair is pruned at the first resolution where its upper bound is
below the query's current k-th best score. Only pairs that pass every resolution are scored exactly.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import find_equal_runs, sizes_to_run_ids, concat_ranges
from runledger.llm.corpus import deduplicate_by_key

_TILE_PAIRS = 2**20
_GATHERED_PAIRS = 2**13
# When more than this fraction of a tile's pairs remain, a dense matrix product is cheaper than gathering them.
_DENSITY_THRESHOLD = 1 / 32
_ROUNDING_MARGIN = 1e-9
_BIGINT = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x). Return null if any component is null, NaN or infinite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_rows: int = 2**15,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top-scoring candidates per query.

    Both inputs have `vec_id` and `vector`, an array of integers. A query never matches its own id, and
    ties go to the smaller `vec_id`. Rows with a null id, vector or component are dropped, and duplicate
    ids keep the greatest vector. Shorter vectors are zero-padded, and scores that overflow are clamped
    to the int64 range.

    Each task compares a block of queries with a shard of candidates, each of at most about `block_rows`
    rows, and emits up to `k` rows per query. Neither input is broadcast.
    """
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = max(
        math.ceil(candidates.count() / block_rows), math.ceil(parallelism / num_blocks)
    )

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        return (
            df.select(
                F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
                .cast("int")
                .alias(bucket_col),
                F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
                    replica_col
                ),
                F.col("vec_id").alias("id"),
                F.col("vector").alias("components"),
            )
            .select(
                (F.col("block") * num_shards + F.col("shard")).alias("cell"),
                "id",
                "components",
            )
            .repartitionById(num_blocks * num_shards, "cell")
            .groupBy("cell")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, segment_lengths)

    shard_matches = (
        group_by_cell(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_cell(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each vector's segment means and standard deviations, scaled to preserve its norm.

    The distance between two output rows is a lower bound on the true distance, so their inner product
    is an upper bound on the true inner product.
    """
    segments = vectors.reshape(len(vectors), -1, segment_length).astype(float)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_key(vectors, "vec_id", "vector").where(
        F.forall("vector", lambda x: x.isNotNull())
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    """Find each query's top `k` in a shard. Tiles start small to establish pruning thresholds early."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    max_length = max(
        pc.max(pc.list_value_length(table["components"])).as_py() or 1
        for table in (block, shard)
    )
    width = max_length + -max_length % math.lcm(*segment_lengths)
    top_k = np.empty((3, 0), np.int64)
    if len(block):
        queries = _to_matrix(block["components"], width)
        query_levels = [
            compute_segment_statistics(queries, length) for length in segment_lengths
        ]
        query_norms = np.linalg.norm(query_levels[0], axis=1)
        thresholds = np.full(len(block), -np.inf)
        offset = 0
        while offset < len(shard):
            tile_size = min(max(offset, k + 1), max(_TILE_PAIRS // len(block), 1))
            tile = _to_matrix(shard["components"].slice(offset, tile_size), width)
            tile_levels = [
                compute_segment_statistics(tile, length) for length in segment_lengths
            ]
            margin = (
                _ROUNDING_MARGIN
                * query_norms
                * np.linalg.norm(tile_levels[0], axis=1).max()
            )
            # Ids ascend, so later candidates lose ties. Scores are integers, so they must win by at least 1.
            rows, columns = _prune_candidates(
                query_levels, tile_levels, thresholds + 1 - margin
            )
            ids = candidate_ids[offset + columns]
            scores = _exact_scores(queries, tile, rows, columns)
            is_eligible = (scores >= thresholds[rows]) & (ids != query_ids[rows])
            top_k = _keep_top_k(
                np.hstack([top_k, np.stack([rows, ids, scores])[:, is_eligible]]),
                k,
                thresholds,
            )
            offset += tile_size
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[sizes_to_run_ids(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _prune_candidates(
    query_levels: list[np.ndarray],
    tile_levels: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound meets the query's threshold at every resolution, coarse to fine."""
    is_active = np.ones((len(query_levels[0]), len(tile_levels[0])), bool)
    for queries, tile in zip(query_levels, tile_levels):
        if np.count_nonzero(is_active) > _DENSITY_THRESHOLD * is_active.size:
            is_active &= queries @ tile.T >= thresholds[:, None]
        else:
            rows, columns = np.nonzero(is_active)
            is_active[rows, columns] = (
                _inner_products(queries, tile, rows, columns) >= thresholds[rows]
            )
    return np.nonzero(is_active)


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), np.result_type(left, right))
    for start in range(0, len(rows), _GATHERED_PAIRS):
        batch = slice(start, start + _GATHERED_PAIRS)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _exact_scores(
    queries: np.ndarray, tile: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products in int32 if they cannot overflow it, otherwise in int64, clamping on overflow."""
    max_magnitudes = [
        max(-int(matrix.min()), int(matrix.max()), 1) for matrix in (queries, tile)
    ]
    if math.prod(max_magnitudes) * tile.shape[1] < 2**31:
        return _inner_products(
            queries.astype(np.int32), tile.astype(np.int32), rows, columns
        )
    # Detect integer overflow by comparing with the same product in floating point.
    exact = _inner_products(queries, tile, rows, columns)
    approx = _inner_products(queries, tile.astype(float), rows, columns)
    return np.select(
        [approx - exact > 2.0**63, exact - approx > 2.0**63],
        [_BIGINT.max, _BIGINT.min],
        exact,
    )


def _keep_top_k(matches: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep each query's top `k` (query, id, score) columns, and write its k-th score to `thresholds` in place."""
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    starts, sizes = find_equal_runs(matches[0])
    kth_indices = starts[sizes >= k] + k - 1
    thresholds[matches[0, kth_indices]] = matches[2, kth_indices]
    return matches[:, concat_ranges(starts, np.minimum(sizes, k))]
