import math

import duckdb
import numpy as np
import pytest

from runledger.llm import queries
from runledger.llm.definitions import NEAREST_EMBEDDINGS_SQL
from runledger.llm.vector_search import (
    quantize,
    compute_segment_statistics,
    top_inner_products,
)
from tests.helpers import collect_multiset, make_df

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(query_rows, rows, k):
    top_k = {}
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k |= {
            (query_id, rank, vec_id, -score): 1
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        }
    return top_k


def test_distance_bounds_hold_and_tighten_from_coarse_to_fine():
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 500, 32))
    bounds = [
        np.linalg.norm(
            compute_segment_statistics(a, n) - compute_segment_statistics(b, n), axis=1
        )
        for n in (16, 4, 2)
    ]
    assert (np.diff([*bounds, np.linalg.norm(a - b, axis=1)], axis=0) > -1e-9).all()


@pytest.mark.parametrize("largest, width", [(1, 3), (100, 37)])
def test_blockwise_search_matches_brute_force(spark, largest, width):
    rows = list(
        enumerate(
            np.random.default_rng(2)
            .integers(-largest, largest + 1, (900, width))
            .tolist()
        )
    )
    actual = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, rows[::4]),
        make_df(spark, VECTOR_SCHEMA, rows),
        k=5,
        block_rows=200,
    )
    assert collect_multiset(actual) == brute_force_top_k(rows[::4], rows, 5)


def test_nearest_embeddings_match_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected and collect_multiset(
        queries.nearest_embeddings(spark, sample_dir)
    ) == dict.fromkeys(expected, 1)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [4, 1]),
        (1, None),
        (2, [9, None]),
        (None, [9, 9]),
        (3, []),
        (4, [1]),
        (5, [0, 0]),
        (5, [0, 3]),
    ]
    rows += [(6, [2**62, 0]), (7, [-(2**62), -1]), (8, [2**60, 1])]
    vectors = make_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "1 AS score", "2 AS cell", "3 AS id"
    )
    actual = top_inner_products(vectors.where("vec_id = 0"), vectors, k=10).orderBy(
        "rank"
    )
    assert [(row.vec_id, row.score) for row in actual.collect()] == [
        *[(6, 2**63 - 1), (8, 2**62 + 1), (4, 4), (5, 3), (3, 0), (7, -(2**63))]
    ]


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    quantized = make_df(spark, "embedding ARRAY<FLOAT>", rows).select(
        quantize("embedding", 256)
    )
    assert [row[0] for row in quantized.collect()] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
    ]
