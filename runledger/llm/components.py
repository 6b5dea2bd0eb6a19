"""Connected components of a document graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.distributed.graphs import connected_components

_LINKS_PER_TASK = 2**20


def find_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the materialised (`high`, `low`) edges with the minimum id in its `component`.

    Each task first contracts its own edges to star graphs in memory, which eliminates most iterations
    of the distributed algorithm.
    """
    edges = edges.select("high", "low")
    num_partitions = math.ceil(edges.count() / _LINKS_PER_TASK)
    if not num_partitions:
        return edges.limit(0).toDF("node", "component")
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(_contract_edges, edges.schema)
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= _LINKS_PER_TASK:
            yield _reduce_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _reduce_to_stars(np.hstack(buffer))


def _reduce_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the minimum node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parents[is_non_root]]}
    )
