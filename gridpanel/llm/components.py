"""Connected components of a document graph, computed in a small number of iterations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.graph import connected_components
from gridpanel.storage.scratch import materialize

LINKS_PER_BLOCK = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's lowest id.

    Edges are split into partitions of bounded size, and each is contracted locally to star graphs.
    ``connected_components`` then iteratively merges components that span partitions.
    """
    materialized = materialize(edges.toDF("a", "b"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(materialized.count() // LINKS_PER_BLOCK + 1, parallelism)
    partitioned = materialized.repartitionById(
        num_partitions, F.pmod(F.hash("a", "b"), F.lit(num_partitions))
    )
    star_edges = partitioned.mapInArrow(_contract_edges, "node long, root long")
    return connected_components(star_edges)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find: link roots to their lowest adjacent root and compress paths until stable."""
    edge_batches = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    ids, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(ids))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = ids[parent] != ids
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[parent[is_non_root]]})
