"""Connected components of a graph of any diameter.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) take a number of passes that grows with the logarithm of the graph's size, not with its
diameter. Each step is an aggregation and a join, so adjacency lists are never collected. Before
each pass, every task also contracts the local components within its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.batches import rebatch
from lotwatch.operators.frames import skew_join
from lotwatch.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component`` (smallest node) and component ``size``.

    Nodes must be non-null. Represent an isolated node as a self-loop.
    """
    links = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        links = materialize(
            links.distinct().mapInArrow(
                lambda batches: _contract_local_components(batches, edges_per_batch),
                links.schema,
            )
        )
        if _has_converged(links):
            break
        links = _small_star(materialize(_large_star(links)))

    members = links.distinct().withColumnRenamed("parent", "component")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    return skew_join(members, sizes, ["component"]).select("node", "component", "size")


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one parent.

    After ``_contract_local_components`` each parent has a self-loop, so this means every component is a star.
    """
    parents = links.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("several")
    )
    return parents.filter("several").isEmpty()


def _find_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node from its parent to that parent's minimum parent."""
    min_parents = _find_min_parents(links).withColumnRenamed("node", "parent")
    return skew_join(links, min_parents, ["parent"]).select(
        "node", F.col("lowest").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    relinked_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return skew_join(links, _find_min_parents(links), ["node"]).select(
        relinked_node.alias("node"), F.col("lowest").alias("parent")
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], edges_per_batch: int
) -> Iterator[pa.RecordBatch]:
    """Link every node in a bounded batch of edges to the smallest node reachable within that batch."""
    for batch in rebatch(batches, edges_per_batch):
        node_ids = pc.unique(pa.chunked_array(batch.columns)).sort()
        a, b = (
            pc.index_in(endpoints, node_ids).to_numpy() for endpoints in batch.columns
        )
        yield pa.record_batch(
            {
                "node": node_ids,
                "parent": node_ids.take(find_component_roots(a, b, len(node_ids))),
            }
        )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via the edges ``(a, b)`` for each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
