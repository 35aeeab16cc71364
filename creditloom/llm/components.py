"""Connected components of a graph given as an edge list."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from creditloom.llm.storage import store

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``component``, identified by the smallest id (the root).

    ``edges`` has the long columns ``id`` and ``partner``, and is read more than once. Each
    iteration contracts the edges of every partition into star graphs, then merges the stars with
    joins that perform hooking and pointer jumping. Edges that fit in one task need one iteration.
    A node's adjacency list is never collected.
    """
    while True:
        n_partitions = max(1, ceil(edges.count() / links_per_task))
        partitioned = edges.select("id", "partner").repartition(n_partitions)
        edges = store(
            partitioned.mapInArrow(_contract_partition_edges, "id long, partner long")
        )
        if n_partitions == 1:
            break
        edges = store(_hook_and_shortcut(edges))
        if edges.filter("changed").isEmpty():
            break
    return edges.select("id", col("partner").alias("component"))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node ``0 .. n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["partner"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *edges.reshape(2, -1))]
        yield pa.record_batch(
            {"id": nodes[roots != nodes], "partner": roots[roots != nodes]}
        )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping.

    Each node's smallest partner becomes its parent. Its other partners are linked to that parent,
    and the node is repointed to its grandparent if it has one.
    """
    parents = store(edges.groupBy("id").agg(F.min("partner").alias("parent")))
    grandparents = parents.toDF("parent", "grandparent")
    shortcut_edges = parents.join(grandparents, "parent", "left").select(
        "id",
        coalesce("grandparent", "parent").alias("partner"),
        col("grandparent").isNotNull().alias("changed"),
    )
    non_parent_edges = edges.join(parents, "id").filter("partner != parent")
    return shortcut_edges.union(
        non_parent_edges.select("partner", "parent", lit(True)).distinct()
    )
