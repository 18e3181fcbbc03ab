"""Connected components.

Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), until every component is a star rooted at its smallest node. The small-star step also merges any
other nodes connected within a task, so graphs with small components converge in very few iterations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.batches import coalesce_batches, concat_batches
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import materialize_to_parquet

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. `edges` must have two columns of the same type.

    Nodes that have only self-loops are excluded.
    """
    a, b = edges.columns
    links = _contract(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")),
        edges_in_memory,
    )
    while not _is_star_forest(links):
        grandparents = links.groupBy(F.col("node").alias("parent")).agg(
            F.min(links.parent).alias("grandparent")
        )
        with_grandparents = salted_join(links, grandparents, ["parent"], "left")
        links = _contract(
            with_grandparents.select(
                "node", F.coalesce("grandparent", "parent").alias("parent")
            ),
            edges_in_memory,
        )
    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return links.union(roots).withColumnRenamed("parent", "component")


def chain_components(
    links: DataFrame, order: Sequence[str], edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Compute `connected_components` for chains, in which every node has degree at most two.

    Edges are range-partitioned and sorted by the `order` columns. Each task finds its local components, and only
    the edges between those enter the global merge. If `order` keeps a chain's edges close together, the number of
    shuffles is independent of chain length.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_in_memory):
            yield _to_edge_batch(batch, *_find_local_components(batch))

    a, b = links.drop(*order).columns
    sorted_links = (
        links.repartitionByRange(*order, a)
        .sortWithinPartitions(*order)
        .select(a, b)
        .toDF("node", "piece")
    )
    local_components = materialize_to_parquet(
        sorted_links.mapInArrow(label_partition, sorted_links.schema)
        .groupBy("node")
        .agg(F.min("piece").alias("piece"), F.max("piece").alias("other"))
    )
    boundary_links = local_components.where(F.col("piece") != F.col("other")).select(
        "piece", "other"
    )
    global_components = connected_components(boundary_links, edges_in_memory).toDF(
        "piece", "component"
    )
    return salted_join(
        local_components.drop("other"), global_components, ["piece"], "left"
    ).select("node", F.coalesce("component", "piece").alias("component"))


def _contract(links: DataFrame, edges_in_memory: int) -> DataFrame:
    """Partition edges by node, then point each node at the smallest node connected to it within its batch."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in coalesce_batches(batches, edges_in_memory):
            # Carry over the last row when a node's edges span two batches, or its parents might never merge.
            if last_row is not None and last_row["node"].equals(batch["node"][:1]):
                batch = concat_batches([last_row, batch])
            last_row = batch[-1:]
            nodes, roots = _find_local_components(batch)
            is_leaf = roots != nodes
            yield _to_edge_batch(batch, nodes[is_leaf], roots[is_leaf])

    links_by_node = (
        links.distinct().hint("rebalance", "node").sortWithinPartitions("node")
    )
    return materialize_to_parquet(
        links_by_node.mapInArrow(contract_partition, links.schema)
    )


def _find_local_components(links: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in a batch of edges and the smallest node in each one's local component."""
    endpoints = pa.concat_arrays(links.columns).to_numpy(zero_copy_only=False)
    nodes, endpoint_idx = np.unique(endpoints, return_inverse=True)
    return nodes, nodes[label_components(len(nodes), *endpoint_idx.reshape(2, -1))]


def _to_edge_batch(links: pa.RecordBatch, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, links.schema.types[0]) for column in columns],
        schema=links.schema,
    )


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `size` - 1 with the smallest node in their component, given edge endpoints `a` and `b`."""
    root = np.arange(size)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("as_child", "id")
    )
    violation_flags = endpoints.groupBy("id").agg(
        ((F.max("as_child") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()
