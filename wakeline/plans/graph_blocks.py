"""Block-partitioned PageRank and shortest paths.

Running one Spark job per iteration would take hundreds of jobs. Instead, the graph is partitioned into blocks
of similar size. Each task iterates its block to local convergence, and Spark only exchanges updates between
blocks. Components stay in one block where they fit; larger ones are range-partitioned by node id, so
neighbouring nodes should be given nearby ids.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.batches import concat_ranges
from wakeline.plans.components import connected_components
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import SLICE, Ordered
from wakeline.plans.sizing import get_shuffle_partitions

# Splitting a component adds iterations, so blocks are larger than regular slices.
_BLOCK_SIZE_FACTOR = 8
_PATH_COLUMNS = ["cost", "hops", "origin"]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank `score` per `node` of `edges(node, target, weight)`, to a relative `tolerance`.

    A random walk starts at every node and continues with probability `damping`. Scores are normalized visit
    counts, which is equivalent to redistributing the score of dangling nodes uniformly.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and less than 1, not {damping}")

    def propagate_residuals(
        block: pd.DataFrame, incoming: pd.DataFrame
    ) -> pd.DataFrame:
        nodes, endpoint_idx = np.unique(
            np.concatenate([block["node"], block["target"]]), return_inverse=True
        )
        source, target = endpoint_idx.reshape(2, -1)
        weight = block["weight"].to_numpy(float)
        out_weight = np.bincount(source, weight, len(nodes))[source]
        transition_prob = damping * np.divide(
            weight, out_weight, out=np.zeros_like(weight), where=out_weight > 0
        )
        is_local = np.bincount(source, minlength=len(nodes)) > 0
        residual = np.zeros(len(nodes))
        residual[np.searchsorted(nodes, incoming["node"])] = incoming["waiting"]
        visits = residual.copy()
        while (residual := residual * is_local).max() > tolerance / 1000:
            residual = np.bincount(
                target, residual[source] * transition_prob, len(nodes)
            )
            visits += residual
        return pd.DataFrame(
            {"node": nodes, "visits": visits * is_local, "waiting": visits * ~is_local}
        )

    blocks, node_blocks = _partition_graph(edges)
    state = node_blocks.select(
        "node", F.lit(0.0).alias("visits"), F.lit(1.0).alias("waiting")
    )
    while True:
        updates = _apply_per_block(
            blocks,
            node_blocks,
            state.select("node", "waiting"),
            propagate_residuals,
            state.schema,
        )
        state = computed_once(
            updates.union(state.withColumn("waiting", F.lit(0.0)))
            .groupBy("node")
            .agg(F.sum("visits").alias("visits"), F.sum("waiting").alias("waiting"))
        )
        max_residual, total_visits = state.agg(
            F.max("waiting"), F.sum("visits")
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(
                "node", (F.col("visits") / F.lit(total_visits)).alias("score")
            )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the shortest path from any of `origins(node)` to each reachable `node` of `edges(node, target, weight)`.

    Paths are compared by `cost`, then `hops`, then `origin`. Weights must be non-negative integers. After the
    first iteration, only blocks that received a better path are processed, starting from the updated nodes.
    """
    schema = "node bigint, cost bigint, hops bigint, origin bigint, is_news boolean"
    blocks, node_blocks = _partition_graph(edges)
    zero = F.lit(0).cast("bigint")
    paths = computed_once(
        origins.select("node", zero, zero, "node", F.lit(True)).toDF(
            "node", *_PATH_COLUMNS, "is_news"
        )
    )
    while not (frontier := paths.where("is_news")).isEmpty():
        active_blocks = (
            node_blocks.join(frontier, "node", "left_semi")
            .select("block")
            .distinct()
            .collect()
        )
        is_active = F.col("block").isin([row.block for row in active_blocks])
        updates = _apply_per_block(
            blocks.where(is_active), node_blocks.where(is_active), paths, _relax, schema
        )
        paths = computed_once(
            updates.union(paths.withColumn("is_news", F.lit(False)))
            .groupBy("node")
            .agg(F.min(F.struct(*_PATH_COLUMNS, "is_news")).alias("path"))
            .select("node", "path.*")
        )
    return paths.drop("is_news")


def _relax(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Relax a block's edges to convergence, one whole frontier at a time, and return the improved paths."""
    block = block.sort_values("node")
    nodes, endpoint_idx = np.unique(
        np.concatenate([block["node"], block["target"]]), return_inverse=True
    )
    source, target = endpoint_idx.reshape(2, -1)
    first_edge = np.searchsorted(source, np.arange(len(nodes)))
    out_degree = np.bincount(source, minlength=len(nodes))
    increments = np.stack(
        [
            block["weight"].to_numpy(np.int64),
            np.ones_like(source),
            np.zeros_like(source),
        ],
        axis=1,
    )

    known_idx = np.searchsorted(nodes, known["node"])
    paths = np.full((len(nodes), len(_PATH_COLUMNS)), np.iinfo(np.int64).max)
    is_improved = np.zeros(len(nodes), bool)
    paths[known_idx] = known[_PATH_COLUMNS].to_numpy(np.int64)
    frontier = known_idx[known["is_news"].to_numpy(bool)]
    while len(frontier):
        edge_idx = concat_ranges(first_edge[frontier], out_degree[frontier])
        candidate_nodes = np.tile(target[edge_idx], 2)
        # Current paths are listed first, so the stable sort prefers them on ties.
        candidate_paths = np.concatenate(
            [paths[target[edge_idx]], paths[source[edge_idx]] + increments[edge_idx]]
        )
        order = np.lexsort((*candidate_paths.T[::-1], candidate_nodes))
        best_idx = order[np.unique(candidate_nodes[order], return_index=True)[1]]
        best_idx = best_idx[best_idx >= len(edge_idx)]
        frontier = candidate_nodes[best_idx]
        paths[frontier], is_improved[frontier] = candidate_paths[best_idx], True
    columns = {
        "node": nodes,
        **dict(zip(_PATH_COLUMNS, paths.T)),
        "is_news": out_degree == 0,
    }
    return pd.DataFrame(columns)[is_improved]


def _partition_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with their `block`, and the node-to-block mapping.

    A zero-weight self-loop ensures that every node appears in its block.
    """
    components = computed_once(connected_components(edges.select("node", "target")))
    self_loops = components.withColumns({"target": F.col("node"), "weight": F.lit(0)})
    labelled_edges = computed_once(
        salted_join(edges, components, ["node"]).unionByName(self_loops)
    )
    block = F.pmod(
        F.xxhash64("component", SLICE),
        F.lit(4 * get_shuffle_partitions(edges.sparkSession)),
    )
    blocks = Ordered.of(
        labelled_edges, ["component"], ["node"], coarseness=_BLOCK_SIZE_FACTOR
    ).rows.select(block.alias("block"), "node", "target", "weight")
    return blocks, blocks.where(F.col("node") == F.col("target")).select(
        "block", "node"
    )


def _apply_per_block(
    blocks: DataFrame, node_blocks: DataFrame, node_state: DataFrame, func, schema
) -> DataFrame:
    """Cogroup edges and `node_state` by block, and apply `func` to each group."""
    block_state = node_state.join(
        node_blocks.withColumnRenamed("block", "home"), "node"
    )
    block_state = block_state.select(
        *(F.col(name).alias(name) for name in block_state.columns)
    )
    return (
        blocks.groupBy("block")
        .cogroup(block_state.groupBy("home"))
        .applyInPandas(func, schema)
    )
