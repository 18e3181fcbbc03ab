"""Cluster stops into places and run graph algorithms on the trip network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.plans.density import dbscan
from wakeline.plans.graph_blocks import page_rank, shortest_paths
from wakeline.plans.lineage import computed_once

_COLUMN_BITS = 32
_COLUMN_OFFSET = 2 ** (_COLUMN_BITS - 1)


def cluster_stops(
    stops: DataFrame, radius_m: float = 300.0, min_stops: int = 3
) -> DataFrame:
    """Cluster stops into harbours and anchorages with DBSCAN. Noise points get a null `place_id`."""
    stops = computed_once(stops.select("start_seq", "mmsi", "latitude", "longitude"))
    clusters = dbscan(stops.withColumnRenamed("start_seq", "id"), radius_m, min_stops)
    return stops.join(clusters.toDF("start_seq", "is_core", "place_id"), "start_seq")


def rank_places(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute departures, arrivals and the PageRank `score` for every origin or destination cell in `flows`."""
    edges = computed_once(_flows_to_edges(flows, "trip_count"))
    zero = F.lit(0)
    traffic = (
        edges.select(
            "node", F.col("weight").alias("departures"), zero.alias("arrivals")
        )
        .union(edges.select("target", zero, "weight"))
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return traffic.join(page_rank(edges.drop("trip_count"), damping), "node").select(
        *_decode_cell_id("node", "cell"), "departures", "arrivals", "score"
    )


def find_fastest_passages(flows: DataFrame, num_hubs: int = 10) -> DataFrame:
    """Find the shortest path to each cell from any of the `num_hubs` busiest, weighted by median trip duration."""
    edges = computed_once(_flows_to_edges(flows, "median_duration_s"))
    ranked_origins = (
        edges.groupBy("node")
        .agg(F.sum("trip_count").alias("trips"))
        .orderBy(F.desc("trips"), "node")
    )
    return shortest_paths(
        edges.drop("trip_count"), ranked_origins.limit(num_hubs)
    ).select(
        *_decode_cell_id("node", "cell"),
        *_decode_cell_id("origin", "hub"),
        F.col("cost").alias("passage_s"),
        "hops",
    )


def cell_id(cell_y: str, cell_x: str) -> Column:
    """Encode grid cell coordinates as a single bigint that sorts in row-major order."""
    return (
        F.shiftleft(F.col(cell_y).cast("bigint"), _COLUMN_BITS)
        + F.col(cell_x)
        + _COLUMN_OFFSET
    )


def _decode_cell_id(id_col: str, prefix: str) -> list[Column]:
    cell_y = F.shiftright(id_col, _COLUMN_BITS)
    cell_x = F.pmod(F.col(id_col), F.lit(2**_COLUMN_BITS)) - _COLUMN_OFFSET
    return [
        cell_y.cast("int").alias(f"{prefix}_y"),
        cell_x.cast("int").alias(f"{prefix}_x"),
    ]


def _flows_to_edges(flows: DataFrame, weight_col: str) -> DataFrame:
    return flows.select(
        cell_id("from_y", "from_x").alias("node"),
        cell_id("to_y", "to_x").alias("target"),
        F.col(weight_col).alias("weight"),
        "trip_count",
    )
