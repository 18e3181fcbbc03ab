"""Exact density clustering (DBSCAN) of positions without enumerating point pairs in dense regions.

Follows the grid method of Gan and Tao, "DBSCAN Revisited" (2015). Cells are small enough that all points in a cell
are neighbours. Every point in a dense cell is therefore a core point, and clusters are connected components of cells.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, distance_m
from wakeline.plans.components import connected_components
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.proximity import CELL_KEYS, Grid, pairs_within

_SUBDIVISION = 8
# Subcells at this level are nanometres wide, which is below coordinate precision.
_FINEST_LEVEL = 12


def dbscan(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """`is_core` and `cluster` for each `id` of `points(id, latitude, longitude)`.

    A point is core if `min_points` points, itself included, lie within `radius_m`. A cluster is named by its
    smallest core id. Any other point gets the smallest cluster among the core points near it, or null.
    """
    grid = Grid(radius_m / math.sqrt(2) * 0.999)
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    points = computed_once(
        grid.in_own_cell(
            points.select("id", "latitude", longitude.alias("longitude")), Point.of()
        )
    )
    cells = points.groupBy(*CELL_KEYS).agg(
        (F.count("*") >= min_points).alias("in_full_cell")
    )
    points = computed_once(salted_join(points, cells, CELL_KEYS))

    # Any position has a bounded number of neighbours in sparse cells, so the pair count is linear in the input.
    point_struct = F.struct("id", "latitude", "longitude")
    sparse_points = points.where(~F.col("in_full_cell"))
    neighbours = computed_once(
        pairs_within(
            sparse_points.select(point_struct.alias("a")),
            points.select(point_struct.alias("b")),
            radius_m,
        ).select(F.col("a.id").alias("id"), F.col("b.id").alias("neighbour"))
    )
    is_core = F.col("in_full_cell") | (F.col("count") >= min_points)
    core_points = computed_once(
        points.join(neighbours.groupBy("id").count(), "id", "left").where(is_core)
    )

    components = connected_components(
        _find_connected_cells(core_points, grid, radius_m)
    )
    clusters = (
        core_points.groupBy(*CELL_KEYS)
        .agg(F.min("id").alias("node"))
        .join(components, "node", "left")
        .select(*CELL_KEYS, F.coalesce("component", "node").alias("cluster"))
    )
    core_labels = computed_once(
        salted_join(core_points, clusters, CELL_KEYS).select("id", "cluster")
    )
    neighbour_labels = neighbours.join(
        core_labels.withColumnRenamed("id", "neighbour"), "neighbour"
    ).select("id", "cluster")
    return (
        core_labels.withColumn("is_core", F.lit(True))
        .unionByName(neighbour_labels, allowMissingColumns=True)
        .unionByName(
            sparse_points.select("id", F.lit(False).alias("is_core")),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(F.max("is_core").alias("is_core"), F.min("cluster").alias("cluster"))
    )


def _find_connected_cells(
    core_points: DataFrame, grid: Grid, radius_m: float
) -> DataFrame:
    """Return pairs of cells that contain core points within `radius_m` of each other.

    Each cell is identified by its smallest core id. A pair of subcells is linked if its sample points are within
    the radius, and pruned if its bounding circles are further apart than that. The remaining pairs are subdivided
    and checked again, unless their cells are already linked.
    """
    cells = computed_once(_build_subcell_bounds(core_points, grid, 0))
    pairs = pairs_within(
        cells.select(F.col("box").alias("a")),
        cells.select(F.col("box").alias("b")),
        3 * radius_m,
        condition=F.col("a.sample.id") < F.col("b.sample.id"),
    ).select(
        F.col("a.sample.id").alias("cell_a"),
        F.col("b.sample.id").alias("cell_b"),
        "a",
        "b",
    )

    is_linked = distance_m(Point.of("a.sample"), Point.of("b.sample")) <= radius_m
    min_distance_m = (
        distance_m(Point.of("a"), Point.of("b"))
        - F.col("a.radius_m")
        - F.col("b.radius_m")
    )
    links = []
    for level in range(1, _FINEST_LEVEL + 2):
        candidates = computed_once(
            pairs.withColumn("is_linked", is_linked).where(
                F.col("is_linked") | (min_distance_m <= radius_m)
            )
        )
        links.append(
            candidates.where("is_linked").select("cell_a", "cell_b").distinct()
        )
        unresolved = candidates.join(links[-1], ["cell_a", "cell_b"], "left_anti")
        if unresolved.isEmpty():
            break
        subcells = computed_once(_build_subcell_bounds(core_points, grid, level))
        pairs = (
            unresolved.select(
                "cell_a",
                "cell_b",
                F.col("a.name").alias("in_a"),
                F.col("b.name").alias("in_b"),
            )
            .join(subcells.toDF("in_a", "a"), "in_a")
            .join(subcells.toDF("in_b", "b"), "in_b")
            .drop("in_a", "in_b")
        )
    return reduce(DataFrame.union, links)


def _build_subcell_bounds(core_points: DataFrame, grid: Grid, level: int) -> DataFrame:
    """Return a bounding circle and one sample point for each non-empty subcell after `level` subdivisions."""
    y, x = grid.coordinates(Point.of())

    def subcell_key(depth: int):
        scale = float(_SUBDIVISION) ** depth
        return F.struct(F.floor(y * scale).alias("y"), F.floor(x * scale).alias("x"))

    south = F.min("latitude")
    north = F.max("latitude")
    west = F.min("longitude")
    east = F.max("longitude")
    centre = Point((south + north) / 2, (west + east) / 2)
    radius = F.greatest(
        distance_m(centre, Point(south, west)), distance_m(centre, Point(north, east))
    )
    return (
        core_points.groupBy(
            subcell_key(level - 1).alias("parent"), subcell_key(level).alias("name")
        )
        .agg(
            centre.latitude.alias("latitude"),
            centre.longitude.alias("longitude"),
            (radius * 1.001).alias("radius_m"),
            F.min(F.struct("id", "latitude", "longitude")).alias("sample"),
        )
        .select(
            "parent",
            F.struct("name", "latitude", "longitude", "radius_m", "sample").alias(
                "box"
            ),
        )
    )
