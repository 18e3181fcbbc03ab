"""Infer shipping lanes from routes shared by multiple vessels.

Traffic is binned by grid cell and heading. The grid can split a lane lengthwise, so each bin is merged into the busiest
laterally adjacent bin with a similar heading. Merged bins with enough vessels become waypoints at their traffic
centroid, and hops between waypoints are the graph's edges. Two waypoints share a lane if their edge is both the source's
busiest outgoing edge and the target's busiest incoming edge. Lanes are directed; other edges connect them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    CELLS_PER_DEGREE,
    METRES_PER_DEGREE,
    Point,
    compass_deg,
    distance_m,
    offset_m,
    wrap_deg,
)
from wakeline.plans.components import connected_components
from wakeline.plans.graph_blocks import shortest_paths
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, following, forward_fill, previous
from wakeline.plans.proximity import pairs_within
from wakeline.rules import KNOT_KMH

_SECTORS = 8
# Lane width is four cross-track standard deviations, which covers 95% of normally distributed traffic.
_WIDTH_SIGMAS = 4
_CELL_M = METRES_PER_DEGREE / CELLS_PER_DEGREE
_ABREAST_M, _ABREAST_DEG = 0.4 * _CELL_M, 25.0
_MAX_HOP_M = 5 * _CELL_M
_MAX_BEND_DEG = 75.0
_MIN_HOP_PASSAGES = 2


def build_shipping_lanes(
    tracks: Ordered, min_vessels: int = 2, min_speed_kmh: float = 4 * KNOT_KMH
) -> DataFrame:
    """Build the lane graph, with one row per edge and one row per waypoint that has no outgoing edge.

    Ordered by `waypoint_no`, a lane's waypoints trace its centre line. Each has the local traffic's `bearing_deg`,
    `width_m`, speed and volume. The `next_*` columns identify the edge's target, which is in another lane at a fork
    or merge, and `hop_passages` counts the edge's traversals.
    """
    crossings = computed_once(
        _extract_cell_crossings(tracks.where(F.col("speed_kmh") >= min_speed_kmh))
    )
    crossings = computed_once(_merge_adjacent_bins(crossings))
    waypoints = computed_once(
        _compute_waypoints(crossings).where(F.col("vessels") >= min_vessels)
    )
    hops = computed_once(
        _count_hops(
            tracks.with_rows(salted_join(crossings, waypoints.select("node"), ["node"]))
        )
    )

    top_outgoing = hops.groupBy("node").agg(
        F.max(F.struct("count", "target"))["target"].alias("target")
    )
    top_incoming = hops.groupBy("target").agg(
        F.max(F.struct("count", "node"))["node"].alias("node")
    )
    lane_edges = computed_once(top_outgoing.join(top_incoming, ["node", "target"]))
    lane_paths = shortest_paths(
        lane_edges.withColumn("weight", F.lit(1)), _find_lane_starts(lane_edges)
    )
    lane_columns = (
        F.coalesce("origin", "node").alias("lane_id"),
        (F.zeroifnull("hops") + 1).alias("waypoint_no"),
    )
    lane_waypoints = computed_once(
        waypoints.join(lane_paths, "node", "left").select(
            *lane_columns, *waypoints.columns
        )
    )

    supported_hops = (
        hops.where(F.col("count") >= _MIN_HOP_PASSAGES)
        .drop("count")
        .unionByName(top_outgoing)
    )
    network = hops.join(
        supported_hops.unionByName(top_incoming), ["node", "target"], "left_semi"
    )
    next_columns = [
        F.col(name).alias(f"next_{name}")
        for name in ("lane_id", "waypoint_no", "latitude", "longitude")
    ]
    edges = lane_waypoints.select(F.col("node").alias("target"), *next_columns).join(
        network, "target"
    )
    return lane_waypoints.join(
        edges.withColumnRenamed("count", "hop_passages"), "node", "left"
    ).drop("node", "target")


def _extract_cell_crossings(moving_fixes: Ordered) -> DataFrame:
    """Aggregate fixes to one row per cell crossing, so that vessels with high report rates are not overweighted."""
    cell = F.struct("session_start", "cell_y", "cell_x")
    is_reversal = (
        F.abs(wrap_deg(F.col("bearing_deg") - F.col("before.bearing_deg"))) > 90
    )
    is_new_crossing = ~cell.eqNullSafe(F.col("before.cell")) | is_reversal
    crossings = (
        moving_fixes.scan(before=previous(F.struct(cell.alias("cell"), "bearing_deg")))
        .scan(entry=forward_fill(F.when(is_new_crossing, F.struct("ts", "seq"))))
        .rows.groupBy(
            "mmsi", "session_start", "entry.ts", "entry.seq", "cell_y", "cell_x"
        )
        .agg(
            *(
                F.avg(name).alias(name)
                for name in ("latitude", "longitude", "speed_kmh")
            ),
            _mean_bearing(),
        )
    )
    sector = F.pmod(
        F.rint(F.col("bearing_deg") * (_SECTORS / 360)).cast("bigint"), F.lit(_SECTORS)
    )
    grid_row = F.col("cell_y") + 90 * CELLS_PER_DEGREE
    grid_col = F.col("cell_x") + 180 * CELLS_PER_DEGREE
    return crossings.withColumn(
        "node", (grid_row * (360 * CELLS_PER_DEGREE + 1) + grid_col) * _SECTORS + sector
    )


def _merge_adjacent_bins(crossings: DataFrame) -> DataFrame:
    """Reassign each bin's crossings to the busiest laterally adjacent bin, or to that bin's own merge target."""
    bins = computed_once(
        _compute_waypoints(crossings).select(
            F.struct("passages", "node", *Point._fields, "bearing_deg")
        )
    )
    east, north = offset_m(Point.of("b"), Point.of("a"))
    heading = F.radians("b.bearing_deg")
    along_track_m = east * F.sin(heading) + north * F.cos(heading)
    cross_track_m = east * F.cos(heading) - north * F.sin(heading)
    is_adjacent = (F.abs(along_track_m) <= _ABREAST_M) & (
        F.abs(cross_track_m) <= _ABREAST_M / 2
    )
    is_parallel = (
        F.abs(wrap_deg(F.col("a.bearing_deg") - F.col("b.bearing_deg"))) <= _ABREAST_DEG
    )
    pairs = pairs_within(
        bins.toDF("a"),
        bins.toDF("b"),
        1.2 * _ABREAST_M,
        condition=is_adjacent & is_parallel,
    )
    direct_targets = computed_once(
        pairs.groupBy(F.col("a.node").alias("node")).agg(F.max("b").alias("host"))
    )
    merge_targets = direct_targets.selectExpr("node", "host.node AS via").join(
        direct_targets.withColumnRenamed("node", "via"), "via"
    )
    # Unwrap longitudes relative to the merge target so that they can be averaged across the antimeridian.
    longitude = F.col("host.longitude") + wrap_deg(
        F.col("longitude") - F.col("host.longitude")
    )
    reassigned = salted_join(crossings, merge_targets, ["node"]).withColumns(
        {"node": F.col("host.node"), "longitude": longitude}
    )
    return reassigned.drop("via", "host")


def _mean_bearing() -> Column:
    heading = F.radians("bearing_deg")
    return compass_deg(F.sum(F.sin(heading)), F.sum(F.cos(heading))).alias(
        "bearing_deg"
    )


def _compute_waypoints(crossings: DataFrame) -> DataFrame:
    """Compute the centroid, mean bearing and width of the traffic in each bin."""
    bins = crossings.groupBy("node").agg(
        F.avg("latitude").alias("latitude"),
        wrap_deg(F.avg("longitude")).alias("longitude"),
        _mean_bearing(),
        F.avg("speed_kmh").alias("mean_speed_kmh"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count("*").alias("passages"),
        F.var_pop("longitude").alias("var_east"),
        F.var_pop("latitude").alias("var_north"),
        F.covar_pop("longitude", "latitude").alias("covariance"),
    )
    east = F.cos(F.radians("bearing_deg")) * F.cos(F.radians("latitude"))
    north = -F.sin(F.radians("bearing_deg"))
    cross_track_var = (
        east**2 * F.col("var_east")
        + north**2 * F.col("var_north")
        + 2 * east * north * F.col("covariance")
    )
    width = F.sqrt(F.abs(cross_track_var)) * (_WIDTH_SIGMAS * METRES_PER_DEGREE)
    return bins.withColumn("width_m", width).drop("var_east", "var_north", "covariance")


def _count_hops(visits: Ordered) -> DataFrame:
    """Count direct transitions from each waypoint to a nearby `target` waypoint."""
    visit = F.struct("session_start", "node", "latitude", "longitude", "bearing_deg")
    is_valid_hop = (
        (F.col("next.session_start") == F.col("session_start"))
        & (F.col("next.node") != F.col("node"))
        & (distance_m(Point.of(), Point.of("next")) <= _MAX_HOP_M)
        & (
            F.abs(wrap_deg(F.col("next.bearing_deg") - F.col("bearing_deg")))
            <= _MAX_BEND_DEG
        )
    )
    hops = visits.scan(next=following(visit)).rows.where(is_valid_hop)
    return hops.groupBy("node", F.col("next.node").alias("target")).count()


def _find_lane_starts(lane_edges: DataFrame) -> DataFrame:
    """Return each lane's waypoint with no incoming edge, or its lowest node ID if the lane is a cycle."""
    target_nodes = lane_edges.select(
        F.col("target").alias("node"), F.lit(True).alias("is_entered")
    )
    return (
        connected_components(lane_edges)
        .join(target_nodes, "node", "left")
        .groupBy("component")
        .agg(F.min(F.struct("is_entered", "node"))["node"].alias("node"))
    )
