"""Measure each trip's deviation from the typical trip on its route using the discrete Frechet distance.

The distance is computed by dynamic programming (DP) over the fixes of both trips. Trips are split into legs of
bounded length and the DP matrix into tiles, one per pair of legs, so no task holds an entire long trip in memory.
Tiles are processed in wavefront order, one anti-diagonal at a time. Nearly all trips fit in a single leg and
complete in the first iteration.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import truncating_div
from wakeline.functions.geo import EARTH_RADIUS_M
from wakeline.operators.voyages import ROUTE_KEYS, extract_trips, with_route_stats
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.sizing import get_shuffle_partitions

_TILE_KEYS = ("depart_seq", "leg", "typical_leg")
_TILE_SCHEMA = (
    "depart_seq bigint, leg bigint, typical_leg bigint, is_last boolean, "
    "last_row array<double>, last_column array<double>"
)


def compute_route_deviation(
    voyage_log: DataFrame, fixes_per_leg: int = 8192
) -> DataFrame:
    """Compute `deviation_m` for each trip in the `build_voyage_log` output whose route has at least two trips."""
    voyage_log = computed_once(
        voyage_log.where(
            F.col("ends_stop")
            | (F.col("departure.session_start") == F.col("session_start"))
        ).select(
            "seq",
            "mmsi",
            "session_start",
            "latitude",
            "longitude",
            "fix_no",
            "ends_stop",
            "run",
            "departure",
        )
    )
    trip_pairs = computed_once(
        _with_typical_trip(extract_trips(voyage_log), fixes_per_leg)
    )
    legs = computed_once(_split_trips_into_legs(voyage_log, trip_pairs, fixes_per_leg))
    last_diagonal = (
        trip_pairs.agg(F.max(F.col("last_leg") + F.col("last_typical_leg"))).first()[0]
        or 0
    )

    solved_diagonals = []
    for diagonal in range(last_diagonal + 1):
        tiles = _build_diagonal_tiles(
            trip_pairs,
            legs,
            diagonal,
            solved_diagonals[-1] if solved_diagonals else None,
        )
        solved_tiles = tiles.repartition(
            get_shuffle_partitions(voyage_log.sparkSession), *_TILE_KEYS
        ).mapInPandas(_solve_tiles, _TILE_SCHEMA)
        solved_diagonals.append(
            computed_once(solved_tiles) if diagonal < last_diagonal else solved_tiles
        )
    chord = F.sqrt(F.element_at("last_row", -1))
    deviation = F.asin(F.least(chord / 2, F.lit(1.0))) * (2 * EARTH_RADIUS_M)
    trip_deviations = (
        reduce(DataFrame.union, solved_diagonals)
        .where("is_last")
        .select("depart_seq", deviation.alias("deviation_m"))
    )
    return trip_pairs.join(trip_deviations, "depart_seq").select(
        "depart_seq", "mmsi", "typical_seq", "route_trips", "deviation_m"
    )


def _with_typical_trip(trips: DataFrame, fixes_per_leg: int) -> DataFrame:
    ranked_trips = computed_once(
        with_route_stats(trips)
        .where(F.col("route_trips") > 1)
        .withColumn("last_leg", truncating_div(F.col("fixes") - 1, fixes_per_leg))
    )
    typical_trips = ranked_trips.where("is_typical").select(
        *ROUTE_KEYS,
        F.col("depart_seq").alias("typical_seq"),
        F.col("last_leg").alias("last_typical_leg")
    )
    return salted_join(ranked_trips, typical_trips, ROUTE_KEYS)


def _split_trips_into_legs(
    voyage_log: DataFrame, trip_pairs: DataFrame, fixes_per_leg: int
) -> DataFrame:
    """Split each trip into rows of up to `fixes_per_leg` positions, with latitudes and longitudes interleaved."""
    is_departure = F.col("ends_stop")
    indexed_positions = voyage_log.select(
        F.when(is_departure, F.col("seq"))
        .otherwise(F.col("departure.seq"))
        .alias("depart_seq"),
        F.when(is_departure, 0)
        .otherwise(F.col("fix_no") - F.col("departure.fix_no"))
        .alias("step"),
        F.array("latitude", "longitude").alias("position"),
    )
    sorted_positions = F.sort_array(F.collect_list(F.struct("step", "position")))
    return (
        salted_join(
            indexed_positions, trip_pairs.select("depart_seq", "fixes"), ["depart_seq"]
        )
        .where(F.col("step") < F.col("fixes"))
        .groupBy(
            "depart_seq", truncating_div(F.col("step"), fixes_per_leg).alias("leg")
        )
        .agg(F.flatten(sorted_positions["position"]).alias("path"))
    )


def _build_diagonal_tiles(
    trip_pairs: DataFrame,
    legs: DataFrame,
    diagonal: int,
    previous_tiles: DataFrame | None,
) -> DataFrame:
    """Build the tiles of one anti-diagonal, joined to both paths and the boundary values from `previous_tiles`."""
    last_leg = F.col("last_leg")
    last_typical_leg = F.col("last_typical_leg")
    leg_indices = F.sequence(
        F.greatest(diagonal - last_typical_leg, F.lit(0)),
        F.least(last_leg, F.lit(diagonal)),
    )
    tiles = (
        trip_pairs.where(last_leg + last_typical_leg >= diagonal)
        .select(
            "depart_seq",
            "typical_seq",
            (last_leg + last_typical_leg == diagonal).alias("is_last"),
            F.explode(leg_indices).alias("leg"),
        )
        .withColumn("typical_leg", diagonal - F.col("leg"))
    )
    typical_legs = legs.toDF("typical_seq", "typical_leg", "typical_path")
    tiles = salted_join(
        tiles, typical_legs, ["typical_seq", "typical_leg"], partners=100
    ).join(legs, ["depart_seq", "leg"])
    if previous_tiles is None:
        null_boundary = F.lit(None).cast("array<double>")
        return tiles.withColumns(
            {"row_above": null_boundary, "column_before": null_boundary}
        )
    top_boundaries = previous_tiles.select(
        "depart_seq", F.col("leg") + 1, "typical_leg", "last_row"
    ).toDF(*_TILE_KEYS, "row_above")
    left_boundaries = previous_tiles.select(
        "depart_seq", "leg", F.col("typical_leg") + 1, "last_column"
    )
    return tiles.join(top_boundaries, list(_TILE_KEYS), "left").join(
        left_boundaries.toDF(*_TILE_KEYS, "column_before"), list(_TILE_KEYS), "left"
    )


def _solve_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tiles in batches:
        inputs = zip(
            tiles["path"],
            tiles["typical_path"],
            tiles["row_above"],
            tiles["column_before"],
        )
        boundaries = [_compute_tile_boundaries(*tile) for tile in inputs]
        yield tiles[[*_TILE_KEYS, "is_last"]].assign(
            last_row=[row for row, _ in boundaries],
            last_column=[column for _, column in boundaries],
        )


def _compute_tile_boundaries(
    path, typical_path, row_above, column_before
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's last row and column as squared unit-sphere chord lengths, which preserve distance ordering.

    Each boundary starts with the corner cell above and to the left of the tile that consumes it. A missing input
    boundary means the tile lies on the border of the full DP matrix.
    """
    trip_points = _to_unit_vectors(path)
    reversed_typical = _to_unit_vectors(typical_path)[::-1]
    num_rows = len(trip_points)
    num_cols = len(reversed_typical)
    top = np.full(num_cols + 1, np.inf) if row_above is None else row_above
    left = np.full(num_rows + 1, np.inf) if column_before is None else column_before
    last_row = np.empty(num_cols + 1)
    last_column = np.empty(num_rows + 1)
    prev2_diag, prev_diag, curr_diag = np.full((3, num_rows + 1), np.inf)
    prev_diag[0] = 0.0 if row_above is None and column_before is None else top[0]
    for diagonal in range(1, num_rows + num_cols + 1):
        low = max(1, diagonal - num_cols)
        high = min(num_rows, diagonal - 1) + 1
        deltas = (
            trip_points[low - 1 : high - 1]
            - reversed_typical[num_cols - diagonal + low : num_cols - diagonal + high]
        )
        min_prev_cost = np.minimum(
            np.minimum(prev_diag[low - 1 : high - 1], prev_diag[low:high]),
            prev2_diag[low - 1 : high - 1],
        )
        curr_diag[low:high] = np.maximum(
            np.einsum("ij,ij->i", deltas, deltas), min_prev_cost
        )
        if diagonal <= num_cols:
            curr_diag[0] = top[diagonal]
        if diagonal <= num_rows:
            curr_diag[diagonal] = left[diagonal]
        if diagonal >= num_rows:
            last_row[diagonal - num_rows] = curr_diag[num_rows]
        if diagonal >= num_cols:
            last_column[diagonal - num_cols] = curr_diag[diagonal - num_cols]
        prev2_diag, prev_diag, curr_diag = prev_diag, curr_diag, prev2_diag
    return last_row, last_column


def _to_unit_vectors(path: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(path).reshape(-1, 2).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )
