"""Distance joins implemented as equi-joins on grid cells. Results are exact across the antimeridian and at the poles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE, Point, distance_m
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import materialize_to_parquet

CELL_KEYS = ("grid_row", "grid_column")

# Pad the search radius by this factor so that rounding errors cannot exclude a cell.
_SAFETY_FACTOR = 1.000001
# Larger cells mean less probe replication but more candidate pairs to filter out.
_CELL_TO_RADIUS_RATIO = 3
_COARSE_CELL_RATIOS = (24, 8)
_MATCHES_PER_HOT_CELL = 25
_RADIUS_GROWTH_FACTOR = 8
# For dense data, shrink the initial radius by this factor until few candidates per row remain or it hits the minimum.
_RADIUS_SHRINK_FACTOR = 3
_MAX_CANDIDATES_PER_ROW = 16
_MIN_RADIUS_M = 0.1
# Estimate density from this multiple of sqrt(row count) rows, so the number of sampled pairs is independent of size.
_SAMPLES_PER_SQRT_ROWS = 20


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands, each split into the fewest cells that are at most `size_m` high and wide."""

    size_m: float

    @property
    def _band_deg(self) -> float:
        return self.size_m / METRES_PER_DEGREE

    def coordinates(self, point: Point) -> tuple[Column, Column]:
        """Return fractional grid coordinates, whose floors are the cell's row and column."""
        y = point.latitude / self._band_deg
        return y, F.pmod(
            point.longitude + 180.0, F.lit(360.0)
        ) / 360.0 * self._columns_in(F.floor(y))

    def in_own_cell(self, rows: DataFrame, point: Point) -> DataFrame:
        y, x = self.coordinates(point)
        return rows.withColumns({"grid_row": F.floor(y), "grid_column": F.floor(x)})

    def in_cells_within(
        self, rows: DataFrame, point: Point, radius_m: float
    ) -> DataFrame:
        """Replicate each row to every cell that may contain a position within `radius_m` of it."""
        radius_rad = radius_m * _SAFETY_FACTOR / EARTH_RADIUS_M
        radius_deg = math.degrees(radius_rad)
        covers_pole = F.abs(point.latitude) + radius_deg * _SAFETY_FACTOR >= 90.0
        half_width = F.when(covers_pole, 180.0).otherwise(
            F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(point.latitude))))
        )
        south = F.floor(
            F.greatest(point.latitude - radius_deg, F.lit(-90.0)) / self._band_deg
        )
        north = F.floor(
            F.least(point.latitude + radius_deg, F.lit(90.0)) / self._band_deg
        )
        num_columns = F.col("_columns")
        west = F.floor(
            (point.longitude + 180.0 - F.col("_half_width")) / 360.0 * num_columns
        )
        east = F.floor(
            (point.longitude + 180.0 + F.col("_half_width")) / 360.0 * num_columns
        )
        return (
            rows.withColumn("_half_width", half_width)
            .withColumn("grid_row", F.explode(F.sequence(south, north)))
            .withColumn("_columns", self._columns_in(F.col("grid_row")))
            .withColumn(
                "grid_column",
                F.explode(F.sequence(west, F.least(east, west + num_columns - 1))),
            )
            .withColumn("grid_column", F.pmod("grid_column", num_columns))
            .drop("_half_width", "_columns")
        )

    def _columns_in(self, grid_row: Column) -> Column:
        min_abs_latitude = (
            F.least(F.abs(grid_row), F.abs(grid_row + 1)) * self._band_deg
        )
        return F.greatest(
            F.ceil(F.cos(F.radians(min_abs_latitude)) * (360.0 / self._band_deg)),
            F.lit(1),
        )


def pairs_within(
    probes_df: DataFrame,
    sites_df: DataFrame,
    radius_m: float,
    *,
    keys: Sequence[str] = (),
    condition: Column | None = None,
    cell_per_radius: int = _CELL_TO_RADIUS_RATIO,
) -> DataFrame:
    """Join each probe to the sites within `radius_m` that match on `keys` and satisfy `condition`.

    Probes must have a struct column `a` and sites a struct column `b`, each with a valid `latitude` and
    `longitude`. The result adds `distance_m`. Probes are replicated to two or three cells, or fewer with larger
    cells; sites are not replicated.
    """
    grid = Grid(radius_m * cell_per_radius)
    a, b = Point.of("a"), Point.of("b")
    candidates_df = salted_join(
        grid.in_own_cell(sites_df, b),
        grid.in_cells_within(probes_df, a, radius_m),
        [*keys, *CELL_KEYS],
        partners=_MATCHES_PER_HOT_CELL,
    )
    if condition is not None:
        candidates_df = candidates_df.where(condition)
    return (
        candidates_df.where(
            F.abs(a.latitude - b.latitude)
            <= radius_m * _SAFETY_FACTOR / METRES_PER_DEGREE
        )
        .withColumn("distance_m", distance_m(a, b))
        .where(F.col("distance_m") <= radius_m)
        .drop(*CELL_KEYS)
    )


def nearest_within(
    probes_df: DataFrame,
    sites_df: DataFrame,
    radius_m: float,
    *,
    count: int,
    probe_id: str,
    tie_break: str,
    keys: Sequence[str] = (),
    condition: Column | None = None,
    penalty_m: Column | float = 0.0,
    widenings: int = 2,
) -> DataFrame:
    """Return each probe's `count` nearest neighbours from `pairs_within`, ranked from 1 in `nearness`.

    The denser the sites, the smaller the initial search radius. It expands only for probes that still have too few
    matches, so a probe in a busy harbour is never compared with every site there, and sparse data needs only one
    pass. The last `widenings` expansions use a large growth factor, and any earlier ones a smaller factor.
    `penalty_m` is added to a pair's distance when ranking, and must not be negative.
    """
    ranking_distance = F.col("distance_m") + penalty_m
    rank_window = Window.partitionBy(probe_id).orderBy(ranking_distance, tie_break)
    radii = [radius_m / _RADIUS_GROWTH_FACTOR**step for step in range(widenings + 1)]
    result_dfs = []
    while radii[-1] > _MIN_RADIUS_M:
        radii.append(radii[-1] / _RADIUS_SHRINK_FACTOR)
    site_fraction = _compute_sample_fraction(sites_df)
    while radii:
        radius, cell_per_radius = _choose_search_radius(
            probes_df,
            sites_df,
            radii,
            keys,
            (_compute_sample_fraction(probes_df), site_fraction),
        )
        radii = radii[: radii.index(radius)]
        matches_df = (
            pairs_within(
                probes_df,
                sites_df,
                radius,
                keys=keys,
                condition=condition,
                cell_per_radius=cell_per_radius,
            )
            .withColumn("nearness", F.row_number().over(rank_window))
            .where(F.col("nearness") <= count)
        )
        if radii:
            matches_df = matches_df.where(ranking_distance <= radius)
            matches_df = matches_df.withColumn(
                "_found", F.count("*").over(Window.partitionBy(probe_id))
            )
            matches_df = materialize_to_parquet(
                matches_df.where(F.col("_found") == count).drop("_found")
            )
            probes_df = materialize_to_parquet(
                probes_df.join(matches_df.select(probe_id), probe_id, "left_anti")
            )
        result_dfs.append(matches_df)
    return reduce(DataFrame.unionByName, result_dfs)


def _compute_sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_SQRT_ROWS / math.sqrt(max(1, rows.count())))


def _choose_search_radius(
    probes_df: DataFrame,
    sites_df: DataFrame,
    radii: Sequence[float],
    keys: Sequence[str],
    fractions: tuple[float, float],
) -> tuple[float, int]:
    """Return the first of `radii` within the candidate limit, or else the last, and its cell-to-radius ratio."""

    def is_within_candidate_limit(radius: float, cell_per_radius: int) -> bool:
        return (
            estimate_candidates_per_row(
                probes_df, sites_df, radius, keys, cell_per_radius, fractions
            )
            <= _MAX_CANDIDATES_PER_ROW
        )

    radius = next(
        (
            radius
            for radius in radii[:-1]
            if is_within_candidate_limit(radius, _CELL_TO_RADIUS_RATIO)
        ),
        radii[-1],
    )
    return radius, next(
        (
            ratio
            for ratio in _COARSE_CELL_RATIOS
            if is_within_candidate_limit(radius, ratio)
        ),
        _CELL_TO_RADIUS_RATIO,
    )


def estimate_candidates_per_row(
    probes_df: DataFrame,
    sites_df: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    cell_per_radius: int = _CELL_TO_RADIUS_RATIO,
    fractions: tuple[float, float] = (1.0, 1.0),
) -> float:
    """Estimate how many candidate pairs `pairs_within` would evaluate per shuffled row, without running the join.

    `fractions` holds the sample fractions for probes and sites. The estimate tunes a search but never affects
    its results.
    """
    grid = Grid(radius_m * cell_per_radius)
    probes_df = probes_df.sample(fraction=fractions[0], seed=0)
    sites_df = sites_df.sample(fraction=fractions[1], seed=1)
    probe_cells_df = grid.in_cells_within(probes_df, Point.of("a"), radius_m).select(
        *keys, *CELL_KEYS, F.lit(True).alias("asks")
    )
    combined_df = probe_cells_df.union(
        grid.in_own_cell(sites_df, Point.of("b")).select(
            *keys, *CELL_KEYS, F.lit(False)
        )
    )
    cell_counts_df = combined_df.groupBy(*keys, *CELL_KEYS).agg(
        (F.count_if("asks") / fractions[0]).alias("probes"),
        (F.count_if(~F.col("asks")) / fractions[1]).alias("sites"),
    )
    return (
        cell_counts_df.selectExpr("sum(probes * sites) / sum(probes + sites)").first()[
            0
        ]
        or 0.0
    )
