"""Stop detection, trip extraction and origin-destination flow aggregation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import to_micros, micros_between, seconds_between
from wakeline.functions.geo import Point, distance_m
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import (
    SLICE,
    Ordered,
    following,
    forward_fill,
    previous,
    running_count,
    running_sum,
)
from wakeline.rules import MIN_STOP_DURATION

ROUTE_KEYS = ("from_y", "from_x", "to_y", "to_x")

_NANOMETRES_PER_METRE = 1e9


def with_pause_runs(stored_fixes: Ordered, *extra_columns: str) -> Ordered:
    """Add `run` to each pause: the first fix of its run of consecutive pauses, including `extra_columns`.

    Also adds `ends_run` and the vessel's adjacent stored fixes, `before` and `after`. A session's first fix is never
    a pause, but it may have been dropped for an invalid position, so runs are also split at session boundaries.
    """
    if "before" not in stored_fixes.rows.columns:
        stored_fixes = _with_neighbours(stored_fixes)
    is_pause = F.col("is_pause")
    first_fix = F.when(
        is_pause & ~_is_pause_in_same_session("before"),
        F.struct("seq", "ts", "latitude", "longitude", *extra_columns),
    )
    return stored_fixes.scan(run=forward_fill(first_fix)).with_columns(
        run=F.when(is_pause, F.col("run")),
        ends_run=is_pause & ~_is_pause_in_same_session("after"),
    )


def has_min_pause_duration(min_duration: timedelta, until: str = "ts") -> Column:
    """Return whether the row's pause run has lasted at least `min_duration` as of the timestamp column `until`."""
    return micros_between("run.ts", until) >= to_micros(min_duration)


def stop_episodes(
    stored_fixes: Ordered, min_duration: timedelta = MIN_STOP_DURATION
) -> DataFrame:
    """Return one row per pause run lasting at least `min_duration`, located at its first fix."""
    return (
        with_pause_runs(stored_fixes)
        .rows.where("is_pause")
        .withColumn("drift_m", distance_m(Point.of("run"), Point.of()))
        .groupBy(
            F.col("run.seq").alias("start_seq"),
            "mmsi",
            F.col("run.ts").alias("stop_start"),
            "run.latitude",
            "run.longitude",
        )
        .agg(
            F.max_by("seq", "ts").alias("end_seq"),
            F.max("ts").alias("stop_end"),
            F.count("*").alias("fixes"),
            F.max("drift_m").alias("drift_m"),
        )
        .where(micros_between("stop_start", "stop_end") >= to_micros(min_duration))
        .select(
            "start_seq",
            "end_seq",
            "mmsi",
            "stop_start",
            "stop_end",
            "latitude",
            "longitude",
            "fixes",
            "drift_m",
        )
    )


def build_voyage_log(
    stored_fixes: Ordered, min_stop_duration: timedelta = MIN_STOP_DURATION
) -> DataFrame:
    """Add the fix number, cumulative distance (`odometer`), pause run and latest `departure` to stored fixes.

    Distance is summed in integer nanometres, so a short trip late in a long track loses no precision.
    """
    leg_nanometres = F.coalesce(
        distance_m(Point.of("before"), Point.of()) * _NANOMETRES_PER_METRE, F.lit(0.0)
    )
    numbered_fixes = _with_neighbours(stored_fixes).scan(
        fix_no=running_count(),
        odometer=running_sum(leg_nanometres.cast("bigint").cast("decimal(18, 0)")),
    )
    extra_columns = ("fix_no", "odometer", "cell_y", "cell_x")
    runs = with_pause_runs(numbered_fixes, *extra_columns).with_columns(
        ends_stop=F.col("ends_run") & has_min_pause_duration(min_stop_duration)
    )
    departure_fix = F.when(
        F.col("ends_stop"), F.struct("seq", "ts", "session_start", *extra_columns)
    )
    return runs.scan(departure=forward_fill(departure_fix, inclusive=False)).rows


def extract_trips(voyage_log: DataFrame) -> DataFrame:
    """Return one row per trip in the output of `build_voyage_log`.

    A trip runs from the departure from one stop to the arrival at the next stop in the same session.
    """
    path_nanometres = F.col("run.odometer") - F.col("departure.odometer")
    return voyage_log.where(
        F.col("ends_stop")
        & (F.col("departure.session_start") == F.col("session_start"))
    ).select(
        F.col("departure.seq").alias("depart_seq"),
        F.col("run.seq").alias("arrive_seq"),
        "mmsi",
        F.col("departure.ts").alias("depart_ts"),
        F.col("run.ts").alias("arrive_ts"),
        (F.col("run.fix_no") - F.col("departure.fix_no") + 1).alias("fixes"),
        seconds_between("departure.ts", "run.ts").alias("duration_s"),
        (path_nanometres.cast("double") / _NANOMETRES_PER_METRE).alias("path_m"),
        F.col("departure.cell_y").alias("from_y"),
        F.col("departure.cell_x").alias("from_x"),
        F.col("run.cell_y").alias("to_y"),
        F.col("run.cell_x").alias("to_x"),
    )


def with_route_stats(trips: DataFrame) -> DataFrame:
    """Keep trips between different cells, and add their route's trip count (`route_trips`) and `is_typical`.

    `is_typical` marks the trip with the median duration, using the lower median for an even count.
    """
    changes_cell = (F.col("from_y") != F.col("to_y")) | (
        F.col("from_x") != F.col("to_x")
    )
    ranked = Ordered.of(
        computed_once(trips.where(changes_cell)),
        ROUTE_KEYS,
        ["duration_s", "depart_seq"],
    ).scan(from_below=running_count(), from_above=running_count(backward=True))
    rank_asc = F.col("from_below")
    rank_desc = F.col("from_above")
    return ranked.rows.withColumns(
        {
            "route_trips": rank_asc + rank_desc - 1,
            "is_typical": (rank_desc - rank_asc).between(0, 1),
        }
    ).drop("from_below", "from_above", SLICE)


def trip_flows(trips: DataFrame) -> DataFrame:
    """Compute trip count, vessel count, median duration and mean path length per ordered pair of different cells."""
    return (
        with_route_stats(trips)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("mmsi").alias("vessels"),
            F.max(F.when(F.col("is_typical"), F.col("duration_s"))).alias(
                "median_duration_s"
            ),
            F.avg("path_m").alias("mean_path_m"),
        )
    )


def _with_neighbours(stored_fixes: Ordered) -> Ordered:
    return stored_fixes.scan(
        before=previous(
            F.struct("session_start", "is_pause", "ts", "latitude", "longitude")
        ),
        after=following(F.struct("session_start", "is_pause")),
    )


def _is_pause_in_same_session(neighbour: str) -> Column:
    same_session = F.col(f"{neighbour}.session_start").eqNullSafe(
        F.col("session_start")
    )
    return same_session & F.col(f"{neighbour}.is_pause")
