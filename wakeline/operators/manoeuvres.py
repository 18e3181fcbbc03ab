"""Detect manoeuvres that span many fixes: gradual turns and loitering."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import shift_timestamp
from wakeline.functions.geo import Point, distance_m, wrap_deg
from wakeline.plans.ordered import (
    Ordered,
    following,
    forward_fill,
    previous,
    running_count,
    running_sum,
    backward_fill,
)
from wakeline.rules import CLEANING_RULES, TrackRules

_NANOMETRES_PER_METRE = 1e9
_MIN_SEQ_SENTINEL = -(2**63)


def detect_gradual_turns(
    tracks: Ordered,
    min_step_deg: float = 1.0,
    min_turn_deg: float = 45.0,
    rules: TrackRules = CLEANING_RULES,
) -> DataFrame:
    """Find runs of same-direction course changes, each too small to flag as a turn, totalling over `min_turn_deg`."""

    def compute_step_deg(from_fix: Column, to_fix: Column) -> Column:
        """Return the signed course change between two fixes, or 0 if it does not qualify as a turn step."""
        course_change = wrap_deg(to_fix["bearing_deg"] - from_fix["bearing_deg"])
        is_turn_step = (
            (from_fix["session_start"] == to_fix["session_start"])
            & (F.least(from_fix["speed_kmh"], to_fix["speed_kmh"]) >= rules.pause_kmh)
            & (F.abs(course_change) > min_step_deg)
            & (F.abs(course_change) <= rules.turn_deg)
        )
        return F.when(is_turn_step, course_change).otherwise(0.0)

    motion = F.struct("session_start", "speed_kmh", "bearing_deg")
    steps = tracks.scan(before=previous(motion), after=following(motion)).with_columns(
        step_in=compute_step_deg(F.col("before"), motion),
        step_out=compute_step_deg(motion, F.col("after")),
    )
    is_run_start = (F.col("step_out") != 0) & (
        F.signum("step_out") != F.signum("step_in")
    )
    return (
        steps.scan(
            start=forward_fill(
                F.when(is_run_start, F.struct("seq", "ts")), inclusive=False
            )
        )
        .rows.where(F.col("step_in") != 0)
        .groupBy(
            F.col("start.seq").alias("start_seq"),
            "mmsi",
            F.col("start.ts").alias("start_ts"),
        )
        .agg(
            F.max("ts").alias("end_ts"),
            F.count("*").alias("step_count"),
            F.sum("step_in").alias("turn_deg"),
        )
        .where(F.abs("turn_deg") > min_turn_deg)
    )


def detect_loitering(
    tracks: Ordered,
    lookback: timedelta = timedelta(minutes=30),
    min_fixes: int = 5,
    min_path_m: float = 2000.0,
    max_displacement_ratio: float = 0.25,
) -> DataFrame:
    """Return fixes whose vessel covered a long path with little net displacement over the `lookback` window.

    For each fix, a probe row is inserted at the start of its window, so the next real fix is the window's first.
    Path length is the difference in cumulative distance, summed in whole nanometres to avoid floating-point error.
    """
    step_nanometres = F.coalesce(
        distance_m(Point.of("before"), Point.of()) * _NANOMETRES_PER_METRE, F.lit(0.0)
    )
    running_totals = tracks.scan(
        before=previous(F.struct("latitude", "longitude"))
    ).scan(
        fix_no=running_count(),
        odometer=running_sum(
            F.rint(step_nanometres).cast("bigint").cast("decimal(18, 0)")
        ),
    )
    fix = F.struct("seq", "ts", "latitude", "longitude", "fix_no", "odometer")
    is_probe = F.col("is_probe")
    fixes_and_probes = running_totals.rows.withColumn(
        "is_probe", F.explode(F.lit([False, True]))
    ).select(
        "mmsi",
        F.when(is_probe, F.greatest(shift_timestamp("ts", -lookback), "session_start"))
        .otherwise(F.col("ts"))
        .alias("ts"),
        F.when(is_probe, _MIN_SEQ_SENTINEL).otherwise(F.col("seq")).alias("seq"),
        "is_probe",
        fix.alias("last"),
    )
    windows = (
        tracks.with_rows(fixes_and_probes)
        .scan(first=backward_fill(F.when(~is_probe, F.col("last"))))
        .rows.where(is_probe)
    )
    path_length = F.col("path_m")
    displacement = F.col("direct_m")
    return windows.select(
        "last.seq",
        "mmsi",
        "last.ts",
        F.col("first.ts").alias("window_start"),
        (F.col("last.fix_no") - F.col("first.fix_no") + 1).alias("fixes"),
        (
            (F.col("last.odometer") - F.col("first.odometer")).cast("double")
            / _NANOMETRES_PER_METRE
        ).alias("path_m"),
        distance_m(Point.of("first"), Point.of("last")).alias("direct_m"),
    ).where(
        (F.col("fixes") >= min_fixes)
        & (path_length >= min_path_m)
        & (displacement < path_length * max_displacement_ratio)
    )
