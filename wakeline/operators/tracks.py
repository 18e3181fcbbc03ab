"""Core track cleaning: sessionization, leg metrics and motion flags.

A track is one vessel's fixes in time order. Tracks are passed as `Ordered`, so that a chain of
operators needs only one shuffle and a heavily skewed vessel id is still spread over many tasks.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import geo, text
from wakeline.functions.clock import (
    to_micros,
    micros_between,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from wakeline.functions.geo import Point
from wakeline.plans.ordered import (
    Ordered,
    following,
    forward_fill,
    previous,
    running_count,
    backward_fill,
)
from wakeline.rules import CLEANING_RULES, TrackRules

FIX_COLUMNS = ("seq", "mmsi", "ts", "latitude", "longitude")
FLAG_COLUMNS = ("is_gap_end", "is_gap_start", "is_pause", "is_speed_change", "is_turn")
ANNOTATION_COLUMNS = ("session_start", "speed_kmh", "bearing_deg", *FLAG_COLUMNS)
TRACK_COLUMNS = (*FIX_COLUMNS, *ANNOTATION_COLUMNS)
SESSION_KEYS = ("mmsi", "session_start")

# All the state that annotation needs from earlier fixes, so a track can be continued without rereading them.
HISTORY = "history"
HISTORY_COLUMNS = ("prev", "prev_motion", "session_start")

# Maximum formatted size of one timestamp, five flags and two doubles.
_RENDERED_VALUE_BYTES = 29 + 5 * 5 + 2 * 24


def filter_usable_fixes(fixes: DataFrame) -> DataFrame:
    """Keep fixes with a timestamp, a vessel id and finite coordinates, even if those are out of range."""
    has_required_fields = F.col("ts").isNotNull() & F.col("mmsi").isNotNull()
    return fixes.where(
        has_required_fields & geo.is_finite("latitude") & geo.is_finite("longitude")
    )


def filter_mappable_fixes(fixes: DataFrame) -> DataFrame:
    """Keep fixes with a timestamp, a vessel id and coordinates in the valid range."""
    return fixes.where(
        F.col("ts").isNotNull()
        & F.col("mmsi").isNotNull()
        & geo.is_valid_position(Point.of())
    )


def order_by_vessel(fixes: DataFrame, ties: Sequence[str] = ("seq",)) -> Ordered:
    """Order each vessel's usable fixes by `ts`, using the `ties` columns as tie-breakers."""
    return Ordered.of(fixes, ["mmsi"], ["ts", *ties]).with_hot_rows_stored()


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return `value > threshold`, but false for null and for NaN, which Spark ranks above every number."""
    return F.coalesce(~F.isnan(value) & (value > threshold), F.lit(False))


def leg_speed_kmh(distance_m: Column, interval_s: Column) -> Column:
    """Return a leg's mean speed. A zero interval gives infinity if the vessel moved and NaN if it did not."""
    zero_interval_speed = F.when(distance_m > 0, math.inf).when(
        distance_m == 0, math.nan
    )
    return F.when(interval_s > 0, distance_m / interval_s * 3.6).otherwise(
        zero_interval_speed
    )


def annotate(tracks: Ordered, rules: TrackRules = CLEANING_RULES) -> Ordered:
    """Add session columns, incoming leg metrics and motion flags to every fix. No rows are dropped.

    Sessions: `session_no`, `session_start`, `session_end` (the last timestamp plus the gap), `is_gap_end` on the
    first fix, `closes_session` on the last, and `is_gap_start` on the last unless it is also the first.
    Legs: `prev` (the vessel's previous fix, even from an earlier session), `interval_s`, `distance_m`,
    `speed_kmh`, `bearing_deg`, `speed_delta_kmh` and `bearing_delta_deg`. A session's first fix has no leg;
    its speed and bearing are 0. Flags: `is_pause`, `is_speed_change`, `is_turn` and `is_noisy`, never null.

    If a `HISTORY` column is present, it supplies the state of the fixes before each vessel's first row.
    """
    fix = F.struct(*tracks.order, "latitude", "longitude")
    tracks = _fill_from_history(
        tracks.scan(prev=previous(fix), next_ts=following("ts")), "prev"
    )
    tracks = _fill_from_history(
        tracks.transform(lambda df: _measure_legs(df, rules.gap)), "session_start"
    )
    tracks = tracks.scan(
        prev_motion=previous(F.struct("speed_kmh", "bearing_deg", "is_gap_end")),
        session_no=running_count("is_gap_end"),
        session_start=forward_fill("session_start"),
        session_end=backward_fill(
            F.when(F.col("closes_session"), shift_timestamp("ts", rules.gap))
        ),
    )
    return _fill_from_history(tracks, "prev_motion").transform(
        lambda df: _flag_motion(df, rules)
    )


def drop_noise(annotated: Ordered) -> Ordered:
    """Remove noisy fixes. Annotations are not recomputed, so a session can lose its `is_gap_start` fix."""
    return annotated.where(~F.col("is_noisy"))


def to_stored_fixes(annotated: Ordered) -> Ordered:
    """Keep cleaned fixes with a valid position, and add `fix_day`, `cell_y` and `cell_x`.

    Speeds must be finite, which leaves at most one fix per vessel per second, however many reports it sends.
    """
    position = Point.of()
    return (
        drop_noise(annotated)
        .where(geo.is_finite("speed_kmh") & geo.is_valid_position(position))
        .with_columns(
            fix_day=utc_date("ts"),
            cell_y=geo.grid_cell_index(position.latitude),
            cell_x=geo.grid_cell_index(position.longitude),
        )
    )


def render(fixes: DataFrame) -> DataFrame:
    """Add `rendered`, the export line of an annotated fix, and `head`, its prefix before speed and bearing."""
    flags = ("is_gap_start", "is_gap_end", "is_pause", "is_speed_change", "is_turn")
    prefix = text.format_template(
        text.TRACK_PREFIX_TEMPLATE,
        text.format_utc_timestamp("ts"),
        F.col("mmsi"),
        *map(F.col, flags),
    )
    suffix = text.format_template(
        text.TRACK_SUFFIX_TEMPLATE, F.col("speed_kmh"), F.col("bearing_deg")
    )
    return fixes.withColumn("head", prefix).withColumn(
        "rendered", F.concat("head", suffix)
    )


def max_rendered_bytes(fixes: DataFrame) -> int:
    """Return an upper bound on the byte length of a line from `render`. Only the vessel id has no fixed limit."""
    max_id_bytes = fixes.agg(F.max(F.octet_length("mmsi"))).first()[0] or 0
    return (
        len(text.TRACK_PREFIX_TEMPLATE + text.TRACK_SUFFIX_TEMPLATE)
        + _RENDERED_VALUE_BYTES
        + max_id_bytes
    )


def _fill_from_history(tracks: Ordered, *column_names: str) -> Ordered:
    if HISTORY not in tracks.rows.columns:
        return tracks
    return tracks.with_columns(
        **{name: F.coalesce(name, f"{HISTORY}.{name}") for name in column_names}
    )


def _measure_legs(df: DataFrame, gap: timedelta) -> DataFrame:
    def is_session_gap(start: str, end: str) -> Column:
        return F.coalesce(micros_between(start, end) > to_micros(gap), F.lit(True))

    has_leg = ~F.col("is_gap_end")
    prev_position = Point.of("prev")
    position = Point.of()
    speed = leg_speed_kmh(F.col("distance_m"), F.col("interval_s"))
    return (
        df.withColumns(
            {
                "is_gap_end": is_session_gap("prev.ts", "ts"),
                "closes_session": is_session_gap("ts", "next_ts"),
            }
        )
        .withColumns(
            {
                "session_start": F.when(~has_leg, F.col("ts")),
                "is_gap_start": has_leg & F.col("closes_session"),
                "interval_s": F.when(has_leg, seconds_between("prev.ts", "ts")),
                "distance_m": F.when(has_leg, geo.distance_m(prev_position, position)),
                "bearing_deg": F.when(
                    has_leg, geo.bearing_deg(prev_position, position)
                ).otherwise(0.0),
            }
        )
        .withColumn("speed_kmh", F.when(has_leg, speed).otherwise(0.0))
        .drop("next_ts")
    )


def _flag_motion(df: DataFrame, rules: TrackRules) -> DataFrame:
    has_leg = ~F.col("is_gap_end")
    has_delta = (
        has_leg & ~F.col("prev_motion.is_gap_end")
        if rules.skip_first_delta
        else has_leg
    )
    speed = F.col("speed_kmh")
    speed_delta = F.when(has_delta, speed - F.col("prev_motion.speed_kmh"))
    bearing_delta = F.when(
        has_delta, F.col("bearing_deg") - F.col("prev_motion.bearing_deg")
    )
    if rules.wrap_bearing:
        bearing_delta = geo.wrap_deg(bearing_delta)
    return df.withColumns(
        {
            "speed_delta_kmh": speed_delta,
            "bearing_delta_deg": bearing_delta,
            "is_pause": has_leg & (speed < rules.pause_kmh),
            "is_speed_change": exceeds(F.abs(speed_delta), rules.speed_change_kmh),
            "is_turn": exceeds(F.abs(bearing_delta), rules.turn_deg),
            "is_noisy": exceeds(speed, rules.noise_kmh)
            | exceeds(F.abs(bearing_delta), rules.noise_turn_deg),
        }
    )
