"""Derive motion events, noise causes and signal resumptions from annotated tracks."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import to_micros, micros_between, seconds_between
from wakeline.functions.geo import Point, distance_m, is_same_position
from wakeline.operators.tracks import FIX_COLUMNS, FLAG_COLUMNS, drop_noise, exceeds
from wakeline.plans.ordered import Ordered, forward_fill, previous, running_count
from wakeline.rules import CLEANING_RULES, TrackRules


def extract_motion_events(annotated: Ordered) -> DataFrame:
    """Return one row per flag set on a clean fix, with event number and time since the last, per vessel and type."""
    event_types = [flag.removeprefix("is_") for flag in FLAG_COLUMNS]
    scans, events = {}, []
    for event_type in event_types:
        is_event = F.col(f"is_{event_type}")
        scans[f"{event_type}_no"] = running_count(is_event)
        scans[f"last_{event_type}"] = forward_fill(
            F.when(is_event, F.col("ts")), inclusive=False
        )
        events.append(
            F.struct(
                is_event.alias("occurs"),
                F.lit(event_type).alias("event"),
                F.col(f"{event_type}_no").alias("event_no"),
                seconds_between(f"last_{event_type}", "ts").alias("since_last_s"),
            )
        )
    return (
        drop_noise(annotated)
        .scan(**scans)
        .rows.select(*FIX_COLUMNS, F.inline(F.array(*events)))
        .where("occurs")
        .select(
            "seq",
            "event",
            "mmsi",
            "ts",
            "latitude",
            "longitude",
            "event_no",
            "since_last_s",
        )
    )


def classify_noise_causes(
    annotated: Ordered, rules: TrackRules = CLEANING_RULES
) -> DataFrame:
    """Return noisy fixes with the first matching `cause`. Only the first two causes indicate a bad position."""
    is_stationary = F.coalesce(
        is_same_position(Point.of("prev"), Point.of()), F.lit(False)
    )
    speed = F.col("speed_kmh")
    cause = (
        F.when(speed == math.inf, "zero_interval")
        .when(exceeds(speed, rules.noise_kmh), "too_fast")
        .when(F.col("prev_motion.is_gap_end"), "first_leg")
        .when(is_stationary | F.col("before.unmoved"), "standstill")
        .when(F.abs("bearing_delta_deg") >= 360 - rules.noise_turn_deg, "across_north")
        .otherwise("sharp_turn")
    )
    return (
        annotated.scan(
            before=previous(F.struct("is_noisy", is_stationary.alias("unmoved")))
        )
        .rows.where("is_noisy")
        .select(
            "seq",
            "mmsi",
            "ts",
            "speed_kmh",
            cause.alias("cause"),
            F.col("before.is_noisy").alias("after_noise"),
        )
    )


def find_signal_resumptions(
    annotated: Ordered, long_gap_threshold: timedelta = CLEANING_RULES.gap
) -> DataFrame:
    """Return each session's first fix, with the time elapsed and distance moved since the vessel's previous fix."""
    is_long_gap = micros_between("prev.ts", "ts") > to_micros(long_gap_threshold)
    return annotated.rows.where("is_gap_end").select(
        "seq",
        "mmsi",
        "ts",
        F.col("prev.seq").alias("last_seq"),
        F.col("prev.ts").alias("last_ts"),
        seconds_between("prev.ts", "ts").alias("silence_s"),
        distance_m(Point.of("prev"), Point.of()).alias("moved_m"),
        F.coalesce(is_long_gap, F.lit(False)).alias("is_long_silence"),
    )
