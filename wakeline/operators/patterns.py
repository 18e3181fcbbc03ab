"""Sequence pattern matching over each vessel's cleaned track."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    buckets_between,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, previous, running_count
from wakeline.rules import STOP_PATTERN_WITHIN


def match_sequence(
    tracks: Ordered,
    steps: Mapping[str, Column],
    *,
    repeat_first: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Find consecutive fixes of a vessel that satisfy the conditions in `steps`, in order.

    The result has `mmsi` and one struct column per step, holding the matched fix's sort keys and position.
    Overlapping matches are all returned. If `within` is set, a match must span strictly less than that duration.

    With `repeat_first`, a match may also start at any earlier fix that satisfies the first condition, regardless
    of the fixes in between. Each such `opening` fix produces one row, and `repeats` counts the fixes that satisfy
    the first condition from that point. The first step's column then holds the last of those fixes.
    """
    if not steps:
        raise ValueError("a pattern needs at least one step")
    if repeat_first and within is None:
        raise ValueError("a repeated first step needs a time bound")
    first_step, *remaining_steps = steps
    last_step = list(steps)[-1]
    fix = F.struct(*tracks.order, "latitude", "longitude")

    tracks = tracks.with_columns(_opens=F.coalesce(steps[first_step], F.lit(False)))
    initial_match = F.struct(fix.alias(first_step))
    if repeat_first:
        tracks = tracks.scan(_opening_no=running_count("_opens"))
        initial_match = initial_match.withField(
            "_last_opening_no", F.col("_opening_no")
        )
    tracks = tracks.with_columns(_match=F.when(F.col("_opens"), initial_match))
    for name in remaining_steps:
        tracks = tracks.scan(_before=previous(F.struct("_match")))
        tracks = tracks.with_columns(
            _match=F.when(steps[name], F.col("_before._match").withField(name, fix))
        )
    if within is not None:
        is_within_limit = micros_between(f"_match.{first_step}.ts", "ts") < to_micros(
            within
        )
        tracks = tracks.with_columns(_match=F.when(is_within_limit, F.col("_match")))

    if repeat_first:
        return _join_candidate_starts(
            tracks.rows, fix, first_step, last_step, within
        ).select("mmsi", "opening", *steps, "repeats")
    return tracks.rows.where(F.col("_match").isNotNull()).select("mmsi", "_match.*")


def detect_vessel_stops(
    clean_tracks: Ordered, within: timedelta = STOP_PATTERN_WITHIN
) -> DataFrame:
    """Find stops where a vessel resumes reporting, pauses and enters another signal gap in less than `within`."""
    steps = {
        "start": F.col("is_gap_end"),
        "pause": F.col("is_pause"),
        "end": F.col("is_gap_start"),
    }
    return match_sequence(clean_tracks, steps, within=within).select(
        F.col("pause.seq").alias("pause_seq"),
        "mmsi",
        F.col("start.ts").alias("start_ts"),
        F.col("pause.ts").alias("pause_ts"),
        F.col("end.ts").alias("end_ts"),
        "pause.latitude",
        "pause.longitude",
        F.col("start.seq").alias("start_seq"),
        F.col("end.seq").alias("end_seq"),
    )


def detect_pause_onsets(clean_tracks: Ordered) -> DataFrame:
    """Find each pause fix that immediately follows a non-pause fix."""
    return match_sequence(
        clean_tracks, {"before": ~F.col("is_pause"), "pause": F.col("is_pause")}
    ).select(
        F.col("pause.seq").alias("pause_seq"),
        "mmsi",
        F.col("before.seq").alias("before_seq"),
        F.col("before.ts").alias("before_ts"),
        F.col("pause.ts").alias("pause_ts"),
        "pause.latitude",
        "pause.longitude",
    )


def match_standard_patterns(clean_tracks: Ordered) -> DataFrame:
    """Union signal resumptions, pause onsets and vessel stops, reporting the first and last fix of each match."""

    def normalize_matches(
        pattern: str, matches: DataFrame, first_prefix: str, last_prefix: str
    ) -> DataFrame:
        return matches.select(
            F.lit(pattern).alias("pattern"),
            F.col(f"{first_prefix}seq").alias("first_seq"),
            "mmsi",
            F.col(f"{first_prefix}ts").alias("first_ts"),
            F.col(f"{last_prefix}seq").alias("last_seq"),
            F.col(f"{last_prefix}ts").alias("last_ts"),
        )

    return (
        normalize_matches(
            "signal_resumption", clean_tracks.rows.where("is_gap_end"), "", ""
        )
        .union(
            normalize_matches(
                "pause_onset", detect_pause_onsets(clean_tracks), "before_", "pause_"
            )
        )
        .union(
            normalize_matches(
                "vessel_stop", detect_vessel_stops(clean_tracks), "start_", "end_"
            )
        )
    )


def _join_candidate_starts(
    df: DataFrame, fix: Column, first_step: str, last_step: str, within: timedelta
) -> DataFrame:
    """Join each match of consecutive fixes to its candidate start fixes using a time-bucketed range join."""
    has_match = F.col("_match").isNotNull()
    starts_and_matches = computed_once(
        df.where(F.col("_opens") | has_match).select(
            "mmsi", "_opens", "_opening_no", "_match", fix.alias("opening")
        )
    )
    candidate_starts = starts_and_matches.where("_opens").select(
        "mmsi",
        "opening",
        "_opening_no",
        time_bucket("opening.ts", within).alias("_bucket"),
    )
    start_buckets = buckets_between(
        shift_timestamp(f"{last_step}.ts", -within), f"{first_step}.ts", within
    )
    matches = (
        starts_and_matches.where(has_match)
        .select("mmsi", "_match.*")
        .withColumn("_bucket", F.explode(start_buckets))
    )
    return (
        salted_join(candidate_starts, matches, ["mmsi", "_bucket"])
        .withColumn("repeats", F.col("_last_opening_no") - F.col("_opening_no") + 1)
        .where(
            (F.col("repeats") > 0)
            & (micros_between("opening.ts", f"{last_step}.ts") < to_micros(within))
        )
    )
