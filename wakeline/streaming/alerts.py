"""Streaming pattern detection and alerts. Each function returns the rows finalized in the current micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from wakeline.operators import encounters, fleet_stops, patterns, voyages
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    SESSION_KEYS,
    order_by_vessel,
    drop_noise,
    to_stored_fixes,
)
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import SLICE, Ordered
from wakeline.rules import (
    ALERTING_RULES,
    CLEANING_RULES,
    MIN_STOP_DURATION,
    STOP_PATTERN_WITHIN,
    TrackRules,
)
from wakeline.streaming.event_time import get_watermark_us, timestamp_literal
from wakeline.streaming.steps import BatchState
from wakeline.streaming.tracks import (
    emit_closed_sessions,
    get_closing_sessions,
    update_tracks,
    get_open_sessions,
)

# How long real-time alerts wait for out-of-order fixes.
ALERT_ALLOWED_LATENESS = timedelta(minutes=2)


def long_term_stops(
    step: BatchState,
    fixes: DataFrame,
    rules: TrackRules = ALERTING_RULES,
    within: timedelta = STOP_PATTERN_WITHIN,
) -> DataFrame:
    """Return matches of the fleet-wide stop pattern.

    One state table holds the first three clean fixes of each open or recently closed session, and is also searched
    for matches. A stop is finalized once all sessions ending up to `within` after its own session are known.
    """
    tracks = update_tracks(step, fixes, rules, rules.gap)
    new_clean = drop_noise(tracks).rows.where(~F.col("is_held"))
    rows = (
        new_clean.select(*SESSION_KEYS, "ts", "seq", "is_pause", "is_gap_start")
        .unionByName(get_closing_sessions(tracks.rows), allowMissingColumns=True)
        .withColumn("was_decided", F.lit(False))
    )
    if (previous_state := step.recall("session_openings")) is not None:
        columns = (
            *SESSION_KEYS,
            "session_end",
            F.inline("opening"),
            F.col("is_decided").alias("was_decided"),
        )
        rows = rows.unionByName(previous_state.where("may_open_match").select(*columns))

    session_end = F.col("session_end")
    cutoff_us = get_watermark_us(step, rules.gap) - to_micros(within)
    status_cols = {
        "is_decided": session_end.isNotNull()
        & (session_end <= timestamp_literal(cutoff_us)),
        "may_open_match": session_end.isNull()
        | (session_end > timestamp_literal(cutoff_us - to_micros(within))),
    }
    openings = fleet_stops.aggregate_session_openings(
        rows, F.max("was_decided").alias("was_decided")
    )
    step.remember("session_openings", openings.withColumns(status_cols))
    digests = fleet_stops.openings_to_digests(
        step.recall("session_openings").where(session_end.isNotNull())
    )
    matches = fleet_stops.find_stop_matches(
        digests, within, only=F.col("is_decided") & ~F.col("was_decided")
    )
    return fleet_stops.with_alert(fleet_stops.flatten_matches(matches))


def vessel_patterns(
    step: BatchState, fixes: DataFrame, rules: TrackRules = ALERTING_RULES
) -> DataFrame:
    """Detect signal resumptions, pause onsets and single-vessel stops. State holds two clean fixes per open session."""
    required_cols = ("session_start", "is_gap_end", "is_gap_start", "is_pause")
    tracks = update_tracks(
        step,
        fixes,
        rules,
        rules.gap,
        columns=(*required_cols, "is_noisy"),
        thin=_collapse_steady_runs,
    )
    new_clean = (
        drop_noise(tracks)
        .rows.where(~F.col("is_held"))
        .select(*FIX_COLUMNS, *required_cols)
    )
    previous_state = step.recall("recent_fixes")
    clean = step.with_recalled("recent_fixes", new_clean)
    # A hot key may have few fixes left after filtering, and each split costs a pass per step of every pattern.
    matches = patterns.match_standard_patterns(
        order_by_vessel(clean) if tracks.is_sliced else tracks.with_rows(clean)
    )

    newest_first = Window.partitionBy(*SESSION_KEYS).orderBy(
        F.desc("ts"), F.desc("seq")
    )
    recent = (
        clean.withColumn("age", F.row_number().over(newest_first))
        .where(F.col("age") <= 2)
        .drop("age")
    )
    step.carry_over(
        "recent_fixes",
        recent.join(get_open_sessions(tracks.rows), list(SESSION_KEYS), "left_semi"),
    )
    if previous_state is None:
        return matches
    already_emitted = previous_state.select(F.col("seq").alias("last_seq"))
    return matches.join(already_emitted, "last_seq", "left_anti").select(
        *matches.columns
    )


def silences(
    step: BatchState, fixes: DataFrame, gap: timedelta = CLEANING_RULES.gap
) -> DataFrame:
    """Return the last fix of each vessel that has not reported for longer than `gap`, even if it later resumes.

    A row is emitted once any fix that could fall within the gap would be late.
    """
    return emit_closed_sessions(step, fixes, gap, only_if_silent=True).select(
        F.col("last_fix.seq").alias("last_seq"),
        "mmsi",
        "last_ts",
        "last_fix.latitude",
        "last_fix.longitude",
        shift_timestamp("last_ts", gap).alias("silent_at"),
    )


def ongoing_stops(
    step: BatchState, fixes: DataFrame, duration: timedelta = MIN_STOP_DURATION
) -> DataFrame:
    """Emit each stop as soon as it has lasted `duration`. State holds the first and last fix of each open run."""
    tracks = update_tracks(step, fixes, CLEANING_RULES, ALERT_ALLOWED_LATENESS)
    new_stored = (
        to_stored_fixes(tracks)
        .rows.where("is_new")
        .select(*FIX_COLUMNS, "session_start", "is_pause", "is_new")
    )
    runs = voyages.with_pause_runs(
        tracks.with_rows(step.with_recalled("pause_ends", new_stored))
    ).rows

    already_alerted = (
        F.col("run.seq") != F.col("seq")
    ) & voyages.has_min_pause_duration(duration, until="before.ts")
    should_alert = (
        F.col("is_new") & voyages.has_min_pause_duration(duration) & ~already_alerted
    )
    is_latest_pause = F.col("is_pause") & F.col("after").isNull()
    runs = computed_once(runs.where(should_alert | is_latest_pause).drop(SLICE))

    endpoints = F.array_distinct(
        F.array("run", F.struct("seq", "ts", "latitude", "longitude"))
    )
    open_runs = runs.where(is_latest_pause).join(
        get_open_sessions(tracks.rows), list(SESSION_KEYS), "left_semi"
    )
    step.carry_over(
        "pause_ends", open_runs.select(*SESSION_KEYS, "is_pause", F.inline(endpoints))
    )
    return runs.where(should_alert).select(
        F.col("run.seq").alias("start_seq"),
        "mmsi",
        F.col("run.ts").alias("stop_start"),
        "run.latitude",
        "run.longitude",
        F.col("ts").alias("alert_ts"),
    )


def close_encounters(
    step: BatchState, fixes: DataFrame, window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Aggregate contacts per vessel pair for each newly completed window. Later moving fixes are kept in state."""
    required_cols = ("speed_kmh", "is_noisy", "is_new")
    tracks = update_tracks(
        step,
        fixes,
        CLEANING_RULES,
        ALERT_ALLOWED_LATENESS,
        columns=required_cols,
        thin=_drop_noise_and_pauses,
    )
    moving = step.with_recalled(
        "moving_fixes",
        encounters.filter_moving_fixes(to_stored_fixes(tracks).rows.where("is_new")),
    )
    contact_watermark_us = get_watermark_us(step, ALERT_ALLOWED_LATENESS) - to_micros(
        encounters.CONTACT_TIME_TOLERANCE
    )
    in_complete_window = F.col("ts") < timestamp_literal(
        contact_watermark_us // to_micros(window) * to_micros(window)
    )
    step.carry_over("moving_fixes", moving.where(~in_complete_window))
    return (
        encounters.find_contacts(moving)
        .where(in_complete_window)
        .groupBy(
            *encounters.PAIR_KEYS,
            bucket_start(time_bucket("ts", window), window).alias("window_start"),
        )
        .agg(
            F.count("*").alias("contacts"), F.min("distance_m").alias("min_distance_m")
        )
    )


def _collapse_steady_runs(tracks: Ordered) -> Ordered:
    """Drop noise and the interior fixes of each paused or moving run, without changing standard pattern matches.

    An onset spans the boundary between two runs, and the other patterns fall in a session's first seconds, which are
    kept in full. A run also ends at a slice boundary or before a held fix, so no other slices or batches are needed.
    """
    slice_window = Window.partitionBy(*tracks.slice_keys).orderBy(*tracks.order)
    state = F.when(~F.col("is_held"), F.col("is_pause"))
    is_mid_run = (F.lag(state).over(slice_window) == state) & (
        F.lead(state).over(slice_window) == state
    )
    is_near_session_start = micros_between("session_start", "ts") < to_micros(
        STOP_PATTERN_WITHIN
    )
    return (
        tracks.where(F.col("is_held") | ~F.col("is_noisy"))
        .with_columns(is_mid_run=F.coalesce(is_mid_run, F.lit(False)))
        .where(is_near_session_start | ~F.col("is_mid_run"))
    )


def _drop_noise_and_pauses(tracks: Ordered) -> Ordered:
    return tracks.where(F.col("is_held") | ~(F.col("is_noisy") | F.col("is_pause")))
