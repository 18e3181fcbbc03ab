"""Queries for sessionizing, annotating and cleaning tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs import history, merges
from wakeline.operators import (
    compression,
    despiking,
    events,
    sessions,
    smoothing,
    tracks,
)
from wakeline.operators.tracks import TRACK_COLUMNS
from wakeline.queries import inputs
from wakeline.rules import CLEANING_RULES, CORRECTED_RULES
from wakeline.sources.tables import read_table, table_path
from wakeline.streaming.replay import split_into_loads


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of annotated, denoised tracks from the full history of raw feed lines and read it back."""
    return history.clean_history(
        spark, table_path(data_dir, "feed_lines"), inputs.create_scratch_path(spark)
    )


def track_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded files and return the cleaned fixes that are exported."""
    return history.replay_tracks(
        spark,
        inputs.materialize_recorded_files(spark, data_dir),
        inputs.create_scratch_path(spark),
    )


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix with the number, start and end of its vessel's session."""
    annotated_df = inputs.load_annotated_tracks(spark, data_dir).rows
    return annotated_df.select(
        "seq", "mmsi", "ts", "session_no", "session_start", "session_end"
    )


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and fix count of each session in the archive, for auditing data loss."""
    return sessions.count_session_fixes(
        inputs.usable_fixes(spark, data_dir), CLEANING_RULES.gap
    )


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's duration, distance, speed and bearing, with speed and bearing deltas from the previous leg."""
    metric_cols = (
        "interval_s",
        "distance_m",
        "speed_kmh",
        "bearing_deg",
        "speed_delta_kmh",
        "bearing_delta_deg",
    )
    legs_df = inputs.load_annotated_tracks(spark, data_dir).rows.where("NOT is_gap_end")
    return legs_df.select(
        "seq", F.col("prev.seq").alias("prev_seq"), "mmsi", "ts", *metric_cols
    )


def annotate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each fix with its speed, bearing and flags for gaps, pauses, speed changes, turns and noise."""
    return inputs.load_annotated_tracks(spark, data_dir).rows.select(
        *TRACK_COLUMNS, "is_noisy"
    )


def annotate_tracks_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate fixes without flagging false turns at the 0/360 degree wraparound or on a session's first leg."""
    return inputs.load_annotated_tracks(spark, data_dir, CORRECTED_RULES).rows.select(
        *TRACK_COLUMNS, "is_noisy"
    )


def noisy_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixes dropped as noise during cleaning, each with its cause."""
    return events.classify_noise_causes(inputs.load_annotated_tracks(spark, data_dir))


def motion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's event log of gap ends, gap starts, pauses, speed changes and turns."""
    return events.extract_motion_events(inputs.load_annotated_tracks(spark, data_dir))


def render_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fixes with their exported text lines."""
    return history.export_tracks(
        spark, table_path(data_dir, "position_fixes"), inputs.create_scratch_path(spark)
    )


def track_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned fixes with valid coordinates to a table organized by day and cell, and read it back."""
    return history.build_track_store(
        spark, table_path(data_dir, "position_fixes"), inputs.create_scratch_path(spark)
    )


def backfill_track_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfilled reports into the cleaned track table and return the result."""
    archive_path = table_path(data_dir, "position_fixes")
    backfill_path = table_path(data_dir, "backfill_fixes")
    return merges.merge_backfill(
        spark, archive_path, backfill_path, inputs.create_scratch_path(spark)
    ).read()


def incremental_session_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the session table in three incremental loads and return the result."""
    output_path = inputs.create_scratch_path(spark)
    for load_df in split_into_loads(
        read_table(spark, data_dir, "position_fixes"), F.col("seq"), 3
    ):
        table = merges.upsert_sessions(load_df, output_path)
    return table.read()


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove position spikes, keeping only fixes that are reachable from the vessel's last retained fix."""
    return despiking.despike(
        tracks.order_by_vessel(
            tracks.filter_mappable_fixes(read_table(spark, data_dir, "position_fixes"))
        )
    )


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the positions of stored fixes with a forward Kalman filter."""
    return smoothing.smooth(inputs.load_stored_tracks(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the fixes needed to reproduce it within a 50 metre tolerance."""
    return compression.simplify(inputs.load_stored_tracks(spark, data_dir).rows)


def track_synopsis_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-session compression savings and reconstruction error from keeping only flagged fixes."""
    return compression.compute_synopsis_error(
        inputs.load_stored_tracks(spark, data_dir)
    )
