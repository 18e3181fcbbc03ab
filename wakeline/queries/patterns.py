"""Queries for stop alerts and other patterns in recorded tracks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs import history
from wakeline.operators import events, fleet_stops, manoeuvres, patterns
from wakeline.queries import inputs
from wakeline.rules import ALERTING_RULES


def long_term_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches of the fleet-wide long-term stop pattern in the archive."""
    return fleet_stops.flatten_matches(
        fleet_stops.long_term_stops(_load_session_digests(spark, data_dir))
    )


def stop_alert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's total and cross-vessel alert counts, and whether the single-vessel rule confirms it."""
    return fleet_stops.count_alerts_per_stop(_load_session_digests(spark, data_dir))


def stop_alert_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded files and return the resulting long-term stop alerts."""
    return history.replay_stop_alerts(
        spark,
        inputs.materialize_recorded_files(spark, data_dir),
        inputs.create_scratch_path(spark),
    )


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a single vessel starts transmitting, pauses and stops transmitting within 20 seconds."""
    return patterns.detect_vessel_stops(
        inputs.clean_tracks(spark, data_dir, ALERTING_RULES)
    ).drop("start_seq", "end_seq")


def signal_resumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each time a vessel resumes transmitting, with the gap duration and distance moved."""
    return events.find_signal_resumptions(
        inputs.load_annotated_tracks(spark, data_dir, ALERTING_RULES)
    )


def pause_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vessel's transitions into the paused state."""
    return patterns.detect_pause_onsets(
        inputs.clean_tracks(spark, data_dir, ALERTING_RULES)
    )


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match one or more turns immediately followed by a speed change and then a pause, all within ten minutes."""
    steps = {
        "turn": F.col("is_turn"),
        "change": F.col("is_speed_change"),
        "pause": F.col("is_pause"),
    }
    matches_df = patterns.match_sequence(
        inputs.clean_tracks(spark, data_dir),
        steps,
        repeat_first=True,
        within=timedelta(minutes=10),
    )
    return matches_df.select(
        F.col("opening.seq").alias("first_seq"),
        F.col("pause.seq").alias("pause_seq"),
        "mmsi",
        F.col("opening.ts").alias("first_ts"),
        F.col("change.seq").alias("change_seq"),
        F.col("pause.ts").alias("pause_ts"),
        F.col("repeats").alias("turns"),
    )


def gradual_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large course changes made in increments too small to trigger the turn flag."""
    return manoeuvres.detect_gradual_turns(inputs.load_stored_tracks(spark, data_dir))


def loitering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixes where a vessel has been moving for 30 minutes with little net displacement."""
    return manoeuvres.detect_loitering(inputs.load_stored_tracks(spark, data_dir))


def _load_session_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_stops.build_session_digests(
        inputs.clean_tracks(spark, data_dir, ALERTING_RULES).rows
    )
