"""Fleet reporting and data quality audit queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import history
from wakeline.operators import audits, lines, reports, sessions, sketches
from wakeline.queries import inputs
from wakeline.queries.ingest import topic_scan
from wakeline.rules import CLEANING_RULES
from wakeline.sources.line_files import split_into_lines
from wakeline.sources.tables import read_table, table_path


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's bounds, fixes, noise, manoeuvres and distance."""
    return sessions.summarize_sessions(
        inputs.load_annotated_tracks(spark, data_dir).rows, CLEANING_RULES.gap
    )


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time under way, time paused and distance per vessel and day."""
    return reports.summarize_vessel_daily_activity(
        inputs.load_stored_tracks(spark, data_dir).rows
    )


def fleet_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vessel, session, manoeuvre and noise counts by day and feed, with subtotals."""
    return reports.roll_up_fleet_events(
        inputs.load_annotated_tracks(spark, data_dir).rows
    )


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vessel traffic, pauses and turns by grid cell."""
    return reports.compute_traffic_density(
        inputs.load_stored_tracks(spark, data_dir).rows
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, noisy and retained raw lines per feed and day."""
    return audits.summarize_feed_quality(read_table(spark, data_dir, "feed_lines"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting gaps caused by receiver outages rather than by vessels."""
    return audits.feed_outages(read_table(spark, data_dir, "position_fixes"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic capture."""
    return audits.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def session_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports delivered to the topic for each session in the source files."""
    source_lines = split_into_lines(read_table(spark, data_dir, "landed_files"))
    return audits.audit_session_losses(source_lines, topic_scan(spark, data_dir))


def shared_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vessel IDs whose positions jump between distant locations."""
    return audits.detect_shared_identities(
        inputs.load_annotated_tracks(spark, data_dir).rows
    )


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessionization results across candidate gap thresholds."""
    return sessions.sweep_session_gaps(inputs.usable_fixes(spark, data_dir))


def noise_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate noise thresholds against the ground-truth labels."""
    labels = read_table(spark, data_dir, "fix_labels")
    return audits.sweep_noise_thresholds(
        inputs.load_annotated_tracks(spark, data_dir).rows, labels
    )


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessel counts per sea area and day from stored sketches."""
    return history.sketch_vessel_counts(
        spark, table_path(data_dir, "position_fixes"), inputs.create_scratch_path(spark)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sailing speed quantiles per grid cell."""
    return sketches.estimate_speed_quantiles(
        inputs.load_stored_tracks(spark, data_dir).rows
    )


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel IDs that account for at least 1% of a day's valid lines."""
    return sketches.find_heavy_hitters(
        lines.filter_valid_fixes(
            lines.parse_lines(read_table(spark, data_dir, "feed_lines"))
        )
    )
