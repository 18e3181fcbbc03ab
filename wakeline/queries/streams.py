"""Queries that replay a recorded table through a streaming job and return its final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs import live_feed, live_fixes
from wakeline.jobs.transport import ALERT_TOPIC, POSITION_TOPIC
from wakeline.queries import inputs
from wakeline.sources.tables import read_table
from wakeline.sources.topics import StoredTopic
from wakeline.streaming.replay import replay
from wakeline.streaming.steps import RunOptions


def track_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotated, denoised tracks from the live feed."""
    return _replay_table(spark, data_dir, "feed_lines", live_feed.clean_live_tracks)


def stop_alert_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term stop matches in the live feed that trigger a console alert."""
    return _replay_table(spark, data_dir, "feed_lines", live_feed.print_stop_alerts)


def stop_alert_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert lines that the live feed job writes to hourly directories."""
    return _replay_table(
        spark, data_dir, "feed_lines", live_feed.file_stop_alerts
    ).withColumnRenamed("line", "alert")


def stop_alert_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the live feed job publishes to the alert topic."""
    job = partial(
        live_feed.publish_stop_alerts,
        topic=StoredTopic(spark, inputs.create_scratch_path(spark), ALERT_TOPIC),
    )
    records = _replay_table(spark, data_dir, "feed_lines", job)
    return records.select(
        "pause_seq", "start_seq", "topic", "record_key", "record_value"
    )


def topic_to_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotated, denoised tracks from the partitioned position topic, with each fix's record metadata."""
    return (
        _replay_topic(spark, data_dir, live_feed.clean_live_tracks)
        .select("seq.*", "*")
        .drop("seq")
    )


def topic_to_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert topic records for long-term stops detected in the partitioned position topic."""
    job = partial(
        live_feed.publish_stop_alerts,
        topic=StoredTopic(spark, inputs.create_scratch_path(spark), ALERT_TOPIC),
    )
    records = _replay_topic(spark, data_dir, job)
    return records.select(
        "mmsi",
        "pause_ts",
        "start_mmsi",
        "start_ts",
        "topic",
        "record_key",
        "record_value",
    )


def session_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes received per vessel session on the live feed."""
    return _replay_table(spark, data_dir, "feed_lines", live_feed.audit_sessions)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove consecutive duplicates from the live feed."""
    return _replay_table(
        spark, data_dir, "feed_lines", live_feed.forward_without_repeats
    )


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, invalid lines and vessels per feed over ten-minute sliding windows."""
    return _replay_table(spark, data_dir, "feed_lines", live_fixes.monitor_throughput)


def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the event-time lag of each feed's fixes."""
    return _replay_table(spark, data_dir, "position_fixes", live_fixes.track_event_time)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late fixes that arrive after their two-minute session window would have closed."""
    return _replay_table(
        spark, data_dir, "position_fixes", live_fixes.divert_late_fixes
    )


def stream_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate streamed fixes in two-minute session windows, including noisy fixes."""
    return _replay_table(
        spark, data_dir, "position_fixes", live_fixes.annotate_sessions
    )


def stream_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signal resumptions, pause onsets and single-vessel stops in the stream."""
    return _replay_table(spark, data_dir, "position_fixes", live_fixes.detect_patterns)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuously updated table of each vessel's last known position."""
    return _replay_table(
        spark, data_dir, "position_fixes", live_fixes.keep_latest_positions
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vessels that stop reporting for more than 135 minutes."""
    return _replay_table(spark, data_dir, "position_fixes", live_fixes.alert_silences)


def stream_ongoing_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vessels that have been stationary for ten minutes."""
    return _replay_table(
        spark, data_dir, "position_fixes", live_fixes.alert_ongoing_stops
    )


def stream_close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for moving vessels within 500 metres of each other, per ten-minute window."""
    return _replay_table(
        spark, data_dir, "position_fixes", live_fixes.warn_close_encounters
    )


def stream_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running quantile estimates of each feed's delivery delay."""
    return _replay_table(spark, data_dir, "position_fixes", live_fixes.summarize_delays)


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, job: Callable
) -> DataFrame:
    return replay(read_table(spark, data_dir, table), F.col("seq"), job).read()


def _replay_topic(spark: SparkSession, data_dir: str, job: Callable) -> DataFrame:
    """Replay topic records in offset order. Partitions with low starting offsets run far ahead of the others."""
    records = read_table(spark, data_dir, "topic_records")
    num_partitions = (
        records.where(F.col("topic") == POSITION_TOPIC)
        .select("partition_no")
        .distinct()
        .count()
    )

    def run_topic_job(
        spark: SparkSession, input_dir: str, output_dir: str, options: RunOptions
    ):
        return job(
            spark,
            StoredTopic(spark, input_dir, POSITION_TOPIC, max(num_partitions, 1)),
            output_dir,
            options=options,
        )

    return replay(records, F.col("record_offset"), run_topic_job).read()
