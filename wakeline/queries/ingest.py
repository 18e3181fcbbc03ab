"""Queries for ingesting, transferring and parsing raw lines."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs import history, transport
from wakeline.jobs.transport import FILES_PER_BATCH, POSITION_TOPIC
from wakeline.operators import audits, lines
from wakeline.queries import inputs
from wakeline.sinks.text_files import read_lines
from wakeline.sources.line_files import read_line_files, restore_files
from wakeline.sources.tables import read_table, table_path
from wakeline.sources.topics import StoredTopic, decode_records, scan_topic
from wakeline.streaming.replay import Result, land_in_order, replay
from wakeline.streaming.steps import RunOptions


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position topic's deduplicated records as text lines."""
    return scan_topic(read_table(spark, data_dir, "topic_records"), POSITION_TOPIC)


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the recorded files with its line number within the file."""
    return read_line_files(spark, inputs.materialize_recorded_files(spark, data_dir))


def drop_consecutive_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that duplicate the previous line of the same feed."""
    return lines.deduplicate_consecutive_lines(
        read_table(spark, data_dir, "feed_lines").select("seq", "feed", "line")
    )


def parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed lines into typed fixes, normalizing second and millisecond epoch timestamps."""
    parsed_df = lines.parse_lines(read_table(spark, data_dir, "feed_lines"))
    return lines.filter_valid_fixes(parsed_df).select(
        "seq", "feed", *lines.PARSED_COLUMNS
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of unparseable feed lines, each with its rejection reason."""
    quarantine_df = history.quarantine_lines(
        spark, table_path(data_dir, "feed_lines"), inputs.create_scratch_path(spark)
    )
    return quarantine_df.select("seq", "feed", "line", "reason")


def merge_feed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, counting the copies and source feeds of each."""
    return audits.deduplicate_reports(inputs.usable_fixes(spark, data_dir))


def bulk_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the recorded files to the position topic and return its records."""
    topic = StoredTopic(spark, inputs.create_scratch_path(spark), POSITION_TOPIC)
    transport.publish_files(
        spark, inputs.materialize_recorded_files(spark, data_dir), topic
    )
    return topic.read().select(
        "file_path",
        "line_no",
        "topic",
        "partition_no",
        "record_offset",
        "record_key",
        "record_value",
    )


def folder_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded files through a watched folder and return the load report."""
    files_df = read_table(spark, data_dir, "landed_files")
    return replay(
        files_df,
        F.unix_micros("landed_at"),
        transport.ingest_folder,
        restore_files,
        FILES_PER_BATCH,
    ).read()


def topic_tap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured records through the position topic and return the tap job's output."""

    def run_tap_job(
        spark: SparkSession, input_path: str, output: str, options: RunOptions
    ):
        return transport.tap_topic(
            spark,
            StoredTopic(spark, input_path, POSITION_TOPIC),
            output,
            options=options,
        )

    return replay(
        read_table(spark, data_dir, "topic_records"),
        F.col("record_offset"),
        run_tap_job,
    ).read()


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the position topic as text and count the occurrences of each line."""

    def run_archive_job(
        spark: SparkSession, input_path: str, output: str, options: RunOptions
    ) -> str:
        topic = StoredTopic(spark, input_path, POSITION_TOPIC)
        transport.archive_topic(
            spark, topic, output, archive=f"{output}/text", options=options
        )
        return f"{output}/text"

    archive_path = replay(
        read_table(spark, data_dir, "topic_records"),
        F.col("record_offset"),
        run_archive_job,
    )
    return (
        read_lines(spark, archive_path)
        .groupBy("line")
        .agg(F.count("*").alias("copies"))
    )


def file_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the growing log files and return the published lines with their byte offsets."""
    topic = StoredTopic(spark, inputs.create_scratch_path(spark), POSITION_TOPIC)
    _replay_appends(spark, data_dir, partial(transport.tail_files, topic=topic))
    return decode_records(topic.read()).select(
        "file_path", "line_no", "end_position", "topic", "line"
    )


def file_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay log files through the topic to the text archive, and report archived and pending data per file."""
    topic = StoredTopic(spark, inputs.create_scratch_path(spark), POSITION_TOPIC)
    return _replay_appends(
        spark,
        data_dir,
        partial(
            transport.relay_files,
            topic=topic,
            archive=inputs.create_scratch_path(spark),
        ),
    )


def _replay_appends(
    spark: SparkSession, data_dir: str, job: Callable[..., Result]
) -> Result:
    arrival_order = F.col("append_no")
    write_load = partial(land_in_order, arrival=arrival_order)
    return replay(
        read_table(spark, data_dir, "file_appends"),
        arrival_order,
        job,
        write_load,
        FILES_PER_BATCH,
    )
