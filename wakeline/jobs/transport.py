"""Jobs that move lines between files and topics, and load them into tables."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.lines import (
    invalid_lines,
    label_lines,
    parse_lines,
    filter_valid_fixes,
)
from wakeline.plans.lineage import computed_once
from wakeline.schemas import FILE_APPENDS_SCHEMA
from wakeline.sinks.console import ConsoleSink, print_lines
from wakeline.sinks.tables import AppendTable, UpsertTable
from wakeline.sinks.text_files import write_lines
from wakeline.sources.folder import Folder
from wakeline.sources.line_files import number_lines, read_line_files, stream_line_files
from wakeline.sources.listing import many_small_files
from wakeline.sources.tables import stream_folder
from wakeline.sources.topics import RECORD_KEYS, StoredTopic, Topic, decode_records
from wakeline.streaming.intake import deduplicate_records
from wakeline.streaming.steps import (
    CATCH_UP,
    LIVE,
    RunOptions,
    BatchState,
    run_batches,
    run_steps,
)
from wakeline.streaming.tailing import get_file_positions, extract_complete_lines

POSITION_TOPIC = "first"
ALERT_TOPIC = "longtermevent"
FILES_PER_BATCH = 2000

_RATE_LIMITED_RUN_OPTIONS = RunOptions(batch_limit=FILES_PER_BATCH)
_LOAD_REPORT_SCHEMA = (
    "file_path string, feed string, line_count bigint, fixes bigint, rejected bigint"
)


def tap_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    *,
    console: ConsoleSink = print_lines,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Print every record of `topic` in full with a label prefix, and append the printed lines to `output/shown`."""
    table = AppendTable(spark, f"{output}/shown")
    labelled = label_lines(
        decode_records(topic.read_stream(options.batch_limit))
    ).select(*RECORD_KEYS, "shown")
    run_batches(
        labelled,
        output,
        lambda batch, batch_id: console(table.append(batch_id, batch).select("shown")),
        options,
    )
    return table


def publish_files(
    spark: SparkSession, source: str, topic: Topic, *, delivery: str | None = None
) -> Topic:
    """Publish every line of the files in `source` unchanged. Each feed goes to a single partition, in order.

    `delivery` is an idempotency key: a stored topic ignores a second run with the same value.
    """
    messages = read_line_files(spark, source).withColumnRenamed("line", "record_value")
    topic.publish(
        messages, ["feed", "file_path", "line_no"], delivery or uuid.uuid4().hex
    )
    return topic


def tail_files(
    spark: SparkSession,
    source: str,
    output: str,
    topic: Topic,
    *,
    options: RunOptions = _RATE_LIMITED_RUN_OPTIONS,
) -> UpsertTable:
    """Publish each complete line of growing log files, and save each file's read offset in `output/positions`.

    `source` is a directory where Parquet files of append events arrive, in order for each log file.
    """
    positions = UpsertTable(spark, f"{output}/positions", ["file_path"])

    def process_batch(state: BatchState, appends: DataFrame) -> None:
        messages = extract_complete_lines(state, appends, output).withColumnRenamed(
            "line", "record_value"
        )
        topic.publish(
            messages, ["file_path", "line_no", "end_position"], state.delivery
        )
        updated_files = get_file_positions(state).join(
            appends.select("file_path").distinct(), "file_path"
        )
        pending_bytes = (
            F.zeroifnull(F.length("chunk")).cast("bigint").alias("pending_bytes")
        )
        positions.merge(
            state.number,
            updated_files.select(
                "file_path", F.zeroifnull("position").alias("position"), pending_bytes
            ),
        )

    stream = stream_folder(spark, source, FILE_APPENDS_SCHEMA, options.batch_limit)
    run_steps(stream, output, process_batch, replace(options, end_of_input=False))
    return positions


def archive_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    *,
    archive: str | None = None,
    console: ConsoleSink = print_lines,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Append each record of `topic` as a line to text files in `archive`, or print it if `archive` is None.

    A null value is written as `null`. `output/ledger` lists every archived record and its size.
    """
    return _archive_records(
        spark, topic.read_stream(options.batch_limit), output, archive, console, options
    )


def relay_files(
    spark: SparkSession,
    source: str,
    output: str,
    topic: StoredTopic,
    archive: str,
    *,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Relay log file appends through `topic` into `archive`, and return line and byte counts per file.

    The two stages run sequentially in catch-up mode and resume independently from `output/tail` and `output/archive`.
    To relay continuously, run `tail_files` and `archive_topic` concurrently.
    """
    options = replace(options, every=None)
    positions = tail_files(spark, source, f"{output}/tail", topic, options=options)
    records = topic.read_stream(options.batch_limit, beside="file_path string")
    ledger = _archive_records(
        spark, records, f"{output}/archive", archive, print_lines, options
    )
    archived_totals = (
        ledger.read()
        .groupBy("file_path")
        .agg(F.count("*").alias("lines"), F.sum("bytes").alias("bytes"))
    )
    return (
        positions.read()
        .join(archived_totals, "file_path", "left")
        .select(
            "file_path",
            F.zeroifnull("lines").alias("archived_lines"),
            F.zeroifnull("bytes").alias("archived_bytes"),
            "pending_bytes",
        )
    )


def ingest_folder(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    options: RunOptions = _RATE_LIMITED_RUN_OPTIONS,
) -> AppendTable:
    """Load each position file that arrives in `source` exactly once into `output/fixes` and `output/quarantine`.

    `output/report` gets one row per non-empty file, with counts computed from the stored rows.
    """
    fixes = AppendTable(spark, f"{output}/fixes")
    quarantine = AppendTable(spark, f"{output}/quarantine")
    report = AppendTable(spark, f"{output}/report", _LOAD_REPORT_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = computed_once(parse_lines(number_lines(batch, source)))
        loaded = fixes.append(batch_id, filter_valid_fixes(parsed)).select(
            "file_path", "feed", F.lit(True).alias("is_fix")
        )
        rejected = quarantine.append(batch_id, invalid_lines(parsed)).select(
            "file_path", "feed", F.lit(False)
        )
        counts = (
            F.count("*").alias("line_count"),
            F.count_if("is_fix").alias("fixes"),
            F.count_if(~F.col("is_fix")).alias("rejected"),
        )
        report.append(
            batch_id, loaded.union(rejected).groupBy("file_path", "feed").agg(*counts)
        )

    with many_small_files(spark, source):
        run_batches(
            stream_line_files(spark, source, options.batch_limit),
            output,
            process_batch,
            options,
        )
    return report


def _archive_records(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    archive: str | None,
    console: ConsoleSink,
    options: RunOptions,
) -> AppendTable:
    ledger = AppendTable(spark, f"{output}/ledger")
    archive_dir = None if archive is None else Folder(spark, archive).create()

    def process_batch(state: BatchState, batch: DataFrame) -> None:
        new_records = decode_records(
            deduplicate_records(state, batch.drop("record_time", "record_key"), ledger)
        )
        sorted_records = computed_once(
            new_records.drop("record_value")
            .fillna({"line": "null"})
            .orderBy(*RECORD_KEYS)
        )
        ledger.append(
            state.number,
            sorted_records.withColumn("bytes", F.octet_length("line") + 1).drop("line"),
        )
        if archive_dir is None:
            console(sorted_records.select("line"))
        else:
            archive_dir.publish(
                state.delivery,
                lambda path: write_lines(sorted_records.select("line"), path),
            )

    run_steps(records, output, process_batch, replace(options, end_of_input=False))
    return ledger
