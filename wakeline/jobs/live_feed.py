"""Streaming jobs over the live feed of raw position lines.

`source` is either a topic or a directory where Parquet files of feed lines arrive in `seq` order. Each job drops
consecutive duplicates, writes invalid lines to `output/quarantine`, and drops fixes that lag event time by
a session gap or more. When restarted with the same `output`, it resumes where it stopped. Stored output is
written exactly once; console output is at least once, as a batch that fails after printing is printed again.

Rows that arrive after a higher `seq` or offset has been processed go to `output/out_of_order`. A topic must be
configured with its actual partition count. Event time is tracked per partition, and a fix's `seq` encodes its
partition and offset.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.sessions import to_session_bounds
from wakeline.operators.tracks import TRACK_COLUMNS, render
from wakeline.rules import ALERTING_RULES, CLEANING_RULES, TrackRules
from wakeline.sinks.console import ConsoleSink, print_lines
from wakeline.sinks.tables import AppendTable
from wakeline.sinks.text_files import MAX_FILE_BYTES, HourlyFileSink
from wakeline.sources.topics import Topic
from wakeline.streaming import alerts
from wakeline.streaming.intake import fresh_lines, read_feed_stream, parse_batch_fixes
from wakeline.streaming.rolling import roll_lines
from wakeline.streaming.steps import LIVE, RunOptions, BatchState, run_steps
from wakeline.streaming.tracks import (
    emit_closed_session_fixes,
    emit_closed_sessions,
    update_tracks,
)


def forward_without_repeats(
    spark: SparkSession, source: str | Topic, output: str, *, options: RunOptions = LIVE
) -> AppendTable:
    """Append the unparsed feed lines to `output/lines`, dropping consecutive duplicates."""
    table = AppendTable(spark, f"{output}/lines")

    def process_batch(state: BatchState, batch: DataFrame) -> None:
        if not state.is_final:
            table.append(state.number, fresh_lines(state, batch, source, output).rows)

    run_steps(
        read_feed_stream(spark, source, options.batch_limit),
        output,
        process_batch,
        options,
    )
    return table


def clean_live_tracks(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    *,
    rules: TrackRules = CLEANING_RULES,
    write_text: bool = False,
    roll_after: timedelta = timedelta(minutes=15),
    roll_when_idle: timedelta = timedelta(minutes=5),
    console: ConsoleSink = print_lines,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Append each closed session's annotated, denoised fixes to `output/tracks` and print them.

    With `write_text`, the printed lines are also written to hourly directories in `output/text`. Files roll over
    at 1 GiB, by age and by idle time; in catch-up mode they roll over on every batch.
    """
    file_sink = HourlyFileSink(spark, f"{output}/text") if write_text else None
    max_age = timedelta(0) if options.every is None else roll_after

    def clean_fixes(state: BatchState, fixes: DataFrame) -> DataFrame:
        tracks = update_tracks(state, fixes, rules, lateness=rules.gap)
        return (
            emit_closed_session_fixes(state, tracks.rows)
            .where("NOT is_noisy")
            .select(*TRACK_COLUMNS)
        )

    def write_to_sinks(state: BatchState, cleaned: DataFrame) -> None:
        lines = render(cleaned).select("rendered")
        if file_sink is not None:
            roll_lines(state, lines, file_sink, max_age, roll_when_idle)
        console(lines)

    return _run_stream(
        spark, source, output, "tracks", clean_fixes, write_to_sinks, options
    )


def audit_sessions(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    *,
    gap: timedelta = CLEANING_RULES.gap,
    console: ConsoleSink = print_lines,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Append each closed session's bounds and fix count to `output/sessions`, and print them."""

    def aggregate_sessions(state: BatchState, fixes: DataFrame) -> DataFrame:
        return to_session_bounds(emit_closed_sessions(state, fixes, gap), gap)

    def print_sessions(state: BatchState, sessions: DataFrame) -> None:
        console(sessions.selectExpr("to_json(struct(*), map('timeZone', 'UTC'))"))

    return _run_stream(
        spark, source, output, "sessions", aggregate_sessions, print_sessions, options
    )


def print_stop_alerts(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    *,
    rules: TrackRules = ALERTING_RULES,
    console: ConsoleSink = print_lines,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Print one alert per match of the long-term stop pattern, and append the matches to `output/alerts`."""
    return _run_alerts(
        spark,
        source,
        output,
        rules,
        lambda _, matches: console(matches.select("alert")),
        options,
    )


def file_stop_alerts(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    *,
    rules: TrackRules = ALERTING_RULES,
    max_file_bytes: int = MAX_FILE_BYTES,
    console: ConsoleSink = print_lines,
    options: RunOptions = LIVE,
) -> HourlyFileSink:
    """Write each long-term stop alert to the console and to rolling files in hourly directories of `output/text`.

    Files roll over at `max_file_bytes` and on every batch, which by default is every second.
    """
    file_sink = HourlyFileSink(spark, f"{output}/text", max_file_bytes)

    def write_to_sinks(state: BatchState, matches: DataFrame) -> None:
        file_sink.append(state.delivery, matches.select("alert"))
        console(matches.select("alert"))

    _run_alerts(spark, source, output, rules, write_to_sinks, options)
    return file_sink


def publish_stop_alerts(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    topic: Topic,
    *,
    rules: TrackRules = ALERTING_RULES,
    options: RunOptions = LIVE,
) -> Topic:
    """Publish each long-term stop alert to `topic`, with the match's pause and start fixes as metadata."""
    metadata_columns = [
        "pause_seq",
        "start_seq",
        "mmsi",
        "pause_ts",
        "start_mmsi",
        "start_ts",
    ]

    def publish_alerts(state: BatchState, matches: DataFrame) -> None:
        topic.publish(
            matches.withColumnRenamed("alert", "record_value"),
            metadata_columns,
            state.delivery,
        )

    _run_alerts(spark, source, output, rules, publish_alerts, options)
    return topic


def _run_alerts(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    rules: TrackRules,
    write_to_sinks: Callable[[BatchState, DataFrame], None],
    options: RunOptions,
) -> AppendTable:
    def detect_stops(state: BatchState, fixes: DataFrame) -> DataFrame:
        return alerts.long_term_stops(state, fixes, rules)

    return _run_stream(
        spark, source, output, "alerts", detect_stops, write_to_sinks, options
    )


def _run_stream(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    table_name: str,
    transform: Callable[[BatchState, DataFrame], DataFrame],
    write_to_sinks: Callable[[BatchState, DataFrame], None],
    options: RunOptions,
) -> AppendTable:
    """Transform each batch's fixes, append the result to the table, then pass the stored rows to `write_to_sinks`."""
    table = AppendTable(spark, f"{output}/{table_name}")

    def process_batch(state: BatchState, batch: DataFrame) -> None:
        fixes = parse_batch_fixes(state, batch, source, output, options.idle_batches)
        write_to_sinks(state, table.append(state.number, transform(state, fixes)))

    run_steps(
        read_feed_stream(spark, source, options.batch_limit),
        output,
        process_batch,
        options,
    )
    return table
