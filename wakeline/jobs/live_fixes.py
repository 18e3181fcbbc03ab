"""Streaming jobs over typed fixes.

`source` is a directory where Parquet files of position fixes arrive in `seq` order. Each job maintains one table
under `output` and, when restarted with the same `output`, resumes without losing or duplicating rows. Where order
matters, rows that arrive after a higher `seq` has been processed go to `output/out_of_order`.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import millis_between
from wakeline.operators.tracks import filter_usable_fixes
from wakeline.rules import ALERTING_RULES, CLEANING_RULES, TrackRules
from wakeline.schemas import FEED_LINES_SCHEMA, POSITION_FIXES
from wakeline.sinks.tables import AppendTable, UpsertTable
from wakeline.sources.tables import stream_folder
from wakeline.streaming import alerts, event_time, monitors, throughput
from wakeline.streaming.arrivals import enforce_seq_order
from wakeline.streaming.steps import (
    LIVE,
    RunOptions,
    BatchState,
    run_batches,
    run_steps,
)
from wakeline.streaming.tracks import emit_closed_session_fixes, update_tracks


def annotate_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rules: TrackRules = ALERTING_RULES,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Append each closed session's annotated fixes, including noisy ones, to `output/fixes`."""

    def annotate_fixes(state: BatchState, fixes: DataFrame) -> DataFrame:
        return emit_closed_session_fixes(
            state, update_tracks(state, fixes, rules, lateness=rules.gap).rows
        )

    return _run_append_stream(spark, source, output, "fixes", annotate_fixes, options)


def detect_patterns(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> AppendTable:
    """Append signal resumptions, pause onsets and single-vessel stops to `output/matches`."""
    return _run_append_stream(
        spark, source, output, "matches", alerts.vessel_patterns, options
    )


def alert_silences(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> AppendTable:
    """Append an alert to `output/alerts` whenever a vessel has not reported for more than 135 minutes."""
    return _run_append_stream(spark, source, output, "alerts", alerts.silences, options)


def alert_ongoing_stops(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> AppendTable:
    """Append an alert to `output/alerts` as soon as a vessel has been stationary for ten minutes."""
    return _run_append_stream(
        spark, source, output, "alerts", alerts.ongoing_stops, options
    )


def warn_close_encounters(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> AppendTable:
    """Append pairs of moving vessels within 500 metres, per ten-minute window, to `output/warnings`."""
    return _run_append_stream(
        spark, source, output, "warnings", alerts.close_encounters, options
    )


def divert_late_fixes(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap: timedelta = ALERTING_RULES.gap,
    options: RunOptions = LIVE,
) -> AppendTable:
    """Append fixes that lag event time by `gap` or more to `output/late_fixes`. Other jobs drop these as late."""

    def select_late_fixes(state: BatchState, fixes: DataFrame) -> DataFrame:
        return (
            fixes.select("seq", "feed", "mmsi", "ts", "newest_ts")
            .where(event_time.is_late(gap))
            .withColumn("behind_ms", millis_between("ts", "newest_ts"))
            .withColumn("late_for_cleaning", event_time.is_late(CLEANING_RULES.gap))
        )

    return _run_append_stream(
        spark,
        source,
        output,
        "late_fixes",
        select_late_fixes,
        replace(options, end_of_input=False),
    )


def track_event_time(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> UpsertTable:
    """Upsert each feed's event-time lag and the stream's watermark into `output/feeds`."""
    table = UpsertTable(spark, f"{output}/feeds", ["feed"])

    def process_batch(state: BatchState, fixes: DataFrame) -> None:
        table.merge(state.number, event_time.update_feed_lag_stats(state, fixes))

    _run_stream(
        spark, source, output, process_batch, replace(options, end_of_input=False)
    )
    return table


def keep_latest_positions(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> UpsertTable:
    """Upsert each vessel's last known position into `output/positions`. Fixes may arrive in any order."""
    stream = stream_folder(spark, source, POSITION_FIXES, options.batch_limit)
    table = UpsertTable(spark, f"{output}/positions", ["mmsi"])
    run_batches(
        monitors.get_latest_positions(stream),
        output,
        partial(_merge_aggregates, table),
        options,
        "update",
    )
    return table


def summarize_delays(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = LIVE
) -> UpsertTable:
    """Maintain per-feed delivery delay quantiles in `output/delays`, estimated from the bounded `output/histogram`."""
    histogram = UpsertTable(spark, f"{output}/histogram", ["feed", "bucket"])
    quantiles = UpsertTable(spark, f"{output}/delays", ["feed"])

    def process_batch(changed: DataFrame, batch: int) -> None:
        _merge_aggregates(histogram, changed, batch)
        quantiles.merge(batch, monitors.compute_delay_quantiles(histogram.read()))

    stream = stream_folder(spark, source, POSITION_FIXES, options.batch_limit)
    run_batches(
        monitors.build_delay_histogram(stream), output, process_batch, options, "update"
    )
    return quantiles


def monitor_throughput(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    recent: timedelta = timedelta(minutes=15),
    options: RunOptions = LIVE,
) -> UpsertTable:
    """Upsert each feed's volume per sliding window into `output/throughput`. This job reads raw feed lines.

    Lines may arrive in any order. Counts older than `recent` are archived to `output/panes`, which is read only
    for late-arriving lines.
    """
    pane_archive = AppendTable(spark, f"{output}/panes")
    window_counts = UpsertTable(spark, f"{output}/throughput", throughput.WINDOW_KEYS)

    def process_batch(state: BatchState, lines: DataFrame) -> None:
        window_counts.merge(
            state.number,
            throughput.update_window_counts(state, lines, pane_archive, recent),
        )

    stream = stream_folder(spark, source, FEED_LINES_SCHEMA, options.batch_limit)
    run_steps(stream, output, process_batch, replace(options, end_of_input=False))
    return window_counts


def _run_append_stream(
    spark: SparkSession,
    source: str,
    output: str,
    table_name: str,
    transform: Callable[[BatchState, DataFrame], DataFrame],
    options: RunOptions,
) -> AppendTable:
    table = AppendTable(spark, f"{output}/{table_name}")
    _run_stream(
        spark,
        source,
        output,
        lambda state, fixes: table.append(state.number, transform(state, fixes)),
        options,
    )
    return table


def _run_stream(
    spark: SparkSession,
    source: str,
    output: str,
    process_batch: Callable[[BatchState, DataFrame], object],
    options: RunOptions,
) -> None:
    """Call `process_batch` with each batch's usable fixes and their `newest_ts`."""

    def process_with_event_time(state: BatchState, batch: DataFrame) -> None:
        process_batch(
            state,
            event_time.with_newest_ts(state, enforce_seq_order(state, batch, output)),
        )

    stream = filter_usable_fixes(
        stream_folder(spark, source, POSITION_FIXES, options.batch_limit)
    )
    run_steps(stream, output, process_with_event_time, options)


def _merge_aggregates(table: UpsertTable, changed: DataFrame, batch: int) -> DataFrame:
    if table.has_merged(batch):
        # Spark commits its state store only when a batch is consumed, so force evaluation of a retried batch.
        changed.write.format("noop").mode("append").save()
    return table.merge(batch, changed)
