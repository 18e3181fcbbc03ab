"""Gap-based sessionization and per-session aggregates for vessels.

When only bounds and counts are needed, individual fixes are never sorted. They are pre-aggregated into spans,
one per vessel and time bucket. Buckets are as wide as the session gap, so no bucket contains two sessions.
Only the spans are sorted and merged, and their number per vessel is bounded by the number of buckets,
regardless of how often the vessel reports.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    seconds_between,
    shift_timestamp,
    time_bucket,
)
from wakeline.functions.geo import is_finite
from wakeline.operators.tracks import SESSION_KEYS


def aggregate_fix_spans(
    fixes: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `first_ts`, `last_ts`, the `fixes` count and any `extra_aggs` per vessel and time `bucket`."""
    return fixes.groupBy("mmsi", time_bucket("ts", gap).alias("bucket")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("fixes"),
        *extra_aggs,
    )


def sessionize_spans(
    spans: DataFrame,
    gap_us: Column | int,
    keys: Sequence[str] = ("mmsi",),
    prefix: str = "",
) -> DataFrame:
    """Add `session_start` to each span. Spans may overlap, e.g. a stored session and fixes that arrive later.

    With `prefix`, sessionize on the prefixed columns instead, which describe a subset of each span's fixes.
    """
    first_ts_col, last_ts_col, start_col = (
        f"{prefix}{name}" for name in ("first_ts", "last_ts", "session_start")
    )
    span_window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    prev_max_ts = F.max(last_ts_col).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(prev_max_ts, first_ts_col) > gap_us, F.lit(True)
    )
    running_window = span_window.rowsBetween(Window.unboundedPreceding, 0)
    return spans.withColumn(
        start_col, F.when(is_new_session, F.col(first_ts_col))
    ).withColumn(start_col, F.max(start_col).over(running_window))


def merge_spans(spans: DataFrame, gap: timedelta, *extra_aggs: Column) -> DataFrame:
    """Merge spans into one row per session, keeping the span schema: `mmsi`, `first_ts`, `last_ts` and `fixes`."""
    return (
        sessionize_spans(spans, to_micros(gap))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("fixes").alias("fixes"),
            *extra_aggs,
        )
        .withColumnRenamed("session_start", "first_ts")
    )


def to_session_bounds(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Convert merged spans to the output schema, where `session_end` is the last fix's timestamp plus `gap`."""
    return sessions.select(
        "mmsi",
        F.col("first_ts").alias("session_start"),
        shift_timestamp("last_ts", gap).alias("session_end"),
        "fixes",
    )


def count_session_fixes(fixes: DataFrame, gap: timedelta) -> DataFrame:
    """Return the bounds and fix count of each session."""
    return to_session_bounds(merge_spans(aggregate_fix_spans(fixes, gap), gap), gap)


def manoeuvre_counts() -> list[Column]:
    """Return aggregates that count noisy fixes, and pauses, speed changes and turns among the clean fixes."""
    is_clean = ~F.col("is_noisy")
    return [
        F.count_if("is_noisy").alias("noisy_fixes"),
        F.count_if(is_clean & F.col("is_pause")).alias("pauses"),
        F.count_if(is_clean & F.col("is_speed_change")).alias("speed_changes"),
        F.count_if(is_clean & F.col("is_turn")).alias("turns"),
    ]


def summarize_sessions(annotated_fixes: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate bounds, flag counts, distance and speeds per session. Noisy and zero-duration legs add no distance."""
    is_valid_leg = ~F.col("is_gap_end") & ~F.col("is_noisy") & is_finite("speed_kmh")
    total_distance_m = F.sum(F.when(is_valid_leg, F.col("distance_m")))
    total_duration_s = F.sum(F.when(is_valid_leg, F.col("interval_s")))
    return annotated_fixes.groupBy(*SESSION_KEYS).agg(
        shift_timestamp(F.max("ts"), gap).alias("session_end"),
        F.count("*").alias("fixes"),
        *manoeuvre_counts(),
        F.coalesce(total_distance_m, F.lit(0.0)).alias("distance_m"),
        (total_distance_m * 3.6 / total_duration_s).alias("mean_speed_kmh"),
        F.max(F.when(is_valid_leg, F.col("speed_kmh"))).alias("max_speed_kmh"),
    )


def sweep_session_gaps(
    fixes: DataFrame, gaps_minutes: Sequence[int] = (1, 2, 5, 15, 60, 135, 360)
) -> DataFrame:
    """Compute session statistics for each candidate gap, merging the smallest gap's sessions to derive the rest."""
    min_gap = min(gaps_minutes) * MINUTE
    spans = merge_spans(aggregate_fix_spans(fixes, min_gap), min_gap).withColumn(
        "gap_minutes", F.explode(F.lit(sorted(set(gaps_minutes))))
    )
    sessions = (
        sessionize_spans(
            spans,
            F.col("gap_minutes").cast("bigint") * to_micros(MINUTE),
            ["gap_minutes", "mmsi"],
        )
        .groupBy("gap_minutes", *SESSION_KEYS)
        .agg(F.sum("fixes").alias("fixes"), F.max("last_ts").alias("last_ts"))
    )
    # Compute the median from a histogram of whole-second durations, whose size does not grow with the fleet.
    histogram = sessions.groupBy(
        "gap_minutes", seconds_between("session_start", "last_ts").alias("duration_s")
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("fixes") == 1).alias("single_fix_sessions"),
        F.max("fixes").alias("max_fixes"),
    )
    gap_window = Window.partitionBy("gap_minutes")
    is_upper_half = F.sum("sessions").over(
        gap_window.orderBy("duration_s")
    ) * 2 >= F.sum("sessions").over(gap_window)
    return (
        histogram.withColumn("upper_half_s", F.when(is_upper_half, F.col("duration_s")))
        .groupBy("gap_minutes")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("single_fix_sessions").alias("single_fix_sessions"),
            F.max("max_fixes").alias("max_fixes"),
            F.min("upper_half_s").alias("median_duration_s"),
        )
    )
