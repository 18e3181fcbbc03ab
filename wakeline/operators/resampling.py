"""Resample irregularly spaced tracks to fixed time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start,
    to_micros,
    micros_between,
    seconds_between,
    buckets_starting_between,
)
from wakeline.functions.geo import Point, interpolate
from wakeline.plans.ordered import SLICE, Ordered, following
from wakeline.rules import CLEANING_RULES


def resample_to_minutes(
    tracks: Ordered, max_gap: timedelta = timedelta(minutes=10)
) -> Ordered:
    """Resample each vessel's position to whole minutes (`minute_ts`), interpolating across gaps up to `max_gap`."""
    tracks_with_next = tracks.scan(
        after=following(F.struct("ts", "latitude", "longitude"))
    )
    start_us = F.unix_micros("ts")
    interval_us = micros_between("ts", "after.ts")
    end_us = start_us + F.when(
        interval_us <= to_micros(max_gap), interval_us
    ).otherwise(1)
    is_interpolated = F.col("minute_ts") != F.col("ts")
    interpolated_point = interpolate(
        Point.of(), Point.of("after"), micros_between("ts", "minute_ts") / interval_us
    )

    def explode_to_minutes(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "minute", F.explode(buckets_starting_between(start_us, end_us, MINUTE))
            )
            .withColumn("minute_ts", bucket_start(F.col("minute"), MINUTE))
            .select(
                "mmsi",
                SLICE,
                *tracks_with_next.order,
                "minute",
                "minute_ts",
                F.when(is_interpolated, interpolated_point.latitude)
                .otherwise(F.col("latitude"))
                .alias("latitude"),
                F.when(is_interpolated, interpolated_point.longitude)
                .otherwise(F.col("longitude"))
                .alias("longitude"),
                is_interpolated.alias("interpolated"),
            )
        )

    return tracks_with_next.transform(explode_to_minutes).then_by("minute")


def with_position_expiry(
    tracks: Ordered, max_age: timedelta = CLEANING_RULES.gap
) -> DataFrame:
    """Add `superseded_us`: the epoch microsecond at which a fix is replaced by the next one or exceeds `max_age`."""
    expiry_us = F.unix_micros("ts") + (to_micros(max_age) + 1)
    return tracks.scan(next_ts=following("ts")).rows.withColumn(
        "superseded_us", F.least(F.unix_micros("next_ts"), expiry_us)
    )


def build_fleet_snapshots(
    tracks: Ordered, interval: timedelta = HOUR, max_age: timedelta = CLEANING_RULES.gap
) -> DataFrame:
    """Snapshot each vessel's last known position at every `interval`, excluding positions older than `max_age`."""
    snapshot_buckets = buckets_starting_between(
        F.unix_micros("ts"), F.col("superseded_us"), interval
    )
    snapshot_ts = bucket_start(F.col("tick"), interval)
    return (
        with_position_expiry(tracks, max_age)
        .withColumn("tick", F.explode(snapshot_buckets))
        .select(
            snapshot_ts.alias("snapshot_ts"),
            "mmsi",
            "seq",
            "latitude",
            "longitude",
            "is_pause",
            seconds_between("ts", snapshot_ts).alias("age_s"),
        )
    )
