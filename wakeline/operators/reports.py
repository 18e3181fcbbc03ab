"""Aggregate reports on fleet activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    bucket_start,
    buckets_between,
    micros_between,
    time_bucket,
    utc_date,
)
from wakeline.operators.sessions import manoeuvre_counts
from wakeline.rules import KNOT_KMH


def summarize_vessel_daily_activity(fixes: DataFrame) -> DataFrame:
    """Aggregate paused time, moving time and distance per vessel and UTC day, prorating legs that span midnight."""
    day = F.col("day")
    covered_us = F.col("covered_us")
    day_overlap_us = micros_between(
        F.greatest(F.col("prev.ts"), bucket_start(day, DAY)),
        F.least(F.col("ts"), bucket_start(day + 1, DAY)),
    )

    def sum_seconds_if(condition):
        return F.sum(F.when(condition, covered_us).otherwise(0)) / MICROS_PER_SECOND

    return (
        fixes.where(~F.col("is_gap_end"))
        .withColumn("day", F.explode(buckets_between("prev.ts", "ts", DAY)))
        .withColumn("covered_us", day_overlap_us)
        .where(covered_us > 0)
        .groupBy("mmsi", F.date_from_unix_date(day.cast("int")).alias("activity_day"))
        .agg(
            sum_seconds_if(F.col("is_pause")).alias("paused_s"),
            sum_seconds_if(~F.col("is_pause")).alias("moving_s"),
            F.sum(
                F.col("distance_m") * (covered_us / micros_between("prev.ts", "ts"))
            ).alias("distance_m"),
            F.max("speed_kmh").alias("max_speed_kmh"),
        )
    )


def roll_up_fleet_events(annotated_fixes: DataFrame) -> DataFrame:
    """Count vessels, sessions, noisy fixes and manoeuvres by day and feed, with subtotals and a grand total."""
    count_cols = ("sessions_begun", "noisy_fixes", "pauses", "speed_changes", "turns")
    # Pre-aggregate per vessel so the cube does not replicate every fix for each grouping set.
    per_vessel = annotated_fixes.groupBy(
        utc_date("ts").alias("fix_day"), "feed", "mmsi"
    ).agg(
        F.count("*").alias("fixes"),
        F.count_if("is_gap_end").alias("sessions_begun"),
        *manoeuvre_counts(),
    )
    grain = F.get(
        F.lit(["day_feed", "day", "feed", "all"]), F.grouping_id().cast("int")
    )
    return (
        per_vessel.cube("fix_day", "feed")
        .agg(
            grain.alias("grain"),
            F.count_distinct("mmsi").alias("vessels"),
            *(F.sum(name).alias(name) for name in ("fixes", *count_cols)),
        )
        .select("grain", "fix_day", "feed", "fixes", "vessels", *count_cols)
    )


def compute_traffic_density(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes, vessels, vessel hours, pauses, turns and mean moving speed per grid cell."""
    moving_speed = F.when(F.col("speed_kmh") >= KNOT_KMH, F.col("speed_kmh"))
    per_vessel_hour = fixes.groupBy(
        "cell_y", "cell_x", "mmsi", time_bucket("ts", HOUR)
    ).agg(
        F.count("*").alias("fixes"),
        F.count_if("is_pause").alias("pauses"),
        F.count_if("is_turn").alias("turns"),
        F.sum(moving_speed).alias("speed_sum"),
        F.count(moving_speed).alias("moving_fixes"),
    )
    return per_vessel_hour.groupBy("cell_y", "cell_x").agg(
        F.sum("fixes").alias("fixes"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count("*").alias("vessel_hours"),
        F.sum("pauses").alias("pauses"),
        F.sum("turns").alias("turns"),
        F.try_divide(F.sum("speed_sum"), F.sum("moving_fixes")).alias(
            "moving_speed_kmh"
        ),
    )
