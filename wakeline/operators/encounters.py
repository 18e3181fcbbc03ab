"""Vessel proximity detection. Proximity joins are keyed on time bucket and grid cell to compare only neighbours."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    MINUTE,
    bucket_start,
    buckets_between,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from wakeline.functions.geo import Point, distance_m, is_valid_position
from wakeline.operators.resampling import with_position_expiry
from wakeline.plans.components import connected_components
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, previous
from wakeline.plans.proximity import nearest_within, pairs_within
from wakeline.rules import KNOT_KMH

PAIR_KEYS = ("mmsi_a", "mmsi_b")
CONTACT_TIME_TOLERANCE = timedelta(seconds=30)

_STOP_BUCKET = timedelta(hours=1)
_KNOWN_POSITION_BUCKET = timedelta(minutes=10)


def filter_moving_fixes(tracks: DataFrame) -> DataFrame:
    return tracks.where(F.col("speed_kmh") >= KNOT_KMH).select(
        "mmsi", "ts", "latitude", "longitude"
    )


def find_contacts(
    moving_fixes: DataFrame,
    radius_m: float = 500.0,
    tolerance: timedelta = CONTACT_TIME_TOLERANCE,
) -> DataFrame:
    """Return one row per pair of fixes from different vessels that are close in space and time, with the earlier `ts`.

    `moving_fixes` is read three times, so it should be materialized or checkpointed.
    """
    fix = F.struct("mmsi", "ts", "latitude", "longitude")
    bucket_width = 2 * tolerance
    candidate_buckets = buckets_between(
        "ts", shift_timestamp("ts", tolerance), bucket_width
    )
    return pairs_within(
        moving_fixes.select(
            fix.alias("a"), F.explode(candidate_buckets).alias("bucket")
        ),
        moving_fixes.select(
            fix.alias("b"), time_bucket("ts", bucket_width).alias("bucket")
        ),
        radius_m,
        keys=["bucket"],
        condition=_is_ordered_pair("a", "b", "ts")
        & (F.col("b.ts") <= shift_timestamp("a.ts", tolerance)),
    ).select(*_pair_columns(), "a.ts", "distance_m")


def close_encounters(tracks: DataFrame) -> DataFrame:
    """Aggregate contacts between moving vessels by vessel pair and UTC day."""
    return (
        find_contacts(computed_once(filter_moving_fixes(tracks)))
        .groupBy(*PAIR_KEYS, utc_date("ts").alias("contact_day"))
        .agg(
            F.count("*").alias("contacts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def find_rendezvous(
    stops: DataFrame,
    radius_m: float = 200.0,
    min_overlap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find pairs of stops by different vessels that are within `radius_m` and overlap by at least `min_overlap`.

    Each pair is matched once, in the time bucket where the later stop starts.
    """
    latest_overlap_start = shift_timestamp("stop_end", -min_overlap)
    stops = computed_once(
        stops.where(F.col("stop_start") <= latest_overlap_start).select(
            "start_seq", "mmsi", "stop_start", "stop_end", "latitude", "longitude"
        )
    )
    stop = F.struct(*stops.columns)
    candidate_buckets = buckets_between(
        "stop_start", latest_overlap_start, _STOP_BUCKET
    )
    has_min_overlap = F.col("a.stop_start") <= shift_timestamp(
        "b.stop_end", -min_overlap
    )
    a_is_first = F.col("a.mmsi") < F.col("b.mmsi")
    return pairs_within(
        stops.select(
            stop.alias("a"), time_bucket("stop_start", _STOP_BUCKET).alias("bucket")
        ),
        stops.select(stop.alias("b"), F.explode(candidate_buckets).alias("bucket")),
        radius_m,
        keys=["bucket"],
        condition=_is_ordered_pair("b", "a", "stop_start") & has_min_overlap,
    ).select(
        F.when(a_is_first, F.col("a.start_seq"))
        .otherwise(F.col("b.start_seq"))
        .alias("stop_a"),
        F.when(a_is_first, F.col("b.start_seq"))
        .otherwise(F.col("a.start_seq"))
        .alias("stop_b"),
        *_pair_columns(),
        F.col("a.stop_start").alias("overlap_start"),
        F.least("a.stop_end", "b.stop_end").alias("overlap_end"),
        "distance_m",
    )


def find_encounter_groups(encounters: DataFrame) -> DataFrame:
    """Return each vessel's connected component, component size and degree in `encounters(mmsi_a, mmsi_b)`."""
    edges = computed_once(encounters.select(*PAIR_KEYS).distinct())
    degrees = (
        edges.select(F.explode(F.array(*PAIR_KEYS)).alias("mmsi"))
        .groupBy("mmsi")
        .count()
    )
    components = connected_components(edges).toDF("mmsi", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        salted_join(components, group_sizes, ["group_id"])
        .join(degrees, "mmsi")
        .select("mmsi", "group_id", "group_size", F.col("count").alias("partners"))
    )


def detect_convoys(
    positions: Ordered,
    radius_m: float = 500.0,
    min_minutes: int = 10,
    min_step_m: float = 30.0,
) -> DataFrame:
    """Find runs of consecutive minutes in `resample_to_minutes` output where two vessels are under way and close."""
    is_under_way = (F.col("before.minute") == F.col("minute") - 1) & (
        distance_m(Point.of("before"), Point.of()) > min_step_m
    )
    moving_positions = computed_once(
        positions.scan(before=previous(F.struct("minute", "latitude", "longitude")))
        .rows.where(is_under_way)
        .select("minute", F.struct("mmsi", "latitude", "longitude"))
    )
    nearby_pairs = pairs_within(
        moving_positions.toDF("minute", "a"),
        moving_positions.toDF("minute", "b"),
        radius_m,
        keys=["minute"],
        condition=F.col("a.mmsi") < F.col("b.mmsi"),
    ).select(*_pair_columns(), "minute", "distance_m")
    # A pair has at most one row per minute, so this window does not grow with fleet size or report rate.
    run_id = F.col("minute") - F.row_number().over(
        Window.partitionBy(*PAIR_KEYS).orderBy("minute")
    )
    return (
        nearby_pairs.withColumn("run", run_id)
        .groupBy(*PAIR_KEYS, "run")
        .agg(
            bucket_start(F.min("minute"), MINUTE).alias("first_minute"),
            bucket_start(F.max("minute"), MINUTE).alias("last_minute"),
            F.count("*").alias("minute_count"),
            F.avg("distance_m").alias("mean_distance_m"),
        )
        .where(F.col("minute_count") >= min_minutes)
        .drop("run")
    )


def find_nearest_vessels(
    stops: DataFrame, tracks: Ordered, count: int = 3, radius_m: float = 20_000.0
) -> DataFrame:
    """Find the other vessels nearest to each single-vessel stop, by last known position as of the stop."""
    bucket_width = _KNOWN_POSITION_BUCKET
    probes = computed_once(
        stops.where(is_valid_position(Point.of())).select(
            "pause_seq",
            time_bucket("pause_ts", bucket_width).alias("bucket"),
            F.struct("mmsi", "pause_ts", "latitude", "longitude").alias("a"),
        )
    )
    valid_until = F.timestamp_micros(F.col("superseded_us") - 1).alias("valid_until")
    known_positions = computed_once(
        with_position_expiry(tracks)
        .select(F.struct("mmsi", "ts", valid_until, "latitude", "longitude").alias("b"))
        .withColumn(
            "bucket", F.explode(buckets_between("b.ts", "b.valid_until", bucket_width))
        )
    )
    is_current = F.col("a.pause_ts").between(F.col("b.ts"), F.col("b.valid_until"))
    return nearest_within(
        probes,
        known_positions,
        radius_m,
        count=count,
        probe_id="pause_seq",
        tie_break="b.mmsi",
        keys=["bucket"],
        condition=is_current & (F.col("a.mmsi") != F.col("b.mmsi")),
    ).select(
        "pause_seq",
        "nearness",
        "a.mmsi",
        F.col("b.mmsi").alias("other_mmsi"),
        F.col("b.ts").alias("other_ts"),
        "distance_m",
    )


def _is_ordered_pair(first: str, second: str, time_field: str) -> Column:
    """Check that two structs belong to different vessels and are ordered by `time_field`, then by MMSI."""
    first_time = F.col(f"{first}.{time_field}")
    second_time = F.col(f"{second}.{time_field}")
    first_mmsi = F.col(f"{first}.mmsi")
    second_mmsi = F.col(f"{second}.mmsi")
    return F.when(first_time == second_time, first_mmsi < second_mmsi).otherwise(
        (first_time < second_time) & (first_mmsi != second_mmsi)
    )


def _pair_columns() -> list[Column]:
    return [
        F.least("a.mmsi", "b.mmsi").alias("mmsi_a"),
        F.greatest("a.mmsi", "b.mmsi").alias("mmsi_b"),
    ]
