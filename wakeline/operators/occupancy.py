"""Occupancy and dwell time metrics for harbours and anchorages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    bucket_start,
    buckets_between,
    micros_between,
    seconds_between,
    shift_timestamp,
)
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, running_count, running_sum

_PLACE_DAY_KEYS = ["place_id", "day"]


def compute_daily_occupancy(stops: DataFrame) -> DataFrame:
    """Return one row per `place_id` and UTC day that overlaps a stop. Stop end times are exclusive.

    `vessels` counts distinct vessels, and `occupied_s` is their total time at the place that day.
    `peak_vessels` is the maximum number of concurrent vessels, first reached at `peak_ts`.
    `arrivals` counts stops starting that day, and `median_stay_s` is the lower median of their full durations.
    """
    days = buckets_between(
        "stop_start", shift_timestamp("stop_end", -timedelta(microseconds=1)), DAY
    )
    daily_stops = computed_once(
        stops.where(
            F.col("place_id").isNotNull() & (F.col("stop_start") < F.col("stop_end"))
        )
        .withColumn("day", F.explode(days))
        .withColumn("since", F.greatest("stop_start", bucket_start(F.col("day"), DAY)))
        .select(
            *_PLACE_DAY_KEYS,
            "mmsi",
            "start_seq",
            "since",
            F.least("stop_end", bucket_start(F.col("day") + 1, DAY)).alias("until"),
            F.when(
                F.col("since") == F.col("stop_start"),
                seconds_between("stop_start", "stop_end"),
            ).alias("stay_s"),
        )
    )
    totals = daily_stops.groupBy(*_PLACE_DAY_KEYS).agg(
        F.count_distinct("mmsi").alias("vessels"),
        (F.sum(micros_between("since", "until")) / MICROS_PER_SECOND).alias(
            "occupied_s"
        ),
        F.count("stay_s").alias("arrivals"),
    )
    occupancy_day = F.date_from_unix_date(F.col("day").cast("int")).alias(
        "occupancy_day"
    )
    return (
        totals.join(_compute_peak_occupancy(daily_stops), _PLACE_DAY_KEYS)
        .join(_compute_median_dwell_times(daily_stops), _PLACE_DAY_KEYS, "left")
        .select(
            "place_id",
            occupancy_day,
            "vessels",
            "occupied_s",
            "peak_vessels",
            "peak_ts",
            "arrivals",
            "median_stay_s",
        )
    )


def _compute_peak_occupancy(daily_stops: DataFrame) -> DataFrame:
    """Compute peak occupancy from a running sum of arrivals and departures, with departures first on ties.

    A vessel's stops never overlap, so the number of concurrent stops equals the number of vessels.
    """
    deltas = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "at", "change"
    )
    events = Ordered.of(
        daily_stops.select(*_PLACE_DAY_KEYS, "start_seq", deltas),
        _PLACE_DAY_KEYS,
        ["at", "change", "start_seq"],
    )
    first_peak_ts = F.min_by("at", F.struct(-F.col("present"), "at"))
    occupancy = events.scan(present=running_sum("change")).rows
    return occupancy.groupBy(*_PLACE_DAY_KEYS).agg(
        F.max("present").alias("peak_vessels"), first_peak_ts.alias("peak_ts")
    )


def _compute_median_dwell_times(daily_stops: DataFrame) -> DataFrame:
    arrivals = Ordered.of(
        daily_stops.where(F.col("stay_s").isNotNull()),
        _PLACE_DAY_KEYS,
        ["stay_s", "start_seq"],
    )
    ranked = arrivals.scan(
        from_below=running_count(), from_above=running_count(backward=True)
    ).rows
    is_median = (F.col("from_above") - F.col("from_below")).between(0, 1)
    return ranked.where(is_median).select(
        *_PLACE_DAY_KEYS, F.col("stay_s").alias("median_stay_s")
    )
