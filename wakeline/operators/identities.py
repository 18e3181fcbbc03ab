"""Separate the tracks of vessels that share an MMSI.

Consecutive fixes that are plausible for a single vessel form a fragment. Fragments are then linked end to start,
first across gaps of seconds and then across progressively longer ones. Each pass handles only the endpoints still
unmatched and searches outward from each, so even an MMSI shared by a whole fleet yields few candidates per fix.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    MICROS_PER_SECOND,
    buckets_between,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from wakeline.functions.geo import Point, distance_m
from wakeline.operators.audits import REPORT_KEYS
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.plans.components import chain_components
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once, materialize_to_parquet
from wakeline.plans.ordered import Ordered, following, forward_fill, previous
from wakeline.plans.proximity import nearest_within
from wakeline.rules import CLEANING_RULES, KNOT_KMH

HORIZONS = (timedelta(seconds=40), timedelta(minutes=4), CLEANING_RULES.gap)

_POSITION_ERROR_M = 30.0
_WIDE_SEARCH_M = 10_000.0
# Wider time buckets replicate each fragment end less but produce more candidate pairs to filter out.
_BUCKET_TO_HORIZON_RATIO = 4
# Distance penalty per second of time gap, used to rank candidate links.
_GAP_PENALTY_M_PER_S = 2.0


def split_shared_identities(
    fixes: DataFrame,
    max_speed_kmh: float = 45 * KNOT_KMH,
    horizons: Sequence[timedelta] = HORIZONS,
) -> DataFrame:
    """Assign a `track_id` to every fix with a position, such that each track is plausible for a single vessel.

    A track has one MMSI and no gap longer than the last horizon. `track_id` is the `seq` of one of its
    fixes. `track_reports` counts its distinct reports; a spurious position gets a track of its own.
    """
    fragment_fixes = computed_once(
        _assign_fragments(
            fixes.select(*FIX_COLUMNS).dropna(subset=REPORT_KEYS),
            max_speed_kmh,
            horizons,
        )
    )
    tracks = chain_components(
        _link_fragments(fragment_fixes, max_speed_kmh, horizons), ["mmsi", "ts"]
    ).toDF("fragment", "track_id")
    fragments = materialize_to_parquet(
        fragment_fixes.groupBy("fragment")
        .agg(F.count_if("is_first_copy").alias("reports"))
        .join(tracks, "fragment", "left")
        .withColumn("track_id", F.coalesce("track_id", "fragment"))
    )
    track_sizes = fragments.groupBy("track_id").agg(
        F.zeroifnull(F.sum("reports")).alias("track_reports")
    )
    track_lookup = salted_join(fragments.drop("reports"), track_sizes, ["track_id"])
    return salted_join(
        fragment_fixes.select(*FIX_COLUMNS, "fragment"), track_lookup, ["fragment"]
    ).select(*FIX_COLUMNS, "track_id", "track_reports")


def _order_by_report(fixes: DataFrame) -> Ordered:
    """Order each MMSI's fixes by time, `report` (the lowest `seq` among duplicates) and `copy` (their row number)."""
    ordered = Ordered.of(
        fixes.withColumn("report", F.col("seq")), ["mmsi"], ["ts", "report"]
    )
    if ordered.is_sliced:
        # Duplicates of a report must stay in the same slice, so identify them for hot keys before slicing.
        hot_fixes = fixes.where(ordered.is_hot)
        reports = hot_fixes.groupBy(*REPORT_KEYS).agg(
            F.min("seq").alias("report"), F.count("*").alias("copies")
        )
        hot_fixes = materialize_to_parquet(
            salted_join(
                hot_fixes,
                reports.where("copies > 1").drop("copies"),
                REPORT_KEYS,
                "left",
            )
        )
        rows = fixes.where(~ordered.is_hot).unionByName(
            hot_fixes, allowMissingColumns=True
        )
        ordered = ordered.with_rows(
            rows.withColumn("report", F.coalesce("report", "seq"))
        )
    duplicate_window = Window.partitionBy(
        *ordered.slice_keys, "ts", "latitude", "longitude"
    ).orderBy("seq")
    return (
        ordered.transform(lambda df: df.repartition(*ordered.slice_keys))
        .with_columns(
            report=F.min("seq").over(duplicate_window),
            copy=F.row_number().over(duplicate_window),
        )
        .then_by("copy")
    )


def _assign_fragments(
    fixes: DataFrame, max_speed_kmh: float, horizons: Sequence[timedelta]
) -> DataFrame:
    """Assign each fix a `fragment`. Only short steps extend a fragment, since longer ones may be another vessel."""

    def is_same_fragment(a: str, b: str) -> Column:
        seconds = _seconds_between(a, b)
        max_distance_m = _max_travel_distance_m(
            F.least(seconds, F.lit(horizons[0].total_seconds())), max_speed_kmh
        )
        is_close = (seconds <= horizons[-1].total_seconds()) & (
            distance_m(Point.of(a), Point.of(b)) <= max_distance_m
        )
        return F.coalesce(is_close, F.lit(False))

    return (
        _order_by_report(fixes)
        .with_columns(fix=_report_struct(), is_first_copy=F.col("copy") == 1)
        .scan(before=previous("fix"), after=following("fix"))
        .with_columns(
            is_start=~is_same_fragment("before", "fix"),
            is_end=~is_same_fragment("fix", "after"),
        )
        .scan(fragment=forward_fill(F.when(F.col("is_start"), F.col("report"))))
        .rows.select(
            *FIX_COLUMNS, "report", "fragment", "is_first_copy", "is_start", "is_end"
        )
    )


def _link_fragments(
    fragment_fixes: DataFrame, max_speed_kmh: float, horizons: Sequence[timedelta]
) -> DataFrame:
    """Link an `earlier` fragment to the `later` one continuing it at `ts`, using each end and start at most once."""
    ends = fragment_fixes.where("is_end").select(
        "mmsi", F.col("fragment").alias("earlier"), _report_struct().alias("a")
    )
    starts = fragment_fixes.where("is_start").select(
        "mmsi", F.col("fragment").alias("later"), _report_struct().alias("b")
    )
    links = []
    for horizon in horizons:
        if links:
            ends = computed_once(ends.join(links[-1], "earlier", "left_anti"))
            starts = computed_once(starts.join(links[-1], "later", "left_anti"))
        links.append(
            computed_once(_match_ends_to_starts(ends, starts, max_speed_kmh, horizon))
        )
    return reduce(DataFrame.union, links)


def _match_ends_to_starts(
    ends: DataFrame, starts: DataFrame, max_speed_kmh: float, horizon: timedelta
) -> DataFrame:
    """Match each end to its nearest reachable start, then keep the nearest end per start. Both penalize time gaps."""
    seconds = _seconds_between("a", "b")
    bucket_width = _BUCKET_TO_HORIZON_RATIO * horizon
    is_reachable = distance_m(Point.of("a"), Point.of("b")) <= _max_travel_distance_m(
        seconds, max_speed_kmh
    )
    gap_penalty_m = seconds * _GAP_PENALTY_M_PER_S
    radius_m = _max_travel_distance_m(horizon.total_seconds(), max_speed_kmh)
    candidates = nearest_within(
        ends.withColumn(
            "bucket",
            F.explode(
                buckets_between("a.ts", shift_timestamp("a.ts", horizon), bucket_width)
            ),
        ),
        starts.withColumn("bucket", time_bucket("b.ts", bucket_width)),
        radius_m,
        count=1,
        probe_id="earlier",
        tie_break="b",
        keys=["mmsi", "bucket"],
        condition=F.when(
            (F.col("a") < F.col("b")) & (seconds <= horizon.total_seconds()),
            is_reachable,
        ),
        penalty_m=gap_penalty_m,
        widenings=1 if radius_m < _WIDE_SEARCH_M else 2,
    )
    best_match = F.min(
        F.struct(F.col("distance_m") + gap_penalty_m, "earlier", "mmsi", "b.ts")
    ).alias("wish")
    return (
        candidates.groupBy("later")
        .agg(best_match)
        .select("later", "wish.earlier", "wish.mmsi", "wish.ts")
    )


def _report_struct() -> Column:
    return F.struct("ts", F.col("report").alias("seq"), "latitude", "longitude")


def _seconds_between(a: str, b: str) -> Column:
    return micros_between(f"{a}.ts", f"{b}.ts") / MICROS_PER_SECOND


def _max_travel_distance_m(seconds: Column | float, speed_kmh: float) -> Column | float:
    return seconds * (speed_kmh / 3.6) + _POSITION_ERROR_M
