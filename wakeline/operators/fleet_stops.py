"""Detect the fleet-wide long-term stop pattern: one or more gap ends, a pause, then any fix, within 20 seconds.

The pattern is matched over the whole fleet's clean sessions, ordered by end time, and its time bound applies to
session end times. A match can therefore span vessels, and one stop can raise several alerts. Only a session's
first three clean fixes can affect a match, so each session is reduced to a one-row digest.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import buckets_between, shift_timestamp, time_bucket
from wakeline.functions.text import STOP_ALERT
from wakeline.operators.tracks import SESSION_KEYS
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import SLICE, Ordered, following, running_count, running_min
from wakeline.rules import STOP_PATTERN_WITHIN

_OPENING_FIXES = 3
_STOPS_PER_HOT_BUCKET = 25


def aggregate_session_openings(
    clean_fixes: DataFrame, *extra_aggs: Column, ties: Sequence[str] = ("seq",)
) -> DataFrame:
    """Aggregate each session to its end time, an `opening` array of its first three clean fixes, and `extra_aggs`.

    One row per session may have a null `ts` and supply only `session_end`. Spark prunes rows before the shuffle.
    """
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy(
        F.asc_nulls_first("ts"), *ties
    )
    first_rows = clean_fixes.withColumn(
        "place", F.row_number().over(session_window)
    ).where(F.col("place") <= _OPENING_FIXES + 1)
    fix = F.when(
        F.col("ts").isNotNull(), F.struct("ts", *ties, "is_pause", "is_gap_start")
    )
    opening = F.slice(F.sort_array(F.collect_list(fix)), 1, _OPENING_FIXES)
    return (
        first_rows.groupBy(*SESSION_KEYS)
        .agg(
            F.max("session_end").alias("session_end"),
            opening.alias("opening"),
            *extra_aggs
        )
        .where(F.size("opening") > 0)
    )


def openings_to_digests(openings: DataFrame) -> DataFrame:
    """Unpack `opening` into the `start`, `pause` and `third` fixes. `pause` is null unless the second is a pause."""
    start, second, third = (F.get("opening", index) for index in range(_OPENING_FIXES))
    return openings.withColumns(
        {
            "start": start.dropFields("is_pause", "is_gap_start"),
            "pause": F.when(
                second["is_pause"], second.dropFields("is_pause", "is_gap_start")
            ),
            "third": third.dropFields("is_pause"),
        }
    ).drop("opening")


def build_session_digests(
    clean_fixes: DataFrame, ties: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return one row per session with its end time, `start` fix, second fix if it is a `pause`, and `third` fix."""
    return openings_to_digests(aggregate_session_openings(clean_fixes, ties=ties))


def long_term_stops(
    digests: DataFrame, within: timedelta = STOP_PATTERN_WITHIN
) -> DataFrame:
    """Return one row per match, with the stop's `mmsi` and `pause` fix, plus `start_mmsi` and the `start` fix.

    Output is quadratic in the number of sessions ending together. `count_alerts_per_stop` counts it in linear time.
    """
    return find_stop_matches(computed_once(digests), within, only=F.lit(True))


def find_stop_matches(
    digests: DataFrame, within: timedelta, *, only: Column
) -> DataFrame:
    """Find matches like `detect_long_term_stops`, for digests that are already cheap to re-read.

    `only` filters the sessions whose stops are reported; any session can still start a match.
    """
    stops = _find_alerting_sessions(digests, within).where(only)
    stops = stops.select(
        "mmsi",
        "session_end",
        "pause",
        "horizon",
        F.explode(buckets_between("horizon", "session_end", within)).alias("bucket"),
    )
    start_sessions = digests.select(
        F.col("mmsi").alias("start_mmsi"),
        F.col("session_end").alias("start_end"),
        "start",
        time_bucket("session_end", within).alias("bucket"),
    )
    start_end = F.col("start_end")
    stop_end = F.col("session_end")
    not_after_stop = (start_end < stop_end) | (
        (start_end == stop_end) & (F.col("start_mmsi") <= F.col("mmsi"))
    )
    return (
        salted_join(start_sessions, stops, ["bucket"], partners=_STOPS_PER_HOT_BUCKET)
        .where((start_end > F.col("horizon")) & not_after_stop)
        .select("mmsi", "pause", "start_mmsi", "start")
    )


def flatten_matches(matches: DataFrame) -> DataFrame:
    """Flatten the match structs into top-level columns. Fixes must be identified by `seq`."""
    return matches.select(
        F.col("pause.seq").alias("pause_seq"),
        F.col("start.seq").alias("start_seq"),
        "mmsi",
        F.col("pause.ts").alias("pause_ts"),
        "start_mmsi",
        F.col("start.ts").alias("start_ts"),
    )


def with_alert(matches: DataFrame) -> DataFrame:
    return matches.withColumn("alert", F.lit(STOP_ALERT))


def count_alerts_per_stop(
    digests: DataFrame, within: timedelta = STOP_PATTERN_WITHIN
) -> DataFrame:
    """Count each stop's matches without enumerating them, and check the stop against the single-vessel rule.

    A stop's matches span a suffix of one `within`-wide time bucket and a prefix of the next. A marker row
    at each bound captures a running count and minimum. `within` must not exceed the session gap, so that
    a stop's matches include no other session of the same vessel.
    """
    digests = computed_once(digests)
    sessions = digests.select(
        time_bucket("session_end", within).alias("bucket"),
        F.col("session_end").alias("at"),
        F.col("mmsi").alias("at_mmsi"),
        F.lit(0).alias("side"),
        "session_start",
    )
    first_bucket = time_bucket("horizon", within)
    lower_bound = _boundary_marker(
        first_bucket,
        shift_timestamp("horizon", timedelta(microseconds=1)),
        F.lit(""),
        side=-1,
    )
    upper_bound = _boundary_marker(
        first_bucket + 1, F.col("session_end"), F.col("mmsi"), side=1
    )
    is_confirmed = F.col("third.is_gap_start") & (
        F.col("third.ts") < shift_timestamp("start.ts", within)
    )
    markers = _find_alerting_sessions(digests, within).select(
        F.inline(F.array(lower_bound, upper_bound)),
        F.col("pause.seq").alias("pause_seq"),
        "mmsi",
        F.col("pause.ts").alias("pause_ts"),
        F.coalesce(is_confirmed, F.lit(False)).alias("confirmed"),
    )
    rows = computed_once(
        sessions.unionByName(markers, allowMissingColumns=True).fillna({"pause_seq": 0})
    )

    is_session = F.col("side") == 0
    is_upper_bound = F.col("side") > 0
    scanned = Ordered.of(rows, ["bucket"], ["at", "at_mmsi", "side", "pause_seq"]).scan(
        count_before=running_count(is_session),
        first_before=running_min("session_start"),
        count_after=running_count(is_session, backward=True),
        first_after=running_min("session_start", backward=True),
    )
    alert_count = F.sum(
        F.when(is_upper_bound, F.col("count_before")).otherwise(F.col("count_after"))
    )
    first_start = F.min(
        F.when(is_upper_bound, F.col("first_before")).otherwise(F.col("first_after"))
    )
    return (
        scanned.rows.where(~is_session)
        .groupBy("pause_seq", "mmsi", "pause_ts")
        .agg(
            alert_count.alias("alerts"),
            (alert_count - 1).alias("foreign_alerts"),
            first_start.alias("first_start_ts"),
            F.max("confirmed").alias("confirmed"),
        )
    )


def _find_alerting_sessions(digests: DataFrame, within: timedelta) -> DataFrame:
    """Return sessions that raise an alert, with `horizon`, the exclusive lower bound on a start session's end time.

    The fix after the pause is the session's third fix, or else the first fix of the next session by end time. That
    session matters only if it ends `within` the bound, so it is in the same time bucket or first in the next.
    """
    sessions = digests.withColumn("bucket", time_bucket("session_end", within))
    next_bucket_sentinels = sessions.groupBy((F.col("bucket") - 1).alias("bucket")).agg(
        F.min("session_end").alias("session_end"), F.lit("").alias("mmsi")
    )
    padded = sessions.unionByName(next_bucket_sentinels, allowMissingColumns=True)
    ordered_sessions = Ordered.of(
        padded, ["bucket"], ["session_end", "mmsi"], like=sessions
    )
    completed_at = F.when(F.col("third").isNotNull(), F.col("session_end")).otherwise(
        F.col("next_end")
    )
    return (
        ordered_sessions.scan(next_end=following("session_end"))
        .rows.withColumn("horizon", shift_timestamp(completed_at, -within))
        .where(F.col("pause").isNotNull() & (F.col("session_end") > F.col("horizon")))
        .drop(SLICE, "bucket", "next_end")
    )


def _boundary_marker(
    bucket: Column, session_end: Column, mmsi: Column, side: int
) -> Column:
    """Build a marker that sorts just before (`side=-1`) or after (`side=1`) the session at `(session_end, mmsi)`."""
    return F.struct(
        bucket.alias("bucket"),
        session_end.alias("at"),
        mmsi.alias("at_mmsi"),
        F.lit(side).alias("side"),
    )
