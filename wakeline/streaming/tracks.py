"""Streaming sessionization and track annotation. Each open session uses one state row, regardless of its length."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import to_micros, shift_timestamp
from wakeline.operators.sessions import aggregate_fix_spans, merge_spans
from wakeline.operators.tracks import (
    ANNOTATION_COLUMNS,
    FIX_COLUMNS,
    HISTORY,
    HISTORY_COLUMNS,
    SESSION_KEYS,
    TRACK_COLUMNS,
    annotate,
    order_by_vessel,
)
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import SLICE, Ordered
from wakeline.rules import TrackRules
from wakeline.streaming.event_time import (
    MAX_TIMESTAMP_US,
    get_watermark_us,
    timestamp_literal,
    get_max_event_time,
    drop_late_fixes,
    emit_finalized_fixes,
)
from wakeline.streaming.steps import BatchState

_LONG_SESSION_THRESHOLD = timedelta(hours=12)
_ALL_ANNOTATIONS = (
    *ANNOTATION_COLUMNS,
    "is_noisy",
    "session_end",
    "closes_session",
    "is_new",
    "is_open",
)


def update_tracks(
    state: BatchState,
    fixes: DataFrame,
    rules: TrackRules,
    lateness: timedelta,
    *,
    columns: Sequence[str] = _ALL_ANNOTATIONS,
    thin: Callable[[Ordered], Ordered] = lambda tracks: tracks,
) -> Ordered:
    """Annotate the fixes finalized in this step, along with the last fix of each previously open session.

    `is_new` marks newly finalized fixes. `is_open` marks fixes whose session may still grow. An open session's
    `session_end` is provisional, as is `is_gap_start` on its last fix, which is marked `is_held` and reprocessed
    in the next step.

    The result is materialized and scanned on each use. To keep it small, list only the `columns` needed besides the
    fix columns and `is_held`, and use `thin` to filter out unneeded annotated rows. `thin` must keep `is_held` rows.
    """
    combined_fixes = state.with_recalled(
        "track_ends", emit_finalized_fixes(state, fixes, lateness)
    )
    is_new = (
        F.col(HISTORY).isNull() if HISTORY in combined_fixes.columns else F.lit(True)
    )
    watermark = timestamp_literal(get_watermark_us(state, lateness))
    is_open = F.col("session_end") > watermark
    # Avoid depending on `session_end`, which requires a second sort of all rows in reverse order.
    is_held = F.col("closes_session") & (shift_timestamp("ts", rules.gap) > watermark)

    def materialize_tracks(annotated: DataFrame) -> DataFrame:
        history = F.when(F.col("is_held"), F.struct(*HISTORY_COLUMNS)).alias(HISTORY)
        return computed_once(
            annotated.select(*FIX_COLUMNS, *columns, SLICE, "is_held", history)
        )

    tracks = annotate(order_by_vessel(combined_fixes), rules).with_columns(
        is_new=is_new, is_open=is_open, is_held=is_held
    )
    tracks = thin(tracks).transform(materialize_tracks)
    state.carry_over(
        "track_ends", tracks.rows.where("is_held").select(*FIX_COLUMNS, HISTORY)
    )
    return tracks


def get_closing_sessions(tracks: DataFrame) -> DataFrame:
    """Return the keys and `session_end` of the sessions from `update_tracks` that close in this step."""
    return tracks.where(F.col("closes_session") & ~F.col("is_open")).select(
        *SESSION_KEYS, "session_end"
    )


def get_open_sessions(tracks: DataFrame) -> DataFrame:
    return tracks.where("is_held").select(*SESSION_KEYS)


def emit_closed_session_fixes(state: BatchState, tracks: DataFrame) -> DataFrame:
    """Return all fixes of the sessions from `update_tracks` that close in this step.

    Fixes of open sessions are buffered in state table parts. A part is read only when one of its sessions closes
    and is evicted once all have closed, so a continuously reporting vessel does not slow down processing.
    """
    columns = (*TRACK_COLUMNS, "is_noisy")
    is_open = F.col("is_open")
    start_us = F.unix_micros("session_start")
    min_closing_start_us, min_open_start_us, max_event_time_us = tracks.agg(
        F.min(F.when(~is_open & ~F.col("is_new"), start_us)),
        F.min(F.when(is_open, start_us)),
        F.max(F.unix_micros("ts")),
    ).first()

    closed_fixes = tracks.where(~is_open).select(*columns, "session_end")
    for table_name in ("parked_fixes", "long_parked_fixes"):
        buffered = (
            None
            if min_closing_start_us is None
            else state.recall(table_name, since=min_closing_start_us)
        )
        if buffered is not None:
            closed_fixes = closed_fixes.unionByName(
                salted_join(buffered, get_closing_sessions(tracks), SESSION_KEYS)
            )
        state.forget(
            table_name,
            before=MAX_TIMESTAMP_US if min_open_start_us is None else min_open_start_us,
        )
    if min_open_start_us is not None:
        _compact_session_buffers(state, tracks, max_event_time_us)
        state.add(
            "parked_fixes",
            tracks.where(is_open & ~F.col("is_held")).select(*columns),
            until=max_event_time_us,
        )
    return closed_fixes


def emit_closed_sessions(
    state: BatchState, fixes: DataFrame, gap: timedelta, *, only_if_silent: bool = False
) -> DataFrame:
    """Return the sessions that close in this step, as spans with their `last_fix`. Fixes may be up to `gap` late.

    At the end of the input, all sessions close or, with `only_if_silent`, only those that have timed out in event time.
    """
    last_fix = F.max(F.struct("ts", "seq", "latitude", "longitude")).alias("last_fix")
    spans = state.with_recalled(
        "open_sessions", aggregate_fix_spans(drop_late_fixes(fixes, gap), gap, last_fix)
    )
    sessions = computed_once(
        merge_spans(spans, gap, F.max("last_fix").alias("last_fix"))
    )
    session_end = shift_timestamp("last_ts", gap)
    is_open = session_end > timestamp_literal(get_watermark_us(state, gap))
    if only_if_silent:
        is_open |= session_end >= get_max_event_time(state)
    state.remember("open_sessions", sessions.where(is_open))
    return sessions.where(~is_open)


def _compact_session_buffers(
    state: BatchState, tracks: DataFrame, max_event_time_us: int
) -> None:
    """Periodically move fixes of open sessions out of old buffer parts so that those parts can be evicted."""
    cutoff_us = max_event_time_us - to_micros(_LONG_SESSION_THRESHOLD)
    if (
        state.recall(
            "parked_fixes", before=cutoff_us - to_micros(_LONG_SESSION_THRESHOLD)
        )
        is not None
    ):
        old_fixes = state.recall("parked_fixes", before=cutoff_us)
        state.add(
            "long_parked_fixes",
            salted_join(old_fixes, get_open_sessions(tracks), SESSION_KEYS),
            until=cutoff_us,
        )
        state.forget("parked_fixes", before=cutoff_us)
