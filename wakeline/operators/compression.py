"""Trajectory compression and its error metrics.

The error of a dropped fix is its distance from the position interpolated at its timestamp between the two
adjacent retained fixes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import micros_between
from wakeline.functions.geo import Point, distance_m, interpolate
from wakeline.operators.splitting import simplify_segments
from wakeline.operators.tracks import SESSION_KEYS
from wakeline.plans.batches import find_group_starts, align_batches_to_groups
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once, materialize_to_parquet
from wakeline.plans.ordered import (
    Ordered,
    following,
    forward_fill,
    previous,
    backward_fill,
)
from wakeline.plans.sizing import get_min_slice_rows

_OUTPUT_COLUMNS = ("seq", "mmsi", "session_start", "ts", "latitude", "longitude")
# A segment runs between two retained fixes. `split_us` is its start time, or the sentinel if it starts the session.
_SEGMENT_KEYS = ("mmsi", "session_start", "split_us")
_UNSPLIT_SENTINEL = -(2**63)
# Caps the size of a segment sent to a task. By default that is a million fixes, or 11 days at one fix per second.
_SLICES_PER_SEGMENT = 40


def compute_synopsis_error(stored_fixes: Ordered) -> DataFrame:
    """Count each session's critical fixes (endpoints or flagged) and compute the error of interpolating the rest."""
    session = F.col("session_start")
    is_interior = session.eqNullSafe(F.col("session_before")) & session.eqNullSafe(
        F.col("session_after")
    )
    flagged = stored_fixes.scan(
        session_before=previous(session), session_after=following(session)
    ).with_columns(
        is_critical=~is_interior
        | F.col("is_pause")
        | F.col("is_speed_change")
        | F.col("is_turn")
    )
    critical_fix = F.when(F.col("is_critical"), F.struct("ts", "latitude", "longitude"))
    return (
        flagged.scan(first=forward_fill(critical_fix), last=backward_fill(critical_fix))
        .rows.withColumn(
            "error_m",
            F.when(F.col("is_critical"), 0.0).otherwise(
                _interpolation_error_m("first", "last")
            ),
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").alias("fixes"),
            F.count_if("is_critical").alias("critical_fixes"),
            F.sqrt(F.avg(F.pow("error_m", 2.0))).alias("rms_error_m"),
            F.max("error_m").alias("max_error_m"),
        )
    )


def simplify(
    stored_fixes: DataFrame, tolerance_m: float = 50.0, max_fixes: int | None = None
) -> DataFrame:
    """Simplify each session with time-aware Douglas-Peucker splitting until no error exceeds `tolerance_m`.

    Segments longer than `max_fixes` are first split with Spark aggregations. The remaining work runs within tasks,
    on batches of segments. `skipped` counts the fixes dropped before each retained fix.
    """
    fixes = computed_once(
        stored_fixes.select(
            *_OUTPUT_COLUMNS, F.lit(_UNSPLIT_SENTINEL).alias("split_us")
        )
    )
    max_fixes = max_fixes or _SLICES_PER_SEGMENT * get_min_slice_rows(
        stored_fixes.sparkSession
    )
    segments = _split_long_segments(fixes, tolerance_m, max_fixes).withColumn(
        "micros", F.unix_micros("ts")
    )

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _SEGMENT_KEYS):
            track = [
                batch[name].to_numpy() for name in ("micros", "latitude", "longitude")
            ]
            retained_indices = simplify_segments(
                *track, find_group_starts(batch, _SEGMENT_KEYS), tolerance_m
            )
            yield batch.take(retained_indices).append_column(
                "skipped", pa.array(np.diff(retained_indices, prepend=-1) - 1)
            )

    schema = segments.withColumn("skipped", F.lit(0).cast("bigint")).schema
    return (
        segments.repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, "ts")
        .mapInArrow(simplify_partition, schema)
        .where(F.col("micros") != F.col("split_us"))
        .select(*_OUTPUT_COLUMNS, "skipped")
    )


def _interpolation_error_m(start_col: str, end_col: str) -> Column:
    fraction = F.try_divide(
        micros_between(f"{start_col}.ts", "ts"),
        micros_between(f"{start_col}.ts", f"{end_col}.ts"),
    )
    return distance_m(
        Point.of(), interpolate(Point.of(start_col), Point.of(end_col), fraction)
    )


def _split_long_segments(
    fixes: DataFrame, tolerance_m: float, max_fixes: int
) -> DataFrame:
    """Split segments longer than `max_fixes` at the fix with the largest error, which is included in both parts."""
    fix = F.struct("ts", "latitude", "longitude")
    ts_us = F.unix_micros("ts")
    short_segments = []
    while True:
        if (
            fixes.groupBy(*_SEGMENT_KEYS)
            .count()
            .where(F.col("count") > max_fixes)
            .isEmpty()
        ):
            return reduce(DataFrame.unionByName, short_segments, fixes)
        endpoints = fixes.groupBy(*_SEGMENT_KEYS).agg(
            (F.count("*") > max_fixes).alias("is_long"),
            F.min(fix).alias("first"),
            F.max(fix).alias("last"),
        )
        flagged = salted_join(fixes, endpoints.where("is_long"), _SEGMENT_KEYS, "left")
        is_endpoint = F.col("ts").isin(F.col("first.ts"), F.col("last.ts"))
        error = F.when(~is_endpoint, _interpolation_error_m("first", "last"))
        flagged = computed_once(
            flagged.select(*fixes.columns, "is_long", error.alias("error_m"))
        )
        short_segments.append(
            flagged.where(F.col("is_long").isNull()).select(*fixes.columns)
        )

        long_segments = flagged.where("is_long")
        max_error_ts_us = F.min_by(
            ts_us,
            F.when(F.col("error_m") > tolerance_m, F.struct(-F.col("error_m"), "ts")),
        )
        new_split_us = F.col("worst_us")
        old_split_us = F.col("split_us")
        split_keys = (
            F.when(
                new_split_us.isNull(),
                F.when(F.col("error_m").isNull(), F.array(old_split_us)),
            )
            .when(ts_us == new_split_us, F.array(old_split_us, new_split_us))
            .otherwise(
                F.array(
                    F.when(ts_us < new_split_us, old_split_us).otherwise(new_split_us)
                )
            )
        )
        with_split_points = salted_join(
            long_segments,
            long_segments.groupBy(*_SEGMENT_KEYS).agg(
                max_error_ts_us.alias("worst_us")
            ),
            _SEGMENT_KEYS,
        )
        fixes = materialize_to_parquet(
            with_split_points.select(
                *_OUTPUT_COLUMNS, F.explode(split_keys).alias("split_us")
            )
        )
