"""Event time and watermarks that advance per fix rather than per batch.

A fix is late if it lags the maximum event time seen before it by at least the allowed lateness. Once late fixes
are dropped, no fix can arrive at or before the watermark: event time minus the allowed lateness.

Topics are ordered only within a partition, so lateness is evaluated per partition and event time follows the
slowest one. Fixes from faster partitions are buffered, so the result does not depend on their relative progress.
"""

import logging
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import to_micros, micros_between, millis_between
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.plans.ordered import SLICE, Ordered, running_max
from wakeline.plans.sizing import get_min_slice_rows
from wakeline.streaming.arrivals import Arrivals
from wakeline.streaming.steps import BatchState

# Sentinel greater than any fix timestamp, in epoch microseconds.
MAX_TIMESTAMP_US = 400_000_000_000_000_000

_MAX_EVENT_TIME_KEY = "newest_us"
_PARTITION_EVENT_TIMES_KEY = "partition_clocks"
_MAX_RANGES = 1024

_log = logging.getLogger(__name__)


def timestamp_literal(epoch_us: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_us).cast("bigint"))


def get_max_event_time(step: BatchState) -> Column:
    """Return the current event time, or null if it has not been initialized."""
    return timestamp_literal(step.values.get(_MAX_EVENT_TIME_KEY))


def get_watermark_us(step: BatchState, lateness: timedelta) -> int:
    """Return the time up to which the stream is complete, or `MAX_TIMESTAMP_US` at the end of the input."""
    return MAX_TIMESTAMP_US if step.is_final else _compute_watermark_us(step, lateness)


def with_newest_ts(step: BatchState, fixes: Arrivals) -> DataFrame:
    """Advance event time and add `newest_ts`, the maximum `ts` of all fixes with a smaller `seq`.

    The batch is split into `seq` ranges, and each range's running maximum is seeded from the preceding ranges.
    """
    if fixes.size == 0:
        return fixes.rows.withColumn("newest_ts", get_max_event_time(step))
    target_ranges = min(
        4 * fixes.size // get_min_slice_rows(fixes.rows.sparkSession) + 1, _MAX_RANGES
    )
    shift = min(((fixes.last_seq - fixes.first_seq) // target_ranges).bit_length(), 63)
    range_no = (F.shiftright("seq", shift) - (fixes.first_seq >> shift)).cast("int")
    rows = _single_partition_if_small(fixes).withColumn("range_no", range_no)
    range_stats = (
        rows.groupBy("range_no").agg(F.unix_micros(F.max("ts")), F.count("*")).collect()
    )
    if not range_stats:
        return fixes.rows.withColumn("newest_ts", get_max_event_time(step))

    max_by_range = {index: max_us for index, max_us, _ in range_stats}
    range_maxima = (
        max_by_range.get(index, -MAX_TIMESTAMP_US)
        for index in range(max(max_by_range) + 1)
    )
    *seeds, step.values[_MAX_EVENT_TIME_KEY] = accumulate(
        range_maxima, max, initial=_compute_watermark_us(step, timedelta(0))
    )
    seeds_sql = ", ".join(
        "bigint(NULL)" if seed == -MAX_TIMESTAMP_US else f"{seed}L" for seed in seeds
    )
    seed_ts = F.timestamp_micros(F.get(F.expr(f"array({seeds_sql})"), "range_no"))
    by_range = Ordered.of(
        rows, ["range_no"], ["seq"], largest_key=max(size for *_, size in range_stats)
    )
    return (
        _with_running_max_event_time(by_range)
        .withColumn("newest_ts", F.greatest("newest_ts", seed_ts))
        .drop("range_no")
    )


def with_partition_newest_ts(
    step: BatchState, fixes: Arrivals, partitions: int, idle_batches: int | None
) -> DataFrame:
    """Advance a topic's event time and add `newest_ts`, the maximum `ts` of earlier fixes in the same `feed`.

    Event time starts once all `partitions` have delivered a fix. A partition with no fixes for `idle_batches` batches
    is idle and no longer holds event time back. When it resumes, its fixes are also checked against event time.
    """
    previous_ts = get_max_event_time(step)
    if fixes.size == 0:
        return fixes.rows.withColumn("newest_ts", previous_ts)
    event_times = step.values.setdefault(_PARTITION_EVENT_TIMES_KEY, {})
    last_active = step.values.setdefault("partitions_heard_in", {})
    previous_times = pa.table(
        {
            "feed": pa.array(list(event_times), pa.string()),
            "clock": pa.array(event_times.values(), pa.int64()),
        }
    )
    rows = _single_partition_if_small(fixes)
    for feed, max_us in rows.groupBy("feed").agg(F.unix_micros(F.max("ts"))).collect():
        event_times[feed], last_active[feed] = (
            max(max_us, event_times.get(feed, max_us)),
            step.number,
        )
    if len(event_times) > partitions:
        raise ValueError(
            f"the topic is said to have {partitions} partitions, but {len(event_times)} have delivered"
        )

    seen = [(time_us, last_active[feed]) for feed, time_us in event_times.items()]
    unseen = [(-MAX_TIMESTAMP_US, -2)] * (len(event_times) < partitions)
    idle_cutoff = (
        -MAX_TIMESTAMP_US if idle_batches is None else step.number - 2 * idle_batches
    )
    min_active_us = min(
        (time_us for time_us, last_step in seen + unseen if last_step > idle_cutoff),
        default=-MAX_TIMESTAMP_US,
    )
    if min_active_us > _compute_watermark_us(step, timedelta(0)):
        step.values[_MAX_EVENT_TIME_KEY] = min_active_us
    elif unseen:
        _log.warning(
            "event time stands still: only %d of %d partitions have delivered",
            len(event_times),
            partitions,
        )

    rows = _with_running_max_event_time(
        Ordered.of(rows, ["feed"], ["seq"], largest_key=fixes.size)
    )
    rows = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(previous_times)), "feed", "left"
    )
    return rows.withColumn(
        "newest_ts", F.greatest("newest_ts", F.timestamp_micros("clock"), previous_ts)
    ).drop("clock")


def is_late(lateness: timedelta) -> Column:
    return F.coalesce(
        micros_between("ts", "newest_ts") >= to_micros(lateness), F.lit(False)
    )


def drop_late_fixes(fixes: DataFrame, lateness: timedelta) -> DataFrame:
    """Drop fixes that lag their `newest_ts` by at least `lateness`."""
    return fixes.where(~is_late(lateness)).select(*FIX_COLUMNS)


def emit_finalized_fixes(
    step: BatchState, fixes: DataFrame, lateness: timedelta
) -> DataFrame:
    """Return the on-time fixes that the watermark passed in this micro-batch.

    Consecutive batches therefore emit consecutive time ranges. Fixes that need buffering are written once, separately
    from those finalized immediately, which later batches never read.
    """
    previous_watermark = step.values.get("settled_until_us", -MAX_TIMESTAMP_US)
    watermark = get_watermark_us(step, lateness)
    step.values["settled_until_us"] = _compute_watermark_us(step, lateness)
    if not step.is_final:
        max_event_us = max(
            [
                _compute_watermark_us(step, timedelta(0)),
                *step.values.get(_PARTITION_EVENT_TIMES_KEY, {}).values(),
            ]
        )
        retain_until = F.when(
            F.col("ts") <= timestamp_literal(watermark), watermark
        ).otherwise(max_event_us)
        # Sort by `ts` so later batches can skip Parquet pages outside their time range.
        step.add_parts(
            "waiting_fixes", drop_late_fixes(fixes, lateness), retain_until, order="ts"
        )
    buffered = step.recall("waiting_fixes")
    step.forget("waiting_fixes", before=watermark + 1)
    if buffered is None:
        return fixes.select(*FIX_COLUMNS).limit(0)
    return buffered.where(
        (F.col("ts") > timestamp_literal(previous_watermark))
        & (F.col("ts") <= timestamp_literal(watermark))
    )


def update_feed_lag_stats(step: BatchState, fixes: DataFrame) -> DataFrame:
    """Update and return cumulative per-feed statistics on how far fixes lag their `newest_ts`."""
    lag = F.when(F.col("ts") < F.col("newest_ts"), millis_between("ts", "newest_ts"))
    per_fix_stats = fixes.select(
        "feed",
        F.lit(1).alias("fixes"),
        lag.isNotNull().cast("int").alias("out_of_order"),
        F.coalesce(lag, F.lit(0)).alias("max_lag_ms"),
        F.col("ts").alias("newest_ts"),
    )
    totals = (
        step.with_recalled("feeds", per_fix_stats)
        .groupBy("feed")
        .agg(
            *(F.sum(name).alias(name) for name in ("fixes", "out_of_order")),
            *(F.max(name).alias(name) for name in ("max_lag_ms", "newest_ts")),
        )
    )
    step.remember("feeds", totals)
    return step.recall("feeds").withColumn(
        "watermark_ts",
        timestamp_literal(_compute_watermark_us(step, timedelta(milliseconds=1))),
    )


def _single_partition_if_small(fixes: Arrivals) -> DataFrame:
    """Coalesce a batch that fits the minimum slice size to one partition, so grouping it needs no shuffle."""
    return (
        fixes.rows.coalesce(1)
        if fixes.size <= get_min_slice_rows(fixes.rows.sparkSession)
        else fixes.rows
    )


def _with_running_max_event_time(fixes: Ordered) -> DataFrame:
    return fixes.scan(newest_ts=running_max("ts", inclusive=False)).rows.drop(SLICE)


def _compute_watermark_us(step: BatchState, lateness: timedelta) -> int:
    event_time_us = step.values.get(_MAX_EVENT_TIME_KEY)
    return (
        -MAX_TIMESTAMP_US
        if event_time_us is None
        else event_time_us - to_micros(lateness)
    )
