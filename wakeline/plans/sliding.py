"""Sliding time window aggregations for data with a bounded event rate per key."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    MINUTE,
    buckets_between,
    to_micros,
    shift_timestamp,
    time_bucket,
)

_WINDOWS_PER_BLOCK = 12


class SlidingWindow(NamedTuple):
    """An aggregate over the inclusive range from `start` to `end`, relative to the current row's `ts`."""

    aggregate: Column
    start: timedelta
    end: timedelta = timedelta(0)


def with_sliding_windows(
    rows: DataFrame, keys: Sequence[str], **windows: SlidingWindow
) -> DataFrame:
    """Add one column per window.

    Each key is partitioned into time blocks, padded with overlapping rows from adjacent blocks. Stored fixes occur
    at most once per second per vessel, so blocks stay small regardless of track length.
    """
    min_offset = min(timedelta(0), *(window.start for window in windows.values()))
    max_offset = max(timedelta(0), *(window.end for window in windows.values()))
    block_duration = max(max_offset - min_offset, MINUTE) * _WINDOWS_PER_BLOCK
    target_blocks = buckets_between(
        shift_timestamp("ts", -max_offset),
        shift_timestamp("ts", -min_offset),
        block_duration,
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_micros")
    columns = {
        name: window.aggregate.over(
            block_window.rangeBetween(to_micros(window.start), to_micros(window.end))
        )
        for name, window in windows.items()
    }
    return (
        rows.select(
            "*",
            F.unix_micros("ts").alias("_micros"),
            F.explode(target_blocks).alias("_block"),
        )
        .withColumns(columns)
        .where(F.col("_block") == time_bucket("ts", block_duration))
        .drop("_block", "_micros")
    )
