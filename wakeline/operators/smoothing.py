"""Position smoothing with a Kalman filter.

The influence of the filter's initial state decays at a known rate, so a track can be split into overlapping blocks.
Each block warms up on enough preceding fixes to match the state of a full-track run to within rounding error.
Each task vectorizes the filter across thousands of blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_SECOND, floor_div
from wakeline.functions.geo import wrap_deg
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.plans.batches import (
    coalesce_batches,
    find_group_starts,
    align_batches_to_groups,
)
from wakeline.plans.ordered import Ordered, running_count

_BLOCK_KEYS = ("mmsi", "block", "session_start")
_WARM_UPS_PER_BLOCK = 4
_FIXES_PER_BATCH = 500_000
# A warm-up shrinks any state error by a factor of e to this power, taking it below double precision.
_WARM_UP_DECAY_FACTOR = 40


@dataclass(frozen=True)
class KalmanNoise:
    """Variances of a constant-velocity Kalman filter, all positive. Only their ratios matter."""

    initial: float = 100.0
    process: float = 0.01
    measurement: float = 100.0

    @property
    def warm_up_fixes(self) -> int:
        """Warm-up length at the maximum rate of stored fixes (one per second), where decay per fix is slowest."""
        decay_per_fix = min(
            (self.process / self.measurement) ** 0.25 / math.sqrt(2), 0.5
        )
        return math.ceil(_WARM_UP_DECAY_FACTOR / decay_per_fix)


def smooth(stored_fixes: Ordered, noise: KalmanNoise = KalmanNoise()) -> DataFrame:
    """Smooth each session's positions with a forward constant-velocity Kalman filter."""

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            coalesce_batches(batches, _FIXES_PER_BATCH), _BLOCK_KEYS
        ):
            positions = np.stack(
                [batch["latitude"].to_numpy(), batch["longitude"].to_numpy()], axis=1
            )
            positions += _compute_kalman_corrections(
                batch["ts"].cast(pa.int64()).to_numpy(),
                positions,
                find_group_starts(batch, _BLOCK_KEYS),
                noise,
            )
            columns = [
                batch["seq"],
                batch["mmsi"],
                batch["ts"],
                positions[:, 0],
                positions[:, 1],
            ]
            names = ["seq", "mmsi", "ts", "smooth_latitude", "smooth_longitude"]
            yield pa.record_batch(columns, names=names).filter(batch["is_own"])

    block_size = _WARM_UPS_PER_BLOCK * noise.warm_up_fixes
    own_block, warm_up_block = (
        floor_div(F.col("fix_no") + offset, block_size)
        for offset in (0, noise.warm_up_fixes)
    )
    return (
        stored_fixes.scan(fix_no=running_count())
        .rows.withColumn("block", F.explode(F.sequence(own_block, warm_up_block)))
        .select(
            *FIX_COLUMNS,
            "session_start",
            "block",
            (F.col("block") == own_block).alias("is_own"),
        )
        .repartition("mmsi", "block")
        .sortWithinPartitions(*_BLOCK_KEYS, "ts")
        .mapInArrow(
            smooth_partition,
            "seq bigint, mmsi string, ts timestamp, smooth_latitude double, smooth_longitude double",
        )
        .withColumn("smooth_longitude", wrap_deg(F.col("smooth_longitude")))
    )


def _compute_kalman_corrections(
    time_us: np.ndarray, positions: np.ndarray, starts: np.ndarray, noise: KalmanNoise
) -> np.ndarray:
    """Return the offset from each fix to its filtered estimate, for the groups that begin at `starts`.

    Both coordinates share one covariance. Using offsets avoids special handling at the antimeridian.
    """
    intervals_s = np.diff(time_us, prepend=0)[:, None] / MICROS_PER_SECOND
    deltas = np.diff(positions, axis=0, prepend=0)
    deltas[:, 1] -= np.rint(deltas[:, 1] / 360) * 360
    lengths = np.diff(starts, append=len(positions))
    longest_first = np.argsort(-lengths)
    starts, lengths = starts[longest_first], lengths[longest_first]

    offsets = np.zeros_like(positions)
    velocity = np.zeros((len(starts), 2))
    pos_var, cov, vel_var = (
        np.full((len(starts), 1), value)
        for value in (noise.initial, 0.0, noise.initial)
    )
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(1, lengths[0])), start=1
    ):
        idx = starts[:num_active] + step
        dt = intervals_s[idx]
        velocity = velocity[:num_active]
        pos_var = pos_var[:num_active]
        cov = cov[:num_active]
        vel_var = vel_var[:num_active]
        pos_var += dt * (2 * cov + dt * (vel_var + noise.process * dt / 3))
        cov += dt * (vel_var + noise.process * dt / 2)
        vel_var += noise.process * dt
        predicted = offsets[idx - 1] + velocity * dt - deltas[idx]
        prior_weight = noise.measurement / (pos_var + noise.measurement)
        vel_gain = cov / (pos_var + noise.measurement)
        offsets[idx], velocity = (
            predicted * prior_weight,
            velocity - predicted * vel_gain,
        )
        pos_var, cov, vel_var = (
            pos_var * prior_weight,
            cov * prior_weight,
            vel_var - cov * vel_gain,
        )
    return offsets
