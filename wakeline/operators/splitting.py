"""Time-aware Douglas-Peucker simplification of the track segments in one task.

On a back-and-forth track each split removes only one leg, so evaluating every fix per split would take quadratic
time. Instead, each block of fixes stores its maximum deviation from its own chord. That bounds its error against
any line, so only blocks that could contain a segment's maximum-error fix are evaluated.
"""

import numpy as np

from wakeline.functions.geo import METRES_PER_DEGREE
from wakeline.functions.local_geo import metres_between
from wakeline.plans.batches import lengths_to_offsets, concat_ranges

_BLOCK_FIXES = 32
# Added to every bound so that rounding cannot hide a tie.
_MARGIN_M = 0.001


def simplify_segments(
    time: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    starts: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Return the indexes of fixes to retain in the segments beginning at `starts`. Each pass covers all segments."""
    track = _Track(time, latitude, longitude)
    first = starts
    last = np.append(starts[1:], len(time)) - 1
    retained_idx = [first, last]
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        fix_idx, segment_idx = track.suspects(first, last, tolerance_m)
        error = track.errors(fix_idx, first[segment_idx], last[segment_idx])
        max_error = np.zeros(len(first))
        np.maximum.at(max_error, segment_idx, error)
        is_split_candidate = (error == max_error[segment_idx]) & (error > tolerance_m)
        split_segments, first_match = np.unique(
            segment_idx[is_split_candidate], return_index=True
        )
        split_idx = fix_idx[is_split_candidate][first_match]
        retained_idx.append(split_idx)
        first = np.concatenate([first[split_segments], split_idx])
        last = np.concatenate([split_idx, last[split_segments]])
    return np.unique(np.concatenate(retained_idx))


class _Track:
    """Fix arrays with per-block error bounds. Block `n` spans fix `n * _BLOCK_FIXES` to the next block's first fix."""

    def __init__(
        self, time: np.ndarray, latitude: np.ndarray, longitude: np.ndarray
    ) -> None:
        self.time = time
        self.latitude = latitude
        self.longitude = longitude
        fix_idx = np.arange((len(time) - 1) // _BLOCK_FIXES * _BLOCK_FIXES)
        block_start = fix_idx - fix_idx % _BLOCK_FIXES
        self.straying_m = (
            self.errors(fix_idx, block_start, block_start + _BLOCK_FIXES)
            .reshape(-1, _BLOCK_FIXES)
            .max(axis=1)
        )

    def errors(
        self, fix_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return each fix's distance in metres from its time-interpolated position between `first` and `last`."""
        return metres_between(
            self.latitude[fix_idx],
            self.longitude[fix_idx],
            *self._on_line(fix_idx, first, last),
        )

    def suspects(
        self, first: np.ndarray, last: np.ndarray, tolerance_m: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fix and segment indexes of candidate split points.

        Candidates are interior fixes whose error could be their segment's maximum and exceed the tolerance.
        """
        block_counts = (last - 1) // _BLOCK_FIXES - first // _BLOCK_FIXES + 1
        block_idx = concat_ranges(first // _BLOCK_FIXES, block_counts)
        segment_idx = np.repeat(np.arange(len(first)), block_counts)
        a = first[segment_idx]
        b = last[segment_idx]
        block_start = block_idx * _BLOCK_FIXES
        block_end = (block_idx + 1) * _BLOCK_FIXES
        start = np.maximum(block_start, a + 1)
        end = np.minimum(block_end, b)
        prune_threshold = np.maximum(
            np.maximum.reduceat(
                self.errors(start, a, b), lengths_to_offsets(block_counts)[:-1]
            ),
            tolerance_m,
        )

        contained = np.flatnonzero((block_start >= a) & (block_end <= b))
        upper_bound = self.straying_m[block_idx[contained]] + self._chord_gap_m(
            block_start[contained], block_end[contained], a[contained], b[contained]
        )
        sizes = end - start
        sizes[
            contained[upper_bound + _MARGIN_M < prune_threshold[segment_idx[contained]]]
        ] = 0
        return concat_ranges(start, sizes), segment_idx.repeat(sizes)

    def _chord_gap_m(
        self,
        block_start: np.ndarray,
        block_end: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the distance from a block's chord to the line from `a` to `b`.

        In a planar projection, the maximum occurs at one of the chord's endpoints.
        """
        (start_lat, start_lon), (end_lat, end_lon) = self._on_line(
            block_start, a, b
        ), self._on_line(block_end, a, b)
        latitudes = np.stack(
            [start_lat, end_lat, self.latitude[block_start], self.latitude[block_end]]
        )
        max_lon_scale = np.cos(
            np.radians(np.clip(0, latitudes.min(axis=0), latitudes.max(axis=0)))
        )
        lon_offset = _wrap_degrees(self.longitude[block_start] - start_lon)
        lon_offset_delta = _wrap_degrees(
            self.longitude[block_end] - self.longitude[block_start]
        ) - (end_lon - start_lon)
        start_distance = np.hypot(
            self.latitude[block_start] - start_lat, lon_offset * max_lon_scale
        )
        end_distance = np.hypot(
            self.latitude[block_end] - end_lat,
            (lon_offset + lon_offset_delta) * max_lon_scale,
        )
        return np.maximum(start_distance, end_distance) * METRES_PER_DEGREE

    def _on_line(
        self, fix_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Timestamps may be out of order in a block that spans two segments. Its result is computed but never used.
        fraction = np.clip(
            (self.time[fix_idx] - self.time[first])
            / np.maximum(self.time[last] - self.time[first], 1),
            0,
            1,
        )
        return (
            self.latitude[first]
            + (self.latitude[last] - self.latitude[first]) * fraction,
            self.longitude[first]
            + _wrap_degrees(self.longitude[last] - self.longitude[first]) * fraction,
        )


def _wrap_degrees(degrees: np.ndarray) -> np.ndarray:
    return degrees - np.rint(degrees / 360) * 360
