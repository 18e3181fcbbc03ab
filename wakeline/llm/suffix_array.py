"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging within a single task."""

import numpy as np

from wakeline.llm.arrays import run_start_mask, run_starts
from wakeline.plans.batches import lengths_to_offsets, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1

_FIRST_DEPTH = 5
_LANE_BYTES = 64


def uint64_words(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset and `padding` offsets past the end, padding with zeros."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, "<u8", padded, strides=(1,))


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted to at least `depth` bytes, and a mask of positions tied with their predecessor.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Each round doubles the sorted
    depth by ordering tied suffixes by the rank of the suffix after their common prefix. Singleton groups are skipped.
    """
    if len(text) > MAX_BYTES:
        raise ValueError(
            f"cannot sort the suffixes of more than {MAX_BYTES} bytes at once"
        )
    suffix_array = np.empty(len(text), np.int64)
    rank = np.zeros(len(text) + 1, np.int32)
    positions = np.arange(len(text))
    keys = (uint64_words(text).byteswap() >> 8 * (8 - _FIRST_DEPTH)).view(
        np.int64
    ) << _BITS | positions
    sorted_depth = _FIRST_DEPTH
    while True:
        keys.sort()
        suffixes = keys & MAX_BYTES
        is_group_start = run_start_mask(keys >> _BITS)
        group_rank = np.maximum.accumulate(positions * is_group_start) + 1
        suffix_array[positions], rank[suffixes] = suffixes, group_rank
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if sorted_depth >= depth or not len(unsorted):
            is_tied = np.zeros(len(text), bool)
            is_tied[suffixes[~is_group_start]] = True
            return suffix_array, is_tied
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            group_rank[unsorted] << _BITS
            | rank.take(suffixes + sorted_depth, mode="clip")
        ) << _BITS | suffixes
        sorted_depth *= 2


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, is_tied: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` with its predecessor, capped at `limit` bytes.

    Kasai et al. (2001) scan the text from left to right: the LCP drops by at most one byte per position, so each
    comparison resumes from there. This vectorized version scans many segments (lanes) of the text in lockstep.
    The text is treated as zero-padded.
    """
    words = uint64_words(text, limit)
    predecessors = np.empty(len(text), np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    skip_mask = is_tied.copy()
    skip_mask[suffix_array[:1]] = True
    lcp = np.empty(len(text), np.min_scalar_type(limit))
    lane_lcp = np.zeros(-(-len(text) // _LANE_BYTES), np.int64)
    for step in range(_LANE_BYTES):
        positions = slice(step, None, _LANE_BYTES)
        lane_predecessors = predecessors[positions].astype(np.int64)
        lane_skip_mask = skip_mask[positions].copy()
        lane_lcp = lane_lcp[: len(lane_predecessors)]
        active_lanes = np.flatnonzero(~lane_skip_mask)
        while len(active_lanes):
            length = lane_lcp[active_lanes]
            diff_bits = (
                words[active_lanes * _LANE_BYTES + step + length]
                ^ words[lane_predecessors[active_lanes] + length]
            )
            lane_lcp[active_lanes] = length + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active_lanes = active_lanes[(diff_bits == 0) & (length + 8 < limit)]
        lane_lcp = np.minimum(lane_lcp, limit)
        lcp[positions] = np.where(lane_skip_mask, limit, lane_lcp)
        lane_lcp = np.where(lane_skip_mask, 0, np.maximum(lane_lcp - 1, 0))
    lcp[suffix_array[:1]] = 0
    return lcp[suffix_array]


def merge_runs(
    strings: np.ndarray, order: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Merge the sorted runs of each group into one. `order` holds indices into fixed-width `strings`, run by run.

    Runs have the given `lengths` and are contiguous within a group. Adjacent runs are merged pairwise by binary search
    until each group has one run. Prefixing each string with its pair index lets a single search handle all pairs.
    """

    def build_merge_keys(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = order[concat_ranges(starts[runs], lengths[runs])]
        keys = np.empty(len(indices), [("pair", ">u4"), ("string", strings.dtype)])
        keys["pair"], keys["string"] = np.repeat(
            np.arange(len(runs)), lengths[runs]
        ), strings.take(indices)
        return indices, keys.view(f"S{keys.itemsize}")

    order, lengths, starts = (
        order.copy(),
        lengths.copy(),
        lengths_to_offsets(lengths)[:-1],
    )
    index_in_group = concat_ranges(0, np.diff(run_starts(groups), append=len(groups)))
    while index_in_group.any():
        is_left = index_in_group % 2 == 0
        right_runs = np.flatnonzero(index_in_group % 2)
        (left_indices, left_keys), (right_indices, right_keys) = build_merge_keys(
            right_runs - 1
        ), build_merge_keys(right_runs)
        lengths[right_runs - 1] += lengths[right_runs]
        merged = np.insert(
            left_indices, np.searchsorted(left_keys, right_keys), right_indices
        )
        order[concat_ranges(starts[right_runs - 1], lengths[right_runs - 1])] = merged
        starts, lengths, index_in_group = (
            starts[is_left],
            lengths[is_left],
            index_in_group[is_left] // 2,
        )
    return order
