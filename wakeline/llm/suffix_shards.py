"""Task-level logic for `substring_dedup`: search one shard of text, and merge one bucket of sorted runs.

A window is a substring of the minimum match length at some position in a document. Consecutive windows are encoded
as a stretch: a document, the first window's `start`, and the number of `windows`. A window's route (partition key)
is its anchor or, for a hot anchor, its own hash. A run holds the windows of one shard and route in suffix array order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import binary_array, run_start_mask, flatten_bytes, run_starts
from wakeline.llm.suffix_array import (
    compute_lcp_array,
    merge_runs,
    sort_suffixes,
    uint64_words,
)
from wakeline.plans.batches import lengths_to_offsets, concat_ranges

# An `echo` of zero means the stretch duplicates text in an earlier document. Otherwise it is a back-reference: the
# windows equal those `echo` bytes earlier in the same document, and are kept or removed along with them.
STRETCH_SCHEMA = "doc_id long, text_hash long, start long, windows long, echo long"

_POSITION_COLUMNS = ("doc_id", "text_hash", "start")
# 2**64 divided by the golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(
    text: np.ndarray, length: int, positions: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the `length`-byte n-gram starting at each of `positions` (all positions by default)."""
    words = uint64_words(text, length) & np.uint64(256 ** min(length, 8) - 1)
    hashes = np.zeros(len(text[positions]), np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes += words[offset : offset + len(text)][positions]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def grams_per_window(window: int) -> int:
    """Return the number of n-grams per window.

    More n-grams give fewer but shorter anchors, which unrelated texts are more likely to share.
    """
    return window * 3 // 8 + 1


class Shard:
    """Document pieces concatenated in `doc_id` order."""

    def __init__(self, pieces: pa.Table, window: int) -> None:
        pieces = pieces.sort_by("doc_id")
        self.window = window
        self.text, offsets = flatten_bytes(pieces["text"].combine_chunks())
        self.doc_id, self.text_hash, start = (
            pieces[name].to_numpy() for name in _POSITION_COLUMNS
        )
        self.shift = start - offsets[:-1]
        self.piece = np.repeat(
            np.arange(pieces.num_rows, dtype=np.int32), np.diff(offsets)
        )
        self.is_window = self.piece == np.append(
            self.piece[window - 1 :], np.full(window - 1, -1, np.int32)
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors of all windows in text order, run-length encoded as values and counts.

        An anchor (minimizer) is the smallest n-gram hash in a window, so equal windows have equal anchors.
        """
        num_grams = grams_per_window(self.window)
        covered = 1
        min_hashes = gram_hashes(self.text, self.window - num_grams + 1)
        while covered < num_grams:
            step = min(covered, num_grams - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors = min_hashes[self.is_window[: len(min_hashes)]]
        starts = run_starts(anchors)
        return anchors[starts], np.diff(starts, append=len(anchors))

    def search(
        self, shared_anchors: np.ndarray, hot_anchors: np.ndarray, num_buckets: int
    ) -> pa.Table:
        """Return a row of sorted runs per bucket, plus a null-bucket row with the stretches resolved locally.

        The runs contain this shard's first occurrence of each window whose anchor is in `shared_anchors`.
        """
        suffix_array, tied = sort_suffixes(self.text, self.window)
        is_duplicate, backrefs = self._repeats(
            suffix_array, compute_lcp_array(self.text, suffix_array, tied, self.window)
        )

        anchors, counts = self.anchors()
        is_shared = _is_in(anchors, shared_anchors)
        candidates = np.flatnonzero(self.is_window)[
            concat_ranges(lengths_to_offsets(counts)[:-1][is_shared], counts[is_shared])
        ]
        resolved = np.concatenate(
            [np.flatnonzero(is_duplicate), candidates[backrefs[candidates] > 0]]
        )
        stretches, _ = self._stretches(resolved, backrefs[resolved])
        local_matches = pa.table(
            {"stretches": pa.ListArray.from_arrays([0, len(stretches)], stretches)}
        )

        is_first = ~is_duplicate[candidates] & (backrefs[candidates] == 0)
        unresolved = candidates[is_first]
        route = np.repeat(anchors[is_shared], counts[is_shared])[is_first]
        is_hot = _is_in(route, hot_anchors)
        route[is_hot] = gram_hashes(self.text, self.window, unresolved[is_hot])
        return pa.concat_tables(
            [self._runs(unresolved, route, num_buckets, suffix_array), local_matches],
            promote_options="default",
        )

    def _repeats(
        self, suffix_array: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a duplicate flag and a back-reference distance for each position.

        A window is a duplicate if it also occurs under a smaller `doc_id`. Otherwise its back-reference is the
        distance to its previous occurrence in the same piece, or zero if there is none.
        """
        matches_prev = lcp >= self.window
        ranks = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
        keys = np.cumsum(~matches_prev[ranks]) << 32 | suffix_array[ranks]
        keys = np.sort(keys[self.is_window[suffix_array[ranks]]])
        group, positions = keys >> 32, keys & 0xFFFFFFFF
        piece = self.piece[positions]
        is_group_start = run_start_mask(group)
        doc_id = self.doc_id[piece]
        is_later_doc = doc_id > doc_id[is_group_start][np.cumsum(is_group_start) - 1]
        repeat_indices = np.flatnonzero(~is_later_doc & ~run_start_mask(group, piece))
        is_duplicate = np.zeros(len(suffix_array), bool)
        backrefs = np.zeros(len(suffix_array), np.int32)
        is_duplicate[positions[is_later_doc]] = True
        backrefs[positions[repeat_indices]] = (
            positions[repeat_indices] - positions[repeat_indices - 1]
        )
        return is_duplicate, backrefs

    def _stretches(
        self, positions: np.ndarray, backrefs: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[pa.StructArray, np.ndarray]:
        piece = self.piece[positions]
        return _stretches(
            self.doc_id[piece],
            self.text_hash[piece],
            positions + self.shift[piece],
            backrefs,
            piece,
            *group_keys,
        )

    def _runs(
        self,
        positions: np.ndarray,
        route: np.ndarray,
        num_buckets: int,
        suffix_array: np.ndarray,
    ) -> pa.Table:
        """Build one row per bucket: its stretches, their `routes` and bytes, and each run's suffix order (`ranked`)."""
        stretches, starts = self._stretches(positions, np.zeros_like(positions), route)
        bucket_order = np.lexsort((route[starts], route[starts] % num_buckets))
        counts = np.diff(starts, append=len(positions))[bucket_order]
        starts = starts[bucket_order]
        text_offsets = positions[starts]
        route = route[starts]
        sizes = counts + self.window - 1
        bucket = (route % num_buckets).astype(np.int64)
        bounds = np.append(run_starts(bucket), len(bucket))

        ranks = np.empty(len(suffix_array), np.int32)
        ranks[suffix_array] = np.arange(len(suffix_array), dtype=np.int32)
        run_offsets = np.repeat(
            np.maximum.accumulate(
                lengths_to_offsets(counts)[:-1] * run_start_mask(route)
            ),
            counts,
        )
        ranked = (
            np.argsort(
                run_offsets << 32 | ranks[concat_ranges(text_offsets, counts)],
                kind="stable",
            )
            - run_offsets
        )
        return pa.table(
            {
                "bucket": bucket[bounds[:-1]],
                "stretches": pa.ListArray.from_arrays(
                    bounds, stretches.take(bucket_order)
                ),
                "routes": binary_array(route, bounds),
                "text": binary_array(
                    self.text[concat_ranges(text_offsets, sizes)],
                    lengths_to_offsets(sizes)[bounds],
                ),
                "ranked": binary_array(
                    ranked.astype(np.int32), lengths_to_offsets(counts)[bounds]
                ),
            }
        )


def merge_bucket(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge the shards' sorted runs and yield the stretches of windows that also occur under a smaller `doc_id`.

    Only the first occurrence of each distinct window is carried over between batches, as one extra run per route.
    """
    carryover = {}
    for runs in batches:
        windows = _unpack_runs(runs, window)
        if carryover:
            windows = {
                name: np.concatenate([values, carryover[name]])
                for name, values in windows.items()
            }
        route = windows["route"]
        strings = windows["string"]
        starts = run_starts(windows["source"], route)
        route_order = np.argsort(route[starts])
        starts, lengths = (
            starts[route_order],
            np.diff(starts, append=len(route))[route_order],
        )
        order = windows["ranked"][concat_ranges(starts, lengths)] + np.repeat(
            starts, lengths
        )
        order = merge_runs(strings, order, lengths, route[starts])

        is_group_start = run_start_mask(strings.take(order))
        doc_id = windows["doc_id"][order]
        is_later_doc = (
            doc_id
            > np.minimum.reduceat(doc_id, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        duplicates = np.sort(order[is_later_doc])
        stretches, _ = _stretches(
            *(windows[name][duplicates] for name in _POSITION_COLUMNS),
            np.zeros_like(duplicates),
        )
        yield pa.RecordBatch.from_struct_array(stretches)

        carryover = {
            name: values.take(order[~is_later_doc]) for name, values in windows.items()
        }
        carryover["source"][:] = -1
        carryover["ranked"] = concat_ranges(
            0, np.diff(run_starts(carryover["route"]), append=len(carryover["route"]))
        )


def _unpack_runs(runs: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Expand runs into arrays with one element per window. `source` is the index of the window's input row."""
    stretches = runs["stretches"].flatten()
    text = flatten_bytes(runs["text"])[0]
    counts = stretches.field("windows").to_numpy()
    all_strings = np.ndarray(len(text) - window + 1, f"S{window}", text, strides=(1,))
    return {
        "source": np.repeat(
            pc.list_parent_indices(runs["stretches"]).to_numpy(), counts
        ),
        "route": np.repeat(flatten_bytes(runs["routes"])[0].view(np.uint64), counts),
        "doc_id": np.repeat(stretches.field("doc_id").to_numpy(), counts),
        "text_hash": np.repeat(stretches.field("text_hash").to_numpy(), counts),
        "start": concat_ranges(stretches.field("start").to_numpy(), counts),
        "string": all_strings[
            concat_ranges(lengths_to_offsets(counts + window - 1)[:-1], counts)
        ],
        "ranked": flatten_bytes(runs["ranked"])[0].view(np.int32),
    }


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _stretches(
    doc_id: np.ndarray,
    text_hash: np.ndarray,
    start: np.ndarray,
    backrefs: np.ndarray,
    *group_keys: np.ndarray,
) -> tuple[pa.StructArray, np.ndarray]:
    """Merge consecutive windows with equal `group_keys`. Return the stretches and the first input index of each."""
    first_indices = run_starts(
        doc_id, text_hash, start - np.arange(len(start)), backrefs, *group_keys
    )
    columns = [
        doc_id[first_indices],
        text_hash[first_indices],
        start[first_indices],
        np.diff(first_indices, append=len(start)),
        backrefs[first_indices],
    ]
    return (
        pa.StructArray.from_arrays(
            [c.astype(np.int64) for c in columns],
            [*_POSITION_COLUMNS, "windows", "echo"],
        ),
        first_indices,
    )
