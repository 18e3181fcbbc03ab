"""Remove position spikes by validating each fix against the last kept fix.

Each decision depends on the previous one, so a track is scanned sequentially. Each task vectorizes the scan across
tracks, handling runs of kept or dropped fixes in bulk. Slices of a hot MMSI are also processed in parallel, once the
last kept fix before each is known. Finding those takes one pass per `wave_rows` fixes or per session gap, whichever is
longer: within a gap, the speed limit filters out all fixes of a shared MMSI except those near the tracked vessel.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_SECOND, to_micros
from wakeline.functions.geo import Point, distance_m
from wakeline.functions.local_geo import metres_between
from wakeline.plans.batches import (
    coalesce_batches,
    concat_batches,
    find_group_starts,
    concat_ranges,
)
from wakeline.plans.lineage import materialize_to_parquet
from wakeline.plans.ordered import SLICE, Ordered, running_count
from wakeline.rules import CLEANING_RULES, TrackRules

_DESPIKE_COLUMNS = ("mmsi", SLICE, "fix_no", "seq", "micros", "latitude", "longitude")
_FIXES_PER_BATCH = 200_000


def despike(
    tracks: Ordered, rules: TrackRules = CLEANING_RULES, wave_rows: int = 2_000_000
) -> DataFrame:
    """Keep the fixes that are reachable from the vessel's last kept fix.

    Unlike filtering on the noise flag, this preserves the valid fix after a spike. `prev_seq` identifies the
    previous kept fix, and `skipped` counts the fixes dropped in between.
    """
    fixes = (
        tracks.scan(fix_no=running_count())
        .rows.withColumn("micros", F.unix_micros("ts"))
        .select(*_DESPIKE_COLUMNS)
    )
    rows = fixes.withColumn("is_entry", F.lit(False))
    if tracks.is_sliced:
        hot_fixes = materialize_to_parquet(fixes.where(tracks.is_hot))
        entries = _compute_slice_entry_fixes(hot_fixes, rules, wave_rows).withColumn(
            "is_entry", F.lit(True)
        )
        rows = (
            rows.where(~tracks.is_hot)
            .union(hot_fixes.withColumn("is_entry", F.lit(False)))
            .union(entries)
        )
    kept_fixes = _walk(rows, tracks.slice_keys, rules).where(~F.col("is_entry"))
    ts = F.timestamp_micros("micros").alias("ts")
    return kept_fixes.select(
        "seq", "mmsi", ts, "latitude", "longitude", "prev_seq", "skipped"
    )


def _compute_slice_entry_fixes(
    hot_fixes: DataFrame, rules: TrackRules, wave_rows: int
) -> DataFrame:
    """Return the last kept fix before each slice except a vessel's first. Collects one row per slice to the driver."""
    schema = hot_fixes.limit(0).toArrow().schema

    def to_dataframe(fixes: Sequence[dict]) -> DataFrame:
        return hot_fixes.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(fixes), schema)
        )

    slice_stats = (
        hot_fixes.groupBy("mmsi", SLICE)
        .agg(F.count("*").alias("size"), F.min("micros").alias("first_us"))
        .collect()
    )
    slices_by_mmsi = {
        mmsi: list(slices)
        for mmsi, slices in groupby(sorted(slice_stats), lambda row: row.mmsi)
    }
    pending, last_fix_by_mmsi, last_fix_by_slice = slices_by_mmsi, {}, {}
    while pending:
        counts = {
            mmsi: _count_slices_in_pass(
                slices, last_fix_by_mmsi.get(mmsi), rules, wave_rows
            )
            for mmsi, slices in pending.items()
        }
        pass_slices = [
            row.asDict()
            for mmsi, slices in pending.items()
            for row in slices[: counts[mmsi]]
        ]
        slice_ids = ", ".join(str(row[SLICE]) for row in pass_slices)
        pass_slices_df = hot_fixes.sparkSession.createDataFrame(
            pa.Table.from_pylist(pass_slices)
        )
        pass_fixes = hot_fixes.where(f"{SLICE} IN ({slice_ids})").join(
            F.broadcast(pass_slices_df), ["mmsi", SLICE], "left_semi"
        )
        entries = to_dataframe(last_fix_by_mmsi.values())
        pass_fixes = pass_fixes.join(
            F.broadcast(entries.select("mmsi", F.struct("*").alias("entry"))),
            "mmsi",
            "left",
        )
        kept_fixes = _walk(
            pass_fixes.where(_is_reachable_from_entry(rules))
            .select(*_DESPIKE_COLUMNS)
            .union(entries),
            ["mmsi"],
            rules,
        )
        last_fixes = (
            kept_fixes.groupBy("mmsi", SLICE)
            .agg(F.max_by(F.struct(*_DESPIKE_COLUMNS), "fix_no").alias("fix"))
            .select("fix.*")
        )
        for fix in last_fixes.toArrow().sort_by("fix_no").to_pylist():
            last_fix_by_mmsi[fix["mmsi"]] = last_fix_by_slice[
                fix["mmsi"], fix[SLICE]
            ] = fix
        pending = {
            mmsi: slices[counts[mmsi] :]
            for mmsi, slices in pending.items()
            if counts[mmsi] < len(slices)
        }

    slice_entries = []
    for mmsi, slices in slices_by_mmsi.items():
        entry = None
        for prev_slice, current_slice in pairwise(slices):
            entry = last_fix_by_slice.get((mmsi, prev_slice[SLICE]), entry)
            slice_entries.append({**entry, SLICE: current_slice[SLICE]})
    return to_dataframe(slice_entries)


def _count_slices_in_pass(
    slices: Sequence[Row], entry: dict | None, rules: TrackRules, wave_rows: int
) -> int:
    """Count the slices in a pass: those starting within a session gap of `entry`, plus `wave_rows` more rows."""
    row_count = 0
    for slice_count, row in enumerate(slices):
        if entry is None or row.first_us - entry["micros"] > to_micros(rules.gap):
            row_count += row.size
            if slice_count and row_count > wave_rows:
                return slice_count
    return len(slices)


def _is_reachable_from_entry(rules: TrackRules) -> Column:
    """Build a prefilter: within a session gap of `entry`, any kept fix must be reachable from it at the speed limit."""
    elapsed_us = F.col("micros") - F.col("entry.micros")
    max_distance_m = elapsed_us / MICROS_PER_SECOND * rules.noise_kmh / 3.6 + 1
    is_in_range = distance_m(Point.of("entry"), Point.of()) <= max_distance_m
    return F.col("entry").isNull() | (elapsed_us > to_micros(rules.gap)) | is_in_range


def _walk(fixes: DataFrame, keys: Sequence[str], rules: TrackRules) -> DataFrame:
    """Despike each key's fixes in order, always keeping the first, and add `prev_seq` and the `skipped` count."""

    def despike_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in coalesce_batches(batches, _FIXES_PER_BATCH):
            rows = concat_batches([*carryover, batch])
            track_arrays = (
                rows[name].to_numpy() for name in ("micros", "latitude", "longitude")
            )
            kept_fixes = rows.filter(
                _compute_keep_mask(*track_arrays, find_group_starts(rows, keys), rules)
            )
            is_first = np.isin(
                np.arange(kept_fixes.num_rows), find_group_starts(kept_fixes, keys)
            )
            prev_seq = pa.array(np.roll(kept_fixes["seq"].to_numpy(), 1), mask=is_first)
            skipped = pa.array(
                np.where(
                    is_first, 0, np.diff(kept_fixes["fix_no"].to_numpy(), prepend=0) - 1
                )
            )
            yield kept_fixes.append_column("prev_seq", prev_seq).append_column(
                "skipped", skipped
            )[len(carryover) :]
            carryover = [kept_fixes[-1:]]

    schema = fixes.withColumns(
        dict.fromkeys(("prev_seq", "skipped"), F.lit(None).cast("bigint"))
    ).schema
    return (
        fixes.repartition(*keys)
        .sortWithinPartitions(*keys, "fix_no")
        .mapInArrow(despike_partition, schema)
    )


def _compute_keep_mask(
    time_us: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    starts: np.ndarray,
    rules: TrackRules,
) -> np.ndarray:
    """Return a mask of fixes to keep, vectorized over the tracks at `starts`. The lookahead doubles on each miss."""

    def is_reachable(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        elapsed_us = time_us[dst] - time_us[src]
        seconds = elapsed_us // MICROS_PER_SECOND
        speed = (
            metres_between(latitude[src], longitude[src], latitude[dst], longitude[dst])
            / np.maximum(seconds, 1)
            * 3.6
        )
        return (elapsed_us > to_micros(rules.gap)) | (seconds > 0) & (
            speed <= rules.noise_kmh
        )

    def mark_kept_runs(first_idx: np.ndarray) -> np.ndarray:
        last_idx = run_ends[np.searchsorted(run_ends, first_idx)]
        mask_deltas[first_idx] += 1
        mask_deltas[last_idx + 1] -= 1
        return last_idx

    size = len(time_us)
    ends = np.append(starts[1:], len(time_us))
    run_ends = np.union1d(
        np.flatnonzero(~is_reachable(np.arange(size - 1), np.arange(1, size))), ends - 1
    )
    mask_deltas = np.zeros(size + 1, np.int8)
    last_kept = mark_kept_runs(starts)
    cursor = last_kept + 1
    lookahead = np.full(len(starts), 4)
    while (is_active := cursor < ends).any():
        last_kept = last_kept[is_active]
        cursor = cursor[is_active]
        ends = ends[is_active]
        lookahead = lookahead[is_active]
        lookahead = np.minimum(lookahead, ends - cursor)
        candidates = concat_ranges(cursor, lookahead)
        reachable = np.append(
            candidates[is_reachable(last_kept.repeat(lookahead), candidates)], size
        )
        next_reachable = reachable[np.searchsorted(reachable, cursor)]
        is_found = next_reachable < cursor + lookahead
        cursor = cursor + lookahead
        lookahead = 2 * np.where(is_found, next_reachable - last_kept, lookahead)
        last_kept[is_found] = mark_kept_runs(next_reachable[is_found])
        cursor[is_found] = last_kept[is_found] + 1
    return np.cumsum(mask_deltas[:-1]) > 0
