"""Helpers for iterating over the Arrow batches of a sorted partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row of each group. The `keys` columns must be non-null."""
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[:1] = True
    for key in keys:
        is_group_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_group_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    schema = batches[0].schema
    columns = [
        pa.concat_arrays([batch[name] for batch in batches]) for name in schema.names
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The caller must bound the group size."""
    buffer = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        combined = concat_batches([*buffer, batch])
        last_group_start = find_group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        buffer = [combined[last_group_start:]]
    yield from buffer


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until each has at least `min_rows` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield concat_batches(buffer)
