"""NumPy views of the Arrow text batches that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Tokens(NamedTuple):
    """The parts of several texts in reading order: each one's text `row`, and its `code` in `vocabulary`."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], limit: int = 1 << 21, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `column` takes `limit` bytes at most, not counting that of the first row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        starts = run_starts(ends // limit)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch[start:end]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array, and the offsets that bound each value."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The elements of `data` between successive `offsets`, as binary values."""
    bounds = pa.py_buffer((offsets * data.itemsize).astype(np.int64))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )
    return values.cast(pa.binary())


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*columns))


def dictionary_encode_tokens(lists: pa.ListArray) -> Tokens:
    """Give equal strings equal codes, leaving out the empty ones."""
    parts = lists.flatten()
    filled = pc.greater(pc.binary_length(parts), 0)
    encoded = parts.filter(filled).dictionary_encode()
    row = pc.list_parent_indices(lists).filter(filled)
    return Tokens(row.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary)


def split_words(texts: pa.Array) -> Tokens:
    """The runs of characters between ASCII white space."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def regex_match_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    """Whether each string holds a match of an RE2 pattern, which takes linear time."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
