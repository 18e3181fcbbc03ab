"""Remove substrings that already occur in an earlier document, using sharded suffix arrays.

1. Partition the texts into shards of bounded size, co-locating similar texts.
2. Extract each shard's anchors (roughly one hash per ten bytes) and find those that other shards also contain.
   A substring whose anchor is unique to one shard cannot occur in another.
3. Find duplicates within each shard using its suffix array and longest common prefix (LCP) array. Emit the first
   occurrence of each remaining substring with a shared anchor, as one sorted run per anchor.
4. Merge each anchor's runs by binary search to find duplicates across shards.

Hashes only determine where bytes are compared, never whether they are equal. A shard emits a substring once however
often it occurs there, and substrings with a hot anchor are spread across all buckets to avoid skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    run_start_mask,
    flatten_bytes,
    run_starts,
)
from wakeline.llm.corpus import DOC_KEY, materialize, select_texts
from wakeline.llm.suffix_array import MAX_BYTES
from wakeline.llm.suffix_shards import (
    STRETCH_SCHEMA,
    Shard,
    gram_hashes,
    grams_per_window,
    merge_bucket,
)
from wakeline.plans.batches import (
    lengths_to_offsets,
    concat_ranges,
    align_batches_to_groups,
)
from wakeline.plans.sizing import get_shuffle_partitions

_ANCHORS_PER_BUCKET = 1_000_000
_SIMILARITY_GRAM_BYTES = 16


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 1 << 19,
    bucket_windows: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Returns each document's size `n_bytes`, the maximal `removed` spans of its UTF-8 bytes, and the `kept` bytes,
    which may end mid-character. Substrings are matched against the original input and never span documents.
    `shard_bytes` and `bucket_windows` limit task memory and do not affect the result.

    Texts shorter than `min_length` bytes, including null or empty ones, have nothing removed. Duplicates within a
    document or between rows with the same id are ignored. See `wakeline.llm` for how other edge cases are handled.
    """
    piece_bytes = max(shard_bytes // 4, 1)
    if min_length < 1 or shard_bytes + piece_bytes + min_length > MAX_BYTES:
        raise ValueError(
            f"min_length must be positive, and a shard and a quarter must fit {MAX_BYTES} bytes"
        )
    corpus = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    shards = materialize(
        _assign_shards(
            _split_into_pieces(corpus, min_length, piece_bytes), shard_bytes
        ),
        compact=True,
    )

    windows_per_anchor = (grams_per_window(min_length) + 1) / 2
    anchors = _extract_anchors(
        shards,
        min_length,
        _compute_bucket_count(shards, _ANCHORS_PER_BUCKET * windows_per_anchor),
    )
    anchors_per_bucket = bucket_windows / windows_per_anchor
    shared_anchors = materialize(
        _find_shared_anchors(anchors, crowd=anchors_per_bucket / 16)
    )
    shard_results = materialize(
        _search_shards(
            shards,
            shared_anchors,
            min_length,
            _compute_bucket_count(shared_anchors, anchors_per_bucket),
        ),
        compact=True,
    )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_bucket(
            split_batches_by_bytes(batches, 8 * bucket_windows), min_length
        )

    intra_shard_matches = shard_results.where(F.col("bucket").isNull()).select(
        F.inline("stretches")
    )
    cross_shard_matches = (
        shard_results.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .applyInArrow(merge_batches, STRETCH_SCHEMA)
    )
    match_ranges = F.collect_list(F.struct("start", "windows", "echo")).alias(
        "stretches"
    )
    matches_by_doc = materialize(
        intra_shard_matches.unionByName(cross_shard_matches)
        .groupBy(*DOC_KEY)
        .agg(match_ranges)
    )
    return _remove_repeated_spans(
        corpus.join(matches_by_doc, DOC_KEY, "left"), min_length
    )


def _compute_bucket_count(df: DataFrame, size_per_bucket: float) -> int:
    total_size = df.agg(F.sum("size")).first()[0] or 0
    return max(
        get_shuffle_partitions(df.sparkSession), int(total_size / size_per_bucket)
    )


def _split_into_pieces(
    corpus: DataFrame, window_bytes: int, piece_bytes: int
) -> DataFrame:
    """Split long texts into overlapping pieces so that each window is fully contained in one piece.

    The `likeness` column is a MinHash, so similar pieces are likely to have the same value.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            text, offsets = flatten_bytes(batch["text"])
            piece_counts = -(
                -np.maximum(np.diff(offsets) - window_bytes + 1, 0) // piece_bytes
            )
            rows, starts = (
                np.repeat(np.arange(batch.num_rows), piece_counts),
                concat_ranges(0, piece_counts) * piece_bytes,
            )
            ends = np.minimum(
                offsets[rows] + starts + piece_bytes + window_bytes - 1,
                offsets[rows + 1],
            )
            pieces = pa.array(
                [
                    text[start:end].tobytes()
                    for start, end in zip(offsets[rows] + starts, ends)
                ],
                pa.binary(),
            )
            yield batch.select(DOC_KEY).take(rows).append_column(
                "start", pa.array(starts)
            ).append_column("text", pieces)

    def split_and_minhash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_bytes = min(window_bytes, _SIMILARITY_GRAM_BYTES)
        for pieces in split_batches_by_bytes(split_texts(batches), piece_bytes):
            text, offsets = flatten_bytes(pieces["text"])
            hashes = gram_hashes(text, gram_bytes).view(np.int64)
            hashes[offsets[1:, None] - np.arange(1, gram_bytes)] = np.iinfo(
                np.int64
            ).max
            yield pieces.append_column(
                "likeness", pa.array(np.minimum.reduceat(hashes, offsets[:-1]))
            )

    return corpus.mapInArrow(
        split_and_minhash,
        "doc_id long, text_hash long, start long, text binary, likeness long",
    )


def _assign_shards(pieces: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign shard ids to runs of similar pieces. Large groups of duplicates may be split across shards."""

    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, batch in enumerate(split_batches_by_bytes(batches, shard_bytes)):
            yield batch.append_column(
                "shard", pa.array(np.full(batch.num_rows, shard_id))
            )

    sorted_pieces = (
        pieces.repartitionByRange("likeness", *DOC_KEY, "start")
        .sortWithinPartitions("likeness")
        .drop("likeness")
    )
    sharded_pieces = sorted_pieces.mapInArrow(
        add_shard_ids,
        "doc_id long, text_hash long, start long, text binary, shard long",
    )
    shard_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("shard")
    return sharded_pieces.withColumns({"shard": shard_id, "size": F.length("text")})


def _extract_anchors(
    shards: DataFrame, window_bytes: int, num_buckets: int
) -> DataFrame:
    """Return each shard's distinct anchors and their counts, packed into one row per bucket."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["shard"]):
            shard_ids = batch["shard"].to_numpy()
            shard_starts = run_starts(shard_ids)
            for start, end in zip(shard_starts, [*shard_starts[1:], len(shard_ids)]):
                all_anchors, _ = Shard(
                    pa.table(batch[start:end]), window_bytes
                ).anchors()
                anchors, counts = np.unique(all_anchors, return_counts=True)
                bucket_ids = (anchors % num_buckets).astype(
                    np.min_scalar_type(num_buckets)
                )
                packed = _pack_by_key(
                    "bucket",
                    bucket_ids,
                    anchors=anchors,
                    counts=np.minimum(counts, 255).astype(np.uint8),
                )
                yield packed.append_column(
                    "shard", pa.array(np.full(packed.num_rows, shard_ids[start]))
                )

    return shards.mapInArrow(
        count_anchors, "bucket long, anchors binary, counts binary, shard long"
    )


def _find_shared_anchors(anchors: DataFrame, crowd: float) -> DataFrame:
    """Return the anchors each shard shares with another, flagging as hot those that occur more than `crowd` times."""

    def find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        hashes = flatten_bytes(bucket["anchors"].combine_chunks())[0].view(np.uint64)
        counts, offsets = flatten_bytes(bucket["counts"].combine_chunks())
        sorted_hashes = np.sort(hashes)
        shared_hashes = pa.array(
            np.unique(sorted_hashes[~run_start_mask(sorted_hashes)])
        )
        shared_indices = (
            pc.index_in(pa.array(hashes), shared_hashes).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(shared_indices >= 0)
        is_hot = (
            np.bincount(shared_indices[matches], counts[matches])[
                shared_indices[matches]
            ]
            > crowd
        )
        shard_ids = bucket["shard"].to_numpy()[
            np.searchsorted(offsets, matches, "right") - 1
        ]
        return pa.table(
            _pack_by_key("shard", shard_ids, anchors=hashes[matches], crowded=is_hot)
        )

    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        find_shared_in_bucket, "shard long, anchors binary, crowded binary"
    )
    return shared_anchors.withColumn("size", F.length("crowded"))


def _search_shards(
    shards: DataFrame, shared_anchors: DataFrame, window_bytes: int, num_buckets: int
) -> DataFrame:
    def search_shard(pieces: pa.Table, shard_anchors: pa.Table) -> pa.Table:
        anchors = np.frombuffer(
            b"".join(shard_anchors["anchors"].to_pylist()), np.uint64
        )
        is_hot = np.frombuffer(b"".join(shard_anchors["crowded"].to_pylist()), bool)
        return Shard(pieces, window_bytes).search(anchors, anchors[is_hot], num_buckets)

    schema = f"bucket long, stretches array<struct<{STRETCH_SCHEMA}>>, routes binary, text binary, ranked binary"
    return (
        shards.groupBy("shard")
        .cogroup(shared_anchors.groupBy("shard"))
        .applyInArrow(search_shard, schema)
    )


def _pack_by_key(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per key, with each column's values for that key packed as bytes."""
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(keys[order])
    packed = {
        name: binary_array(values[order], np.append(group_starts, len(keys)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {key_name: keys[order[group_starts]].astype(np.int64), **packed}
    )


def _remove_repeated_spans(
    docs_with_matches: DataFrame, window_bytes: int
) -> DataFrame:
    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            text, offsets = flatten_bytes(batch["text"])
            rows, starts, ends = _merge_windows(
                _repeated_window_starts(batch["stretches"], offsets),
                offsets,
                window_bytes,
            )
            keep_mask = np.ones(len(text), bool)
            keep_mask[concat_ranges(starts, ends - starts)] = False
            span_offsets = lengths_to_offsets(
                np.bincount(rows, minlength=batch.num_rows)
            )
            spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            kept_bytes = binary_array(
                text[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            )
            columns = [
                *batch.select(DOC_KEY).columns,
                np.diff(offsets),
                pa.ListArray.from_arrays(span_offsets, spans),
                kept_bytes,
            ]
            yield pa.record_batch(
                columns, names=[*DOC_KEY, "n_bytes", "removed", "kept"]
            )

    schema = "doc_id long, text_hash long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return docs_with_matches.mapInArrow(remove_spans, schema)


def _repeated_window_starts(
    match_ranges: pa.ListArray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start offsets of the repeated windows in a batch's concatenated texts."""
    starts, window_counts, lags = (
        column.to_numpy() for column in match_ranges.flatten().flatten()
    )
    starts = starts + offsets[pc.list_parent_indices(match_ranges).to_numpy()]
    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[concat_ranges(starts[lags == 0], window_counts[lags == 0])] = True
    for start, count, lag in sorted(
        np.stack([starts, window_counts, lags], axis=1)[lags > 0].tolist()
    ):
        is_repeated[start : start + count] |= np.resize(
            is_repeated[start - lag : start][:count], count
        )
    return np.flatnonzero(is_repeated)


def _merge_windows(
    starts: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows within each text, and return each span's row, start and end."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_start_mask(rows)
    is_span_start[1:] |= np.diff(starts) > window_bytes
    return (
        rows[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window_bytes,
    )
