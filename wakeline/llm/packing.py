"""Pack tokenized documents into training sequences with little padding and few document splits.

A long document is split into full sequences plus a remainder block. Only the histogram of block lengths is collected;
`cutting_stock` turns it into patterns, and each block is assigned a slot by its rank among blocks of the same length.
The token ids are shuffled once, for that ranking.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import binary_array, split_batches_by_bytes, flatten_bytes
from wakeline.llm.corpus import DOC_KEY, materialize
from wakeline.llm.cutting_stock import Pattern, plan_patterns
from wakeline.llm.tokenizing import tokenize_into_blocks
from wakeline.plans.ordered import Ordered, running_count

ID_TYPE = np.dtype("<u4")

_SLOT_COLUMNS = ("length", "first_rank", "last_rank", "per_sequence", "first_place")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.03,
) -> DataFrame:
    """Return one row per document segment, with its position in a sequence of at most `capacity` tokens.

    A segment holds `length` of its document's `doc_tokens` tokens, beginning at `start`, as little-endian 32-bit
    `ids`. It is located at `offset` in sequence `sequence_id`. Sequences are numbered from 0 and have no gaps. A
    pattern whose padding fraction exceeds `max_padding` is discarded; its blocks are concatenated and split at
    sequence boundaries.

    Every document ends with `end_id`, which is the only token for a null or empty text. Duplicate rows are each
    packed. Blocks of equal length are ranked by `doc_id`. See `wakeline.llm` for other edge cases.
    """
    tokenized, storage_dtype = tokenize_into_blocks(
        docs, tokenizer_file, end_id, capacity
    )
    blocks = materialize(tokenized)
    histogram = dict(blocks.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity), capacity, max_padding)
    )

    ranked = (
        Ordered.of(blocks, ["length"], [*DOC_KEY, "start"], coarseness=0)
        .scan(rank=running_count())
        .rows
    )
    with_slots = ranked.join(F.broadcast(slots), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    sequence_index = F.expr("(rank - first_rank) div per_sequence")
    slot_index = F.expr("(rank - first_rank) % per_sequence")
    with_positions = with_slots.withColumn(
        "place",
        F.col("first_place") + sequence_index * capacity + slot_index * F.col("length"),
    )

    head_length = F.least("length", capacity - F.col("place") % capacity)
    head = F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken"))
    tail = F.struct(
        head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
    )
    split_blocks = with_positions.select("*", F.inline(F.array(head, tail))).where(
        F.col("taken") > 0
    )
    byte_offset, byte_length = (
        (F.col(name) * storage_dtype.itemsize).cast("int")
        for name in ("skipped", "taken")
    )
    segments = split_blocks.select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("taken").alias("length"),
        "doc_tokens",
        F.expr(f"(place + skipped) div {capacity}").alias("sequence_id"),
        F.expr(f"(place + skipped) % {capacity}").alias("offset"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )

    def upcast_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, column="ids"):
            data, offsets = flatten_bytes(batch["ids"])
            ids = binary_array(
                data.view(storage_dtype).astype(ID_TYPE),
                offsets // storage_dtype.itemsize,
            )
            yield batch.drop_columns("ids").append_column("ids", ids)

    return segments.mapInArrow(upcast_ids, segments.schema)


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's `n_tokens` and `ids`, padded to `capacity` unless its length is a power of two."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded = F.rpad(
        "ids", capacity * ID_TYPE.itemsize, F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def _build_slot_table(
    plan: Sequence[Pattern], capacity: int, max_padding: float
) -> pa.Table:
    """Map rank ranges to positions, in a few rows per block length. Positions are token offsets across all sequences."""
    rows, assigned, leftover, n_sequences = [], Counter(), Counter(), 0

    def assign_slots(pattern: Pattern) -> None:
        position = n_sequences * capacity
        for length, count in sorted(pattern.counts.items(), reverse=True):
            rows.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + count * pattern.repeats,
                    count,
                    position,
                )
            )
            assigned[length] += count * pattern.repeats
            position += count * length

    for pattern in plan:
        if sum(
            length * count for length, count in pattern.counts.items()
        ) >= capacity * (1 - max_padding):
            assign_slots(pattern)
            n_sequences += pattern.repeats
        else:
            leftover.update(
                {
                    length: count * pattern.repeats
                    for length, count in pattern.counts.items()
                }
            )
    assign_slots(Pattern(leftover, 1))
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T.copy(),
            )
        )
    )
