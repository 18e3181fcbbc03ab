"""Validation of a stream's arrival order.

Files are processed as they arrive, and a parallel writer can finish them in any order. Out-of-order rows can no
longer be processed correctly, so they are quarantined with a warning instead of being treated as late or duplicate.
"""

import logging
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sinks.tables import AppendTable
from wakeline.streaming.steps import BatchState

_log = logging.getLogger(__name__)


class Arrivals(NamedTuple):
    """A batch's in-order rows, with an upper bound on the row count and bounds on `seq` if that column exists."""

    rows: DataFrame
    size: int = 0
    first_seq: int = 0
    last_seq: int = 0


def enforce_seq_order(step: BatchState, batch: DataFrame, output: str) -> Arrivals:
    """Return rows whose `seq` exceeds the high-water mark of earlier batches, and quarantine the rest."""
    if step.is_final:
        return Arrivals(batch)
    row_count, min_seq, max_seq = batch.agg(
        F.count("*"), F.min("seq"), F.max("seq")
    ).first()
    if row_count == 0:
        return Arrivals(batch)
    previous_max = step.values.get("highest_seq", min_seq - 1)
    step.values["highest_seq"] = max(previous_max, max_seq)
    if min_seq <= previous_max:
        quarantine_out_of_order(
            step,
            batch.where(F.col("seq") <= previous_max),
            output,
            "seq_already_passed",
        )
        batch = batch.where(F.col("seq") > previous_max)
    return Arrivals(batch, row_count, min_seq, max_seq)


def enforce_offset_order(step: BatchState, records: DataFrame, output: str) -> Arrivals:
    """Return records whose offset exceeds their partition's maximum in earlier batches, and quarantine the rest."""
    if step.is_final:
        return Arrivals(records)
    offset = F.col("record_offset")
    max_offsets = step.values.setdefault("highest_offsets", {})
    row_count = 0
    cutoffs = {}
    partition_stats = records.groupBy("partition_no").agg(
        F.count("*"), F.min(offset), F.max(offset)
    )
    for partition, count, min_offset, max_offset in partition_stats.collect():
        previous_max = max_offsets.get(str(partition), min_offset - 1)
        max_offsets[str(partition)], row_count = (
            max(previous_max, max_offset),
            row_count + count,
        )
        if min_offset <= previous_max:
            cutoffs[partition] = previous_max
    if cutoffs:
        cutoffs_df = records.sparkSession.createDataFrame(
            pa.table({"of": list(cutoffs), "passed": list(cutoffs.values())})
        )
        is_out_of_order = (F.col("partition_no") == F.col("of")) & (
            offset <= F.col("passed")
        )
        quarantine_out_of_order(
            step,
            records.join(F.broadcast(cutoffs_df), is_out_of_order, "left_semi"),
            output,
            "offset_already_passed",
        )
        records = records.join(F.broadcast(cutoffs_df), is_out_of_order, "left_anti")
    return Arrivals(records, row_count)


def quarantine_out_of_order(
    step: BatchState, df: DataFrame, output: str, reason: str
) -> None:
    """Append out-of-order rows to `output/out_of_order` and log a warning."""
    table = AppendTable(df.sparkSession, f"{output}/out_of_order")
    count = table.append(step.number, df.withColumn("reason", F.lit(reason))).count()
    _log.warning(
        "%d rows came out of order and were set aside in %s: %s",
        count,
        table.folder.path,
        reason,
    )
