"""Parse incoming lines into fixes, keeping the minimum state needed to deduplicate across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.lines import (
    deduplicate_consecutive_lines,
    invalid_lines,
    parse_lines,
    filter_valid_fixes,
)
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.schemas import FEED_LINES_SCHEMA
from wakeline.sinks.tables import AppendTable
from wakeline.sources.tables import stream_folder
from wakeline.sources.topics import RECORD_KEYS, Topic, decode_records
from wakeline.streaming.arrivals import (
    Arrivals,
    enforce_offset_order,
    enforce_seq_order,
)
from wakeline.streaming.event_time import with_newest_ts, with_partition_newest_ts
from wakeline.streaming.steps import BatchState


def read_feed_stream(
    spark: SparkSession, source: str | Topic, batch_limit: int | None
) -> DataFrame:
    """Stream the live feed from a topic, or from a folder where Parquet files of feed lines arrive in `seq` order."""
    if isinstance(source, Topic):
        return source.read_stream(batch_limit)
    return stream_folder(spark, source, FEED_LINES_SCHEMA, batch_limit)


def fresh_lines(
    step: BatchState, batch: DataFrame, source: str | Topic, output: str
) -> Arrivals:
    """Drop consecutive duplicates from a `read_feed_stream` batch. Each feed's last line stays in state indefinitely.

    For a topic, each partition is a feed and `seq` is a struct of partition and offset.
    """
    if isinstance(source, Topic):
        in_order = enforce_offset_order(step, batch, output)
        seq = F.struct(*RECORD_KEYS).alias("seq")
        lines = decode_records(in_order.rows).select(
            seq, "feed", F.col("record_time").alias("received_at"), "line"
        )
    else:
        in_order = enforce_seq_order(step, batch, output)
        lines = in_order.rows
    if step.is_final:
        return Arrivals(lines)
    combined = step.with_recalled("last_lines", lines.withColumn("is_new", F.lit(True)))
    last_lines = combined.groupBy("feed").agg(
        F.max("seq").alias("seq"), F.max_by("line", "seq").alias("line")
    )
    step.remember("last_lines", last_lines)
    return in_order._replace(
        rows=deduplicate_consecutive_lines(combined, largest_feed=in_order.size + 1)
        .where("is_new")
        .drop("is_new")
    )


def parse_batch_fixes(
    step: BatchState,
    batch: DataFrame,
    source: str | Topic,
    output: str,
    idle_batches: int | None = None,
) -> DataFrame:
    """Parse a `read_feed_stream` batch into fixes with `newest_ts`. Invalid lines go to `output/quarantine`."""
    lines = fresh_lines(step, batch, source, output)
    parsed = parse_lines(lines.rows)
    if not step.is_final:
        parsed, quarantine = computed_once(parsed), AppendTable(
            batch.sparkSession, f"{output}/quarantine"
        )
        step.alongside(lambda: quarantine.append(step.number, invalid_lines(parsed)))
    fixes = lines._replace(rows=filter_valid_fixes(parsed))
    if isinstance(source, Topic):
        return with_partition_newest_ts(step, fixes, source.partitions, idle_batches)
    return with_newest_ts(step, fixes)


def deduplicate_records(
    step: BatchState, records: DataFrame, history: AppendTable
) -> DataFrame:
    """Deduplicate topic records within the batch and against earlier batches of `history`.

    State holds only each partition's highest offset. The history table is scanned only for records at or below
    that offset, which never occur when a topic is read in order.
    """
    records = records.distinct()
    offsets = records.select("partition_no", F.col("record_offset").alias("highest"))
    previous_max_offsets = step.recall("highest_offsets")
    step.remember(
        "highest_offsets",
        step.with_recalled("highest_offsets", offsets)
        .groupBy("partition_no")
        .agg(F.max("highest").alias("highest")),
    )
    if previous_max_offsets is None:
        return records
    possible_duplicates = salted_join(
        records.select(*RECORD_KEYS), previous_max_offsets, ["partition_no"]
    ).where(F.col("record_offset") <= F.col("highest"))
    min_offset, max_offset = possible_duplicates.agg(
        F.min("record_offset"), F.max("record_offset")
    ).first()
    if min_offset is None:
        return records
    existing = history.read(
        *(batch for batch in history.batches() if batch < step.number)
    )
    return records.join(
        existing.where(F.col("record_offset").between(min_offset, max_offset)),
        list(RECORD_KEYS),
        "left_anti",
    )
