"""Message topics backed by Kafka, or by a Parquet table when no broker is available.

Both implementations return rows matching `TOPIC_RECORDS_SCHEMA` and publish records without keys.
"""

import json
import re
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import decode_utf8
from wakeline.plans.lineage import (
    computed_once,
    create_scratch_folder,
    materialize_to_parquet,
)
from wakeline.plans.ordered import SLICE, Ordered, running_count
from wakeline.schemas import TOPIC_RECORDS_SCHEMA
from wakeline.sources.folder import Folder
from wakeline.sources.tables import stream_folder

RECORD_KEYS = ("partition_no", "record_offset")

_LEGAL_NAME = re.compile(r"[A-Za-z0-9._-]{1,249}")
_RECEIPT_FILE = "_receipt.json"


def decode_records(records: DataFrame) -> DataFrame:
    """Add `line` (the record value decoded as UTF-8) and `feed` (the topic and partition)."""
    return records.withColumns(
        {
            "feed": F.concat_ws("-", "topic", "partition_no"),
            "line": decode_utf8(F.col("record_value")),
        }
    )


def scan_topic(records: DataFrame, name: str) -> DataFrame:
    """Return one topic's deduplicated records as text lines. `record_offset` gives their order within each feed."""
    topic_records = records.where(F.col("topic") == name).drop("record_key")
    return decode_records(topic_records.distinct()).select(
        "feed", "record_offset", "record_time", "line"
    )


class Topic(ABC):
    """A single topic and its number of `partitions`. Writes are spread over all, and event time waits for all."""

    def __init__(self, spark: SparkSession, name: str, partitions: int) -> None:
        if not isinstance(name, str) or not _LEGAL_NAME.fullmatch(name):
            raise ValueError(f"exactly one topic must be named, not {name!r}")
        if partitions < 1:
            raise ValueError(f"a topic has at least 1 partition, not {partitions}")
        self.spark = spark
        self.name = name
        self.partitions = partitions

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    @abstractmethod
    def publish(
        self, messages: DataFrame, order_cols: Sequence[str], delivery_id: str
    ) -> None:
        """Publish each row's `record_value`, blocking until all are durably stored.

        The first of `order_cols` is the partition key, and rows with the same key stay ordered by `order_cols`.
        These columns are published along with the value. `delivery_id` identifies the call so retries can be detected.
        """

    def _partitioned(self, messages: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        partition = F.pmod(F.xxhash64(order_cols[0]), F.lit(self.partitions))
        return messages.select(
            *order_cols,
            partition.alias("partition_no"),
            F.col("record_value").cast("binary"),
        )


class StoredTopic(Topic):
    """A topic backed by a Parquet table, which other topics may share. Concurrent writers are not supported.

    Each delivery is atomic and idempotent. `start` sets a stream's starting offsets: `earliest`, or JSON such as
    `{"first": {"0": 23}}` giving the first offset to read for selected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        name: str,
        partitions: int = 16,
        start: str = "earliest",
    ) -> None:
        super().__init__(spark, name, partitions)
        self.folder = Folder(spark, table_path)
        if start != "earliest" and not start.startswith("{"):
            raise ValueError(
                f"a stored topic starts at the earliest record or at given offsets, not at {start!r}"
            )
        self.first_offsets = (
            {} if start == "earliest" else json.loads(start).get(name, {})
        )

    def read(self) -> DataFrame:
        records = self.spark.read.parquet(self.folder.path, recursiveFileLookup=True)
        return records.where(F.col("topic") == self.name)

    def read_stream(
        self, batch_limit: int | None = None, beside: str | None = None
    ) -> DataFrame:
        """Stream up to `batch_limit` files per batch. `beside` is the DDL schema of any extra published columns."""
        schema = f"{TOPIC_RECORDS_SCHEMA}, {beside}" if beside else TOPIC_RECORDS_SCHEMA
        records = stream_folder(
            self.spark, self.folder.path, schema, batch_limit
        ).where(F.col("topic") == self.name)
        for partition, offset in self.first_offsets.items():
            records = records.where(
                (F.col("partition_no") != int(partition))
                | (F.col("record_offset") >= offset)
            )
        return records

    def publish(
        self, messages: DataFrame, order_cols: Sequence[str], delivery_id: str
    ) -> None:
        index, markers, offsets = (
            self._deliveries(),
            self.folder.child("_delivered"),
            {},
        )
        if index:
            # Each call writes the previous delivery's marker, so a failure between commit and marker is harmless.
            last_id, offsets = json.loads(
                self.folder.child(_format_delivery_name(index - 1)).read_note(
                    _RECEIPT_FILE
                )
            )
            if not markers.child(last_id).exists():
                markers.write_note(last_id, "")
        if markers.child(delivery_id).exists():
            return
        end_offsets = offsets.setdefault(self.name, [])
        end_offsets.extend([0] * (self.partitions - len(end_offsets)))

        partitioned = computed_once(self._partitioned(messages, order_cols))
        base_offset = F.get(
            F.lit(end_offsets).cast("array<bigint>"), F.col("partition_no").cast("int")
        )
        numbered = Ordered.of(partitioned, ["partition_no"], order_cols).scan(
            record_offset=running_count()
        )
        sorted_rows = (
            numbered.rows.orderBy(*RECORD_KEYS) if numbered.is_sliced else numbered.rows
        )
        records = sorted_rows.drop(SLICE).withColumns(
            {
                "topic": F.lit(self.name),
                "record_offset": base_offset + F.col("record_offset") - 1,
                "record_time": F.current_timestamp(),
                "record_key": F.lit(None).cast("binary"),
            }
        )
        for partition, count in partitioned.groupBy("partition_no").count().collect():
            end_offsets[partition] += count

        def write_delivery(path: str) -> None:
            records.write.parquet(path)
            Folder(self.spark, path).write_note(
                _RECEIPT_FILE, json.dumps([delivery_id, offsets])
            )

        self.folder.publish(_format_delivery_name(index), write_delivery, in_order=True)

    def _deliveries(self) -> int:
        """Count the deliveries. They are numbered consecutively, so a binary search avoids listing the directory."""

        def is_unused(index: int) -> bool:
            return not self.folder.child(_format_delivery_name(index)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)


class KafkaTopic(Topic):
    """A topic backed by Kafka. Requires the `spark-sql-kafka` package.

    Spark's Kafka sink is at-least-once. The ordering columns are sent as record headers so that consumers can
    deduplicate records after a retry.

    `start` sets a new job's starting offsets: `earliest`, `latest`, or Spark's JSON of offsets per partition.
    `options`, such as `kafka.security.protocol`, are passed through to the reader and the writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        partitions: int,
        start: str = "earliest",
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, name, partitions)
        self.brokers = brokers
        self.start = start
        self.options = dict(options or {})

    def read_options(self, batch_limit: int | None = None) -> dict[str, str]:
        rate_limit = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
        )
        required = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.start,
        }
        return self.options | required | rate_limit

    def write_options(self) -> dict[str, str]:
        return self.options | {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def read(self) -> DataFrame:
        options = self.read_options() | {"startingOffsets": "earliest"}
        return self.from_kafka(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream up to `batch_limit` records per batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(batch_limit)
        )
        return self.from_kafka(reader.load())

    def publish(
        self, messages: DataFrame, order_cols: Sequence[str], delivery_id: str
    ) -> None:
        for batch in split_into_ordered_batches(
            messages.select(*order_cols, "record_value"), order_cols
        ):
            self.to_kafka(batch, order_cols).write.format("kafka").options(
                **self.write_options()
            ).save()

    @staticmethod
    def from_kafka(df: DataFrame) -> DataFrame:
        """Convert rows from Spark's Kafka source to `TOPIC_RECORDS_SCHEMA`."""
        return df.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("record_time"),
            F.col("key").alias("record_key"),
            F.col("value").alias("record_value"),
        )

    def to_kafka(self, messages: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Format rows for Spark's Kafka sink. Kafka orders by arrival, so one task writes each partition key."""
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in order_cols
        ]
        return (
            self._partitioned(messages, order_cols)
            .repartition(order_cols[0])
            .sortWithinPartitions(*order_cols)
            .select(
                F.col("partition_no").cast("int").alias("partition"),
                F.col("record_value").alias("value"),
                F.array(*headers).alias("headers"),
            )
        )


def split_into_ordered_batches(
    messages: DataFrame, order_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Split messages into batches that preserve ordering when published sequentially.

    Each feed, identified by the first of `order_cols`, is written by one task. A batch holds one slice of each skewed
    feed, so no task has to sort an entire skewed feed and a retry resends only one slice.
    """
    feeds = Ordered.of(materialize_to_parquet(messages), order_cols[:1], order_cols[1:])
    if not feeds.is_sliced:
        yield feeds.rows.drop(SLICE)
        return
    first_slices = (
        feeds.rows.where(feeds.is_hot)
        .groupBy(order_cols[0])
        .agg(F.min(SLICE).alias("first_slice"))
    )
    joined = feeds.rows.join(F.broadcast(first_slices), order_cols[0], "left")
    batched = joined.select(
        *messages.columns,
        F.zeroifnull(F.col(SLICE) - F.col("first_slice")).alias("wave"),
    )
    folder = create_scratch_folder(messages.sparkSession, "waves").child("rows")
    batched.hint("rebalance", "wave").write.partitionBy("wave").parquet(folder.path)
    for name in sorted(
        folder.names("wave="), key=lambda name: int(name.removeprefix("wave="))
    ):
        yield messages.sparkSession.read.schema(messages.schema).parquet(
            folder.path_of(name)
        )


def _format_delivery_name(index: int) -> str:
    return f"delivery-{index:010d}"
