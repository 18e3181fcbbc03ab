"""Parquet table sinks: full overwrites, or atomic, idempotent writes of numbered batches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.sources.folder import Folder

_CHANGES_PER_SNAPSHOT = 16


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with `df` and return the stored rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def _parse_batch_number(name: str) -> int:
    return int(name.split("-")[1])


class AppendTable:
    """An append-only table. If `schema` is provided, it can be read before the first batch is written."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder).create()
        self.schema = schema

    def batches(self) -> list[int]:
        return [_parse_batch_number(name) for name in self.folder.names("batch-")]

    def append(
        self, batch_id: int, df: DataFrame, *, in_order: bool = False
    ) -> DataFrame:
        """Write a batch and return its stored rows. With `in_order`, streams read its files in partition order."""
        self.folder.publish(
            format_batch_name(batch_id), df.write.parquet, in_order=in_order
        )
        return self.spark.read.schema(df.schema).parquet(
            self.folder.path_of(format_batch_name(batch_id))
        )

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or the entire table if none are specified."""
        paths = [
            self.folder.path_of(format_batch_name(batch_id)) for batch_id in batch_ids
        ] or [self.folder.path]
        return self.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )


class UpsertTable:
    """A merge-on-read table with one row per key, for clusters without a table format that supports MERGE.

    Each batch stores only its changes, which readers apply to the latest snapshot. Changes are periodically
    compacted into a new snapshot, after which older directories are no longer read and may be expired. Assumes a
    single writer at a time, which lists the directory only once.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.keys = list(keys)
        self._written_parts: list[str] = []

    def batches(self) -> dict[int, str]:
        """Return the label of each merged batch, keyed by batch ID."""
        return {
            _parse_batch_number(name): name.split("-", 2)[2]
            for name in self.folder.names("batch-")
        }

    def has_merged(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been merged."""
        return any(
            _parse_batch_number(part) >= batch_id for part in self._current_parts()
        )

    def merge(
        self,
        batch_id: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        label: str = "changes",
    ) -> DataFrame:
        """Apply `upserts` and `deletes` by key. If a key appears in both, the upsert takes precedence.

        Returns the batch's stored changes.
        """
        changes = upserts.withColumn("is_deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        batch_name = f"{format_batch_name(batch_id)}-{label}"
        self.folder.publish(batch_name, changes.write.parquet)
        parts = (
            self._current_parts()
            if self.has_merged(batch_id)
            else [*self._current_parts(), batch_name]
        )
        if len(parts) > _CHANGES_PER_SNAPSHOT:
            snapshot_name = f"snapshot-{_parse_batch_number(parts[-1]):010d}"
            self.folder.publish(snapshot_name, self._overlay(parts).write.parquet)
            parts = [snapshot_name]
        self._written_parts = parts
        return self.spark.read.schema(changes.schema).parquet(
            self.folder.path_of(batch_name)
        )

    def read(self) -> DataFrame:
        return self._overlay(self._current_parts()).drop("is_deleted")

    def _current_parts(self) -> list[str]:
        if self._written_parts:
            return self._written_parts
        snapshot = self.folder.names("snapshot-")[-1:]
        snapshot_id = _parse_batch_number(snapshot[0]) if snapshot else -1
        return snapshot + [
            name
            for name in self.folder.names("batch-")
            if _parse_batch_number(name) > snapshot_id
        ]

    def _overlay(self, parts: list[str]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        not_deleted = ~F.col("is_deleted")
        base = self.spark.read.parquet(self.folder.path_of(parts[0])).where(not_deleted)
        if len(parts) == 1:
            return base
        reader = self.spark.read.schema(base.schema)
        changes = reduce(
            DataFrame.union,
            (
                reader.parquet(self.folder.path_of(p)).withColumn(
                    "_batch", F.lit(_parse_batch_number(p))
                )
                for p in parts[1:]
            ),
        )
        recency_window = Window.partitionBy(*self.keys).orderBy(
            F.desc("_batch"), "is_deleted"
        )
        latest_changes = changes.withColumn(
            "_age", F.row_number().over(recency_window)
        ).where(F.col("_age") == 1)
        return (
            base.join(changes, self.keys, "left_anti")
            .unionByName(latest_changes.where(not_deleted).drop("_batch", "_age"))
            .select(*base.columns)
        )
