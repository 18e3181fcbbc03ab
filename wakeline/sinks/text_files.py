"""UTF-8 text file sinks that write one row per line."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import BYTE_ORDER_MARK
from wakeline.sources.folder import Folder

MAX_FILE_BYTES = 2**30
HOUR_FOLDER_FORMAT = "%Y-%m-%d--%H"


def write_lines(
    lines: DataFrame,
    folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
    max_line_bytes: int | None = None,
) -> None:
    """Overwrite `folder` with the single column of `lines`, in files of at most `max_file_bytes`.

    If `max_line_bytes` is omitted, `lines` is evaluated twice, so it should be cheap to compute.
    """
    if max_line_bytes is None:
        max_line_bytes = lines.agg(F.max(F.octet_length(lines[0]))).first()[0] or 0
    lines_per_file = max(1, max_file_bytes // (max_line_bytes + 1))
    lines.write.mode("overwrite").option("maxRecordsPerFile", lines_per_file).text(
        folder, lineSep="\n"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `write_lines` output, returning each `line` verbatim with its parent `folder` name.

    Spark strips the byte order mark (BOM) from a file's first line. It is detected from the file size and restored.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("address"),
        "_metadata.file_size",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line"),
    )
    stripped_boms = (
        lines.groupBy("address", "file_size")
        .agg(
            F.min("place").alias("place"),
            F.sum(F.octet_length("line") + 1).alias("bytes_read"),
        )
        .where(
            F.col("file_size") - F.col("bytes_read") == len(BYTE_ORDER_MARK.encode())
        )
        .select("address", "place", F.lit(BYTE_ORDER_MARK).alias("mark"))
    )
    return lines.join(stripped_boms, ["address", "place"], "left").select(
        F.element_at(F.split("address", "/"), -2).alias("folder"),
        F.concat_ws("", "mark", "line").alias("line"),
    )


class HourlyFileSink:
    """A rolling file sink with one directory per UTC hour of processing time.

    Each batch closes its files, so they roll over at the stream's trigger interval as well as by size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_file_bytes: int = MAX_FILE_BYTES
    ) -> None:
        self.folder = Folder(spark, folder).create()
        self.max_file_bytes = max_file_bytes

    def append(self, delivery_id: str, lines: DataFrame) -> None:
        """Write to a hidden staging directory, then move the files into place. Retries only move remaining files."""
        staging_root = self.folder.child("_staged")
        staging_root.publish(
            delivery_id, lambda path: write_lines(lines, path, self.max_file_bytes)
        )
        staging_dir = staging_root.child(delivery_id)
        hour_dir = self.folder.child(
            datetime.now(timezone.utc).strftime(HOUR_FOLDER_FORMAT)
        )
        for name in staging_dir.names(with_empty=False):
            staging_dir.move(name, hour_dir.create(), name)

    def read(self) -> DataFrame:
        return read_lines(self.folder.spark, self.folder.path)
