"""Read directories of text files, laid out as `FEED/NAME.csv`, as numbered lines."""

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.text import BYTE_ORDER_MARK, LINE_END
from wakeline.plans.lineage import materialize_to_parquet
from wakeline.sources.folder import Folder
from wakeline.sources.tables import stream_folder

# Files that Spark would skip, decompress or misread based on their name are stored here with hex-encoded names.
_ESCAPED_FOLDER = "~escaped"
_SAFE_PATH_PATTERN = (
    r"\A[A-Za-z0-9][\w.-]{0,200}/[A-Za-z0-9][\w.-]{0,200}\.(csv|txt|log)\z"
)


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per line: `file_path` (relative to `folder`), `line_no` (1-based), `feed` and `line`.

    Lines end at LF, CRLF or a lone CR, and a leading byte order mark is stripped. Large files are split into
    blocks and read in parallel.
    """
    return number_lines(
        _with_file_metadata(spark.read.text(folder, recursiveFileLookup=True)), folder
    )


def stream_line_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from files as they land in `folder`. Pass each micro-batch to `number_lines`."""
    return _with_file_metadata(
        stream_folder(spark, folder, "value string", max_files, file_format="text")
    )


def number_lines(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Assign per-file line numbers without sorting the lines.

    The files are scanned once. Lines within a block get consecutive IDs in read order, so each block only needs an
    offset based on the line counts of the preceding blocks. Spark broadcasts the offsets table if it is small.
    """
    lines = materialize_to_parquet(
        raw_lines.withColumn("read_order", F.monotonically_increasing_id())
    )
    feed, file_path = _decode_feed_and_path(
        _relative_path(F.col("address"), Folder(raw_lines.sparkSession, folder))
    )
    last_line_no = F.sum("size").over(Window.partitionBy("address").orderBy("block"))
    block_offsets = materialize_to_parquet(
        lines.groupBy("address", "block")
        .agg(F.count("*").alias("size"), F.max("read_order").alias("last_read"))
        .withColumns(
            {
                "shift": last_line_no - F.col("last_read"),
                "feed": feed,
                "file_path": file_path,
            }
        )
        .drop("size", "last_read")
    )
    line_no = (F.col("read_order") + F.col("shift")).alias("line_no")
    return lines.join(block_offsets, ["address", "block"]).select(
        "file_path", line_no, "feed", "line"
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode the `file_text` column into one row per line, matching the output of `read_line_files`."""
    content = F.col("file_text")
    body = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    parts = F.col("parts")
    lines = F.slice(
        parts, 1, F.size(parts) - (F.element_at(parts, -1) == "").cast("int")
    )
    return (
        files.select("file_path", "feed", F.split(body, LINE_END).alias("parts"))
        .select("file_path", "feed", F.posexplode(lines).alias("index", "line"))
        .select(
            "file_path",
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            "feed",
            "line",
        )
    )


def restore_files(files: DataFrame, folder: str) -> None:
    """Atomically write each row of `files(file_path, feed, file_text)` to its own file."""
    root_uri = Folder(files.sparkSession, folder).create().uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_text"]):
                parent_dir = posixpath.dirname(f"{base_path}/{name}")
                staging_path = f"{parent_dir}/.writing-{uuid.uuid4().hex}"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(staging_path, f"{base_path}/{name}")
            yield batch.select(["name"])

    output_files = files.select(_encode_file_path().alias("name"), "file_text")
    output_files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use inside a Python task."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _relative_path(file_uri: Column, folder: Folder) -> Column:
    """Convert a percent-encoded file URI reported by Spark to a path relative to `folder`."""
    prefix_length = len(urlsplit(folder.uri).path) + 1
    path = F.regexp_replace(file_uri, r"\A[^:/]+:(//[^/]*)?", "")
    return F.url_decode(
        F.replace(F.substr(path, F.lit(prefix_length + 1)), F.lit("+"), F.lit("%2B"))
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("address"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("line"),
    )


def _encode_file_path() -> Column:
    path = F.col("file_path")
    is_safe = path.rlike(_SAFE_PATH_PATTERN) & (
        F.substring_index(path, "/", 1) == F.col("feed")
    )
    hex_path = F.regexp_replace(
        F.concat_ws("-", F.hex("feed"), F.hex(path)), r"(.{200})(?=.)", "$1/"
    )
    return F.when(is_safe, path).otherwise(
        F.concat(F.lit(f"{_ESCAPED_FOLDER}/"), hex_path, F.lit(".txt"))
    )


def _decode_feed_and_path(stored_path: Column) -> tuple[Column, Column]:
    """Decode the feed and original path from a stored path. Files outside any feed directory get the feed ''."""
    is_escaped = stored_path.startswith(f"{_ESCAPED_FOLDER}/")
    hex_parts = F.split(
        F.regexp_replace(stored_path, rf"{_ESCAPED_FOLDER}|/|\.txt", ""), "-"
    )
    feed, path = (F.unhex(F.get(hex_parts, index)).cast("string") for index in (0, 1))
    return (
        F.when(is_escaped, feed).otherwise(
            F.regexp_extract(stored_path, r"\A([^/]*)/", 1)
        ),
        F.when(is_escaped, path).otherwise(stored_path),
    )
