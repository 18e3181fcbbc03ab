"""Console sinks that print full results without collecting them to the driver."""

import select
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Takes a DataFrame with a single string column and prints one line per row.
ConsoleSink = Callable[[DataFrame], None]


def print_lines(lines: DataFrame) -> None:
    """Print every row untruncated from the tasks. Spark redirects the output to each executor's stderr."""
    encoded = lines.select(F.concat(lines[0], F.lit("\n")).cast("binary").alias("line"))
    encoded.mapInArrow(_print_batches, "line binary").write.format("noop").mode(
        "append"
    ).save()


def stay_silent(lines: DataFrame) -> None:
    """No-op console sink."""


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Tasks share a pipe, and only writes of up to `PIPE_BUF` bytes are atomic; larger ones may interleave.
    stdout, buffer = sys.stdout.buffer, bytearray()
    for batch in batches:
        for line in batch["line"].drop_null().to_pylist():
            if len(buffer) + len(line) > select.PIPE_BUF:
                stdout.write(buffer)
                stdout.flush()
                buffer.clear()
            buffer += line
    stdout.write(buffer)
    stdout.flush()
    return iter(())
