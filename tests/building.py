"""Helpers for building small test inputs."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import POSITION_FIXES

START = datetime(2021, 3, 5, 16, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def make_fix_rows(fixes: Iterable[tuple], first_seq: int = 1) -> list[tuple]:
    """Rows of `POSITION_FIXES` from (mmsi, seconds, latitude, longitude), numbered in the order given."""
    return [
        (seq, "feed", at(seconds), at(seconds), mmsi, float(latitude), float(longitude))
        for seq, (mmsi, seconds, latitude, longitude) in enumerate(fixes, first_seq)
    ]


def make_fixes_df(spark: SparkSession, fixes: Iterable[tuple]) -> DataFrame:
    return make_df(spark, make_fix_rows(fixes), POSITION_FIXES)


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    selected = data.select(list(columns)) if columns else data
    table = selected if isinstance(selected, pa.Table) else selected.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class CapturingConsole(list):
    """A console sink that captures output lines in a list."""

    def __call__(self, lines_df: DataFrame) -> None:
        self.extend(row[0] for row in lines_df.collect())
