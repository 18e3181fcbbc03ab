"""Replay a historical table through a streaming job to reproduce the output of a live run."""

from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.plans.lineage import create_scratch_folder
from wakeline.sinks.tables import AppendTable
from wakeline.streaming.steps import RunOptions

LOADS_SETTING = "spark.wakeline.replayLoads"

Result = TypeVar("Result")


def split_into_loads(df: DataFrame, arrival: Column, num_loads: int) -> list[DataFrame]:
    """Split `df` into `num_loads` roughly equal-sized, consecutive ranges of the integer column `arrival`."""
    if num_loads == 1:
        return [df]
    quantiles = [index / num_loads for index in range(1, num_loads)]
    bounds = df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    range_filters = [
        (arrival > low) & (arrival <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.where(predicate)
        for predicate in (arrival <= bounds[0], *range_filters, arrival > bounds[-1])
    ]


def append_parquet(load: DataFrame, inbox: str) -> None:
    load.write.mode("append").parquet(inbox)


def land_in_order(load: DataFrame, inbox: str, arrival: Column) -> None:
    """Publish a load's files sequentially in `arrival` order, for jobs that limit the files read per batch."""
    table = AppendTable(load.sparkSession, inbox)
    table.append(len(table.batches()), load.orderBy(arrival), in_order=True)


def replay(
    df: DataFrame,
    arrival: Column,
    job: Callable[..., Result],
    write_load: Callable[[DataFrame, str], None] = append_parquet,
    batch_limit: int | None = None,
) -> Result:
    """Write the rows of `df`, unchanged and in `arrival` order, to the input folder of `job`.

    `job(spark, inbox, output, options=...)` is restarted after each load and resumes from its checkpoint.
    The final run has `end_of_input` set, and its result is returned.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    inbox = folder.path_of("inbox")
    output = folder.path_of("output")
    *earlier_loads, final_load = split_into_loads(
        df, arrival, int(spark.conf.get(LOADS_SETTING, "2"))
    )
    for load in earlier_loads:
        write_load(load, inbox)
        job(
            spark,
            inbox,
            output,
            options=RunOptions(every=None, batch_limit=batch_limit),
        )
    write_load(final_load, inbox)
    return job(
        spark,
        inbox,
        output,
        options=RunOptions(every=None, end_of_input=True, batch_limit=batch_limit),
    )
