"""Approximate aggregations using mergeable sketches."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_date
from wakeline.functions.geo import grid_cell_index
from wakeline.rules import KNOT_KMH

# A sketch keeps the 2^13 smallest hashes: at most 64 KiB, exact below that count, 1.1% standard error above.
_SKETCH_LG_ENTRIES = 13
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_vessel_sketches(fixes: DataFrame) -> DataFrame:
    """Count fixes and build a theta sketch of vessel IDs per one-degree sea area and UTC day."""
    # Hash IDs first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("mmsi"), _SKETCH_LG_ENTRIES)
    return fixes.groupBy(
        grid_cell_index(F.col("latitude"), 1).alias("area_y"),
        grid_cell_index(F.col("longitude"), 1).alias("area_x"),
        utc_date("ts").alias("fix_day"),
    ).agg(F.count("*").alias("fixes"), sketch.alias("sketch"))


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per area and day, per area, and per day, using only `build_vessel_sketches` output."""

    def merge_sketches(grain: str, *keys: str) -> DataFrame:
        merged_sketch = F.theta_union_agg("sketch", _SKETCH_LG_ENTRIES)
        return sketches.groupBy(*keys).agg(
            F.lit(grain).alias("grain"),
            F.sum("fixes").alias("fixes"),
            merged_sketch.alias("sketch"),
        )

    return (
        sketches.withColumn("grain", F.lit("area_day"))
        .unionByName(
            merge_sketches("area", "area_y", "area_x"), allowMissingColumns=True
        )
        .unionByName(merge_sketches("day", "fix_day"), allowMissingColumns=True)
        .select(
            "grain",
            "area_y",
            "area_x",
            "fix_day",
            "fixes",
            F.theta_sketch_estimate("sketch").alias("vessels"),
        )
    )


def estimate_speed_quantiles(fixes: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile speed of moving vessels per grid cell."""
    quantiles = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    quantile_cols = [
        F.col("quantiles")[index].alias(f"p{percentile}_kmh")
        for index, percentile in enumerate((50, 90, 99))
    ]
    return (
        fixes.where(F.col("speed_kmh") >= KNOT_KMH)
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("fixes"), quantiles.alias("quantiles"))
        .select("cell_y", "cell_x", "fixes", *quantile_cols)
    )


def find_heavy_hitters(fixes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find vessel IDs with at least `min_share` of a day's fixes. IDs reaching 75% of that share may also appear.

    Each task keeps a Misra-Gries summary per day, and only the summaries are shuffled. Once merged, they
    underestimate an ID's share by at most `min_share / 4`. A row with a null `mmsi` carries the exact daily total.
    """
    max_counters = math.ceil(4 / min_share)
    group_keys = ["arrival_day", "mmsi"]

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, daily_totals = [], []
        for batch in batches:
            merged = (
                pd.concat([*counts, batch.value_counts(group_keys)])
                .groupby(level=group_keys)
                .sum()
            )
            merged = merged.sort_values(ascending=False)
            exceeds_capacity = (
                merged.groupby(level="arrival_day").cumcount() >= max_counters
            )
            merged -= (
                merged.where(exceeds_capacity, 0)
                .groupby(level="arrival_day")
                .transform("max")
            )
            counts = [merged[merged > 0]]
            daily_totals = [
                pd.concat([*daily_totals, batch["arrival_day"].value_counts()])
                .groupby(level=0)
                .sum()
            ]
        if daily_totals:
            yield counts[0].reset_index(name="lines")
            yield daily_totals[0].reset_index(name="lines").assign(mmsi=None)

    estimates = (
        fixes.select(F.unix_date(utc_date("received_at")).alias("arrival_day"), "mmsi")
        .mapInPandas(summarize_partition, "arrival_day int, mmsi string, lines bigint")
        .groupBy(F.date_from_unix_date("arrival_day").alias("arrival_day"), "mmsi")
        .agg(F.sum("lines").alias("est_lines"))
    )
    # Fewer than `max_counters` IDs can reach the threshold, so the top-k filter drops none and lets Spark prune early.
    rank_window = Window.partitionBy("arrival_day").orderBy(F.desc("est_lines"), "mmsi")
    return (
        estimates.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= max_counters)
        .withColumn("day_lines", F.first("est_lines").over(rank_window))
        .where(
            F.col("mmsi").isNotNull()
            & (F.col("est_lines") >= F.col("day_lines") * (0.75 * min_share))
        )
        .select("arrival_day", "mmsi", "day_lines", "est_lines")
    )
