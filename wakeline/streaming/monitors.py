"""Running metrics that are independent of arrival order, implemented as native Spark streaming aggregations.

Partial aggregation happens before the shuffle, so hot keys do not cause skew. Run them in update output mode.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import micros_between, truncating_div
from wakeline.operators.tracks import filter_mappable_fixes

# Width ratio between consecutive delay buckets. About 2,000 buckets cover ten thousand years.
_DELAY_BUCKET_GROWTH_FACTOR = 1.02


def get_latest_positions(fixes: DataFrame) -> DataFrame:
    """Return the latest mappable fix and the number of mappable fixes for each vessel."""
    latest_fix = F.max(F.struct("ts", "seq", "feed", "latitude", "longitude")).alias(
        "newest"
    )
    fields = [
        f"newest.{name}" for name in ("seq", "feed", "ts", "latitude", "longitude")
    ]
    return (
        filter_mappable_fixes(fixes)
        .groupBy("mmsi")
        .agg(latest_fix, F.count("*").alias("fixes"))
        .select("mmsi", *fields, "fixes")
    )


def build_delay_histogram(reports: DataFrame) -> DataFrame:
    """Group each feed's delivery delays into logarithmic buckets, as in Masson et al., "DDSketch" (2019)."""
    delay = micros_between("ts", "received_at")
    magnitude = F.floor(F.log(F.abs(delay)) / math.log(_DELAY_BUCKET_GROWTH_FACTOR)) + 1
    bucket = F.when(delay == 0, 0).otherwise(magnitude * F.signum(delay).cast("int"))
    return (
        reports.where(F.col("ts").isNotNull())
        .groupBy("feed", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("fixes"),
            F.min(delay).alias("min_us"),
            F.max(delay).alias("max_us"),
        )
    )


def compute_delay_quantiles(histogram: DataFrame) -> DataFrame:
    """Compute the exact count and maximum, and p50 and p99 within 1%, from stored `build_delay_histogram` output."""
    feed_window = Window.partitionBy("feed")
    cumulative_fraction = F.sum("fixes").over(feed_window.orderBy("bucket")) / F.sum(
        "fixes"
    ).over(feed_window)

    def quantile_ms(probability: float) -> Column:
        return F.min(
            F.when(
                F.col("share") >= probability,
                (F.col("min_us") + F.col("max_us")) / 2000,
            )
        )

    return (
        histogram.withColumn("share", cumulative_fraction)
        .groupBy("feed")
        .agg(
            F.sum("fixes").alias("fixes"),
            truncating_div(F.max("max_us"), 1000).alias("max_ms"),
            quantile_ms(0.5).alias("p50_ms"),
            quantile_ms(0.99).alias("p99_ms"),
        )
    )
