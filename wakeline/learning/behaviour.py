"""Classify vessel activity and vessel type from movement features alone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import MINUTE, seconds_between, time_bucket
from wakeline.functions.geo import Point, distance_m, wrap_deg
from wakeline.learning.classifier import (
    Classifier,
    feature_array,
    held_out_report,
    is_held_out,
)
from wakeline.operators.audits import get_unanimous_labels
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.plans.lineage import computed_once
from wakeline.plans.sliding import SlidingWindow, with_sliding_windows
from wakeline.rules import KNOT_KMH
from wakeline.sinks.tables import overwrite_table

_CONTEXT_WINDOW = timedelta(minutes=8)
_QUANTILES = (0.1, 0.5, 0.9)


def learn_activity(
    stored_fixes: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Predict the `activity` of each stored fix, such as transit or fishing, from the surrounding track.

    Saves the model to `output_dir/model` and its held-out recall per activity to `output_dir/report`.
    """
    examples = _build_fix_features(stored_fixes).join(
        get_unanimous_labels(labels, "seq", "activity"), "seq", "left"
    )
    return _train_and_classify(
        examples, "activity", output_dir, trees=12, depth=8
    ).select("seq", "mmsi", "held_out", "activity")


def learn_vessel_kind(
    stored_fixes: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Predict the `vessel_kind` of each vessel from all of its stored fixes.

    Saves the model to `output_dir/model` and its held-out accuracy to `output_dir/report`.
    """
    examples = _build_vessel_features(stored_fixes).join(
        get_unanimous_labels(labels, "mmsi", "vessel_kind"), "mmsi", "left"
    )
    predictions = _train_and_classify(
        examples, "vessel_kind", output_dir, trees=40, depth=7
    )
    return predictions.select("mmsi", "fixes", "held_out", "vessel_kind")


def _train_and_classify(
    examples: DataFrame, label_col: str, output_dir: str, *, trees: int, depth: int
) -> DataFrame:
    examples = computed_once(examples.withColumn("held_out", is_held_out()))
    scored = Classifier.train(
        examples, label_col, f"{output_dir}/model", trees=trees, depth=depth
    ).predict(examples)
    overwrite_table(
        held_out_report(scored, label_col, learned=F.col("predicted")),
        f"{output_dir}/report",
    )
    return scored.withColumn(label_col, F.col("predicted").cast("string"))


def _add_leg_features(stored_fixes: DataFrame) -> DataFrame:
    """Add the absolute speed and bearing changes, and set the speed to null for the first fix after a gap."""
    return stored_fixes.select(
        *FIX_COLUMNS,
        "interval_s",
        "distance_m",
        F.when(~F.col("is_gap_end"), F.col("speed_kmh")).alias("speed_kmh"),
        F.abs("speed_delta_kmh").alias("surge_kmh"),
        F.abs(wrap_deg(F.col("bearing_delta_deg"))).alias("veer_deg"),
    )


def _build_fix_features(stored_fixes: DataFrame) -> DataFrame:
    """Build features from each fix's leg and from sliding windows over per-minute aggregates of its track."""
    legs = computed_once(
        _add_leg_features(stored_fixes).withColumn("minute", time_bucket("ts", MINUTE))
    )
    avg_cols = ("speed_kmh", "distance_m", "veer_deg")
    minute_stats = legs.groupBy("mmsi", "minute").agg(
        F.min("ts").alias("ts"),
        *(F.min_by(name, "ts").alias(name) for name in ("latitude", "longitude")),
        *(F.avg(name).alias(name) for name in avg_cols),
    )
    aggregates = {
        **{f"mean_{name}": F.avg(name) for name in avg_cols},
        "top_kmh": F.max("speed_kmh"),
        "spread_deg": F.stddev_pop("latitude"),
    }
    fix = F.struct("ts", "latitude", "longitude")
    windows = {
        name: SlidingWindow(aggregate, -_CONTEXT_WINDOW, _CONTEXT_WINDOW)
        for name, aggregate in {
            **aggregates,
            "first": F.first(fix),
            "last": F.last(fix),
        }.items()
    }
    window_stats = with_sliding_windows(minute_stats, ["mmsi"], **windows).select(
        "mmsi",
        "minute",
        *aggregates,
        distance_m(Point.of("first"), Point.of("last")).alias("progress_m"),
        seconds_between("first.ts", "last.ts").alias("elapsed_s"),
    )
    progress_kmh = F.try_divide(F.col("progress_m") * 3.6, "elapsed_s")
    features = {
        **{
            name: F.col(name)
            for name in (
                "speed_kmh",
                "interval_s",
                "distance_m",
                "progress_m",
                *aggregates,
            )
        },
        "progress_kmh": progress_kmh,
        "straightness": F.try_divide(progress_kmh, "mean_speed_kmh"),
    }
    return legs.join(window_stats, ["mmsi", "minute"]).select(
        "seq", "mmsi", feature_array(features).alias("features")
    )


def _build_vessel_features(stored_fixes: DataFrame) -> DataFrame:
    is_moving = F.col("speed_kmh") >= 2 * KNOT_KMH
    metric_cols = ("speed_kmh", "surge_kmh", "veer_deg", "interval_s")
    vessel_stats = (
        _add_leg_features(stored_fixes)
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("fixes"),
            F.avg(is_moving.cast("int")).alias("moving_share"),
            F.avg(F.when(~is_moving, F.col("interval_s"))).alias("resting_interval_s"),
            F.try_divide(
                F.sum(F.when(is_moving, F.col("interval_s"))), F.sum("interval_s")
            ).alias("time_share"),
            *(
                F.percentile_approx(F.when(is_moving, F.col(c)), _QUANTILES, 100).alias(
                    c
                )
                for c in metric_cols
            ),
        )
    )
    features = {
        **{
            name: F.col(name)
            for name in ("fixes", "moving_share", "resting_interval_s", "time_share")
        },
        **{
            f"{c}_{quantile}": F.col(c)[index]
            for c in metric_cols
            for index, quantile in enumerate(_QUANTILES)
        },
        "steadiness": F.col("speed_kmh")[0] / F.col("speed_kmh")[2],
    }
    return vessel_stats.select(
        "mmsi", "fixes", feature_array(features).alias("features")
    )
