"""Forecast the position of a moving vessel a few minutes ahead.

Dead reckoning from the last leg, the last minute and the last four minutes gives three displacement estimates,
which a linear model combines. The east and north axes share weights, so the model is independent of heading.
"""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_SECOND, micros_between
from wakeline.functions.geo import Point, apply_offset_m, distance_m, offset_m
from wakeline.learning.classifier import is_held_out
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.plans.lineage import computed_once
from wakeline.plans.sliding import SlidingWindow, with_sliding_windows
from wakeline.rules import CLEANING_RULES, KNOT_KMH

_LOOKBACKS = {"minute_ago": timedelta(minutes=1), "minutes_ago": timedelta(minutes=4)}
_AXES = ("east", "north")
_MAX_METRES_PER_SECOND = CLEANING_RULES.noise_kmh / 3.6
# When refitting, residuals up to this size get full weight and larger ones are progressively downweighted.
_TYPICAL_ERROR_M = 50.0
_REFITS = 2


def forecast_positions(
    stored_fixes: DataFrame,
    output_dir: str,
    min_horizon: timedelta = timedelta(minutes=5),
    max_horizon: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """For each moving fix of a held-out vessel, predict its first fix from `min_horizon` to `max_horizon` later.

    Trains on the other vessels and saves the model to `output_dir/model`. Without training data, the predicted
    displacement is zero.
    """
    examples = computed_once(_build_examples(stored_fixes, min_horizon, max_horizon))
    model = _train(
        examples.where(~F.col("held_out") & F.col("is_reachable")),
        f"{output_dir}/model",
    )
    scored = examples.where("held_out")
    for axis in _AXES:
        if model is None:
            scored = scored.withColumn(axis, F.lit(0.0))
        else:
            scored = model.transform(
                scored.withColumn("features", array_to_vector(f"{axis}.guesses"))
            )
            scored = scored.withColumn(axis, F.col("prediction")).drop("prediction")
    predicted = apply_offset_m(Point.of(), *map(F.col, _AXES))
    return scored.select(
        "seq",
        "mmsi",
        F.col("target.seq").alias("target_seq"),
        F.col("target.ts").alias("target_ts"),
        distance_m(Point.of(), Point.of("target")).alias("moved_m"),
        predicted.latitude.alias("predicted_latitude"),
        predicted.longitude.alias("predicted_longitude"),
        distance_m(predicted, Point.of("target")).alias("error_m"),
    )


def _build_examples(
    stored_fixes: DataFrame, min_horizon: timedelta, max_horizon: timedelta
) -> DataFrame:
    """Return moving fixes that have a `target`, with estimated (`guesses`) and true (`label`) displacement per axis."""
    fixes = stored_fixes.select(
        *FIX_COLUMNS,
        "speed_kmh",
        "bearing_deg",
        F.struct("seq", "ts", "latitude", "longitude").alias("fix"),
    )
    windows = {
        name: SlidingWindow(F.first("fix"), -lookback)
        for name, lookback in _LOOKBACKS.items()
    }
    windowed = with_sliding_windows(
        fixes,
        ["mmsi"],
        target=SlidingWindow(F.first("fix"), min_horizon, max_horizon),
        **windows,
    )

    def compute_velocity(fix_col: str) -> list[Column]:
        """Return the east and north velocity in m/s between the current fix and `fix_col`; null if implausibly high."""
        seconds = micros_between("ts", f"{fix_col}.ts") / MICROS_PER_SECOND
        east, north = (
            F.try_divide(offset, seconds)
            for offset in offset_m(Point.of(), Point.of(fix_col))
        )
        return [
            F.when(F.hypot(east, north) <= _MAX_METRES_PER_SECOND, component)
            for component in (east, north)
        ]

    heading = F.radians("bearing_deg")
    horizon_s = micros_between("ts", "target.ts") / MICROS_PER_SECOND
    leg_velocity = [
        F.col("speed_kmh") / 3.6 * component
        for component in (F.sin(heading), F.cos(heading))
    ]
    past_velocities = [compute_velocity(name) for name in _LOOKBACKS]
    actual_velocity = compute_velocity("target")

    def build_axis_example(axis: int) -> Column:
        speeds = [
            leg_velocity[axis],
            *(
                F.coalesce(velocity[axis], leg_velocity[axis])
                for velocity in past_velocities
            ),
        ]
        estimates = F.array(*(speed * horizon_s for speed in speeds))
        return F.struct(
            estimates.alias("guesses"),
            (actual_velocity[axis] * horizon_s).alias("label"),
        )

    return windowed.where(
        (F.col("speed_kmh") >= KNOT_KMH) & F.col("target").isNotNull()
    ).select(
        *FIX_COLUMNS,
        "target",
        is_held_out().alias("held_out"),
        actual_velocity[0].isNotNull().alias("is_reachable"),
        *(build_axis_example(index).alias(axis) for index, axis in enumerate(_AXES)),
    )


def _train(examples: DataFrame, model_dir: str) -> LinearRegressionModel | None:
    """Fit by iteratively reweighted least squares, so that outliers such as sharp turns do not bias the model."""
    if examples.isEmpty():
        return None
    train_df = examples.select(F.inline(F.array(*_AXES))).select(
        array_to_vector("guesses").alias("features"), "label"
    )
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=0.01, weightCol="weight"
    )
    model = regression.fit(train_df.withColumn("weight", F.lit(1.0)))
    for _ in range(_REFITS):
        residual = F.greatest(
            F.abs(F.col("label") - F.col("prediction")), F.lit(_TYPICAL_ERROR_M)
        )
        model = regression.fit(
            model.transform(train_df).select(
                "features", "label", (1 / residual).alias("weight")
            )
        )
    model.write().overwrite().save(model_dir)
    return LinearRegressionModel.load(model_dir)
