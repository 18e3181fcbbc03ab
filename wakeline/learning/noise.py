"""A learned filter for false positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_SECOND, micros_between
from wakeline.functions.geo import Point, distance_m, is_valid_position
from wakeline.learning.classifier import (
    Classifier,
    feature_array,
    held_out_report,
    is_held_out,
)
from wakeline.operators.audits import get_unanimous_labels
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, following, previous
from wakeline.sinks.tables import overwrite_table

_LABEL_COLUMN = "is_false_position"
# The (start, end) pairs measured around each fix. They cover two neighbours on each side; "past" skips the fix itself.
_NEIGHBOUR_PAIRS = {
    "in": ("before", "here"),
    "out": ("here", "after"),
    "far_in": ("earlier.before", "here"),
    "far_out": ("here", "later.after"),
    "past": ("before", "after"),
    "lead_in": ("earlier.before", "before"),
    "lead_out": ("after", "later.after"),
}


def learn_noise_filter(
    annotated_fixes: Ordered, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Give every fix a `score` from 0 to 1 for being a false position.

    Saves the model in `output/model`, and compares it with the fixed noise rule in `output/report`.
    """
    examples = computed_once(
        _build_features(annotated_fixes).join(
            get_unanimous_labels(labels, "seq", _LABEL_COLUMN), "seq", "left"
        )
    )
    model = Classifier.train(
        examples, _LABEL_COLUMN, f"{output_dir}/model", trees=12, depth=7
    )
    score = (
        F.lit(0.0)
        if model.forest is None
        else F.col("chances")[model.classes.index(True)]
    )
    scored = model.predict(examples).withColumns(
        {"score": score, "predicted_false": score >= 0.5}
    )
    report = held_out_report(
        scored,
        _LABEL_COLUMN,
        learned=F.col("predicted_false"),
        fixed_rule=F.col("is_noisy"),
    )
    overwrite_table(report, f"{output_dir}/report")
    return scored.select("seq", "mmsi", "held_out", "score", "predicted_false")


def _build_features(annotated_fixes: Ordered) -> DataFrame:
    """A false position is hard to reach from both sides, while its neighbours agree with each other."""
    with_neighbours = (
        annotated_fixes.with_columns(here=F.struct("ts", "latitude", "longitude"))
        .scan(before=previous("here"), after=following("here"))
        .scan(earlier=previous(F.struct("before")), later=following(F.struct("after")))
    )
    distances = {
        f"{pair}_m": distance_m(Point.of(start), Point.of(end))
        for pair, (start, end) in _NEIGHBOUR_PAIRS.items()
    }

    def elapsed_s(pair: str) -> Column:
        start, end = _NEIGHBOUR_PAIRS[pair]
        return micros_between(f"{start}.ts", f"{end}.ts") / MICROS_PER_SECOND

    def speed_mps(pair: str) -> Column:
        return F.col(f"{pair}_m") / (elapsed_s(pair) + 1)

    detour = F.abs(F.col("in_m") + F.col("out_m") - F.col("past_m"))
    max_speed_in = F.greatest(speed_mps("in"), speed_mps("far_in"))
    max_speed_out = F.greatest(speed_mps("out"), speed_mps("far_out"))
    features = {
        **{pair: speed_mps(pair) for pair in _NEIGHBOUR_PAIRS},
        "easier_side": F.least(speed_mps("in"), speed_mps("out")),
        "easier_side_beyond_copies": F.least(max_speed_in, max_speed_out),
        "easier_far_side": F.least(speed_mps("far_in"), speed_mps("far_out")),
        "nearer_side_m": F.least("in_m", "out_m"),
        "nearer_side_s": F.least(elapsed_s("in"), elapsed_s("out")),
        "detour_m": detour,
        "detour_share": detour / (F.col("past_m") + 10),
        "is_placeholder": ~is_valid_position(Point.of())
        | ((F.col("latitude") == 0) & (F.col("longitude") == 0)),
    }
    return with_neighbours.rows.withColumns(distances).select(
        "seq",
        "mmsi",
        "is_noisy",
        is_held_out().alias("held_out"),
        feature_array(features).alias("features"),
    )
