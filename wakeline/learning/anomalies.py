"""Unsupervised anomaly detection for sessions, relative to other vessels in the same sea areas."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wakeline.functions.geo import grid_cell_index
from wakeline.operators.tracks import SESSION_KEYS
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, running_count
from wakeline.rules import KNOT_KMH
from wakeline.sinks.tables import overwrite_table

# Areas of about 14 km are small enough to separate a shipping lane from the harbour at its end.
_AREAS_PER_DEGREE = 8
_AREA_KEYS = ["area_y", "area_x"]
# Features compared with an area's baseline, and the standard deviation floor for each.
_MIN_STDDEV = {"speed": 3.0, "stops": 0.1, "silence": 0.5}
# Weight, in vessels, of the global prior used to smooth each area's baseline.
_PRIOR_VESSELS = 3
# A visit with this many fixes gets half weight in the squared score, since small-sample averages are noisy.
_DOUBTFUL_FIXES = 5


def unusual_sessions(fixes: DataFrame, output: str) -> DataFrame:
    """Rank sessions by their deviation from the baselines of the sea areas they visit.

    Three features are compared: speed under way, the fraction of pauses, and the longest reporting gap. Each is
    scored by its largest weighted z-score across the session's visits; `score` combines them and `main_reason`
    names the largest. Vessels are weighted equally in an area's baseline and scored leave-one-out, so repeated
    anomalous behaviour cannot mask itself. The baselines' moment sums are saved in `output/norms`. `fixes` should
    retain all physically plausible speeds.
    """
    area_columns = (
        grid_cell_index(F.col(name), _AREAS_PER_DEGREE).alias(key)
        for name, key in zip(("latitude", "longitude"), _AREA_KEYS)
    )
    visits = computed_once(
        fixes.groupBy(*SESSION_KEYS, *area_columns).agg(
            F.count("*").alias("fixes"),
            F.avg(F.when(F.col("speed_kmh") >= KNOT_KMH, F.col("speed_kmh"))).alias(
                "speed"
            ),
            F.avg(F.when(~F.col("is_gap_end"), F.col("is_pause").cast("int"))).alias(
                "stops"
            ),
            F.log1p(F.max("interval_s")).alias("silence"),
        )
    )
    # Raw moments of order 0, 1 and 2 for each feature, computed per vessel and summed per area.
    moments = {
        f"{name}_{n}": F.pow(name, float(n)) for name in _MIN_STDDEV for n in range(3)
    }
    vessel_moments = computed_once(
        visits.groupBy("mmsi", *_AREA_KEYS).agg(
            *(F.avg(expr).alias(name) for name, expr in moments.items())
        )
    )
    area_sums = overwrite_table(
        vessel_moments.groupBy(*_AREA_KEYS).agg(
            *(F.sum(name).alias(name) for name in moments)
        ),
        f"{output}/norms",
    )
    global_sums = area_sums.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in moments)
    ).first()

    leave_one_out_sums = salted_join(
        vessel_moments,
        area_sums.select(*_AREA_KEYS, F.struct(*moments).alias("all")),
        _AREA_KEYS,
    ).select(
        "mmsi",
        *_AREA_KEYS,
        *((F.col(f"all.{name}") - F.col(name)).alias(name) for name in moments),
    )
    visit_weight = F.sqrt(F.col("fixes") / (F.col("fixes") + _DOUBTFUL_FIXES))
    scores = {
        f"{name}_score": F.zeroifnull(
            F.max(visit_weight * _anomaly_score(name, global_sums))
        )
        for name in _MIN_STDDEV
    }
    reasons = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in _MIN_STDDEV
    ]
    scored = computed_once(
        visits.join(leave_one_out_sums, ["mmsi", *_AREA_KEYS])
        .groupBy(*SESSION_KEYS)
        .agg(
            F.sum("fixes").alias("fixes"),
            *(score.alias(name) for name, score in scores.items()),
        )
        .withColumns(
            {
                "score": F.sqrt(sum(F.col(name) ** 2 for name in scores)),
                "main_reason": F.greatest(*reasons)["name"],
            }
        )
    )
    ranked = Ordered.of(scored, [], ["score", *SESSION_KEYS]).scan(
        rank=running_count(backward=True)
    )
    return ranked.rows.select("rank", *scored.columns)


def _anomaly_score(feature: str, global_sums: Row) -> Column:
    def estimate_moment(order: int) -> Column:
        prior = global_sums[f"{feature}_{order}"] / max(global_sums[f"{feature}_0"], 1)
        return (F.col(f"{feature}_{order}") + prior * _PRIOR_VESSELS) / (
            F.col(f"{feature}_0") + _PRIOR_VESSELS
        )

    variance = F.greatest(
        estimate_moment(2) - estimate_moment(1) ** 2, F.lit(_MIN_STDDEV[feature] ** 2)
    )
    return F.abs(F.col(feature) - estimate_moment(1)) / F.sqrt(variance)
