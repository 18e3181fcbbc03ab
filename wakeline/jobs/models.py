"""Jobs that train models on a table of typed fixes. Each saves its model under `output` and returns predictions."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.history import load_annotated_archive
from wakeline.learning import anomalies, behaviour, forecast, noise, sessions
from wakeline.operators.sessions import summarize_sessions
from wakeline.operators.tracks import to_stored_fixes
from wakeline.rules import CLEANING_RULES, PLAUSIBILITY_RULES
from wakeline.schemas import FIX_LABELS_SCHEMA, VESSEL_LABELS_SCHEMA
from wakeline.sinks.tables import overwrite_table
from wakeline.sources.tables import read_validated_parquet


def learn_noise_filter(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Learn which fixes are false positions. Writes `model`, a held-out `report` and the `scores` of all fixes."""
    fix_labels = read_validated_parquet(spark, labels, FIX_LABELS_SCHEMA)
    scores = noise.learn_noise_filter(
        load_annotated_archive(spark, source), fix_labels, output
    )
    return overwrite_table(scores, f"{output}/scores")


def learn_activity(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Train an activity classifier. Writes `model`, a holdout `report` and the `activities` of all stored fixes."""
    activities = behaviour.learn_activity(
        _load_stored_fixes(spark, source),
        read_validated_parquet(spark, labels, FIX_LABELS_SCHEMA),
        output,
    )
    return overwrite_table(activities, f"{output}/activities")


def learn_vessel_kind(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Train a vessel type classifier. Writes `model`, a holdout `report` and the `kinds` of all vessels."""
    vessel_types = behaviour.learn_vessel_kind(
        _load_stored_fixes(spark, source),
        read_validated_parquet(spark, labels, VESSEL_LABELS_SCHEMA),
        output,
    )
    return overwrite_table(vessel_types, f"{output}/kinds")


def learn_forecast(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Train a model to predict positions minutes ahead. Writes `model` and the `forecasts` for holdout vessels."""
    return overwrite_table(
        forecast.forecast_positions(_load_stored_fixes(spark, source), output),
        f"{output}/forecasts",
    )


def cluster_sessions(
    spark: SparkSession, source: str, output: str, *, clusters: int = 6
) -> DataFrame:
    """Cluster sessions by movement pattern. Writes `centres` with scaling parameters, and the clustered `sessions`."""
    summaries = summarize_sessions(
        load_annotated_archive(spark, source).rows, CLEANING_RULES.gap
    )
    return overwrite_table(
        sessions.cluster_sessions(summaries, output, clusters), f"{output}/sessions"
    )


def rank_unusual_sessions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rank all sessions by anomaly score. Writes each sea area's baseline to `norms` and the result to `ranking`."""
    plausible_fixes = to_stored_fixes(
        load_annotated_archive(spark, source, PLAUSIBILITY_RULES)
    ).rows
    return overwrite_table(
        anomalies.unusual_sessions(plausible_fixes, output), f"{output}/ranking"
    )


def _load_stored_fixes(spark: SparkSession, source: str) -> DataFrame:
    return to_stored_fixes(load_annotated_archive(spark, source)).rows
