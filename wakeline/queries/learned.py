"""Queries that train models and infer structure from tracks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import models
from wakeline.operators import identities, lanes, tracks
from wakeline.queries import inputs
from wakeline.rules import CORRECTED_RULES
from wakeline.sources.tables import read_table, table_path


def learned_noise_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fix scored for being a false position, by a model learned from the labelled verdicts."""
    fixes_path = table_path(data_dir, "position_fixes")
    labels_path = table_path(data_dir, "fix_labels")
    return models.learn_noise_filter(
        spark, fixes_path, labels_path, inputs.create_scratch_path(spark)
    )


def learned_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vessel's activity at each stored fix."""
    fixes_path = table_path(data_dir, "position_fixes")
    labels_path = table_path(data_dir, "fix_labels")
    return models.learn_activity(
        spark, fixes_path, labels_path, inputs.create_scratch_path(spark)
    )


def learned_vessel_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's type from its movement."""
    fixes_path = table_path(data_dir, "position_fixes")
    labels_path = table_path(data_dir, "vessel_labels")
    return models.learn_vessel_kind(
        spark, fixes_path, labels_path, inputs.create_scratch_path(spark)
    )


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual positions five to ten minutes ahead for the held-out vessels."""
    return models.learn_forecast(
        spark, table_path(data_dir, "position_fixes"), inputs.create_scratch_path(spark)
    )


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into six clusters by movement pattern."""
    return models.cluster_sessions(
        spark, table_path(data_dir, "position_fixes"), inputs.create_scratch_path(spark)
    )


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by how anomalous their speeds, stops and signal gaps are for their area."""
    return models.rank_unusual_sessions(
        spark, table_path(data_dir, "position_fixes"), inputs.create_scratch_path(spark)
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a directed graph of shipping lanes: waypoints with direction and width, and the edges between them."""
    return lanes.build_shipping_lanes(
        inputs.load_stored_tracks(spark, data_dir, CORRECTED_RULES)
    )


def split_shared_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fix with valid coordinates to a track that is physically plausible for a single vessel."""
    return identities.split_shared_identities(
        tracks.filter_mappable_fixes(read_table(spark, data_dir, "position_fixes"))
    )
