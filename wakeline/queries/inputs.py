"""Input loaders and scratch path helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import tracks
from wakeline.plans.lineage import create_scratch_folder
from wakeline.plans.ordered import Ordered
from wakeline.rules import CLEANING_RULES, TrackRules
from wakeline.sources.line_files import restore_files
from wakeline.sources.tables import read_table


def usable_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.filter_usable_fixes(read_table(spark, data_dir, "position_fixes"))


def load_annotated_tracks(
    spark: SparkSession, data_dir: str, rules: TrackRules = CLEANING_RULES
) -> Ordered:
    return tracks.annotate(tracks.order_by_vessel(usable_fixes(spark, data_dir)), rules)


def clean_tracks(
    spark: SparkSession, data_dir: str, rules: TrackRules = CLEANING_RULES
) -> Ordered:
    return tracks.drop_noise(load_annotated_tracks(spark, data_dir, rules))


def load_stored_tracks(
    spark: SparkSession, data_dir: str, rules: TrackRules = CLEANING_RULES
) -> Ordered:
    return tracks.to_stored_fixes(load_annotated_tracks(spark, data_dir, rules))


def materialize_recorded_files(spark: SparkSession, data_dir: str) -> str:
    """Write the rows of `landed_files` as files in a scratch folder and return its path."""
    scratch_path = create_scratch_path(spark)
    restore_files(read_table(spark, data_dir, "landed_files"), scratch_path)
    return scratch_path


def create_scratch_path(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "query").path
