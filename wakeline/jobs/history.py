"""Batch jobs over historical data. Each writes to subdirectories of `output`, which a rerun overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import fleet_stops, sketches
from wakeline.operators.lines import (
    deduplicate_consecutive_lines,
    invalid_lines,
    parse_lines,
    require_all_valid,
    filter_valid_fixes,
)
from wakeline.operators.tracks import (
    TRACK_COLUMNS,
    annotate,
    order_by_vessel,
    drop_noise,
    max_rendered_bytes,
    filter_mappable_fixes,
    render,
    to_stored_fixes,
    filter_usable_fixes,
)
from wakeline.plans.lineage import materialize_to_parquet
from wakeline.plans.ordered import Ordered
from wakeline.rules import ALERTING_RULES, CLEANING_RULES, TrackRules
from wakeline.schemas import FEED_LINES_SCHEMA, POSITION_FIXES
from wakeline.sinks.console import ConsoleSink, print_lines
from wakeline.sinks.tables import overwrite_table
from wakeline.sinks.text_files import MAX_FILE_BYTES, write_lines
from wakeline.sources.line_files import read_line_files
from wakeline.sources.tables import read_validated_parquet

_FILE_ORDER = ("file_path", "line_no")


def clean_history(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rules: TrackRules = CLEANING_RULES,
    fail_on_invalid: bool = False,
    epoch_unit: str = "auto",
) -> DataFrame:
    """Convert a table of raw feed lines to annotated, denoised tracks in `output/tracks`.

    Invalid lines are written to `output/quarantine` with a rejection reason. With `fail_on_invalid`, the job raises
    `InvalidLineError` instead and writes nothing.
    """
    lines = read_validated_parquet(spark, source, FEED_LINES_SCHEMA).drop("received_at")
    cleaned = _clean_fixes(lines, ["seq"], output, rules, fail_on_invalid, epoch_unit)
    return overwrite_table(cleaned.select(*TRACK_COLUMNS), f"{output}/tracks")


def quarantine_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write all unparseable feed lines, including duplicates, to `output/quarantine` with a rejection reason."""
    lines = read_validated_parquet(spark, source, FEED_LINES_SCHEMA)
    return overwrite_table(invalid_lines(parse_lines(lines)), f"{output}/quarantine")


def replay_tracks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rules: TrackRules = CLEANING_RULES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Clean the recorded position files in `source`, export the fixes as lines to `output/text`, and return them."""
    cleaned = _clean_fixes(read_line_files(spark, source), _FILE_ORDER, output, rules)
    cleaned = materialize_to_parquet(
        cleaned.select(*_FILE_ORDER, *(name for name in TRACK_COLUMNS if name != "seq"))
    )
    write_lines(
        render(cleaned).select("rendered"),
        f"{output}/text",
        max_file_bytes,
        max_rendered_bytes(cleaned),
    )
    return cleaned


def replay_stop_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rules: TrackRules = ALERTING_RULES,
    console: ConsoleSink = print_lines,
) -> DataFrame:
    """Detect long-term stops in the recorded files in `source`, write alerts to `output/alerts`, and print them."""
    cleaned = _clean_fixes(read_line_files(spark, source), _FILE_ORDER, output, rules)
    matches = fleet_stops.long_term_stops(
        fleet_stops.build_session_digests(cleaned, _FILE_ORDER)
    ).select(
        "mmsi",
        F.col("pause.ts").alias("pause_ts"),
        "start_mmsi",
        F.col("start.ts").alias("start_ts"),
    )
    alerts = overwrite_table(fleet_stops.with_alert(matches), f"{output}/alerts")
    console(alerts.select("alert"))
    return alerts


def export_tracks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rules: TrackRules = CLEANING_RULES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Clean a table of typed fixes, export them as lines to `output/text`, and return them with those lines."""
    cleaned = drop_noise(load_annotated_archive(spark, source, rules)).rows.select(
        *TRACK_COLUMNS
    )
    cleaned = materialize_to_parquet(
        cleaned.drop("latitude", "longitude", "session_start")
    )
    write_lines(
        render(cleaned).select("rendered"),
        f"{output}/text",
        max_file_bytes,
        max_rendered_bytes(cleaned),
    )
    return render(cleaned).select("seq", "head", "speed_kmh", "bearing_deg", "rendered")


def build_track_store(
    spark: SparkSession, source: str, output: str, *, rules: TrackRules = CLEANING_RULES
) -> DataFrame:
    """Store the cleaned fixes that are on the map in `output/track_store`, one folder per day, sorted by cell.

    Files cover ranges of cells, so a busy day or harbour is written by many tasks and readers can skip files.
    """
    tracks = load_annotated_archive(spark, source, rules)
    sort_keys = ("fix_day", "cell_y", "cell_x")
    stored_fixes = to_stored_fixes(tracks).rows.select(*TRACK_COLUMNS, *sort_keys)
    partitioned = stored_fixes.repartitionByRange(
        *sort_keys, "seq"
    ).sortWithinPartitions(*sort_keys)
    return overwrite_table(
        partitioned, f"{output}/track_store", partition_by=["fix_day"]
    )


def sketch_vessel_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a sketch per sea area and day to `output/sketches`, and estimate distinct vessels at every grain."""
    fixes = filter_mappable_fixes(read_validated_parquet(spark, source, POSITION_FIXES))
    return sketches.estimate_distinct_vessels(
        overwrite_table(sketches.build_vessel_sketches(fixes), f"{output}/sketches")
    )


def load_annotated_archive(
    spark: SparkSession, source: str, rules: TrackRules = CLEANING_RULES
) -> Ordered:
    """Read a table of typed fixes and return the annotated tracks."""
    return annotate(
        order_by_vessel(
            filter_usable_fixes(read_validated_parquet(spark, source, POSITION_FIXES))
        ),
        rules,
    )


def _clean_fixes(
    lines: DataFrame,
    order_by: Sequence[str],
    output: str,
    rules: TrackRules,
    fail_on_invalid: bool = False,
    epoch_unit: str = "auto",
) -> DataFrame:
    """Drop consecutive duplicates, parse, quarantine, annotate and denoise. `order_by` orders each feed's lines."""
    parsed = materialize_to_parquet(
        parse_lines(deduplicate_consecutive_lines(lines, order_by), epoch_unit)
    )
    if fail_on_invalid:
        require_all_valid(parsed)
    overwrite_table(invalid_lines(parsed), f"{output}/quarantine")
    return drop_noise(
        annotate(order_by_vessel(filter_valid_fixes(parsed), order_by), rules)
    ).rows
