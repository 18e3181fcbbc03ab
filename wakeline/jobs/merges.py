"""Jobs that incrementally merge late-arriving and backfilled reports into stored tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import to_micros, shift_timestamp, time_bucket
from wakeline.operators.sessions import (
    aggregate_fix_spans,
    sessionize_spans,
    merge_spans,
    to_session_bounds,
)
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    SESSION_KEYS,
    TRACK_COLUMNS,
    annotate,
    order_by_vessel,
    filter_usable_fixes,
)
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once, materialize_to_parquet
from wakeline.plans.ordered import following, previous
from wakeline.rules import CLEANING_RULES, TrackRules
from wakeline.schemas import POSITION_FIXES
from wakeline.sinks.tables import AppendTable, UpsertTable
from wakeline.sources.tables import read_validated_parquet


def merge_backfill(
    spark: SparkSession,
    archive: str,
    backfill: str,
    output: str,
    *,
    rules: TrackRules = CLEANING_RULES,
) -> UpsertTable:
    """Merge backfilled reports into the cleaned tracks in `output/tracks`, building the table on the first run.

    Reports missing from the archive are first appended to `output/recovered`; `archive` itself is never
    modified. Every pending backfill batch is then merged into the tracks. Each write is atomic, so an
    interrupted run leaves readable tables and the next run completes it.
    """
    archived_fixes = read_validated_parquet(spark, archive, POSITION_FIXES)
    recovered = AppendTable(
        spark, f"{output}/recovered", f"{POSITION_FIXES}, addition int"
    )
    tracks = UpsertTable(spark, f"{output}/tracks", ["seq"])
    columns = (*TRACK_COLUMNS, "from_backfill")

    def read_archive_as_of(batch_id: int) -> DataFrame:
        """Union the archive with backfills through `batch_id`, flagging that batch's fixes as `is_added`."""
        batch_col = F.col("addition")
        fixes = archived_fixes.withColumn("addition", F.lit(0)).unionByName(
            recovered.read().where(batch_col <= batch_id)
        )
        return fixes.withColumns(
            {"from_backfill": batch_col > 0, "is_added": batch_col == batch_id}
        )

    if not tracks.batches():
        initial_tracks = annotate(
            order_by_vessel(filter_usable_fixes(read_archive_as_of(0))), rules
        ).rows
        tracks.merge(0, initial_tracks.where("NOT is_noisy").select(*columns))

    last_batch_id = len(recovered.batches())
    reports = read_validated_parquet(spark, backfill, POSITION_FIXES).distinct()
    new_reports = computed_once(
        reports.join(read_archive_as_of(last_batch_id), "seq", "left_anti")
    )
    if not new_reports.isEmpty():
        recovered.append(
            last_batch_id + 1,
            new_reports.withColumn("addition", F.lit(last_batch_id + 1)),
        )

    for batch_id in sorted(set(recovered.batches()) - set(tracks.batches())):
        reannotated = computed_once(
            _reannotate_affected_fixes(
                filter_usable_fixes(read_archive_as_of(batch_id)), rules
            ).select(*columns, "is_noisy")
        )
        tracks.merge(
            batch_id,
            reannotated.where("NOT is_noisy").select(*columns),
            deletes=reannotated.where("is_noisy"),
        )
    return tracks


def merge_session_load(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap: timedelta = CLEANING_RULES.gap,
) -> UpsertTable:
    """Merge one load of typed fixes, however late, into the session table in `output/sessions`."""
    return upsert_sessions(
        read_validated_parquet(spark, source, POSITION_FIXES), output, gap
    )


def upsert_sessions(
    fixes: DataFrame, output: str, gap: timedelta = CLEANING_RULES.gap
) -> UpsertTable:
    """Extend, merge and insert sessions using only `fixes` and the stored sessions; earlier loads are not read.

    The upsert is idempotent: a load is identified by its row count and `seq` checksum, and skipped if redelivered.
    """
    table = UpsertTable(fixes.sparkSession, f"{output}/sessions", SESSION_KEYS)
    row_count, checksum = fixes.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("seq")))
    ).first()
    fingerprint = f"{row_count}-rows-{checksum}"
    merged_batches = table.batches()
    if fingerprint in merged_batches.values():
        return table

    spans = aggregate_fix_spans(
        filter_usable_fixes(fixes), gap, F.lit(True).alias("is_new")
    )
    replaced_keys = None
    if merged_batches:
        # Materialize the keys so Spark knows their size and can broadcast a small set instead of shuffling the table.
        vessels = materialize_to_parquet(
            filter_usable_fixes(fixes).select("mmsi").distinct()
        )
        existing_sessions = table.read().join(vessels, "mmsi", "left_semi")
        existing_sessions = existing_sessions.select(
            "mmsi",
            F.col("session_start").alias("first_ts"),
            shift_timestamp("session_end", -gap).alias("last_ts"),
            "fixes",
            F.lit(False).alias("is_new"),
        )
        spans = computed_once(
            _filter_updated_sessions(
                spans.drop("bucket").unionByName(existing_sessions), gap
            )
        )
        replaced_keys = spans.where("NOT is_new").select(
            "mmsi", F.col("first_ts").alias("session_start")
        )
    table.merge(
        len(merged_batches),
        to_session_bounds(merge_spans(spans, gap), gap),
        replaced_keys,
        fingerprint,
    )
    return table


def _filter_updated_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Return all spans of the sessions that contain at least one `is_new` span."""
    has_new_span = F.max("is_new").over(Window.partitionBy(*SESSION_KEYS))
    return (
        sessionize_spans(spans, to_micros(gap))
        .withColumn("is_touched", has_new_span)
        .where("is_touched")
    )


def _reannotate_affected_fixes(fixes: DataFrame, rules: TrackRules) -> DataFrame:
    """Recompute annotations for every fix that the added fixes can affect.

    This covers each added fix, the one before and the two after it, and all fixes whose session
    now starts earlier.
    """
    nearby_fixes = computed_once(_select_fixes_near_additions(fixes, rules.gap))
    annotated = annotate(
        order_by_vessel(nearby_fixes, ties=["seq", "is_added"]), rules
    ).scan(
        follows_addition=previous(
            F.coalesce(F.col("is_added") | F.col("prev.is_added"), F.lit(False))
        ),
        precedes_addition=following("is_added"),
    )
    affected_fixes = annotated.rows.where(
        "is_added OR follows_addition OR precedes_addition OR start_has_moved"
    )
    return affected_fixes.withColumn("session_start", F.col("new_start"))


def _select_fixes_near_additions(fixes: DataFrame, gap: timedelta) -> DataFrame:
    """Select the fixes in time buckets that may change, plus the adjacent buckets needed to annotate them.

    Session starts are computed from bucket aggregates, so even an unbounded session is read only near added fixes.
    """

    def any_in_window(flag: str, start: int, end: int) -> Column:
        return F.max(flag).over(
            Window.partitionBy("mmsi")
            .orderBy("first_ts", "last_ts")
            .rowsBetween(start, end)
        )

    old_ts = F.when(~F.col("is_added"), F.col("ts"))
    old_bounds = F.min(old_ts).alias("old_first_ts"), F.max(old_ts).alias("old_last_ts")
    spans = aggregate_fix_spans(
        fixes, gap, F.max("is_added").alias("has_addition"), *old_bounds
    )
    start_has_moved = F.col("old_first_ts").isNotNull() & (
        F.col("session_start") != F.col("old_session_start")
    )
    required_buckets = (
        sessionize_spans(
            sessionize_spans(spans, to_micros(gap)), to_micros(gap), prefix="old_"
        )
        .withColumn("start_has_moved", start_has_moved)
        .withColumn(
            "may_change",
            F.col("start_has_moved") | any_in_window("has_addition", -2, 1),
        )
        .withColumn("is_needed", any_in_window("may_change", -1, 2))
        .where("is_needed")
        .select(
            "mmsi",
            "bucket",
            "start_has_moved",
            F.col("session_start").alias("new_start"),
        )
    )
    bucketed = fixes.select(
        *FIX_COLUMNS,
        "from_backfill",
        "is_added",
        time_bucket("ts", gap).alias("bucket"),
    )
    return salted_join(bucketed, required_buckets, ["mmsi", "bucket"]).drop("bucket")
