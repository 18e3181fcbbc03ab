"""Data quality audits: duplicates, data loss, feed outages, shared vessel ids, and fixes rejected as noise."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    buckets_between,
    to_micros,
    micros_between,
    millis_between,
    seconds_between,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from wakeline.functions.geo import Point, is_valid_position
from wakeline.operators.lines import (
    flag_consecutive_duplicates,
    parse_lines,
    filter_valid_fixes,
)
from wakeline.operators.sessions import aggregate_fix_spans, merge_spans
from wakeline.operators.tracks import annotate, order_by_vessel, exceeds
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, previous
from wakeline.rules import CLEANING_RULES, KNOT_KMH, TrackRules

REPORT_KEYS = ("mmsi", "ts", "latitude", "longitude")


def deduplicate_reports(fixes: DataFrame) -> DataFrame:
    """Return the first copy of each distinct report, with its copy count, feed count and arrival time spread."""
    feed_stats = fixes.groupBy(*REPORT_KEYS, "feed").agg(
        F.min("seq").alias("seq"),
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return (
        feed_stats.groupBy(*REPORT_KEYS)
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("feed", "seq").alias("feed"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("feeds"),
            millis_between(F.min("first_at"), F.max("last_at")).alias("spread_ms"),
        )
        .select("seq", "feed", *REPORT_KEYS, "copies", "feeds", "spread_ms")
    )


def summarize_feed_quality(
    lines: DataFrame, rules: TrackRules = CLEANING_RULES
) -> DataFrame:
    """Count raw lines by track cleaning outcome, per feed and UTC arrival date."""
    parsed = computed_once(parse_lines(flag_consecutive_duplicates(lines)).drop("line"))
    is_fix = ~F.col("is_repeat") & F.col("reason").isNull()
    group_columns = ["feed", utc_date("received_at").alias("arrival_day")]
    rejected_lines = parsed.where(~is_fix).select(
        *group_columns,
        F.when(F.col("is_repeat"), "repeats").otherwise("invalid").alias("fate"),
    )
    classified_fixes = annotate(
        order_by_vessel(parsed.where(is_fix)), rules
    ).rows.select(
        *group_columns,
        F.when(F.col("is_noisy"), "noisy").otherwise("kept").alias("fate"),
        "in_milliseconds",
        (~is_valid_position(Point.of())).alias("out_of_range"),
    )
    return (
        classified_fixes.unionByName(rejected_lines, allowMissingColumns=True)
        .groupBy("feed", "arrival_day")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in ("repeats", "invalid", "noisy", "kept")
            ),
            F.count_if("in_milliseconds").alias("in_milliseconds"),
            F.count_if("out_of_range").alias("out_of_range"),
        )
    )


def feed_outages(
    reports: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=2),
    min_vessels: int = 2,
) -> DataFrame:
    """Find feed gaps longer than `gap_threshold` where at least `min_vessels` reported both just before and after.

    Arrivals are pre-aggregated to the first and last per `gap_threshold`-wide bucket, since no outage fits inside one.
    """
    bucket = time_bucket("received_at", gap_threshold).alias("bucket")
    vessel_activity = computed_once(
        reports.groupBy("feed", bucket, "mmsi").agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    down_at, up_at = F.col("down_at"), F.col("up_at")
    margin_start = shift_timestamp(down_at, -gap_threshold)
    margin_end = shift_timestamp(up_at, gap_threshold)
    margin_buckets = F.concat(
        buckets_between(margin_start, down_at, gap_threshold),
        buckets_between(up_at, margin_end, gap_threshold),
    )
    gaps = (
        vessel_activity.groupBy("feed", "bucket")
        .agg(F.min("first_at").alias("up_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "down_at",
            F.lag("last_at").over(Window.partitionBy("feed").orderBy("bucket")),
        )
        .where(micros_between(down_at, up_at) > to_micros(gap_threshold))
        .select("feed", down_at, up_at, F.explode(margin_buckets).alias("bucket"))
    )
    spans_gap = F.max(F.col("last_at").between(margin_start, down_at)) & F.max(
        F.col("first_at").between(up_at, margin_end)
    )
    return (
        salted_join(
            vessel_activity.where(F.col("mmsi").isNotNull()), gaps, ["feed", "bucket"]
        )
        .groupBy("feed", down_at, up_at, "mmsi")
        .agg(spans_gap.alias("spans_it"))
        .where("spans_it")
        .groupBy(
            "feed", down_at, up_at, seconds_between(down_at, up_at).alias("silence_s")
        )
        .agg(F.count("*").alias("vessels"))
        .where(F.col("vessels") >= min_vessels)
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive captured records in each topic partition."""
    captured = records.select("topic", "partition_no", "record_offset", "record_time")
    partitions = Ordered.of(
        captured.distinct(), ["topic", "partition_no"], ["record_offset"], like=captured
    )
    offset = F.col("record_offset")
    prev_offset = F.col("below.record_offset")
    return (
        partitions.scan(below=previous(F.struct("record_offset", "record_time")))
        .rows.where(offset > prev_offset + 1)
        .select(
            "topic",
            "partition_no",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            F.col("below.record_time").alias("time_before"),
            F.col("record_time").alias("time_after"),
        )
    )


def audit_session_losses(
    sent_lines: DataFrame,
    received_lines: DataFrame,
    gap: timedelta = CLEANING_RULES.gap,
) -> DataFrame:
    """Reconcile sent and received reports, counting how many arrived or were lost in each sent session."""
    # Most lines appear in both inputs. Matching them first halves the parsing and repartitions a huge file's lines.
    lines = (
        sent_lines.select("line", F.lit(True).alias("is_sent"))
        .union(received_lines.select("line", F.lit(False)))
        .groupBy("line")
        .agg(F.max("is_sent").alias("was_sent"), F.min("is_sent").alias("is_lost"))
    )
    reports = (
        filter_valid_fixes(parse_lines(lines))
        .groupBy(*REPORT_KEYS)
        .agg(F.max("was_sent").alias("was_sent"), F.min("is_lost").alias("is_lost"))
        .where("was_sent")
    )
    lost_ts = F.when(F.col("is_lost"), F.col("ts"))
    spans = aggregate_fix_spans(
        reports,
        gap,
        F.count(lost_ts).alias("lost"),
        F.min(lost_ts).alias("first_lost_ts"),
    )
    sessions = merge_spans(
        spans,
        gap,
        F.sum("lost").alias("lost"),
        F.min("first_lost_ts").alias("first_lost_ts"),
    )
    return sessions.select(
        "mmsi",
        F.col("first_ts").alias("session_start"),
        "last_ts",
        F.col("fixes").alias("sent"),
        (F.col("fixes") - F.col("lost")).alias("arrived"),
        "lost",
        "first_lost_ts",
    )


def detect_shared_identities(
    annotated: DataFrame,
    min_jump_m: float = 5000.0,
    min_jumps: int = 3,
    rules: TrackRules = CLEANING_RULES,
) -> DataFrame:
    """Find vessel ids with repeated long-distance position jumps at impossible speeds."""
    is_jump = (F.col("distance_m") > min_jump_m) & exceeds(
        F.col("speed_kmh"), rules.noise_kmh
    )
    daily_stats = (
        annotated.where(
            ~F.col("is_gap_end")
            & is_valid_position(Point.of())
            & is_valid_position(Point.of("prev"))
        )
        .groupBy("mmsi", utc_date("ts"))
        .agg(
            F.count("*").alias("legs"),
            F.count_if(is_jump).alias("jumps"),
            F.max(F.when(is_jump, F.col("distance_m"))).alias("longest_jump_m"),
        )
    )
    return (
        daily_stats.groupBy("mmsi")
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("jumps").alias("jumps"),
            (F.sum("jumps") / F.sum("legs")).alias("jump_share"),
            F.count("longest_jump_m").alias("jump_days"),
            F.max("longest_jump_m").alias("longest_jump_m"),
        )
        .where(F.col("jumps") >= min_jumps)
    )


def get_unanimous_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one row for each `key` that has exactly one distinct non-null `label` value."""
    return (
        labels.groupBy(key)
        .agg(F.min(label).alias(label), F.max(label).alias("highest"))
        .where(F.col(label) == F.col("highest"))
        .drop("highest")
    )


def sweep_noise_thresholds(
    annotated: DataFrame,
    labels: DataFrame,
    max_knots: Sequence[int] = (20, 30, 40, 60),
    max_turns_deg: Sequence[int] = (45, 60, 120, 360),
) -> DataFrame:
    """Count the fixes flagged by each pair of speed and turn thresholds, and evaluate them against the labels.

    Fixes are pre-aggregated by the highest threshold of each kind that they exceed, which leaves a few dozen rows.
    """

    def get_highest_exceeded(
        value: Column, thresholds: Sequence[int], unit_factor: float
    ) -> Column:
        return F.greatest(
            F.lit(-1),
            *(
                F.when(exceeds(value, threshold * unit_factor), threshold)
                for threshold in thresholds
            ),
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    binned_fixes = annotated.select(
        "seq",
        get_highest_exceeded(F.col("speed_kmh"), max_knots, KNOT_KMH).alias(
            "over_knots"
        ),
        get_highest_exceeded(F.abs("bearing_delta_deg"), max_turns_deg, 1.0).alias(
            "over_deg"
        ),
    )
    bin_counts = (
        binned_fixes.join(
            get_unanimous_labels(labels, "seq", "is_false_position"), "seq", "left"
        )
        .groupBy("over_knots", "over_deg", "is_false_position")
        .count()
    )
    # A zero-count row keeps every threshold pair in the report even when there are no fixes.
    zero_count_row = annotated.sparkSession.range(1).toDF("count")
    is_flagged = (F.col("over_knots") >= F.col("max_knots")) | (
        F.col("over_deg") >= F.col("max_turn_deg")
    )
    is_false_position = F.col("is_false_position")
    return (
        bin_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("max_knots", F.explode(F.lit(list(max_knots))))
        .withColumn("max_turn_deg", F.explode(F.lit(list(max_turns_deg))))
        .groupBy("max_knots", "max_turn_deg")
        .agg(
            sum_counts_if(is_flagged).alias("flagged"),
            sum_counts_if(is_flagged & is_false_position).alias("caught"),
            sum_counts_if(is_flagged & ~is_false_position).alias("wrongly_flagged"),
            sum_counts_if(~is_flagged & is_false_position).alias("missed"),
        )
    )
