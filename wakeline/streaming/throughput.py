"""Per-feed throughput over sliding windows, with bounded state and no limit on lateness.

A window consists of two five-minute panes. Only the counts of recent panes are kept in state. Older panes are
archived and read back only when a batch contains lines for their time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import bucket_start, time_bucket
from wakeline.operators.lines import parse_lines
from wakeline.plans.lineage import materialize_to_parquet
from wakeline.sinks.tables import AppendTable
from wakeline.streaming.steps import BatchState

WINDOW_KEYS = ("feed", "window_start")

_PANE_DURATION = timedelta(minutes=5)
# Invalid lines are counted under a null `mmsi`.
_PANE_KEYS = ("feed", "pane", "mmsi")


def update_window_counts(
    state: BatchState, lines: DataFrame, archive: AppendTable, retention: timedelta
) -> DataFrame:
    """Return updated line, invalid line and exact distinct vessel counts for each window affected by `lines`."""
    pane = F.col("pane")
    valid_mmsi = F.when(F.col("reason").isNull(), F.col("mmsi"))
    bucketed = parse_lines(lines).withColumns(
        {"pane": time_bucket("received_at", _PANE_DURATION), "mmsi": valid_mmsi}
    )
    batch_counts = materialize_to_parquet(
        bucketed.groupBy(*_PANE_KEYS).agg(F.count("*").alias("lines"))
    )
    min_pane, max_pane = batch_counts.agg(F.min(pane), F.max(pane)).first()
    if min_pane is None:
        return _aggregate_changed_windows(batch_counts, batch_counts)

    all_panes = panes = state.with_recalled("panes", batch_counts)
    archived_before = state.values.get("archived_before")
    cutoff = max_pane - retention // _PANE_DURATION
    if archived_before is not None and min_pane - 1 < archived_before:
        all_panes = panes.unionByName(
            archive.read(
                *(batch_id for batch_id in archive.batches() if batch_id < state.number)
            )
        )
    if (
        archived_before is None
        or cutoff > archived_before
        or min_pane < archived_before
    ):
        state.values["archived_before"] = (
            cutoff if archived_before is None else max(cutoff, archived_before)
        )
        archive.append(
            state.number, panes.where(pane < state.values["archived_before"])
        )
    retained_panes = panes.where(pane >= state.values["archived_before"])
    state.remember(
        "panes", retained_panes.groupBy(*_PANE_KEYS).agg(F.sum("lines").alias("lines"))
    )
    return _aggregate_changed_windows(
        all_panes.where(pane.between(min_pane - 1, max_pane + 1)), batch_counts
    )


def _aggregate_changed_windows(panes: DataFrame, changed_panes: DataFrame) -> DataFrame:
    totals = (
        panes.withColumn("window_start", _explode_window_starts())
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(F.col("mmsi").isNull(), F.col("lines")).otherwise(0)).alias(
                "invalid_lines"
            ),
            F.count_distinct("mmsi").alias("vessels"),
        )
    )
    changed_windows = changed_panes.select(
        "feed", _explode_window_starts().alias("window_start")
    ).distinct()
    return totals.join(changed_windows, list(WINDOW_KEYS), "left_semi")


def _explode_window_starts() -> Column:
    return F.explode(
        F.array(
            *(bucket_start(F.col("pane") - offset, _PANE_DURATION) for offset in (0, 1))
        )
    )
