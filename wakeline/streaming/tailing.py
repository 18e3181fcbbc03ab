"""Split the bytes appended to log files into lines.

Chunks are decoded as Latin-1, so that one character is one byte, and split after every line terminator. Running totals
over these fragments give line numbers and byte offsets. Only individual lines are assembled, never whole files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import LINE_END, decode_utf8
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import (
    Ordered,
    following,
    forward_fill,
    running_count,
    running_sum,
)
from wakeline.sinks.tables import AppendTable
from wakeline.streaming.arrivals import quarantine_out_of_order
from wakeline.streaming.steps import BatchState

_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_LINE_FRAGMENT_PATTERN = rf"[^\r\n]*+(?:{LINE_END})|[^\r\n]++"


def extract_complete_lines(
    state: BatchState, appends: DataFrame, output_path: str
) -> DataFrame:
    """Return the lines completed by a `FILE_APPENDS_SCHEMA` batch: `file_path`, `line_no`, `end_position` and `line`.

    Appends are deduplicated. Any that arrive after a later append to the same file was processed are quarantined in
    `output_path/out_of_order`. Incomplete lines are buffered, as are lines ending in a CR that an LF may still follow.
    """
    chunks = _enforce_append_order(
        state, appends.select("file_path", "append_no", "chunk"), output_path
    ).distinct()
    null_bigint = F.lit(None).cast("bigint")
    chunks = state.with_recalled(
        "files", chunks.withColumns({"line_no": null_bigint, "position": null_bigint})
    )
    lines = computed_once(_assemble_lines(chunks))

    is_finished = F.col("is_finished")
    progress = lines.select(
        "file_path",
        F.when(~is_finished, F.encode("text", _BYTE_PRESERVING_ENCODING)).alias(
            "chunk"
        ),
        F.when(is_finished, F.col("line_no")).alias("line_no"),
        F.when(is_finished, F.col("end_position")).alias("position"),
    )
    state.remember(
        "files",
        progress.unionByName(chunks.drop("chunk"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("append_no", "chunk", "line_no", "position")
            )
        ),
    )
    line = decode_utf8(
        F.encode(F.rtrim("text", F.lit("\r\n")), _BYTE_PRESERVING_ENCODING)
    )
    return lines.where(is_finished).select(
        "file_path", "line_no", "end_position", line.alias("line")
    )


def get_file_positions(state: BatchState) -> DataFrame | None:
    """Return each file's last `append_no`, its last line's `line_no` and end `position`, and its buffered `chunk`."""
    return state.recall("files")


def _enforce_append_order(
    state: BatchState, chunks: DataFrame, output_path: str
) -> DataFrame:
    """Return the chunks after each file's last processed append.

    A ledger distinguishes duplicates from out-of-order appends. It is read only if the batch has stale chunks.
    """
    keys = ["file_path", "append_no"]
    ledger = AppendTable(chunks.sparkSession, f"{output_path}/ledger")
    state.alongside(lambda: ledger.append(state.number, chunks.select(*keys)))
    positions = get_file_positions(state)
    if positions is None:
        return chunks
    joined = salted_join(
        chunks,
        positions.selectExpr("file_path", "append_no AS last_read"),
        ["file_path"],
        "left",
    )
    is_stale = F.coalesce(F.col("append_no") <= F.col("last_read"), F.lit(False))
    stale_chunks = joined.where(is_stale).drop("last_read")
    if not stale_chunks.isEmpty():
        seen_appends = ledger.read(
            *(batch_id for batch_id in ledger.batches() if batch_id < state.number)
        )
        out_of_order_chunks = computed_once(
            stale_chunks.join(seen_appends, keys, "left_anti")
        )
        if not out_of_order_chunks.isEmpty():
            quarantine_out_of_order(
                state, out_of_order_chunks, output_path, "append_already_passed"
            )
    return joined.where(~is_stale).drop("last_read")


def _assemble_lines(chunks: DataFrame) -> DataFrame:
    """Return one row per complete or partial line. Each file's state row sorts first and seeds the running totals."""
    fragment_array = F.regexp_extract_all(
        F.decode("chunk", _BYTE_PRESERVING_ENCODING), F.lit(_LINE_FRAGMENT_PATTERN), 0
    )
    fragments = computed_once(
        chunks.select("*", F.posexplode_outer(fragment_array).alias("index", "piece"))
        .drop("chunk")
        .where(F.col("piece").isNotNull() | F.col("line_no").isNotNull())
        .fillna({"index": 0, "piece": ""})
    )
    fragment = F.col("piece")
    ends_line = fragment.endswith("\n") | (
        fragment.endswith("\r") & F.coalesce(~F.col("lf_follows"), F.lit(False))
    )
    with_totals = (
        Ordered.of(fragments, ["file_path"], ["append_no", "index"])
        .scan(lf_follows=following(fragment == "\n"))
        .with_columns(ends_line=ends_line)
        .scan(
            lines_before=forward_fill("line_no"),
            bytes_before=forward_fill("position"),
            line_ends=running_count("ends_line"),
            bytes_read=running_sum(F.length(fragment)),
        )
    )
    line_no = (
        F.zeroifnull("lines_before")
        + F.col("line_ends")
        + (~F.col("ends_line")).cast("int")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("bytes_read", "piece")))
    return with_totals.rows.groupBy("file_path", line_no.alias("line_no")).agg(
        F.array_join(sorted_fragments["piece"], "").alias("text"),
        F.max(F.zeroifnull("bytes_before") + F.col("bytes_read")).alias("end_position"),
        F.max("ends_line").alias("is_finished"),
    )
