"""From raw `time,mmsi,latitude,longitude` lines to typed fixes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import text
from wakeline.plans.ordered import SLICE, Ordered, previous

PARSED_COLUMNS = ("ts", "mmsi", "latitude", "longitude")


class InvalidLineError(ValueError):
    """Raised when a job configured to accept only valid lines encounters an invalid one."""


def flag_consecutive_duplicates(
    lines: DataFrame,
    order_by: Sequence[str] = ("seq",),
    largest_feed: int | None = None,
) -> DataFrame:
    """Add `is_repeat`, true if the raw line equals the previous line in its feed. The comparison is null-safe."""
    feeds = Ordered.of(lines, ["feed"], order_by, largest_key=largest_feed).scan(
        _before=previous(F.struct("line"))
    )
    is_repeat = F.col("_before").isNotNull() & F.col("line").eqNullSafe(
        F.col("_before.line")
    )
    return feeds.rows.withColumn("is_repeat", is_repeat).drop("_before", SLICE)


def deduplicate_consecutive_lines(
    lines: DataFrame,
    order_by: Sequence[str] = ("seq",),
    largest_feed: int | None = None,
) -> DataFrame:
    """Drop consecutive duplicate lines within each feed: A A B A becomes A B A."""
    return (
        flag_consecutive_duplicates(lines, order_by, largest_feed)
        .where(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def parse_lines(lines: DataFrame, epoch_unit: str = "auto") -> DataFrame:
    """Parse each `line` into fix columns and `in_milliseconds`. Only invalid rows keep `line` and get a `reason`.

    Fields are split on every comma and trimmed, and those after the fourth are ignored. The time is truncated to
    an integer and interpreted in `epoch_unit`: `seconds`, `milliseconds`, or `auto` to infer it from the length, which
    misreads seconds before September 2001. Coordinates are not range-checked. Supports streaming DataFrames.
    """
    if epoch_unit not in ("auto", "seconds", "milliseconds"):
        raise ValueError(
            f"the epoch unit must be auto, seconds or milliseconds, not {epoch_unit!r}"
        )
    in_seconds = (
        text.is_epoch_seconds(F.col("_epoch"))
        if epoch_unit == "auto"
        else F.lit(epoch_unit == "seconds")
    )
    fields = F.col("_values")
    values = F.struct(
        F.size(fields).alias("_fields"),
        text.parse_finite_number(F.get(fields, 0)).try_cast("bigint").alias("_epoch"),
        text.strip_padding(F.get(fields, 1)).alias("mmsi"),
        text.parse_finite_number(F.get(fields, 2)).alias("latitude"),
        text.parse_finite_number(F.get(fields, 3)).alias("longitude"),
    )
    line = F.col("line")
    ts = text.epoch_to_timestamp(F.col("_epoch"), in_seconds)
    reason = (
        F.when(line.isNull(), "missing")
        .when(
            F.col("_fields") < 4,
            F.when(text.is_blank(line), "blank").otherwise("too_few_fields"),
        )
        .when(ts.isNull(), "bad_time")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "bad_position")
    )
    # Filters are neither pushed down through an outer generator nor inferred from it, so each line is parsed once.
    return (
        lines.withColumn("_values", F.split("line", ",", 5))
        .withColumn("_values", F.array(values))
        .select(*lines.columns, F.inline_outer("_values"))
        .withColumns({"ts": ts, "in_milliseconds": ~in_seconds, "reason": reason})
        .withColumn("line", F.when(F.col("reason").isNotNull(), line))
        .drop("_fields", "_epoch")
    )


def filter_valid_fixes(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed fixes with their source metadata columns."""
    return parsed.where(F.col("reason").isNull()).drop(
        "line", "reason", "in_milliseconds"
    )


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, each with its `reason`."""
    return parsed.where(F.col("reason").isNotNull()).drop(
        *PARSED_COLUMNS, "in_milliseconds"
    )


def require_all_valid(parsed: DataFrame) -> None:
    invalid_row = invalid_lines(parsed).first()
    if invalid_row is not None:
        raise InvalidLineError(f"invalid line: {invalid_row.asDict()}")


def label_lines(lines: DataFrame, label: str = text.TAP_LABEL) -> DataFrame:
    """Add `shown`, the line prefixed with `label`. Null lines are dropped."""
    return lines.where(F.col("line").isNotNull()).withColumn(
        "shown", F.concat(F.lit(label), "line")
    )
