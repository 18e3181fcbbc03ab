"""Parsing and formatting helpers for the text formats that the jobs read and write."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.geo import is_finite

# Downstream consumers depend on these exact strings.
TRACK_PREFIX_TEMPLATE = "AISEvent{time=%s, mmsi='%s', isGapStart=%s, isGapEnd=%s, isPause=%s, isSpeedChange=%s, isTurn=%s"
TRACK_SUFFIX_TEMPLATE = ", (speed: %s, angle: %s)}"
STOP_ALERT = "LongTermStop Event"
TAP_LABEL = "Stream Value: "

LINE_END = r"\r\n|\n|\r"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PADDING = r"[\x00-\x20]"
_NUMBER = rf"\A{_PADDING}*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING}*+\z"

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters from `text`."""
    return F.regexp_replace(text, rf"\A{_PADDING}++|(?<!{_PADDING}){_PADDING}++\z", "")


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{_PADDING}*+\z")


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A cast alone would also accept `NaN`, `1d` and `0x1p3`."""
    value = text.try_cast("double")
    return F.when(is_finite(value) & text.rlike(_NUMBER), value)


def is_epoch_seconds(epoch: Column) -> Column:
    """Check whether an integer epoch is in seconds, i.e. ten characters long including any minus sign."""
    return epoch.between(10**9, 10**10 - 1) | epoch.between(-(10**9) + 1, -(10**8))


def epoch_to_timestamp(epoch: Column, in_seconds: Column) -> Column:
    """Convert an integer epoch in seconds or milliseconds to a timestamp, or null outside the years 1 to 9999."""
    millis = F.try_multiply(epoch, F.when(in_seconds, 1000).otherwise(1))
    return F.timestamp_millis(
        F.when(millis.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), millis)
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format `ts` in UTC as `2021-01-09 07:05:30.25`, trimming trailing zeros but keeping at least one decimal."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def format_template(template: str, *values: Column) -> Column:
    """Replace each `%s` in `template` with a value. Avoids `format_string`, which parses the template per row."""
    literals = template.split("%s")
    parts = [F.lit(literals[0])]
    for value, literal in zip(values, literals[1:], strict=True):
        parts += [value.cast("string"), F.lit(literal)]
    return F.concat(*parts)
