"""Rolling text file output that buffers lines across micro-batches to avoid small files."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame

from wakeline.sinks.text_files import HourlyFileSink
from wakeline.streaming.steps import BatchState

_OPEN_TEXT_STATE = "open_text"


def roll_lines(
    step: BatchState,
    lines: DataFrame,
    files: HourlyFileSink,
    max_age: timedelta,
    max_idle: timedelta,
) -> None:
    """Buffer lines and flush when the buffer is `max_age` old, has been idle for `max_idle`, or the input ends.

    The conditions are checked on every batch. A retry runs later, so it also flushes whatever the first attempt did.
    """
    now = time.time()
    opened_at, updated_at = step.values.get(_OPEN_TEXT_STATE, (now, now))
    if (
        step.is_final
        or now - opened_at >= max_age.total_seconds()
        or now - updated_at >= max_idle.total_seconds()
    ):
        files.append(step.delivery, step.with_recalled(_OPEN_TEXT_STATE, lines))
        step.forget(_OPEN_TEXT_STATE, before=step.number)
        step.values.pop(_OPEN_TEXT_STATE, None)
    elif not lines.isEmpty():
        step.add(_OPEN_TEXT_STATE, lines, until=step.number)
        step.values[_OPEN_TEXT_STATE] = opened_at, now
