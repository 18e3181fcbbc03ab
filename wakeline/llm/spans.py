"""Labelled text spans. Offsets are in code points, and `end` is exclusive."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa

SPANS_SQL_TYPE = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def replace_spans(
    text: str, spans: Iterable[Span], replacement: Callable[[Span], str]
) -> str:
    """Return `text` with every span replaced.

    Overlapping spans are merged and use the replacement of the earliest span, with ties going to the longest.
    """
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= pos:
            parts += [text[pos : span.start], replacement(span)]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
