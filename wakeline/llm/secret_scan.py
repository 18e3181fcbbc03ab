"""Detect and redact credentials in text.

Matches of three regex patterns are reported directly. Any other string that looks like base64 or hex is a candidate:
it is decoded, and reported only if it parses as a private key or a signed token. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.arrays import split_batches_by_bytes, regex_match_mask
from wakeline.llm.corpus import DOC_KEY, select_texts
from wakeline.llm.key_formats import from_base64, is_signed_token, private_key_kind
from wakeline.llm.spans import SPANS_ARROW_TYPE, SPANS_SQL_TYPE, Span, replace_spans

# Reported without decoding: assignments to secret-like names, cloud access key ids, and long hex strings.
PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_MIN_ASSIGNED_CHARS = 6

# Separators between the lines of a wrapped value: whitespace, escaped or HTML line breaks, comment and email
# quote markers, or the quotes, commas and plus signs that join string literals in source code.
_LINE_BREAK = re.compile(r"""[\s"',#*>]+|\\[rnt]|<br ?/?>|(?:\+|//)(?=[\s"'])""")
# The dashes around BEGIN and END in a PEM file. They are valid URL-safe base64, but are not part of the key.
_PEM_DELIMITER = "-----"

# Patterns for candidates that require validation.
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_BASE64_START = re.compile(r"(?<!\\)[A-Za-z0-9+/_-]{40,}")
_HEX = re.compile(r"[0-9A-Fa-f]{64,}|[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){31,}")
_TOKEN = re.compile(r"(?<![\w-])(?=([\w-]{16,}\.[\w-]+\.[\w-]{40,}))", re.ASCII)
_ANY_CANDIDATE = "|".join(
    [
        *(pattern.pattern for pattern in PATTERNS.values()),
        r"[A-Za-z0-9+/_-]{40}",
        r"(?::[0-9A-Fa-f]{2}){31}",
    ]
)


def scan_secrets(docs: DataFrame, max_layers: int = 3) -> DataFrame:
    """Return the secret `spans`, ordered by start, and the `redacted` text for each document.

    A span's kind is a key of `PATTERNS`, `signed_token`, or a private key format: `rsa_key`, `dsa_key`, `ec_key`,
    `wrapped_key` and `encrypted_key` (PKCS #8), or `openssh_key`. Spans of different kinds may overlap.
    Up to `max_layers` nested encodings are decoded, so a key file that was re-encoded for a manifest is detected.
    Keys are also detected if their lines were joined by a web page, quoted, commented out, or split into string
    literals. Null or empty texts have no spans. See `wakeline.llm` for how other edge cases are handled.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            is_candidate = regex_match_mask(batch["text"], _ANY_CANDIDATE)
            spans, redacted = [[]] * batch.num_rows, []
            for row in np.flatnonzero(is_candidate):
                text = batch["text"][row].as_py()
                spans[row] = sorted(
                    [
                        *_find_pattern_secrets(text),
                        *_find_validated_secrets(text, max_layers),
                    ],
                    key=lambda span: span.start,
                )
                redacted.append(replace_spans(text, spans[row], lambda _: "[SECRET]"))
            output_texts = pc.replace_with_mask(
                batch["text"], is_candidate, pa.array(redacted, batch["text"].type)
            )
            columns = [
                *batch.select(DOC_KEY).columns,
                pa.array(spans, SPANS_ARROW_TYPE),
                output_texts,
            ]
            yield pa.record_batch(columns, names=[*DOC_KEY, "spans", "redacted"])

    return select_texts(docs).mapInArrow(
        scan_batches,
        f"doc_id long, text_hash long, spans {SPANS_SQL_TYPE}, redacted string",
    )


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_CHARS:
                yield Span(kind, *match.span())


def _find_validated_secrets(text: str, max_layers: int) -> Iterator[Span]:
    for match in _TOKEN.finditer(text):
        if is_signed_token(match[1]):
            yield Span("signed_token", *match.span(1))
    for start, end, decoded in _decode_candidates(text):
        kind = private_key_kind(decoded)
        if kind is None and max_layers > 1 and decoded.isascii():
            kind = next(
                (
                    span.kind
                    for span in _find_validated_secrets(
                        decoded.decode(), max_layers - 1
                    )
                ),
                None,
            )
        if kind:
            yield Span(kind, start, end)


def _decode_candidates(text: str) -> Iterator[tuple[int, int, bytes]]:
    for match in _HEX.finditer(text):
        encoded = match[0].replace(":", "")
        if len(encoded) % 2 == 0:
            yield *match.span(), bytes.fromhex(encoded)
    for lines in _find_wrapped_values(
        text.replace(_PEM_DELIMITER, "." * len(_PEM_DELIMITER))
    ):
        encoded = "".join(line[0] for line in lines)
        is_wrapped_hex = (
            len(lines) > 1 and len(encoded) % 2 == 0 and _HEX.fullmatch(encoded)
        )
        yield lines[0].start(), lines[-1].end(), (
            bytes.fromhex(encoded) if is_wrapped_hex else from_base64(encoded)
        )


def _find_wrapped_values(text: str) -> Iterator[list[re.Match]]:
    """Yield line groups that may encode one value: equal-width lines, with an optional shorter or padded last line."""
    pos = 0
    while start_match := _BASE64_START.search(text, pos):
        lines = [_BASE64_LINE.match(text, start_match.start())]
        width = len(lines[0][0])
        while (next_line := _match_next_line(text, lines[-1])) and len(
            next_line[0]
        ) == width:
            lines.append(next_line)
        yield lines
        # A shorter line may end this value, but could also be an ordinary word or the start of another value.
        if next_line and len(next_line[0]) < width:
            yield [*lines, next_line]
        # Equal-width lines may also be separate values.
        if len(lines) > 1:
            yield from ([line] for line in lines)
        pos = lines[-1].end()


def _match_next_line(text: str, line: re.Match) -> re.Match | None:
    if line[0].endswith("="):
        return None
    pos = line.end()
    while separator := _LINE_BREAK.match(text, pos):
        pos = separator.end()
    return _BASE64_LINE.match(text, pos)
