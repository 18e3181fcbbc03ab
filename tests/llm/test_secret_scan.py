"""Tests for secret detection and false positives. All keys, tokens and passwords are random or fixed dummy bytes."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_tuples
from tests.llm.corpora import make_documents_df, normalize_rows, make_edge_case_rows
from wakeline.llm.key_formats import private_key_kind
from wakeline.llm.secret_scan import PATTERNS, scan_secrets

RANDOM_BYTES = random.Random(4).randbytes


def encode_der(tag, *parts):
    value = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(value)])
            if len(value) < 128
            else b"\x82" + len(value).to_bytes(2, "big")
        )
        + value
    )


def encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def encode_wrapped_base64(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, RANDOM_BYTES(64)) for _ in range(8))
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, RANDOM_BYTES(64)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES(32)),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES(8))),
    ),
    "wrapped_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, RANDOM_BYTES(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES(96)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(RANDOM_BYTES(51), RANDOM_BYTES(136)),
}


@pytest.mark.parametrize("kind", KEYS)
def test_key_detection_requires_consistent_lengths(kind):
    assert private_key_kind(KEYS[kind]) == kind
    assert (
        private_key_kind(KEYS[kind][:-1])
        is private_key_kind(KEYS[kind] + b"\0")
        is None
    )


def test_rejects_public_keys_and_invalid_nested_lengths():
    assert (
        private_key_kind(encode_der(0x30, ED25519, encode_der(3, RANDOM_BYTES(33))))
        is None
    )
    assert (
        private_key_kind(
            encode_der(
                0x30,
                encode_der(2, b"\1"),
                encode_der(4, RANDOM_BYTES(32)),
                encode_der(0xA0, b"\6\11short"),
            )
        )
        is None
    )


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=4))
def test_corrupt_keys_do_not_raise(key, offset, corrupt_bytes):
    assert private_key_kind(key[:offset] + corrupt_bytes + key[offset + 2 :]) in (
        None,
        *KEYS,
    )


def test_decodes_and_validates_candidates_before_reporting(spark):
    pem_text = f"-----BEGIN KEY-----\n{encode_wrapped_base64(KEYS['ec_key'])}\n-----END KEY-----\n"
    cases = [
        (
            kind,
            "-----BEGIN KEY-----\n",
            encode_wrapped_base64(key),
            "\n-----END KEY-----",
        )
        for kind, key in KEYS.items()
    ]
    cases += [
        (
            "rsa_key",
            '{"key": "-----BEGIN KEY-----\\n',
            encode_wrapped_base64(KEYS["rsa_key"], "\\n"),
            '\\n-----END KEY-----"}',
        ),
        ("wrapped_key", "\U0001f6a2 ", KEYS["wrapped_key"].hex().upper(), "."),
        ("ec_key", "dump ", KEYS["ec_key"].hex(":"), ""),
        (
            "ec_key",
            "tls.key: ",
            base64.b64encode(pem_text.encode()).decode(),
            "\nnext: 1",
        ),
        ("signed_token", "Bearer ", make_jwt({"alg": "HS256"}, 32), ". More"),
        ("signed_token", "", make_jwt({"typ": "JWT", "alg": "RS256"}, 256), ""),
        (None, "", make_jwt({"alg": "HS256"}, 40), ""),
        (None, "", make_jwt({"alg": ["none"]}, 32), ""),
        (None, "", encode_wrapped_base64(RANDOM_BYTES(300)), ""),
        (
            None,
            "-----BEGIN KEY-----\n",
            encode_wrapped_base64(KEYS["rsa_key"][:-9]),
            "\n-----END KEY-----",
        ),
    ]
    result_df = scan_secrets(
        make_documents_df(spark, enumerate("".join(case[1:]) for case in cases))
    ).orderBy("doc_id")
    for (kind, prefix, secret, suffix), actual in zip(
        cases, collect_tuples(result_df, "spans", "redacted"), strict=True
    ):
        expected_spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + secret)}]
            if kind
            else []
        )
        assert actual == (
            expected_spans,
            prefix + ("[SECRET]" if kind else secret) + suffix,
        )


def test_detects_keys_regardless_of_line_formatting(spark):
    line_breaks = [
        "",
        " ",
        " \r\n",
        "<br>",
        "<br />\n",
        "\n> ",
        "\n# ",
        "\n// ",
        "\n * ",
        '\\n" +\n  "',
        "',\n'",
    ]
    cases = [
        (
            kind,
            f"-----BEGIN KEY-----{line_break}",
            encode_wrapped_base64(key, line_break),
            f"{line_break}-----END KEY-----",
        )
        for line_break in line_breaks
        for kind, key in [
            *KEYS.items(),
            (None, KEYS["rsa_key"][:-9]),
            (None, RANDOM_BYTES(300)),
        ]
    ]
    cases += [
        (
            "wrapped_key",
            "use ",
            encode_wrapped_base64(KEYS["wrapped_key"]),
            " and more words",
        ),
        (
            "wrapped_key",
            f"{'_' * 80}\n",
            encode_wrapped_base64(KEYS["wrapped_key"]),
            "",
        ),
        ("rsa_key", f"{'_' * 80}\n", encode_wrapped_base64(KEYS["rsa_key"]), ""),
        (
            "rsa_key",
            "dump\n",
            "\n".join(textwrap.wrap(KEYS["rsa_key"].hex().upper(), 60)),
            "\nend",
        ),
    ]
    result_df = scan_secrets(
        make_documents_df(spark, enumerate("".join(case[1:]) for case in cases))
    ).orderBy("doc_id")
    actual = [
        [tuple(s.values()) for s in spans if s["kind"] not in PATTERNS]
        for (spans,) in collect_tuples(result_df, "spans")
    ]
    assert actual == [
        [(kind, len(prefix), len(prefix + key))] if kind else []
        for kind, prefix, key, _ in cases
    ]


def test_patterns_match_reference_regexes(spark, dice):
    def find_reference_spans(text):
        assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ]
        spans += [
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ]
        spans += [
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ]
        return sorted(spans, key=lambda span: span[1])

    fragments = [
        *"=: '\"é\n",
        "Token=",
        "API_KEY",
        "passwd: ",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "01234567",
        "abc" * 4,
    ]
    rows = [
        *enumerate("".join(dice.choices(fragments, k=25)) for _ in range(1500)),
        *make_edge_case_rows(),
    ]
    rows.append((2000, "secret=token: no-retry-inside-a-dropped-match"))
    actual = [
        (doc_id, [tuple(span.values()) for span in spans if span["kind"] in PATTERNS])
        for doc_id, spans in collect_tuples(
            scan_secrets(make_documents_df(spark, rows)), "doc_id", "spans"
        )
    ]
    assert {span[0] for _, spans in actual for span in spans} == set(PATTERNS)
    assert sorted(actual) == sorted(
        (doc_id, find_reference_spans(text)) for doc_id, text in normalize_rows(rows)
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(x'ff'), ' token=abcdef') AS text"
    )
    assert collect_tuples(scan_secrets(invalid_utf8_df), "redacted") == [
        ("\N{REPLACEMENT CHARACTER} [SECRET]",)
    ]
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()
