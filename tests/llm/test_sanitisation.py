"""Tests for identifier detection and redaction of terms that disclose an identifier. All test data is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
)
from wakeline.llm.identifiers import ANY_IDENTIFIER, find_identifiers
from wakeline.llm.sanitisation import sanitise

FRAGMENTS = [
    *"@.+- (_é1",
    "a",
    "a@b.c",
    "255.",
    "256",
    "007.",
    "1.2.",
    "4111 1111 1111 1111",
    "+1 (555) 010-99",
    "\n",
]


def find_reference_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(digits):
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card_number(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_identifiers_match_reference_regexes(text):
    expected = find_reference_spans(text)
    assert find_identifiers(text) == expected
    assert not expected or re.search(ANY_IDENTIFIER, text)


def test_long_runs_take_linear_time():
    assert find_identifiers(f"{'a' * 300_000} @ {'1' * 300_000}.1.1.1") == []


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_redacts_identifying_terms_across_all_documents(spark, request, joins, dice):
    request.getfixturevalue(joins)
    texts = [
        f"{generate_prose(dice, 40)} Zorblat, of Quuxton: Z@example.org {generate_prose(dice, 40)}"
        for _ in range(8)
    ]
    texts += [
        "\U0001f6a2 (Quuxton) lies far away",
        "Call +1 555 010 9999 or 10.0.0.1, says Onceonly",
    ]
    # Duplicates of a passage must not count as evidence that its words are associated with the email address.
    duplicated_passage = (
        f"{generate_prose(dice, 40)} copied@example.org {generate_prose(dice, 40)}"
    )
    texts += [f"{duplicated_passage} {n}" for n in range(20)] + [
        generate_prose(dice, 60) for _ in range(200)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]

    actual = collect_tuples(
        sanitise(make_documents_df(spark, rows)), "doc_id", "sanitised", "spans"
    )
    replacements = {
        "Zorblat, of Quuxton: Z@example.org": ", of [NAME]: [EMAIL]",
        "(Quuxton)": "([NAME])",
        "+1 555 010 9999 or 10.0.0.1": "[PHONE] or [IP]",
        "copied@example.org": "[EMAIL]",
    }
    pattern = re.compile("|".join(map(re.escape, replacements)))
    expected = [
        (doc_id, pattern.sub(lambda match: replacements[match[0]], text))
        for doc_id, text in normalize_rows(rows)
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected)
    spans_by_doc = {
        doc_id: [tuple(span.values()) for span in spans] for doc_id, _, spans in actual
    }
    assert [kind for kind, *_ in spans_by_doc[0]] == ["email", "generalised", "removed"]
    assert spans_by_doc[8] == [("generalised", 3, 10)] and spans_by_doc[9] == [
        ("ip", 24, 32),
        ("phone", 5, 20),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).isEmpty()
