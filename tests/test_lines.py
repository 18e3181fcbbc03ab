"""Tests for line parsing and deduplication against hand-computed results. The malformed lines are synthetic."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.building import make_df, collect_tuples
from wakeline.operators.lines import (
    PARSED_COLUMNS,
    deduplicate_consecutive_lines,
    invalid_lines,
    parse_lines,
    filter_valid_fixes,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

NUMBER_LIKE = st.one_of(
    st.floats().map(repr),
    st.integers(-(10**15), 10**15).map(str),
    st.text("0123456789" * 3 + "+-.eEdx_ \t\n", max_size=11),
)
LINE_LIKE = st.lists(NUMBER_LIKE, min_size=3, max_size=5).map(",".join)


def make_lines_df(spark, lines, feeds=None):
    rows = zip(range(len(lines)), feeds or "a" * len(lines), lines)
    return make_df(spark, rows, "seq bigint, feed string, line string")


def test_parses_ten_character_epochs_as_seconds_and_others_as_milliseconds(spark):
    expected_millis = {
        "1614960620.9": 1614960620000,
        "1.61496062E9": 1614960620000,
        "1614960620123": 1614960620123,
        "999999999": 999999999,
        "10000000000": 10000000000,
        "-100000000": -100000000000,
        "-99999999.9": -99999999,
        "-1000000000": -1000000000,
        "-62135596800000": -62135596800000,
        "253402300799999": 253402300799999,
    }
    fixes_df = filter_valid_fixes(
        parse_lines(
            make_lines_df(spark, [f"{epoch},1,2,3" for epoch in expected_millis])
        )
    ).orderBy("seq")
    assert [
        (ts - EPOCH) // timedelta(milliseconds=1)
        for (ts,) in collect_tuples(fixes_df, "ts")
    ] == list(expected_millis.values())


def test_trims_fields_and_ignores_extra_fields(spark):
    lines = [
        "1, 007\t,+.5,1.,extra,more",
        "\x001,,91,-1e2\r",
        "1,\N{NO-BREAK SPACE}a b\x1f, 1 , 2 ",
    ]
    fixes_df = filter_valid_fixes(parse_lines(make_lines_df(spark, lines))).orderBy(
        "seq"
    )
    expected = [("007", 0.5, 1), ("", 91, -100), ("\N{NO-BREAK SPACE}a b", 1, 2)]
    assert collect_tuples(fixes_df, "mmsi", "latitude", "longitude") == expected


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "missing",
        "": "blank",
        " \t\r": "blank",
        "\N{NO-BREAK SPACE}": "too_few_fields",
        "x,2,3": "too_few_fields",
        "time,mmsi,lat,lon": "bad_time",
        "253402300800000,1,x,3": "bad_time",
        "1e19,1,2,3": "bad_time",
        "1,1,,3": "bad_position",
        "1,1,2,NaN": "bad_position",
        "1,1,2,1e999": "bad_position",
        "1,1,2f,3": "bad_position",
        "1,1,2,3\n4": "bad_position",
    }
    parsed_df = parse_lines(make_lines_df(spark, list(expected_reasons)))
    assert (
        dict(collect_tuples(invalid_lines(parsed_df), "line", "reason"))
        == expected_reasons
    )
    assert filter_valid_fixes(parsed_df).isEmpty()


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(LINE_LIKE, min_size=40, max_size=80))
def test_parsing_matches_python_reference(spark, texts):
    fixes_df = filter_valid_fixes(parse_lines(make_lines_df(spark, texts)))
    actual = {
        seq: tuple(fix)
        for seq, *fix in collect_tuples(
            fixes_df.selectExpr("seq", "unix_millis(ts)", *PARSED_COLUMNS[1:])
        )
    }
    assert [actual.get(seq) for seq in range(len(texts))] == [
        by_hand.parse_line(text) for text in texts
    ]


def test_explicit_epoch_unit_overrides_length_heuristic(spark):
    fixes_df = filter_valid_fixes(
        parse_lines(
            make_lines_df(spark, ["86400,1,2,3", "1614960620123,1,2,3"]),
            epoch_unit="seconds",
        )
    )
    assert collect_tuples(fixes_df, "ts") == [(EPOCH + timedelta(days=1),)]


def test_removes_only_consecutive_duplicates_within_each_feed(spark):
    lines_df = make_lines_df(
        spark, ["A", "A", "A", "B", "A", None, None, "", None], feeds="abaaaaaac"
    )
    deduplicated_df = deduplicate_consecutive_lines(lines_df)
    assert sorted(collect_tuples(deduplicated_df, "seq")) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]
    assert deduplicate_consecutive_lines(deduplicated_df).count() == 7
