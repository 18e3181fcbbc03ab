"""Tests for annotation and stop patterns, using one track with hand-computed expected values."""

import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_fixes_df, collect_tuples
from wakeline.operators import fleet_stops, patterns
from wakeline.operators.tracks import (
    FLAG_COLUMNS,
    annotate,
    order_by_vessel,
    drop_noise,
)
from wakeline.rules import ALERTING_RULES, TrackRules

# Input seconds, latitude and longitude, then the expected speed, bearing and flags for a two-minute session gap.
TRACK = [
    (0, 54.00000, 10.00000, 0, 0, "gap_end"),
    (10, 54.00040, 10.00000, 16.002, 0, "speed_change"),
    (20, 54.00080, 10.00000, 16.002, 0, ""),
    (30, 54.00110, 10.00040, 15.248, 38.085, "speed_change turn"),
    (40, 54.00111, 10.00041, 0.464, 30.446, "pause speed_change"),
    (50, 54.01110, 10.00041, 399.650, 0, "speed_change turn noisy"),
    (60, 54.01150, 10.00040, 16.004, 359.158, "speed_change turn noisy"),
    (70, 54.01190, 10.00041, 16.004, 0.842, "turn noisy"),
    (70, 54.01190, 10.00041, math.nan, 0, ""),
    (70, 54.01200, 10.00041, math.inf, 0, "noisy"),
    (190, 54.01680, 10.00041, 16.002, 0, "gap_start speed_change"),
    (311, 54.02000, 10.00100, 0, 0, "gap_end"),
    (500, 54.03000, 10.00100, 0, 0, "gap_end"),
    (505, 54.03000, 10.00100, 0, 0, "pause"),
    (519, 54.03000, 10.00100, 0, 0, "gap_start pause"),
]
FIXES = [("219000001", *row[:3]) for row in TRACK]


def annotate_test_fixes(spark, fixes, rules=ALERTING_RULES):
    return annotate(order_by_vessel(make_fixes_df(spark, fixes)), rules)


def collect_flags(tracks):
    rows = tracks.rows.orderBy("seq").collect()
    return [
        " ".join(flag[3:] for flag in (*FLAG_COLUMNS, "is_noisy") if row[flag])
        for row in rows
    ]


def test_speeds_bearings_and_flags(spark):
    tracks = annotate_test_fixes(spark, FIXES)
    motion = collect_tuples(tracks.rows.orderBy("seq"), "speed_kmh", "bearing_deg")
    np.testing.assert_allclose(motion, [row[3:5] for row in TRACK], atol=0.0005)
    assert collect_flags(tracks) == [row[5] for row in TRACK]


def test_corrected_rules_remove_false_positive_turns(spark):
    corrected_rules = replace(ALERTING_RULES, wrap_bearing=True, skip_first_delta=True)
    eastbound_fixes = [("east", 0, 0, 0), ("east", 10, 0, 0.0005)]
    assert (
        collect_flags(annotate_test_fixes(spark, eastbound_fixes))[1]
        == "gap_start speed_change turn noisy"
    )
    flags = collect_flags(
        annotate_test_fixes(spark, FIXES + eastbound_fixes, corrected_rules)
    )
    assert (flags[7], flags[-1]) == ("", "gap_start")


def test_antipodal_distance_is_half_earth_circumference(spark):
    legs_df = annotate_test_fixes(
        spark, [("far", 0, 0.08, 10), ("far", 60, -0.08, -170)]
    ).rows.where("NOT is_gap_end")
    assert legs_df.first().distance_m == pytest.approx(math.pi * 6_367_000)


@pytest.mark.parametrize(
    "fixes, fleet_matches, vessel_matches",
    [
        pytest.param(FIXES, [(14, 13)], 1, id="one stop"),
        pytest.param(
            [*FIXES[:-1], ("219000001", 520, 54.03, 10.001)],
            [(14, 13)],
            0,
            id="exactly 20 seconds",
        ),
        pytest.param(
            [*FIXES, ("other", 510, 0, 0)],
            [(14, 13), (14, 16)],
            1,
            id="another vessel opens a match",
        ),
        pytest.param(FIXES[:-1], [], 0, id="no fix after the pause"),
        pytest.param(
            [*FIXES[:-1], ("other", 524, 0, 0)],
            [(14, 13)],
            0,
            id="another vessel ends the match",
        ),
        pytest.param(
            [*FIXES[:-1], ("other", 525, 0, 0)],
            [],
            0,
            id="another vessel comes too late",
        ),
    ],
)
def test_fleet_and_vessel_stops(spark, fixes, fleet_matches, vessel_matches):
    clean_tracks = drop_noise(annotate_test_fixes(spark, fixes))
    matches_df = fleet_stops.flatten_matches(
        fleet_stops.long_term_stops(
            fleet_stops.build_session_digests(clean_tracks.rows)
        )
    )
    assert sorted(collect_tuples(matches_df, "pause_seq", "start_seq")) == fleet_matches
    assert patterns.detect_vessel_stops(clean_tracks).count() == vessel_matches


def test_repeated_first_step_can_skip_fixes(spark):
    tracks = order_by_vessel(
        make_fixes_df(
            spark,
            [
                ("v", second, latitude, 0)
                for second, latitude in enumerate([1, 1, 9, 1, 2, 3, 4])
            ],
        )
    )
    steps = {
        f"step_{latitude}": F.col("latitude") == latitude for latitude in (1, 2, 3, 4)
    }
    matches_df = patterns.match_sequence(
        tracks, steps, repeat_first=True, within=timedelta(seconds=6)
    )
    assert sorted(
        matches_df.select("opening.seq", "step_4.seq", "repeats").collect()
    ) == [(2, 7, 2), (4, 7, 1)]
    with pytest.raises(ValueError, match="time bound"):
        patterns.match_sequence(tracks, steps, repeat_first=True)


def test_gap_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        TrackRules(gap=timedelta(0))
