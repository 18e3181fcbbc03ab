"""Tests for model quality, evaluated on held-out vessels or synthetic fleets with known ground truth."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import (
    make_fixes_df,
    make_fix_rows,
    make_df,
    collect_tuples,
    write_parquet,
)
from tests.comparing import run_reference_query, run_sql
from wakeline.learning import behaviour, forecast, noise, sessions
from wakeline.learning.classifier import Classifier, is_held_out
from wakeline.operators import identities, lanes
from wakeline.operators.tracks import annotate, order_by_vessel, to_stored_fixes
from wakeline.queries import inputs, learned
from wakeline.schemas import FIX_LABELS_SCHEMA, POSITION_FIXES
from wakeline.sources.tables import read_table

METRES_PER_DEGREE = 111_125.1


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.01")


def get_consensus_labels(data_dir, table, key_col, label_col):
    sql = f"SELECT {key_col}, min({label_col}) FROM {table} GROUP BY 1 HAVING count(DISTINCT {label_col}) = 1"
    return dict(collect_tuples(run_sql(data_dir, sql)))


def held_out_pairs(df, key_col, prediction_col, labels):
    return [
        (labels[key], predicted)
        for key, predicted in collect_tuples(
            df.where("held_out"), key_col, prediction_col
        )
        if key in labels
    ]


def make_stored_fixes(spark, fixes):
    return to_stored_fixes(annotate(order_by_vessel(make_fixes_df(spark, fixes))))


def test_noise_filter_outperforms_rule_based_baseline(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "fix_labels")
    scored_df = noise.learn_noise_filter(
        inputs.load_annotated_tracks(spark, data_dir), labels_df, str(tmp_path)
    )
    assert (
        scored_df.where("score BETWEEN 0 AND 1").count()
        == run_reference_query(data_dir, "usable_fixes").num_rows
    )

    pairs = held_out_pairs(
        scored_df,
        "seq",
        "predicted_false",
        get_consensus_labels(data_dir, "fix_labels", "seq", "is_false_position"),
    )
    tp, fp, fn = (
        pairs.count(pair) for pair in ((True, True), (False, True), (True, False))
    )
    assert 2 * tp / (2 * tp + fp + fn) >= 0.75
    precision = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/report").where("class = 'true'"),
            "method",
            "precision",
        )
    )
    assert precision["learned"] == tp / (tp + fp) > precision["fixed_rule"]
    assert Classifier.load(spark, f"{tmp_path}/model").classes == [False, True]


def test_activity_classifier_is_accurate_and_reports_per_class_recall(
    spark, data_dir, tmp_path
):
    labels_df = read_table(spark, data_dir, "fix_labels")
    predictions_df = behaviour.learn_activity(
        inputs.load_stored_tracks(spark, data_dir).rows, labels_df, str(tmp_path)
    )
    pairs = held_out_pairs(
        predictions_df,
        "seq",
        "activity",
        get_consensus_labels(data_dir, "fix_labels", "seq", "activity"),
    )
    assert np.mean([actual == predicted for actual, predicted in pairs]) >= 0.85
    reported_recall = dict(
        collect_tuples(spark.read.parquet(f"{tmp_path}/report"), "class", "recall")
    )
    for activity in {actual for actual, _ in pairs}:
        is_correct = [
            predicted == activity for actual, predicted in pairs if actual == activity
        ]
        assert reported_recall[activity] == pytest.approx(np.mean(is_correct))
        assert len(is_correct) < 20 or np.mean(is_correct) >= 0.5


def test_classifier_predicts_every_row_despite_rare_labels(spark, tmp_path):
    label = F.when(F.col("id") < 150, F.concat(F.lit("stray "), "id")).otherwise(
        (F.col("id") % 2).cast("string")
    )
    features = F.array((F.col("id") % 2).cast("double"))
    train_df = spark.range(600).withColumns(
        {"label_text": label, "features": features, "held_out": F.lit(False)}
    )
    model = Classifier.train(
        train_df, "label_text", str(tmp_path), trees=2, depth=2, max_classes=120
    )
    assert sorted(collect_tuples(model.predict(train_df), "id", "predicted")) == [
        (n, str(n % 2)) for n in range(600)
    ]


def test_vessel_kind_classifier_is_accurate_without_label_leakage(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.1")
    masked_label = F.when(is_held_out(), "secret").otherwise(F.col("vessel_kind"))
    labels_df = read_table(spark, data_dir, "vessel_labels").withColumn(
        "vessel_kind", masked_label
    )
    predictions_df = behaviour.learn_vessel_kind(
        inputs.load_stored_tracks(spark, data_dir).rows, labels_df, str(tmp_path)
    )
    pairs = held_out_pairs(
        predictions_df,
        "mmsi",
        "vessel_kind",
        get_consensus_labels(data_dir, "vessel_labels", "mmsi", "vessel_kind"),
    )
    assert np.mean([actual == predicted for actual, predicted in pairs]) >= 0.6
    assert "secret" not in Classifier.load(spark, f"{tmp_path}/model").classes


def test_models_return_defaults_with_insufficient_training_data(spark, tmp_path):
    fixes = [("7", 60 * minute, minute / 500, 0) for minute in range(12)]
    labels_df = make_df(spark, [(1, True, "transit")], FIX_LABELS_SCHEMA)
    stored_fixes = make_stored_fixes(spark, fixes)
    assert set(
        collect_tuples(
            noise.learn_noise_filter(stored_fixes, labels_df, f"{tmp_path}/noise"),
            "score",
        )
    ) == {(0.0,)}
    assert set(
        collect_tuples(
            behaviour.learn_activity(stored_fixes.rows, labels_df, f"{tmp_path}/doing"),
            "activity",
        )
    ) == {(None,)}
    moved_m, error_m = zip(
        *collect_tuples(
            forecast.forecast_positions(stored_fixes.rows, f"{tmp_path}/ahead"),
            "moved_m",
            "error_m",
        )
    )
    assert moved_m == error_m and len(moved_m) == 6


def test_session_cluster_inertia_is_close_to_k_means_baseline(spark, data_dir):
    clustered = np.array(
        collect_tuples(
            learned.session_clusters(spark, data_dir),
            *sessions.STYLE_FEATURES,
            "cluster_no",
        )
    )
    points = (clustered[:, :4] - clustered[:, :4].mean(axis=0)) / clustered[:, :4].std(
        axis=0
    )

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_k_means(seed):
        centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert set(clustered[:, 4]) == set(range(6))
    assert compute_inertia(clustered[:, 4]) <= 1.25 * min(
        compute_inertia(run_k_means(seed)) for seed in range(10)
    )


def test_session_anomalies_are_relative_to_other_vessels_in_sea_area(spark, tmp_path):
    def make_track(
        mmsi, latitude, speed_kmh, gap_seconds=0, stop_steps=range(0), day=0
    ):
        times = [60 * step + gap_seconds * (step > 10) for step in range(20)]
        moving_seconds = [
            seconds - 60 * sum(stop_step <= step for stop_step in stop_steps)
            for step, seconds in enumerate(times)
        ]
        return [
            (
                mmsi,
                86400 * day + t,
                latitude + speed_kmh / 3.6 * s / METRES_PER_DEGREE,
                0.5,
            )
            for t, s in zip(times, moving_seconds)
        ]

    fleet = [
        make_track(f"slow {n}", 10, 4 + n % 3) + make_track(f"fast {n}", 20, 40 + n % 3)
        for n in range(100)
    ]
    fleet += [
        make_track("racer", 10, 41),
        make_track("dark", 10, 5, 7000),
        make_track("idler", 20, 41, stop_steps=range(5, 15)),
    ]
    # Repeated visits by one vessel must not make its own 40-knot speed the baseline for the area.
    fleet += [make_track("regular", 20, 74, day=day) for day in range(150)]
    write_parquet(
        tmp_path / "position_fixes.parquet",
        make_fix_rows(sum(fleet, [])),
        POSITION_FIXES,
    )
    ranked_df = learned.unusual_sessions(spark, str(tmp_path))
    expected_reasons = {
        "racer": "speed",
        "regular": "speed",
        "dark": "silence",
        "idler": "stops",
    }
    assert set(
        collect_tuples(ranked_df.where("rank <= 153"), "mmsi", "main_reason")
    ) == set(expected_reasons.items())
    assert sorted(collect_tuples(ranked_df, "rank")) == [
        (rank,) for rank in range(1, 354)
    ]


def test_forked_diagonal_route_forms_one_connected_component(spark):
    rng, fixes = random.Random(4), []
    for vessel_id in range(30):
        latitude, longitude = (
            rng.gauss(0, 150) / METRES_PER_DEGREE,
            rng.gauss(0, 150) / METRES_PER_DEGREE,
        )
        for step in range(200):
            latitude, longitude = (
                latitude + 0.002 * (step < 100 or vessel_id % 3 > 0),
                longitude + 0.002,
            )
            fixes.append((str(vessel_id), 60 * step, latitude, longitude))
    waypoints = lanes.build_shipping_lanes(make_stored_fixes(spark, fixes)).toArrow()
    edges = [
        (row[:2], row[2:])
        for row in collect_tuples(
            waypoints, "lane_id", "waypoint_no", "next_lane_id", "next_waypoint_no"
        )
    ]
    component_ids = by_hand.find_components(
        [edge for edge in edges if edge[1][0] is not None]
    )
    assert len({component_ids[waypoint] for waypoint, _ in edges}) == 1
    assert max(waypoints["waypoint_no"].to_pylist()) >= 10
    end_latitudes = [
        latitude
        for latitude, next_lane_id in collect_tuples(
            waypoints, "latitude", "next_lane_id"
        )
        if next_lane_id is None
    ]
    assert {round(latitude, 1) for latitude in end_latitudes} == {0.2, 0.4}


def test_two_way_route_across_antimeridian_produces_two_lanes(spark, tiny_slices):
    rng = random.Random(1)
    fixes = [("loner", 60 * step, 5 + step / 300, 5) for step in range(60)]
    for vessel_id in range(40):
        eastward, latitude = (
            vessel_id % 2 * 2 - 1,
            0.015 + rng.gauss(0, 100) / METRES_PER_DEGREE,
        )
        longitudes = (
            math.remainder(180.0001 + eastward * (step - 30) / 300, 360)
            for step in range(60)
        )
        fixes += [
            (str(vessel_id), 60 * step, latitude, longitude)
            for step, longitude in enumerate(longitudes)
        ]
    waypoints = (
        lanes.build_shipping_lanes(make_stored_fixes(spark, fixes))
        .toArrow()
        .to_pylist()
    )
    actual_lanes = by_hand.group_rows(
        waypoints, ("lane_id",), ("waypoint_no",)
    ).values()
    assert sorted(round(lane[0]["bearing_deg"]) for lane in actual_lanes) == [90, 270]
    for lane in actual_lanes:
        eastward = math.sin(math.radians(lane[0]["bearing_deg"]))
        assert len(lane) >= 6
        assert all(
            math.remainder(b["longitude"] - a["longitude"], 360) * eastward > 0
            for a, b in pairwise(lane)
        )
        assert all(
            abs(point["latitude"] - 0.015) * METRES_PER_DEGREE < 60
            and 250 < point["width_m"] < 550
            for point in lane
        )


def test_vessels_sharing_an_mmsi_get_separate_tracks(spark, tiny_slices):
    vessel_tracks = {
        "near": [
            (30 * step, 10 + step / 1000, 20)
            for step in range(80)
            if not 30 < step < 60
        ],
        "beside": [(30 * step + 7, 10 + step / 1000, 20.05) for step in range(80)],
        "date line": [
            (180 * step, -40, math.remainder(179.95 + step / 100, 360))
            for step in range(14)
        ],
        "moored": [(10 * step, 60, 5) for step in range(200)] + [(0, 60, 5)] * 100,
        "false position": [(95, 0, 0)],
    }
    ground_truth = [vessel for vessel, track in vessel_tracks.items() for _ in track]
    fixes_df = make_fixes_df(
        spark,
        [("000000000", *fix) for track in vessel_tracks.values() for fix in track],
    )
    actual = sorted(
        collect_tuples(
            identities.split_shared_identities(fixes_df),
            "seq",
            "track_id",
            "track_reports",
        )
    )
    assignments = {
        (vessel, track_id, num_reports)
        for vessel, (_, track_id, num_reports) in zip(ground_truth, actual, strict=True)
    }
    assert (
        len(assignments)
        == len({track_id for _, track_id, _ in assignments})
        == len(vessel_tracks)
    )
    assert {vessel: num_reports for vessel, _, num_reports in assignments} == {
        vessel: len(set(track)) for vessel, track in vessel_tracks.items()
    }
