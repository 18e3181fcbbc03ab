"""Check queries that have no reference SQL against brute-force implementations on the edge-case tables."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import at, make_fixes_df, make_df, collect_tuples, write_parquet
from tests.comparing import assert_same_rows, run_reference_query, run_sql
from wakeline.operators import occupancy, smoothing, splitting
from wakeline.operators.tracks import FIX_COLUMNS, order_by_vessel
from wakeline.queries import cleaning, ingest, reports, spatial
from wakeline.schemas import FEED_LINES_SCHEMA


def get_reference_rows(data_dir, query_name):
    return run_reference_query(data_dir, query_name).to_pylist()


def get_flow_edges(data_dir, weight_col):
    flows = get_reference_rows(data_dir, "trip_flows")
    return [
        (
            (flow["from_y"], flow["from_x"]),
            (flow["to_y"], flow["to_x"]),
            flow[weight_col],
        )
        for flow in flows
    ]


def test_despiking(spark, sliced_dir):
    tracks = by_hand.group_rows(
        get_reference_rows(sliced_dir, "mappable_fixes"), ("mmsi",), ("ts", "seq")
    )
    expected = [
        (*(fix[name] for name in FIX_COLUMNS), prev_seq, skipped)
        for track in tracks.values()
        for fix, prev_seq, skipped in by_hand.despike_track(track)
    ]
    assert_same_rows(cleaning.despike_tracks(spark, sliced_dir), expected)


def reference_smoothing(fixes):
    expected = []
    for track in by_hand.group_by_session(fixes):
        seconds = [(fix["ts"] - track[0]["ts"]).total_seconds() for fix in track]
        latitudes = by_hand.apply_kalman_filter(
            seconds, [fix["latitude"] for fix in track]
        )
        longitudes = by_hand.apply_kalman_filter(
            seconds, np.unwrap([fix["longitude"] for fix in track], period=360)
        )
        expected += [
            (
                fix["seq"],
                fix["mmsi"],
                fix["ts"],
                latitude,
                math.remainder(longitude, 360),
            )
            for fix, latitude, longitude in zip(track, latitudes, longitudes)
        ]
    return expected


def test_smoothing_multi_block_session_at_max_sample_rate(spark):
    rng = random.Random(6)
    fixes_df = make_fixes_df(
        spark,
        [
            ("7", second, rng.uniform(-80, 80), rng.uniform(-80, 80))
            for second in range(5000)
        ],
    )
    session_df = fixes_df.withColumn("session_start", F.lit(at(0)))
    assert_same_rows(
        smoothing.smooth(order_by_vessel(session_df)),
        reference_smoothing(session_df.toArrow().to_pylist()),
        atol=1e-9,
    )


@pytest.mark.parametrize("latitude, longitude", [(0, 0), (75, 179.99), (-89.9, 20)])
def test_block_pruning_preserves_max_deviation_fixes_on_oscillating_track(
    latitude, longitude
):
    jitter = np.random.default_rng(1).normal(0, 1e-4, (2, 2000))
    seconds = np.arange(2000) * 10
    displacement = np.abs(seconds % 3000 - 1500) / 30_000
    latitudes = latitude + displacement + jitter[0]
    longitudes = (longitude + displacement + jitter[1] + 180) % 360 - 180
    track = [
        {"ts": at(int(s)), "latitude": y, "longitude": x}
        for s, y, x in zip(seconds, latitudes, longitudes)
    ]
    retained_indices = splitting.simplify_segments(
        seconds, latitudes, longitudes, np.array([0, 1500]), 50.0
    )
    assert set(retained_indices) == {
        *by_hand.simplify_track(track, 0, 1499),
        *by_hand.simplify_track(track, 1500, 1999),
    }


def test_daily_occupancy(spark, tiny_slices):
    rng, stops = random.Random(8), []
    for vessel in range(40):
        end = 0
        for _ in range(6):
            start = end + 3600 * rng.choice([1, 4, 8])
            end = start + rng.choice([3600, 4 * 3600, 8 * 3600, 30 * 3600, 600.5])
            stops.append(
                (
                    len(stops),
                    str(vessel),
                    at(start),
                    at(end),
                    rng.choice([1, 1, 1, 2, vessel, None]),
                )
            )
    expected = []
    for place_id in {stop[4] for stop in stops} - {None}:
        for day_start in (at(3600 * (24 * day - 16)) for day in range(12)):
            clipped = [
                (s, max(s[2], day_start), min(s[3], day_start + timedelta(1)))
                for s in stops
                if s[4] == place_id
            ]
            if intervals := [
                (stop, start_ts, end_ts)
                for stop, start_ts, end_ts in clipped
                if start_ts < end_ts
            ]:
                neg_peak_count, peak_ts = min(
                    (-sum(a <= ts < b for _, a, b in intervals), ts)
                    for _, ts, _ in intervals
                )
                dwell_times = sorted(
                    int((s[3] - s[2]).total_seconds())
                    for s, start_ts, _ in intervals
                    if start_ts == s[2]
                )
                occupied_seconds = sum(
                    (end_ts - start_ts).total_seconds()
                    for _, start_ts, end_ts in intervals
                )
                metrics = (
                    len({stop[1] for stop, *_ in intervals}),
                    occupied_seconds,
                    -neg_peak_count,
                    peak_ts,
                    len(dwell_times),
                )
                expected.append(
                    (
                        place_id,
                        day_start.date(),
                        *metrics,
                        (
                            dwell_times[(len(dwell_times) - 1) // 2]
                            if dwell_times
                            else None
                        ),
                    )
                )
    schema = "start_seq bigint, mmsi string, stop_start timestamp, stop_end timestamp, place_id bigint"
    assert_same_rows(
        occupancy.compute_daily_occupancy(make_df(spark, stops, schema)), expected
    )


def test_stop_places(spark, awkward_dir):
    stops = {
        stop["start_seq"]: stop
        for stop in get_reference_rows(awkward_dir, "stop_episodes")
    }
    expected = [
        (
            seq,
            stops[seq]["mmsi"],
            stops[seq]["latitude"],
            stops[seq]["longitude"],
            *assignment,
        )
        for seq, assignment in by_hand.density_clusters(stops, 300, 3).items()
    ]
    assert_same_rows(spatial.stop_places(spark, awkward_dir), expected)


def test_place_rank(spark, awkward_dir):
    edges = get_flow_edges(awkward_dir, "trip_count")
    expected = [
        (
            *cell,
            sum(n for src, _, n in edges if src == cell),
            sum(n for _, dst, n in edges if dst == cell),
            score,
        )
        for cell, score in by_hand.page_rank(edges).items()
    ]
    assert_same_rows(spatial.place_rank(spark, awkward_dir), expected, atol=0)


def test_fastest_passages(spark, awkward_dir):
    departures = Counter()
    for cell, _, trip_count in get_flow_edges(awkward_dir, "trip_count"):
        departures[cell] += trip_count
    hubs = sorted(departures, key=lambda cell: (-departures[cell], cell))[:10]
    paths = by_hand.shortest_paths(
        get_flow_edges(awkward_dir, "median_duration_s"), hubs
    )
    expected = [(*cell, *hub, cost, hops) for cell, (cost, hops, hub) in paths.items()]
    assert_same_rows(spatial.fastest_passages(spark, awkward_dir), expected)


def test_rendered_lines(spark, awkward_dir):
    clean_fixes = {
        fix["seq"]: fix
        for fix in get_reference_rows(awkward_dir, "annotate_tracks")
        if not fix["is_noisy"]
    }
    rendered = collect_tuples(cleaning.render_tracks(spark, awkward_dir))
    assert sorted(row[0] for row in rendered) == sorted(clean_fixes)
    for seq, prefix, speed, bearing, line in rendered:
        fix = clean_fixes[seq]
        fraction = f"{fix['ts']:%f}".rstrip("0") or "0"
        gap_start, gap_end, pause, speed_change, turn = (
            str(fix[f"is_{flag}"]).lower()
            for flag in ("gap_start", "gap_end", "pause", "speed_change", "turn")
        )
        assert prefix == (
            f"AISEvent{{time={fix['ts']:%Y-%m-%d %H:%M:%S}.{fraction}, mmsi='{fix['mmsi']}', isGapStart={gap_start}, "
            f"isGapEnd={gap_end}, isPause={pause}, isSpeedChange={speed_change}, isTurn={turn}"
        )
        numbers = (
            line.removeprefix(f"{prefix}, (speed: ")
            .removesuffix(")}")
            .split(", angle: ")
        )
        np.testing.assert_equal([float(number) for number in numbers], [speed, bearing])
        assert "-0.0" not in numbers


def test_session_losses(spark, awkward_dir, tmp_path):
    def parse_reports(subdir, lines):
        write_parquet(
            tmp_path / subdir / "feed_lines.parquet",
            [(0, "", None, line) for line in lines],
            FEED_LINES_SCHEMA,
        )
        return set(
            collect_tuples(
                run_reference_query(tmp_path / subdir, "parse_positions"),
                "mmsi",
                "ts",
                "latitude",
                "longitude",
            )
        )

    values = run_sql(
        awkward_dir, "SELECT record_value FROM topic_records WHERE topic = 'first'"
    )[0].to_pylist()
    received = parse_reports(
        "arrived", [value.decode(errors="replace") for value in values if value]
    )
    sessions = []
    for report in sorted(
        parse_reports(
            "sent",
            [row["line"] for row in get_reference_rows(awkward_dir, "text_scan")],
        )
    ):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous is None
            or previous[0] != report[0]
            or report[1] - previous[1] > timedelta(minutes=135)
        ):
            sessions.append([])
        sessions[-1].append(report)
    expected = []
    for session in sessions:
        lost_timestamps = [report[1] for report in session if report not in received]
        counts = len(session), len(session) - len(lost_timestamps), len(lost_timestamps)
        expected.append(
            (
                *session[0][:2],
                session[-1][1],
                *counts,
                min(lost_timestamps, default=None),
            )
        )
    assert_same_rows(reports.session_loss_audit(spark, awkward_dir), expected)


class TestTransport:
    @pytest.fixture
    def records(self, awkward_dir):
        rows = run_sql(awkward_dir, "FROM topic_records WHERE topic = 'first'")
        return [
            (*metadata, None if value is None else value.decode(errors="replace"))
            for *metadata, value in collect_tuples(
                rows, "partition_no", "record_offset", "record_time", "record_value"
            )
        ]

    @pytest.fixture
    def logs(self, awkward_dir):
        return by_hand.file_contents(
            run_sql(awkward_dir, "FROM file_appends").to_pylist()
        )

    def test_scan(self, spark, awkward_dir, records):
        expected = [(f"first-{partition}", *rest) for partition, *rest in set(records)]
        assert_same_rows(ingest.topic_scan(spark, awkward_dir), expected)

    def test_tap(self, spark, awkward_dir, records):
        expected = [
            (partition, offset, f"Stream Value: {line}")
            for partition, offset, _, line in records
            if line is not None
        ]
        assert_same_rows(ingest.topic_tap_job(spark, awkward_dir), expected)

    def test_archive(self, spark, sliced_dir, records):
        text = "\n".join("null" if line is None else line for *_, line in set(records))
        assert_same_rows(
            ingest.topic_archive_job(spark, sliced_dir),
            list(Counter(text.split("\n")).items()),
        )

    def test_tail(self, spark, sliced_dir, logs):
        expected = [
            (path, line_no, end_offset, "first", line)
            for path, content in logs.items()
            for line_no, (end_offset, line) in enumerate(
                by_hand.split_complete_lines(content), start=1
            )
        ]
        assert_same_rows(ingest.file_tail_job(spark, sliced_dir), expected)

    def test_relay(self, spark, awkward_dir, logs):
        expected = []
        for path, content in logs.items():
            lines = by_hand.split_complete_lines(content)
            pending_bytes = len(content) - max(
                (end_offset for end_offset, _ in lines), default=0
            )
            expected.append(
                (
                    path,
                    len(lines),
                    sum(len(line.encode()) + 1 for _, line in lines),
                    pending_bytes,
                )
            )
        assert_same_rows(ingest.file_relay_job(spark, awkward_dir), expected)

    def test_bulk_publish_preserves_order_within_each_feed(self, spark, sliced_dir):
        lines = get_reference_rows(sliced_dir, "text_scan")
        published = ingest.bulk_publish_job(spark, sliced_dir).toArrow().to_pylist()
        records = {(row["file_path"], row["line_no"]): row for row in published}
        assert (
            len({(row["partition_no"], row["record_offset"]) for row in published})
            == len(published)
            == len(lines)
        )
        for feed_lines in by_hand.group_rows(
            lines, ("feed",), ("file_path", "line_no")
        ).values():
            feed_records = [
                records[line["file_path"], line["line_no"]] for line in feed_lines
            ]
            assert [row["record_value"] for row in feed_records] == [
                line["line"].encode() for line in feed_lines
            ]
            assert {(row["topic"], row["record_key"]) for row in feed_records} == {
                ("first", None)
            }
            assert len({row["partition_no"] for row in feed_records}) == 1
            assert (np.diff([row["record_offset"] for row in feed_records]) > 0).all()
