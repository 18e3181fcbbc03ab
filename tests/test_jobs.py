"""Tests for batch and transport jobs: argument handling, reruns and failure recovery."""

import random
from datetime import timedelta

import pytest
from pyspark import TaskContext

from tests.building import (
    at,
    make_fixes_df,
    make_fix_rows,
    setting,
    collect_tuples,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_reference_query
from wakeline import cli
from wakeline.jobs import history, merges, transport
from wakeline.operators.lines import InvalidLineError
from wakeline.rules import TrackRules
from wakeline.schemas import (
    FEED_LINES_SCHEMA,
    FILE_APPENDS_SCHEMA,
    POSITION_FIXES,
    TOPIC_RECORDS_SCHEMA,
)
from wakeline.sinks.tables import UpsertTable
from wakeline.sinks.text_files import read_lines
from wakeline.sources.line_files import stream_line_files
from wakeline.sources.topics import StoredTopic, decode_records
from wakeline.streaming.steps import CATCH_UP, RunOptions, run_batches

LINES = ["1614960620.0,7,54.5,10.5", "time,mmsi,lat,lon", "1614960920250,7,54.5,10.5"]
RENDERED_EVENTS = [
    "AISEvent{time=2021-03-05 16:10:20.0, mmsi='7', isGapStart=false, isGapEnd=true, isPause=false, "
    "isSpeedChange=false, isTurn=false, (speed: 0.0, angle: 0.0)}",
    "AISEvent{time=2021-03-05 16:15:20.25, mmsi='7', isGapStart=true, isGapEnd=false, isPause=true, "
    "isSpeedChange=false, isTurn=false, (speed: 0.0, angle: 0.0)}",
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(tmp_path):
    rows = [(seq, "a", at(0), line) for seq, line in enumerate(LINES)]
    return write_parquet(tmp_path / "feed_lines.parquet", rows, FEED_LINES_SCHEMA)


def test_clean_history_quarantines_invalid_lines_and_overwrites_on_rerun(
    spark, feed, output
):
    assert history.clean_history(spark, feed, output).where("is_gap_end").count() == 1
    rerun_df = history.clean_history(
        spark, feed, output, rules=TrackRules(gap=timedelta(minutes=2))
    )
    assert collect_tuples(rerun_df, "is_gap_end") == [(True,), (True,)]
    assert collect_tuples(
        spark.read.parquet(f"{output}/quarantine"), "line", "reason"
    ) == [(LINES[1], "bad_time")]


def test_clean_history_can_fail_on_invalid_lines(spark, feed, tmp_path, output):
    with pytest.raises(InvalidLineError, match="bad_time"):
        history.clean_history(spark, feed, output, fail_on_invalid=True)
    assert not (tmp_path / "output").exists()


def test_clean_history_reports_all_schema_mismatches(spark, tmp_path, output):
    source = write_parquet(
        tmp_path / "other.parquet", [], "seq string, feed string, received_at timestamp"
    )
    with pytest.raises(
        ValueError,
        match="seq must be bigint but is string; line must be string but is missing",
    ):
        history.clean_history(spark, source, output)


def test_replay_exports_lines_within_max_file_size(spark, tmp_path, output):
    (tmp_path / "in put/a").mkdir(parents=True)
    (tmp_path / "in put/a/1.csv").write_text("\n".join(LINES))
    (tmp_path / "in put/a/2 +.csv").write_text(LINES[-1])
    for _ in range(2):
        fixes_df = history.replay_tracks(
            spark, str(tmp_path / "in put"), output, max_file_bytes=200
        )
    assert sorted(collect_tuples(fixes_df, "file_path", "line_no")) == [
        ("a/1.csv", 1),
        ("a/1.csv", 3),
    ]
    assert (
        sorted(
            line
            for (line,) in collect_tuples(read_lines(spark, f"{output}/text"), "line")
        )
        == RENDERED_EVENTS
    )
    assert (
        max(file.stat().st_size for file in (tmp_path / "output/text").glob("part*"))
        <= 200
    )


def test_track_store_partitions_by_day_and_drops_stale_partitions(
    spark, tmp_path, output
):
    for days in ([0, 1], [1, 2]):
        rows = make_fix_rows(("7", 86400 * day, 1, 1) for day in days)
        source = write_parquet(tmp_path / "fixes.parquet", rows, POSITION_FIXES)
        assert history.build_track_store(spark, source, output).count() == 2
    days = sorted(
        folder.name for folder in (tmp_path / "output/track_store").glob("fix_day=*")
    )
    assert days == ["fix_day=2021-03-06", "fix_day=2021-03-07"]


def test_backfill_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, output, monkeypatch
):
    existing_rows = make_fix_rows(
        [("7", 0, 1, 1), ("7", 10_000, 1, 1), ("untouched", 0, 2, 2)]
    )
    archive = write_parquet(tmp_path / "archive.parquet", existing_rows, POSITION_FIXES)
    backfill = write_parquet(
        tmp_path / "new.parquet",
        existing_rows[:1] + make_fix_rows([("7", 5000, 1, 1)], 4) * 2,
        POSITION_FIXES,
    )
    original_merge = UpsertTable.merge

    def fail_after_first_batch(table, batch_id, *args, **kwargs):
        if batch_id > 0:
            raise OSError("interrupted")
        original_merge(table, batch_id, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "merge", fail_after_first_batch)
        merges.merge_backfill(spark, archive, backfill, output)
    assert UpsertTable(spark, f"{output}/tracks", ["seq"]).read().count() == 3

    for _ in range(2):
        tracks_table = merges.merge_backfill(spark, archive, backfill, output)
    assert sorted(
        collect_tuples(tracks_table.read(), "seq", "session_start", "from_backfill")
    ) == [(seq, at(0), seq == 4) for seq in (1, 2, 3, 4)]
    assert list(tracks_table.batches()) == [0, 1]
    assert (
        spark.read.parquet(f"{output}/tracks/batch-*1-*")
        .where("mmsi = 'untouched'")
        .isEmpty()
    )


def test_backfill_into_sparse_tracks_rewrites_only_affected_rows(
    spark, tmp_path, output
):
    rng, fixes, seconds = random.Random(2), [], 0
    for _ in range(900):
        seconds += rng.choice([0, 60, 4000, 4000, 8000, 8100, 8100] * 3 + [9000])
        fixes.append(("7", seconds, seconds / 1e6, rng.uniform(0, 0.005)))
    rows = rng.sample(make_fix_rows(fixes), len(fixes))
    archive = write_parquet(
        tmp_path / "position_fixes.parquet", rows[60:], POSITION_FIXES
    )
    for backfill_rows in (rows[:30], rows[:60]):
        backfill = write_parquet(
            tmp_path / "backfill_fixes.parquet", backfill_rows, POSITION_FIXES
        )
        tracks_table = merges.merge_backfill(spark, archive, backfill, output)
    assert_same_rows(
        tracks_table.read(), run_reference_query(tmp_path, "backfill_track_merge")
    )
    assert spark.read.parquet(f"{output}/tracks/batch-*2-*").count() < len(rows) / 2


def test_upsert_merges_sessions_on_late_data_without_double_counting(spark, output):
    fixes_df = make_fixes_df(
        spark,
        [("7", 100, 1, 1), ("7", 16_000, 1, 1), ("7", 8000, 1, 1), ("7", 0, 1, 1)],
    )
    for load_filter in ("seq < 3", "seq >= 3", "seq < 3"):
        table = merges.upsert_sessions(fixes_df.where(load_filter), output)
    assert collect_tuples(table.read()) == [("7", at(0), at(16_000 + 8100), 4)]


def test_tail_files_quarantines_out_of_order_appends_but_not_duplicates(
    spark, tmp_path, output
):
    topic = StoredTopic(spark, tmp_path / "topic", "first")
    chunks = [b"one\r\ncaf\xc3", b"lost\n", b"\xa9\rthree\r"]
    for load_no, append_numbers in enumerate(([0, 2], [1, 2])):
        write_parquet(
            tmp_path / f"in/{load_no}.parquet",
            [("a.log", n, at(0), chunks[n]) for n in append_numbers],
            FILE_APPENDS_SCHEMA,
        )
        transport.tail_files(
            spark, str(tmp_path / "in"), output, topic, options=CATCH_UP
        )
    published_df = decode_records(topic.read()).orderBy("record_offset")
    assert collect_tuples(published_df, "record_offset", "end_position", "line") == [
        (0, 5, "one"),
        (1, 11, "café"),
    ]
    quarantined_df = spark.read.parquet(f"{output}/out_of_order/*")
    assert collect_tuples(quarantined_df, "chunk", "reason") == [
        (b"lost\n", "append_already_passed")
    ]


def test_exported_tracks_can_be_read_back(spark, tmp_path, output):
    fixes = make_fix_rows([("7", 620, 54.5, 10.5), ("7", 920.25, 54.5, 10.5)])
    history.export_tracks(
        spark, write_parquet(tmp_path / "fixes.parquet", fixes, POSITION_FIXES), output
    )
    assert (
        sorted(
            line
            for (line,) in collect_tuples(read_lines(spark, f"{output}/text"), "line")
        )
        == RENDERED_EVENTS
    )


def test_replayed_alerts_and_tapped_records_are_printed(
    spark, tmp_path, output, printed
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/stop.csv").write_text(
        "".join(f"161496062{second},7,1,1\n" for second in range(3))
    )
    history.replay_stop_alerts(spark, str(tmp_path / "in"), output, console=printed)
    write_parquet(
        tmp_path / "topic/0.parquet",
        [("first", 0, n, None, None, b"%d" % n) for n in (4, 5)],
        TOPIC_RECORDS_SCHEMA,
    )
    topic = StoredTopic(spark, tmp_path / "topic", "first", start='{"first": {"0": 5}}')
    transport.tap_topic(spark, topic, output, console=printed, options=CATCH_UP)
    assert printed == ["LongTermStop Event", "Stream Value: 5"]


def test_relay_report_reconciles_with_archived_bytes(spark, tmp_path, output):
    topic = StoredTopic(spark, tmp_path / "topic", "first")
    archive = tmp_path / "archive"
    for append_no, chunk in enumerate([b"one\r", b"\n\xff\n\nrest"]):
        write_parquet(
            tmp_path / f"in/{append_no}.parquet",
            [("a.log", append_no, at(0), chunk)],
            FILE_APPENDS_SCHEMA,
        )
        report = transport.relay_files(
            spark, str(tmp_path / "in"), output, topic, str(archive)
        )
    content = b"".join(file.read_bytes() for file in sorted(archive.glob("*/part-*")))
    assert content.decode() == "one\n\N{REPLACEMENT CHARACTER}\n\n"
    assert collect_tuples(report) == [("a.log", 3, len(content), len("rest"))]


def test_ingest_processes_each_file_once_and_respects_batch_limit(
    spark, tmp_path, output
):
    (tmp_path / "in/a").mkdir(parents=True)
    for file_names in (["2.csv", "3.csv"], ["1.csv"]):
        for file_name in file_names:
            (tmp_path / "in/a" / file_name).write_text("\r".join(LINES))
        report = transport.ingest_folder(
            spark, str(tmp_path / "in"), output, options=RunOptions(None, batch_limit=1)
        )
    assert sorted(collect_tuples(report.read())) == [
        (f"a/{file_no}.csv", "a", 3, 2, 1) for file_no in (1, 2, 3)
    ]
    assert report.batches() == [0, 1, 2]


def get_task_count(spark):
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId())
        .first()
    )


def write_small_files(folder, num_files, feeds):
    paths = [f"feed{file_no % feeds}/{file_no}.csv" for file_no in range(num_files)]
    for path in paths:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text("\n".join(LINES))
    return paths


def test_ingest_reads_multiple_small_files_per_task(spark, tmp_path, output):
    paths = write_small_files(
        tmp_path / "in", 100 * spark.sparkContext.defaultParallelism, feeds=50
    )
    original_conf = spark.conf.getAll
    tasks_before = get_task_count(spark)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16m"):
        report = transport.ingest_folder(
            spark, str(tmp_path / "in"), output, options=CATCH_UP
        )
    assert get_task_count(spark) - tasks_before < len(paths) / 4
    assert sorted(collect_tuples(report.read())) == sorted(
        (path, path.split("/")[0], 3, 2, 1) for path in paths
    )
    assert spark.conf.getAll == original_conf


def test_stream_lists_multiple_files_per_task(spark, tmp_path, output):
    paths = write_small_files(
        tmp_path / "in", 100 * spark.sparkContext.defaultParallelism, feeds=1
    )
    tasks_before = get_task_count(spark)
    batch_sizes = []
    stream = stream_line_files(spark, str(tmp_path / "in"))
    run_batches(
        stream,
        output,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        CATCH_UP,
    )
    assert get_task_count(spark) - tasks_before < len(paths) / 4
    assert batch_sizes == [len(paths) * len(LINES)]


def test_archive_topic_defaults_to_console_and_skips_duplicates(
    spark, tmp_path, output, printed
):
    topic = StoredTopic(spark, tmp_path / "topic", "first")
    for offsets in ([5, 9], [7, 9, 10]):
        rows = [
            ("first", 0, offset, None, None, None if offset == 7 else b"%d" % offset)
            for offset in offsets
        ]
        write_parquet(
            tmp_path / f"topic/{offsets[0]}.parquet", rows, TOPIC_RECORDS_SCHEMA
        )
        transport.archive_topic(spark, topic, output, console=printed, options=CATCH_UP)
    assert printed == ["5", "9", "null", "10"]


def test_archive_topic_fails_fast_on_unwritable_path(spark, feed, output):
    with pytest.raises(OSError, match="cannot write to folder"):
        transport.archive_topic(
            spark, StoredTopic(spark, output, "first"), output, archive=f"{feed}/below"
        )


def test_cli_passes_rules_and_paths_to_jobs(spark, feed, tmp_path, output):
    cli.main(
        ["clean-history", "--source", feed, "--output", output, "--gap", "2m"], spark
    )
    assert spark.read.parquet(f"{output}/tracks").where("is_gap_end").count() == 2
    cli.main(
        [
            "save-query",
            "--name",
            "parse_positions",
            "--data-dir",
            str(tmp_path),
            "--output",
            output,
        ],
        spark,
    )
    assert spark.read.parquet(f"{output}/parse_positions").count() == 2


def test_cli_opens_stored_and_kafka_topics(spark, tmp_path, output):
    write_parquet(
        tmp_path / "topic/0.parquet",
        [("first", 0, 0, None, None, b"hello")],
        TOPIC_RECORDS_SCHEMA,
    )
    cli.main(
        [
            "tap-topic",
            "--topic",
            f"{tmp_path}/topic#first",
            "--output",
            output,
            "--catch-up",
            "--quiet",
        ],
        spark,
    )
    assert collect_tuples(spark.read.parquet(f"{output}/shown/*"), "shown") == [
        ("Stream Value: hello",)
    ]

    topic = cli.open_topic(
        spark, "kafka://a:9092,b:9092#first:12?start=latest&kafka.security.protocol=SSL"
    )
    assert (
        topic.brokers,
        topic.partitions,
        topic.read_options()["startingOffsets"],
    ) == ("a:9092,b:9092", 12, "latest")
    assert (
        topic.read_options()["kafka.security.protocol"]
        == topic.write_options()["kafka.security.protocol"]
        == "SSL"
    )
    with pytest.raises(ValueError, match="number of partitions"):
        cli.open_topic(spark, "kafka://a:9092#first")
