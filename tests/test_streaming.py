"""What streaming jobs promise beyond their final rows: timely output, bounded memory, and surviving failures."""

import random
import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import at, make_fix_rows, setting, collect_tuples, write_parquet
from tests.comparing import assert_same_rows, run_reference_query, run_sql
from wakeline.jobs import live_feed, live_fixes
from wakeline.plans.lineage import computed_once, materialize_to_parquet
from wakeline.plans.sizing import MIN_SLICE_ROWS_SETTING
from wakeline.queries.sql import statement
from wakeline.rules import ALERTING_RULES
from wakeline.schemas import FEED_LINES_SCHEMA, POSITION_FIXES, TOPIC_RECORDS_SCHEMA
from wakeline.sinks.console import stay_silent
from wakeline.sinks.tables import AppendTable, UpsertTable
from wakeline.sinks.text_files import read_lines
from wakeline.sources.folder import Folder
from wakeline.sources.tables import read_table, stream_folder
from wakeline.sources.topics import StoredTopic
from wakeline.streaming import rolling
from wakeline.streaming.arrivals import Arrivals, enforce_seq_order
from wakeline.streaming.event_time import (
    emit_finalized_fixes,
    with_newest_ts,
    with_partition_newest_ts,
)
from wakeline.streaming.replay import LOADS_SETTING, replay
from wakeline.streaming.steps import CATCH_UP, FINISH, RunOptions, run_steps


class StreamFolders:
    """A watched folder, and the output folder of the job that watches it."""

    def __init__(self, folder: Path) -> None:
        self.path = folder / "inbox"
        self.output = str(folder / "output")
        self.rows = 0

    def deliver(self, rows: list[tuple], schema: str) -> None:
        write_parquet(self.path / f"{self.rows}.parquet", rows, schema)
        self.rows += len(rows)
        # Streams order files by their modification time.
        time.sleep(0.02)

    def deliver_fixes(self, *fixes: tuple) -> None:
        self.deliver(make_fix_rows(fixes, first_seq=self.rows + 1), POSITION_FIXES)

    def run(self, spark, job, options=CATCH_UP):
        return job(spark, str(self.path), self.output, options=options).read()


@pytest.fixture
def inbox(tmp_path):
    return StreamFolders(tmp_path)


@pytest.fixture
def stored_tracks(monkeypatch):
    """For each step, the `plan` of the annotated fixes that it stores, their `columns` and their `times`."""
    seen = []

    def store(rows):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        stored = computed_once(rows)
        times = sorted(ts for (ts,) in collect_tuples(stored, "ts"))
        seen.append(SimpleNamespace(plan=plan, columns=rows.columns, times=times))
        return stored

    monkeypatch.setattr("wakeline.streaming.tracks.computed_once", store)
    return seen


@pytest.mark.parametrize(
    "clock",
    [
        with_newest_ts,
        partial(with_partition_newest_ts, partitions=1, idle_batches=None),
    ],
)
@pytest.mark.parametrize("slice_rows", [199, 200])
def test_a_batch_is_shuffled_for_its_event_times_only_if_it_exceeds_a_slice(
    spark, clock, slice_rows
):
    seconds = [seq * 37 % 211 for seq in range(200)]
    ts = F.timestamp_seconds(int(at(0).timestamp()) + F.col("id") * 37 % 211)
    fixes = (
        spark.range(0, 200, 1, 4)
        .selectExpr("id AS seq", "string(id div 200) AS feed", "id")
        .withColumn("ts", ts)
    )
    with setting(spark, MIN_SLICE_ROWS_SETTING, slice_rows):
        timed = clock(
            SimpleNamespace(values={}, number=0), Arrivals(fixes, 200, 0, 199)
        )
    assert ("Exchange hashpartitioning" in timed._jdf.queryExecution().toString()) == (
        slice_rows < 200
    )
    assert dict(collect_tuples(timed, "seq", "newest_ts")) == {
        n: at(max(seconds[:n])) if n else None for n in range(200)
    }


def test_a_session_is_delivered_when_it_closes_and_a_straggler_can_fuse_two(
    spark, inbox
):
    inbox.deliver_fixes(("a", 0, 1, 1), ("a", 10, 1, 1), ("a", 200, 1, 1))
    assert inbox.run(spark, live_fixes.annotate_sessions).isEmpty()

    inbox.deliver_fixes(("a", 80, 1, 1), ("a", 100, 1, 1), ("b", 440, 2, 2))
    delivered = inbox.run(spark, live_fixes.annotate_sessions).orderBy("ts")
    assert collect_tuples(
        delivered, "ts", "session_start", "session_end", "is_gap_start"
    ) == [
        (at(seconds), at(0), at(320), seconds == 200) for seconds in (0, 10, 100, 200)
    ]
    assert inbox.run(spark, live_fixes.annotate_sessions, FINISH).count() == 5
    assert inbox.run(spark, live_fixes.annotate_sessions, FINISH).count() == 5


def test_later_steps_read_only_the_fixes_that_had_to_wait(spark, inbox):
    stored, settled = [], []

    def advance(step, batch):
        fixes = emit_finalized_fixes(
            step,
            with_newest_ts(step, enforce_seq_order(step, batch, inbox.output)),
            ALERTING_RULES.gap,
        )
        stored.append(spark.read.parquet(*fixes.inputFiles()).count())
        settled.append(sorted(ts for (ts,) in collect_tuples(fixes, "ts")))

    for start in (0, 1000):
        inbox.deliver_fixes(
            *(("a", start + seconds, 1, 1) for seconds in range(0, 1000, 10))
        )
    run_steps(
        stream_folder(spark, inbox.path, POSITION_FIXES, max_files=1),
        inbox.output,
        advance,
        FINISH,
    )
    assert settled == [
        [*map(at, range(low, high, 10))]
        for low, high in ((0, 880), (880, 1880), (1880, 2000))
    ]
    assert stored == [100, 12 + 100, 12]
    assert not list(Path(inbox.output, "_state").glob("waiting_fixes-*"))


def test_unusable_fixes_copies_and_a_batch_of_late_fixes_add_no_rows(spark, inbox):
    inbox.deliver(
        [
            (1, "feed", at(0), None, "a", 1.0, 1.0),
            (2, "feed", at(0), at(0), None, 1.0, 1.0),
        ],
        POSITION_FIXES,
    )
    assert inbox.run(spark, live_fixes.annotate_sessions).isEmpty()
    inbox.deliver(2 * [(3, "feed", at(500), at(500), "a", 1.0, 1.0)], POSITION_FIXES)
    assert collect_tuples(
        inbox.run(spark, live_fixes.annotate_sessions, FINISH), "seq"
    ) == [(3,)]
    inbox.deliver_fixes(("late", 380, 1, 1))
    assert collect_tuples(
        inbox.run(spark, live_fixes.annotate_sessions, FINISH), "seq"
    ) == [(3,)]


def test_an_endless_session_does_not_keep_closed_ones_in_memory(spark, inbox):
    for day in range(3):
        brief = [
            ("brief", seconds, 2, 2)
            for seconds in range(80_000, 86_400, 100)
            if day == 0
        ]
        endless = [
            ("endless", 86_400 * day + seconds, 1, 1)
            for seconds in range(0, 86_400, 100)
        ]
        inbox.deliver_fixes(*sorted(brief + endless, key=lambda fix: fix[1]))
    assert (
        inbox.run(
            spark, live_fixes.annotate_sessions, RunOptions(every=None, batch_limit=1)
        ).count()
        == 64
    )
    parts = Path(inbox.output, "_state").glob("*parked_fixes-*")
    assert {
        mmsi for part in parts for mmsi in pq.read_table(part)["mmsi"].to_pylist()
    } == {"endless"}

    sessions = (
        inbox.run(spark, live_fixes.annotate_sessions, FINISH)
        .groupBy("mmsi", "session_start")
        .count()
    )
    assert sorted(collect_tuples(sessions)) == [
        ("brief", at(80_000), 64),
        ("endless", at(0), 3 * 864),
    ]


def test_an_interrupted_ending_is_completed_before_the_stream_goes_on(
    spark, inbox, monkeypatch
):
    append = AppendTable.append

    def fail_after_final_write(table, batch, rows):
        append(table, batch, rows)
        if batch % 2:
            raise OSError("interrupted")

    inbox.deliver_fixes(("a", 0, 1, 1), ("b", 9000, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", fail_after_final_write)
        inbox.run(spark, live_fixes.alert_silences, FINISH)
    inbox.deliver_fixes(("c", 30_000, 1, 1))
    assert sorted(
        collect_tuples(inbox.run(spark, live_fixes.alert_silences), "mmsi")
    ) == [("a",), ("b",)]


def test_a_batch_that_is_retried_after_its_upsert_counts_once(
    spark, inbox, monkeypatch
):
    merge = UpsertTable.merge

    def fail_after_merging(table, batch, rows):
        merge(table, batch, rows)
        raise OSError("interrupted")

    inbox.deliver_fixes(("a", 50, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge", fail_after_merging)
        inbox.run(spark, live_fixes.keep_latest_positions)
    inbox.deliver_fixes(("a", 0, 2, 2))
    assert collect_tuples(
        inbox.run(spark, live_fixes.keep_latest_positions), "ts", "latitude", "fixes"
    ) == [(at(50), 1, 2)]


def test_patterns_are_sought_only_at_the_ends_of_runs_and_where_sessions_open(
    spark, inbox, stored_tracks
):
    moors = [("a", t, 1 + min(t, 300) / 20_000, 1) for t in range(0, 1000, 10)]
    inbox.deliver_fixes(*moors, (None, 1000, 1, 1))
    matches = inbox.run(spark, live_fixes.detect_patterns, FINISH)
    assert sorted(collect_tuples(matches, "pattern", "first_ts", "last_ts")) == [
        ("pause_onset", at(300), at(310)),
        ("signal_resumption", at(0), at(0)),
    ]
    assert stored_tracks[0].times == [*map(at, (0, 10, 300, 310, 860, 870))]
    assert stored_tracks[0].plan.count("Sort [") == 1


def test_patterns_match_across_noise_slices_and_batches(
    spark, inbox, tiny_slices, tmp_path
):
    dice, fixes = random.Random(1), []
    for mmsi, count in (("hot", 400), ("b", 40), ("c", 40), (None, 5)):
        seconds, latitude, is_moving = 0, 1.0, False
        for _ in range(count):
            seconds += dice.choice([0, 3, 5, 5, 9, 15, 40, 130]) * (
                1 if mmsi == "hot" else 2
            )
            is_moving ^= dice.random() < 0.2
            latitude += is_moving * 0.0001
            fixes.append((mmsi, seconds, latitude + (dice.random() < 0.1), 1))
    # Of these brief visits, those of three fixes are stops. The first batch settles them only in part.
    fixes += [
        (f"visitor {count}", 870 + 4 * turn, 2, 2)
        for count in range(1, 7)
        for turn in range(count)
    ]
    fixes += [("visitor 3", 1500 + 4 * turn, 2, 2) for turn in range(3)] + [
        ("d", 999, 3, 3)
    ]
    fixes.sort(key=lambda fix: fix[1])
    for start, end in ((0, 1000), (1000, 5000), (5000, 50_000)):
        inbox.deliver_fixes(*(fix for fix in fixes if start <= fix[1] < end))
    write_parquet(
        tmp_path / "position_fixes.parquet", make_fix_rows(fixes), POSITION_FIXES
    )
    wanted = run_reference_query(str(tmp_path), "stream_patterns")
    assert set(wanted["pattern"].to_pylist()) == {
        "signal_resumption",
        "pause_onset",
        "vessel_stop",
    }
    options = RunOptions(None, end_of_input=True, batch_limit=1)
    assert_same_rows(inbox.run(spark, live_fixes.detect_patterns, options), wanted)


def test_an_ongoing_stop_is_reported_once_while_it_lasts(spark, inbox):
    for minutes, alerts in ((range(0, 9), 0), (range(9, 15), 1), (range(15, 30), 1)):
        inbox.deliver_fixes(*(("a", 60 * minute, 1, 1) for minute in minutes))
        found = inbox.run(spark, live_fixes.alert_ongoing_stops)
        assert (
            collect_tuples(found, "stop_start", "alert_ts")
            == [(at(60), at(660))] * alerts
        )


def test_encounters_store_only_what_contacts_need_and_sort_once(
    spark, inbox, stored_tracks
):
    sailing = [
        (mmsi, t, 1 + t / 20_000, east)
        for t in range(0, 600, 60)
        for mmsi, east in (("a", 1), ("b", 1.001))
    ]
    moored = [("moored", t, 1, 1) for t in range(1, 600, 60)]
    inbox.deliver_fixes(
        *sorted(sailing + moored, key=lambda fix: fix[1]), (None, 600, 1, 1)
    )
    assert inbox.run(spark, live_fixes.warn_close_encounters).isEmpty()
    # The moored vessel leaves. Its first leg starts at a pause, which is kept because the track goes on from it.
    inbox.deliver_fixes(
        ("moored", 601, 1.003, 1),
        ("c", 590, 0.999, 1),
        ("c", 620, 1.001, 1),
        ("c", 620, 1.001, 1),
    )
    warnings = inbox.run(spark, live_fixes.warn_close_encounters, FINISH)
    assert sorted(
        collect_tuples(warnings, "mmsi_a", "mmsi_b", "window_start", "contacts")
    ) == [
        ("a", "b", at(0), 9),
        ("c", "moored", at(600), 1),
    ]
    assert [ts for ts in stored_tracks[0].times if ts.second] == [at(1), at(421)]
    assert all(
        step.plan.count("Sort [") == 1 and "bearing_deg" not in step.columns
        for step in stored_tracks
    )


def test_a_vessel_that_never_returns_raises_a_silence_alert(spark, inbox):
    inbox.deliver_fixes(("gone", 0, 1, 1), ("here", 2 * 8100, 2, 2))
    assert collect_tuples(
        inbox.run(spark, live_fixes.alert_silences), "mmsi", "silent_at"
    ) == [("gone", at(8100))]


def test_cleaning_survives_a_failure_in_the_middle_of_a_batch(
    spark, sliced_dir, printed
):
    """The console fails once, after the batch has written its table and text files but before it commits."""
    calls, outputs = [], []

    def failing_console(lines):
        calls.append(None)
        if len(calls) == 2:
            raise OSError("the console is gone")
        printed(lines)

    def job(spark, source, output, options):
        outputs.append(output)
        run = partial(
            live_feed.clean_live_tracks,
            spark,
            source,
            output,
            write_text=True,
            console=failing_console,
        )
        try:
            return run(options=options)
        except StreamingQueryException:
            return run(options=options)

    with setting(spark, LOADS_SETTING, 3):
        tracks = replay(
            read_table(spark, sliced_dir, "feed_lines"), F.col("seq"), job
        ).read()
    assert len(calls) == 5
    assert_same_rows(tracks, run_reference_query(sliced_dir, "track_cleaning_job"))
    assert len(printed) == tracks.count()
    assert sorted(
        line
        for (line,) in collect_tuples(read_lines(spark, f"{outputs[0]}/text"), "line")
    ) == sorted(printed)
    invalid = sum(
        run_reference_query(sliced_dir, "feed_quality_report")["invalid"].to_pylist()
    )
    assert (
        AppendTable(spark, f"{outputs[0]}/quarantine")
        .read()
        .where("reason IS NOT NULL")
        .count()
        == invalid
    )


def test_alerts_reach_both_the_console_and_small_hourly_files(
    spark, awkward_dir, printed
):
    job = partial(live_feed.file_stop_alerts, max_file_bytes=1000, console=printed)
    files = replay(read_table(spark, awkward_dir, "feed_lines"), F.col("seq"), job)
    alerts = ["LongTermStop Event"] * run_reference_query(
        awkward_dir, "stop_alert_console_job"
    ).num_rows
    folders, lines = zip(*collect_tuples(files.read()))
    assert printed == list(lines) == alerts
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", folder) for folder in folders)
    assert (
        max(
            file.stat().st_size
            for file in Path(files.folder.path.removeprefix("file:")).glob("2*/part*")
        )
        <= 1000
    )


def test_stop_alerts_forget_the_sessions_that_can_open_no_more_matches(
    spark, inbox, printed
):
    for hour in range(4):
        times = [3600 * hour + seconds for seconds in (0, 5, 10, 15)]
        inbox.deliver(
            [(t, "a", at(t), f"{at(t).timestamp()},vessel {hour},1,1") for t in times],
            FEED_LINES_SCHEMA,
        )
    job = partial(live_feed.print_stop_alerts, console=printed)
    alerts = inbox.run(spark, job, RunOptions(None, batch_limit=1))
    assert sorted(collect_tuples(alerts, "mmsi", "pause_ts")) == [
        (f"vessel {n}", at(3600 * n + 5)) for n in range(3)
    ]
    (remembered,) = Path(inbox.output, "_state").glob("session_openings-*")
    assert pq.read_table(remembered)["mmsi"].to_pylist() == ["vessel 2"]


def make_kafka_record(partition, offset, seconds):
    return (
        "first",
        partition,
        offset,
        at(seconds),
        None,
        f"{at(seconds).timestamp()},7,1,1".encode(),
    )


@pytest.mark.parametrize("batches", [1, 4, 10])
def test_partitions_that_advance_unevenly_lose_nothing(
    spark, awkward_dir, inbox, printed, batches
):
    progress = F.percent_rank().over(
        Window.partitionBy("topic", "partition_no").orderBy("record_offset")
    )
    load = F.floor(
        (batches - 0.01) * F.pow(progress, F.pow(2, F.col("partition_no") - 1))
    )
    records = collect_tuples(
        read_table(spark, awkward_dir, "topic_records").withColumn("load", load)
    )
    for number in range(batches):
        inbox.deliver(
            [row[:-1] for row in records if row[-1] == number], TOPIC_RECORDS_SCHEMA
        )
    topic = StoredTopic(
        spark, inbox.path, "first", partitions=len({row[1] for row in records})
    )

    def run(job, console):
        options = RunOptions(None, end_of_input=True, batch_limit=1)
        return job(
            spark,
            topic,
            f"{inbox.output}/{job.__name__}",
            console=console,
            options=options,
        )

    jobs = (
        live_feed.clean_live_tracks,
        live_feed.audit_sessions,
        live_feed.print_stop_alerts,
    )
    with ThreadPoolExecutor() as pool:
        tracks, sessions, alerts = pool.map(
            run, jobs, (stay_silent, stay_silent, printed)
        )
    assert_same_rows(
        tracks.read().select("seq.*", "*").drop("seq"),
        run_reference_query(awkward_dir, "topic_to_tracks_job"),
    )
    counted = f"SELECT mmsi, session_start, session_end, count(*) AS fixes FROM ({statement('topic_annotated', '135')})"
    assert_same_rows(sessions.read(), run_sql(awkward_dir, f"{counted} GROUP BY ALL"))
    matches = run_reference_query(awkward_dir, "topic_to_alerts_job").select(range(4))
    assert_same_rows(alerts.read().select(*matches.column_names), matches)
    assert printed == ["LongTermStop Event"] * matches.num_rows
    assert not any(
        table.read(*table.batches()[:-1]).isEmpty()
        for table in (tracks, sessions, alerts)
    )


def test_an_idle_partition_is_not_waited_for_and_an_old_offset_is_set_aside(
    spark, inbox, printed
):
    inbox.deliver(
        [
            make_kafka_record(0, 0, 0),
            make_kafka_record(0, 2, 10),
            make_kafka_record(1, 0, 20),
        ],
        TOPIC_RECORDS_SCHEMA,
    )
    inbox.deliver(
        [make_kafka_record(0, 1, 5), make_kafka_record(0, 3, 20_000)],
        TOPIC_RECORDS_SCHEMA,
    )
    topic = StoredTopic(spark, inbox.path, "first", 3)
    options = RunOptions(None, batch_limit=1, idle_batches=1)
    sessions = live_feed.audit_sessions(
        spark, topic, inbox.output, console=printed, options=options
    )
    assert collect_tuples(sessions.read(), "session_start", "fixes") == [(at(0), 3)]
    assert collect_tuples(
        spark.read.parquet(f"{inbox.output}/out_of_order/*"), "record_offset"
    ) == [(1,)]


def test_a_file_that_lands_after_its_turn_is_set_aside_with_a_warning(
    spark, inbox, caplog
):
    for numbers in ([3, 4], [1, 2, 5]):
        inbox.deliver(
            [(seq, "a", at(0), f"line {seq}") for seq in numbers], FEED_LINES_SCHEMA
        )
    forwarded = inbox.run(
        spark, live_feed.forward_without_repeats, RunOptions(None, batch_limit=1)
    )
    assert sorted(collect_tuples(forwarded, "seq")) == [(3,), (4,), (5,)]
    set_aside = spark.read.parquet(f"{inbox.output}/out_of_order/*")
    assert sorted(collect_tuples(set_aside, "seq", "reason")) == [
        (1, "seq_already_passed"),
        (2, "seq_already_passed"),
    ]
    assert "2 rows came out of order" in caplog.text


def test_text_files_roll_by_age_and_idle_time_and_not_with_every_batch(
    spark, inbox, monkeypatch
):
    times = [0, 200, 400, 600, 650, 1000, 1010]
    rolled = []
    files = SimpleNamespace(
        append=lambda _, lines: rolled.append(
            sorted(seq for (seq,) in collect_tuples(lines, "seq"))
        )
    )
    for seconds in times:
        inbox.deliver([(seconds, "a", at(0), "line")], FEED_LINES_SCHEMA)
    monkeypatch.setattr(
        rolling, "time", SimpleNamespace(time=iter([*times, 1011]).__next__)
    )
    roll = partial(
        rolling.roll_lines,
        files=files,
        max_age=timedelta(minutes=10),
        max_idle=timedelta(minutes=5),
    )
    run_steps(
        stream_folder(spark, inbox.path, FEED_LINES_SCHEMA, max_files=1),
        inbox.output,
        roll,
        FINISH,
    )
    assert rolled == [[0, 200, 400, 600], [650, 1000], [1010]]


def test_a_topic_can_be_the_feed(spark, inbox, printed):
    inbox.deliver(
        [
            make_kafka_record(0, 0, 0),
            make_kafka_record(1, 0, 9000),
            make_kafka_record(0, 1, 9001),
        ],
        TOPIC_RECORDS_SCHEMA,
    )
    inbox.deliver(
        [
            make_kafka_record(0, 2, 9001),
            make_kafka_record(1, 1, 9002),
            ("other", *make_kafka_record(1, 2, 9003)[1:]),
        ],
        TOPIC_RECORDS_SCHEMA,
    )
    topic = StoredTopic(spark, inbox.path, "first")
    options = RunOptions(None, end_of_input=True, batch_limit=1)
    sessions = live_feed.audit_sessions(
        spark, topic, inbox.output, console=printed, options=options
    )
    assert sorted(collect_tuples(sessions.read(), "session_start", "fixes")) == [
        (at(0), 1),
        (at(9000), 3),
    ]
    assert len(printed) == 2


def test_a_live_job_waits_for_its_input_and_keeps_only_its_latest_memory(spark, inbox):
    totals = []

    def advance(step, lines):
        step.remember("lines", step.with_recalled("lines", lines))
        totals.append(step.recall("lines").count())

    stream = stream_folder(spark, inbox.path, FEED_LINES_SCHEMA)
    options = RunOptions(every=timedelta(milliseconds=100))
    job = threading.Thread(
        target=run_steps, args=(stream, inbox.output, advance, options)
    )
    job.start()
    while job.is_alive() and not spark.streams.active:
        time.sleep(0.05)
    (query,) = spark.streams.active
    try:
        for seq in range(3):
            query.processAllAvailable()
            hidden = Path(
                write_parquet(
                    inbox.path / "_landing",
                    [(seq, "a", at(0), "line")],
                    FEED_LINES_SCHEMA,
                )
            )
            hidden.rename(inbox.path / f"{seq}.parquet")
            while len(totals) <= seq:
                query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
        job.join()
    assert totals == [1, 2, 3]
    (remembered,) = Path(inbox.output, "_state").glob("lines-*")
    assert pq.read_table(remembered).num_rows == 3


def test_a_batch_leaves_no_scratch_tables_behind(spark, inbox):
    inbox.deliver([(1, "a", at(0), "line")], FEED_LINES_SCHEMA)
    stream = stream_folder(spark, inbox.path, FEED_LINES_SCHEMA)
    files = []
    run_steps(
        stream,
        inbox.output,
        lambda _, lines: files.extend(materialize_to_parquet(lines).inputFiles()),
        CATCH_UP,
    )
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_throughput_remembers_only_recent_panes_and_still_counts_stragglers(
    spark, inbox
):
    def counts():
        windows = inbox.run(spark, live_fixes.monitor_throughput).orderBy(
            "window_start"
        )
        return collect_tuples(windows, "line_count", "invalid_lines", "vessels")

    inbox.deliver(
        [
            (1, "a", at(0), "1,7,1,1"),
            (2, "a", at(1), "1,7,1,1"),
            (3, "a", at(3600), None),
        ],
        FEED_LINES_SCHEMA,
    )
    assert counts() == [(2, 0, 1), (2, 0, 1), (1, 1, 0), (1, 1, 0)]
    inbox.deliver(
        [(4, "a", at(2), "1,7,1,1"), (5, "a", at(300), "1,8,1,1")], FEED_LINES_SCHEMA
    )
    assert counts() == [(3, 0, 1), (4, 0, 2), (1, 0, 1), (1, 1, 0), (1, 1, 0)]
    assert {
        pq.read_table(part).num_rows
        for part in Path(inbox.output, "_state").glob("panes-*")
    } == {1}


@pytest.mark.parametrize(
    "settings", [{"end_of_input": True}, {"batch_limit": 0}, {"idle_batches": 0}]
)
def test_senseless_options_are_refused(settings):
    with pytest.raises(ValueError):
        RunOptions(**settings)
