"""Tests for sources and sinks."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from tests.building import at, make_df, setting, collect_tuples
from wakeline.plans.sizing import MIN_SLICE_ROWS_SETTING
from wakeline.sinks import console
from wakeline.sinks.tables import AppendTable, UpsertTable
from wakeline.sinks.text_files import HourlyFileSink, read_lines, write_lines
from wakeline.sources.folder import Folder
from wakeline.sources.line_files import read_line_files
from wakeline.sources.listing import (
    LISTING_PARALLELISM_SETTING,
    OPEN_COST_SETTING,
    many_small_files,
)
from wakeline.sources.topics import (
    KafkaTopic,
    StoredTopic,
    split_into_ordered_batches,
    scan_topic,
)

MESSAGES_SCHEMA = "feed string, line_no bigint, record_value string"


@pytest.mark.parametrize("block_bytes", [4, 7, 1000])
def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, block_bytes):
    (tmp_path / "lines.csv").write_bytes(
        "\N{BYTE ORDER MARK}a\r\nb\rc\n\n\r\r\né é é é é\nlast".encode()
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", block_bytes):
        lines = sorted(
            collect_tuples(read_line_files(spark, str(tmp_path)), "line_no", "line")
        )
    assert lines == list(
        enumerate(["a", "b", "c", "", "", "", "é é é é é", "last"], start=1)
    )


def test_listing_config_respects_user_overrides_and_resets_after_last_job(
    spark, tmp_path
):
    with setting(spark, OPEN_COST_SETTING, 12345):
        with ExitStack() as first_job, ExitStack() as second_job:
            first_job.enter_context(many_small_files(spark, str(tmp_path)))
            second_job.enter_context(many_small_files(spark, str(tmp_path)))
            first_job.close()
            assert spark.conf.get(LISTING_PARALLELISM_SETTING) == str(
                spark.sparkContext.defaultParallelism
            )
            assert spark.conf.get(OPEN_COST_SETTING) == "12345"
        assert spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None
        assert spark.conf.get(OPEN_COST_SETTING) == "12345"


def test_text_lines_round_trip(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}a",
        "",
        "b\r",
        " c ",
        "\N{BYTE ORDER MARK}",
        "\N{BYTE ORDER MARK}d",
    ]
    write_lines(
        make_df(spark, zip(lines), "line string").coalesce(1),
        f"{tmp_path}/text",
        max_file_bytes=10,
    )
    assert sorted(collect_tuples(read_lines(spark, str(tmp_path)), "line")) == sorted(
        zip(lines)
    )


def test_stored_topic_continues_offsets_and_skips_retries_without_listing_files(
    spark, tmp_path, monkeypatch
):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, *prefix: listed_paths.append(folder.path)
        or original_names(folder, *prefix),
    )
    topic = StoredTopic(spark, tmp_path, "first")
    for delivery_id, line_numbers in (
        ("one", [2, 1]),
        ("two", [3]),
        ("two", [3]),
        ("three", [4]),
        ("one", [2, 1]),
    ):
        topic.publish(
            make_df(spark, [("a", n, "x") for n in line_numbers], MESSAGES_SCHEMA),
            ["feed", "line_no"],
            delivery_id,
        )
    assert sorted(collect_tuples(topic.read(), "record_offset", "line_no")) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert topic.folder.path not in listed_paths


@pytest.mark.parametrize("name", ["", "first,second", "two words", ["first"], None])
def test_requires_exactly_one_topic_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="exactly one topic"):
        StoredTopic(spark, tmp_path, name)


def test_converts_rows_to_and_from_kafka_schema(spark):
    topic = KafkaTopic(spark, "broker:9092", "first", partitions=1)
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "first",
        "kafka.acks": "all",
    }
    assert topic.read_options(batch_limit=5)["maxOffsetsPerTrigger"] == "5"

    kafka_df = topic.to_kafka(
        make_df(spark, [("a", 2, "second"), ("a", 1, "é")], MESSAGES_SCHEMA),
        ["feed", "line_no"],
    )
    assert collect_tuples(kafka_df, "partition", "value") == [
        (0, "é".encode()),
        (0, b"second"),
    ]
    assert [tuple(header) for header in kafka_df.first().headers] == [
        ("feed", b"a"),
        ("line_no", b"1"),
    ]

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = topic.from_kafka(
        make_df(spark, [(None, b"x\xff", "first", 3, 8, at(0))], schema)
    )
    assert collect_tuples(scan_topic(records_df, "first")) == [
        ("first-3", 8, at(0), "x\N{REPLACEMENT CHARACTER}")
    ]


def test_skewed_feeds_are_split_into_bounded_ordered_batches(spark):
    rows = [
        (feed, n, "x")
        for feed, size in (("a", 900), ("b", 700), ("cold", 5))
        for n in range(size)
    ]
    with setting(spark, MIN_SLICE_ROWS_SETTING, 200):
        batches = [
            sorted(collect_tuples(batch_df))
            for batch_df in split_into_ordered_batches(
                make_df(spark, rows[::-1], MESSAGES_SCHEMA), ["feed", "line_no"]
            )
        ]
    assert sorted(sum(batches, []), key=lambda row: row[0]) == rows
    assert max(map(len, batches)) < 600


def test_append_table_discards_failed_batch(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    table.append(0, spark.range(2))
    with pytest.raises(Exception, match="made up"):
        table.append(
            1, spark.range(8).selectExpr("if(id = 7, raise_error('made up'), id) AS id")
        )
    table.append(0, spark.range(5))
    assert (table.batches(), table.read().count()) == ([0], 2)


def test_upsert_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["key"])
    expected = {}
    for batch_id in range(19):
        upsert_key = batch_id % 5
        delete_key = batch_id * 2 % 7
        upserts_df = make_df(spark, [(upsert_key, batch_id)], "key int, value int")
        table.merge(batch_id, upserts_df, make_df(spark, [(delete_key,)], "key int"))
        expected.pop(delete_key, None)
        expected[upsert_key] = batch_id
    assert table.folder.names("snapshot-")
    for reader in (table, UpsertTable(spark, tmp_path, ["key"])):
        assert sorted(collect_tuples(reader.read())) == sorted(expected.items())


def test_hourly_file_sink_resumes_interrupted_write(spark, tmp_path, monkeypatch):
    sink = HourlyFileSink(spark, tmp_path, max_file_bytes=2)
    lines_df = spark.range(4).selectExpr("string(id)")
    original_move = Folder.move

    def fail_on_second_file(folder, name, target, new_name):
        if target.names("part-"):
            raise OSError("interrupted")
        original_move(folder, name, target, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", fail_on_second_file)
        sink.append("one", lines_df)
    assert sink.read().count() == 1
    for _ in range(2):
        sink.append("one", lines_df)
    assert sorted(collect_tuples(sink.read(), "line")) == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
    ]


def test_console_prints_all_lines_without_truncation(capfdbinary):
    lines = [b"short\n"] * 2000 + [b"x" * 50_000 + b"\n", b"\n"]
    list(console._print_batches(iter([pa.record_batch({"line": lines})])))
    assert capfdbinary.readouterr().out == b"".join(lines)
