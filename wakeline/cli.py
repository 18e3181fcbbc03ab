"""Command-line interface for all jobs and queries: `python -m wakeline COMMAND --help`.

Each subcommand calls one function, and its options are generated from that function's signature.
"""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import timedelta
from typing import get_args
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from wakeline.jobs import history, live_feed, live_fixes, merges, models, transport
from wakeline.queries.catalog import save_query
from wakeline.rules import TrackRules
from wakeline.session import build_session
from wakeline.sinks.console import print_lines, stay_silent
from wakeline.sources.topics import KafkaTopic, StoredTopic, Topic
from wakeline.streaming.steps import RunOptions

COMMANDS: Sequence[Callable] = (
    live_feed.clean_live_tracks,
    live_feed.print_stop_alerts,
    live_feed.file_stop_alerts,
    live_feed.publish_stop_alerts,
    live_feed.audit_sessions,
    live_feed.forward_without_repeats,
    live_fixes.annotate_sessions,
    live_fixes.detect_patterns,
    live_fixes.alert_silences,
    live_fixes.alert_ongoing_stops,
    live_fixes.warn_close_encounters,
    live_fixes.divert_late_fixes,
    live_fixes.track_event_time,
    live_fixes.keep_latest_positions,
    live_fixes.summarize_delays,
    live_fixes.monitor_throughput,
    transport.tap_topic,
    transport.publish_files,
    transport.tail_files,
    transport.archive_topic,
    transport.relay_files,
    transport.ingest_folder,
    history.clean_history,
    history.quarantine_lines,
    history.replay_tracks,
    history.replay_stop_alerts,
    history.export_tracks,
    history.build_track_store,
    history.sketch_vessel_counts,
    merges.merge_backfill,
    merges.merge_session_load,
    models.learn_noise_filter,
    models.learn_activity,
    models.learn_vessel_kind,
    models.learn_forecast,
    models.cluster_sessions,
    models.rank_unusual_sessions,
    save_query,
)

_TOPIC_HELP = (
    "kafka://BROKERS#NAME:PARTITIONS, or FOLDER#NAME[:PARTITIONS] for a topic stored as a table; "
    "settings may follow, as in ?start=latest&kafka.security.protocol=SSL"
)
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"wakeline {args.command}")
    args.job(
        spark,
        **{
            p.name: _resolve_argument(spark, p, args)
            for p in _get_job_parameters(args.job)
        },
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Vessel-track analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job in COMMANDS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as `135m`, `20s` or `500ms` into a timedelta."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)(ms|s|m|h|d)", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 20s or 135m"
        )
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def open_topic(spark: SparkSession, address: str) -> Topic:
    location, _, name = address.rpartition("#")
    if not location:
        raise ValueError(f"a topic is given as {_TOPIC_HELP}, not as {address!r}")
    name, _, query = name.partition("?")
    name, _, partitions = name.partition(":")
    options = dict(parse_qsl(query))
    starting_offsets = options.pop("start", "earliest")
    if not location.startswith("kafka://"):
        return StoredTopic(
            spark,
            location,
            name,
            *([int(partitions)] if partitions else []),
            start=starting_offsets,
        )
    if not partitions:
        raise ValueError(
            f"a Kafka topic needs its number of partitions, as in {location}#{name}:12"
        )
    return KafkaTopic(
        spark,
        location.removeprefix("kafka://"),
        name,
        int(partitions),
        starting_offsets,
        options,
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _get_parameter_types(parameter: inspect.Parameter) -> tuple:
    return get_args(parameter.annotation) or (parameter.annotation,)


def _accepts_topic(parameter: inspect.Parameter) -> bool:
    return Topic in _get_parameter_types(
        parameter
    ) or StoredTopic in _get_parameter_types(parameter)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def add_option(
        name: str, arg_type: type, default: object, help_text: str | None = None
    ) -> None:
        flag = f"--{name.replace('_', '-')}"
        if arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, required=True, help=help_text)
        else:
            help_text = help_text or (
                None if default is None else f"default: {default}"
            )
            parser.add_argument(
                flag,
                type=duration if arg_type is timedelta else arg_type,
                default=default,
                help=help_text,
            )

    if parameter.annotation is TrackRules:
        for field in fields(TrackRules):
            add_option(field.name, field.type, getattr(parameter.default, field.name))
    elif parameter.annotation is RunOptions:
        add_option(
            "every", timedelta, parameter.default.every, "interval between batches"
        )
        add_option("catch_up", bool, False, "stop once the present input is done")
        add_option(
            "end_of_input", bool, False, "catch up, then close whatever is still open"
        )
        add_option("batch_limit", int, None, "most files or Kafka records per batch")
        add_option(
            "idle_batches",
            int,
            None,
            "stop waiting for a topic partition after this many batches without a fix",
        )
    elif parameter.name == "console":
        add_option("quiet", bool, False, "print nothing")
    elif _accepts_topic(parameter):
        add_option(
            parameter.name,
            str,
            parameter.default,
            "a folder, or " * (str in _get_parameter_types(parameter)) + _TOPIC_HELP,
        )
    else:
        add_option(
            parameter.name, _get_parameter_types(parameter)[0], parameter.default
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is TrackRules:
        return replace(
            parameter.default,
            **{field.name: getattr(args, field.name) for field in fields(TrackRules)},
        )
    if parameter.annotation is RunOptions:
        trigger_interval = None if args.catch_up or args.end_of_input else args.every
        return RunOptions(
            trigger_interval, args.end_of_input, args.batch_limit, args.idle_batches
        )
    if parameter.name == "console":
        return stay_silent if args.quiet else print_lines
    value = getattr(args, parameter.name)
    if _accepts_topic(parameter) and (
        "#" in value or str not in _get_parameter_types(parameter)
    ):
        return open_topic(spark, value)
    return value
