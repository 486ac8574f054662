"""Command-line interface that runs the relay and detectors as services and the built-in queries as batch jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql.functions import col

from clickguard.errors import SettingsError
from clickguard.jobs.backfill import Backfill
from clickguard.jobs.feed import FileFollower
from clickguard.plans.catalog import all_queries
from clickguard.session import build_session
from clickguard.settings import MinuteDetection, Properties, WindowDetection
from clickguard.sources.files import (
    find_changed_files,
    read_complete_lines,
    read_lines,
    stream_lines,
)
from clickguard.storage.workspace import scratch_space, resolve_shared_path
from clickguard.streaming.ingest import relay
from clickguard.streaming.monitor import monitor_query
from clickguard.streaming.service import (
    Deployment,
    configured_block_list,
    configured_topic,
)

log = logging.getLogger(__name__)

DETECTORS = {"window": WindowDetection, "minute": MinuteDetection}
RELAY_TRIGGER_SECONDS = 2


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:36}{query.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a built-in query on archived tables and write its result as Parquet."""
    with scratch_space():
        all_queries()[args.query](build_session(args.query), args.data).write.parquet(
            args.output
        )


def _relay_files(args: argparse.Namespace) -> None:
    """Forward each new partner file to the topic, line by line."""
    topic = configured_topic(Properties.load(*args.settings), DETECTORS[args.detector])
    spark = build_session("relay")
    job = relay(
        stream_lines(spark, args.drop),
        resolve_shared_path(spark, args.checkpoint),
        topic,
    )
    job.start(None if args.once else RELAY_TRIGGER_SECONDS).awaitTermination()


def _follow_files(args: argparse.Namespace) -> None:
    """Publish the lines appended to partner files since the last run, each in a message envelope."""
    topic = configured_topic(Properties.load(*args.settings), DETECTORS[args.detector])
    spark = build_session("follow")
    follower = FileFollower(spark, resolve_shared_path(spark, args.checkpoint), topic)
    # Files in different folders may share a name, so they are identified by URI.
    if paths := find_changed_files(
        args.drop, follower.positions().toDF("file_uri", "position")
    ):
        with scratch_space():
            follower.run(
                read_complete_lines(spark, paths).withColumn(
                    "file_name", col("file_uri")
                )
            )


def _run_backfill(args: argparse.Namespace) -> None:
    """Process all partner files in one batch and write rejects, detections and a block list."""
    detection = WindowDetection.from_properties(Properties.load(*args.settings))
    spark = build_session("backfill")
    with scratch_space():
        Backfill(spark, args.output, detection).run(read_lines(spark, args.drop))


def _run_detector(args: argparse.Namespace) -> None:
    """Run a detector that reads from the topic and writes to the block list."""
    properties = Properties.load(*args.settings)
    spark = build_session(f"{args.detector} detector")
    query = Deployment.from_properties(
        spark, properties, DETECTORS[args.detector]
    ).start(spark, args.once)
    for health in monitor_query(query):
        log.log(
            (
                logging.INFO
                if health.meets_latency and not health.alert
                else logging.WARNING
            ),
            "%s",
            health,
        )


def _print_block_list(args: argparse.Namespace) -> None:
    """Print the active entries of the block list as JSON lines."""
    properties = Properties.load(*args.settings)
    active_df = configured_block_list(
        build_session("blocked"), properties, DETECTORS[args.detector]
    ).active()
    for entry in active_df.toJSON().toLocalIterator():
        print(entry)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "query": {"choices": all_queries(), "metavar": "query"},
        "--data": {"required": True, "help": "the folder of the archived tables"},
        "--drop": {"required": True, "help": "the folder that partners write to"},
        "--output": {"required": True, "help": "a new folder for the result"},
        "--checkpoint": {
            "required": True,
            "help": "the folder in which progress is kept",
        },
        "--settings": {
            "action": "append",
            "default": [],
            "help": "a properties file; later ones win",
        },
        "--detector": {
            "choices": DETECTORS,
            "default": "window",
            "help": "the detector whose settings apply",
        },
        "--once": {
            "action": "store_true",
            "help": "stop after the input that is there now",
        },
    }
    config_args = ["--settings", "--detector"]
    commands = {
        "list": (_list_queries, []),
        "run": (_run, ["query", "--data", "--output"]),
        "backfill": (_run_backfill, ["--drop", "--output", "--settings"]),
        "relay": (_relay_files, ["--drop", "--checkpoint", "--once", *config_args]),
        "follow": (_follow_files, ["--drop", "--checkpoint", *config_args]),
        "detect": (_run_detector, ["--once", *config_args]),
        "blocked": (_print_block_list, config_args),
    }
    parser = argparse.ArgumentParser(
        prog="clickguard", description="Find and block bots in click streams."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 2 if the settings are invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickguard").setLevel(logging.INFO)
    try:
        args.command(args)
    except SettingsError as error:
        log.error("%s", error)
        return 2
    return 0
