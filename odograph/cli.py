"""Command-line interface. Run with ``python -m odograph <command>`` or ``spark-submit``."""

import argparse
import logging
import os
import signal
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from odograph import plans, schema, settings
from odograph.jobs import history, intake, tracking
from odograph.operators.prepare import clean
from odograph.session import KAFKA_PACKAGE, create_session, stop
from odograph.sinks.console import console_writer
from odograph.sinks.topics import FolderTopic, KafkaTopic, Topic
from odograph.sinks.tracking import ExistingFolderSink
from odograph.sources import kafka
from odograph.sources.captures import read_capture, stream_capture
from odograph.sources.tables import POSITION_TOPIC
from odograph.storage import new_scratch_path
from odograph.streaming import aggregates, deliveries, vehicles
from odograph.streaming.archive import ArchiveJob
from odograph.streaming.dashboard import LiveDashboard
from odograph.streaming.deduplication import DeduplicationJob
from odograph.streaming.fanout import Fanout
from odograph.streaming.job import StreamJob, await_termination
from odograph.streaming.replay import daily_steps, replay

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "dashboard": LiveDashboard,
    "archive": ArchiveJob,
    "window-counts": aggregates.WindowCounts,
    "sliding-delay-rate": aggregates.SlidingDelayRate,
    "status-totals": aggregates.StatusTotals,
    "active-fleet": aggregates.ActiveFleet,
    "closed-minutes": aggregates.FinalizedMinuteTrend,
    "deduplication": DeduplicationJob,
    "late-messages": vehicles.LateMessages,
    "speeding-alerts": vehicles.SpeedingAlerts,
    "vehicle-positions": vehicles.VehiclePositions,
    "vehicle-sessions": vehicles.VehicleSessions,
    "vehicle-totals": vehicles.VehicleTotals,
    "status-transitions": deliveries.StatusTransitions,
    "stalled-deliveries": deliveries.StalledDeliveries,
    "arrival-matching": deliveries.ArrivalMatching,
}

logger = logging.getLogger("odograph")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    packages = {KAFKA_PACKAGE} if getattr(args, "kafka", None) else set()
    if args.command == "fanout":
        try:
            settings.check_sink_settings(os.environ)
        except settings.MissingSettingsError as error:
            parser.error(str(error))
        packages |= settings.get_sink_packages(os.environ)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    app_name = f"odograph {args.command}"
    spark = create_session(app_name, args.master, sorted(packages), dict(args.conf))
    try:
        args.run(spark, args)
    except KeyboardInterrupt:
        logger.info("interrupted; a streaming job resumes when it is started again")
        raise SystemExit(130) from None
    except (AnalysisException, FileNotFoundError) as error:
        raise SystemExit(f"odograph: {error}") from error
    finally:
        stop(spark)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="odograph", description="Fleet telemetry analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    archive_help = "the event archive"
    output_help = "folder for the results"
    capture_help = "a captured position topic"
    table_help = "the stored tracking table"
    folder_help = "folder for the job's checkpoint and tables"

    query_parser = add_command(
        "query", _run_query, data="folder with the fleet's tables"
    )
    _add_choice_argument(query_parser, "name", plans.catalog())
    query_parser.add_argument(
        "--output", metavar="PATH", help="new Parquet table for the result"
    )

    fanout_parser = add_command("fanout", _run_fanout, folder=folder_help)
    fanout_parser.add_argument(
        "--require", nargs="+", default=[], metavar="SINK", help="never skip these"
    )
    _add_source_arguments(fanout_parser)

    _add_source_arguments(
        add_command("append", _run_append, table=table_help, folder=folder_help)
    )

    stream_parser = add_command("stream", _run_stream, folder=folder_help)
    _add_choice_argument(stream_parser, "job", STREAM_JOBS)
    stream_parser.add_argument(
        "--archive", metavar="PATH", help="events that vehicle-totals starts from"
    )
    _add_source_arguments(stream_parser)

    preview_parser = add_command("preview", _run_preview)
    _add_choice_argument(preview_parser, "job", STREAM_JOBS)
    _add_source_arguments(preview_parser)

    _add_choice_argument(
        add_command("expired", _list_expired, folder=folder_help), "job", STREAM_JOBS
    )

    add_command("report", _run_report, archive=archive_help, output=output_help)
    backfill_parser = add_command(
        "backfill", _run_backfill, archive=archive_help, table="the history table"
    )
    backfill_parser.add_argument(
        "--dates", nargs="+", metavar="YYYY-MM-DD", help="load only these"
    )
    add_command("screen", _run_screen, capture=capture_help, output=output_help)
    add_command(
        "merge", _run_merge, table=table_help, capture=capture_help, output=output_help
    )
    add_command("repair", _run_repair, table=table_help, output=output_help)
    _add_destination_arguments(
        add_command("ingest", _run_ingest, log="logged responses")
    )
    _add_destination_arguments(
        add_command("recover", _run_recover, screened="the output folder of screen")
    )
    return parser


def _add_choice_argument(
    parser: argparse.ArgumentParser, name: str, choices: Mapping[str, object]
) -> None:
    """Add a positional argument limited to ``choices`` and summarize each choice in the help."""
    parser.add_argument(
        name, choices=choices, metavar=name.upper(), help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"  {key:30}{value.__doc__.splitlines()[0]}" for key, value in choices.items()
    )
    parser.epilog = "\n".join(summaries)


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS", help="follow a live topic")
    source_group.add_argument(
        "--watch", metavar="PATH", help="follow a folder that stands in for one"
    )
    source_group.add_argument(
        "--capture", metavar="PATH", help="replay a captured topic, then end"
    )
    parser.add_argument("--topic", help="the live topic, if not the usual one")
    parser.add_argument(
        "--starting-offsets", default="latest", help="where a new job starts"
    )
    parser.add_argument(
        "--every", default="3 seconds", help="time between live micro-batches"
    )
    parser.add_argument(
        "--max-messages", type=int, help="the most messages in a live micro-batch"
    )
    parser.add_argument(
        "--daily", action="store_true", help="replay one micro-batch per day"
    )


def _add_destination_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, metavar="PATH", help="topic folder or receipts"
    )
    parser.add_argument(
        "--batch", type=int, required=True, help="number that identifies this load"
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="publish to Kafka, not to the folder"
    )
    parser.add_argument("--topic", default=POSITION_TOPIC)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _create_destination_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.kafka:
        options = settings.get_kafka_options(os.environ)
        return KafkaTopic(spark, args.kafka, args.topic, args.folder, options)
    return FolderTopic(spark, args.folder)


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.ARCHIVED_EVENT_SCHEMA).parquet(path)


def _read_tracking_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.TRACKING_SCHEMA).parquet(path)


def _read_message_stream(job: StreamJob, args: argparse.Namespace) -> DataFrame:
    if args.watch:
        return stream_capture(job.spark, args.watch)
    # Request at least one task per core so that skewed Kafka partitions are split.
    options = settings.get_kafka_options(os.environ) | {
        "startingOffsets": args.starting_offsets,
        "minPartitions": str(job.spark.sparkContext.defaultParallelism),
    }
    if args.max_messages:
        options["maxOffsetsPerTrigger"] = str(args.max_messages)
    return kafka.subscribe(job.spark, args.kafka, args.topic or job.topic, options)


def _run_or_replay_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.capture:
        replay(
            job,
            args.capture,
            f"{job.folder}/replay",
            daily_steps() if args.daily else None,
        )
    else:
        await_termination(
            job.start(_read_message_stream(job, args), processingTime=args.every)
        )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and print the first rows or write the full result to Parquet."""
    result = plans.catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _run_fanout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fan out position events to the report, tracking table, dashboard and console sinks."""
    sinks = settings.create_sinks(spark, os.environ, args.folder)
    _run_or_replay_job(Fanout(spark, args.folder, sinks, args.require), args)


def _run_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append position events to an existing Parquet tracking table, preserving its schema."""
    sink = ExistingFolderSink(spark, args.table, staging=f"{args.folder}/staging")
    _run_or_replay_job(Fanout(spark, args.folder, [sink], required=[sink.name]), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named streaming job."""
    job = STREAM_JOBS[args.job](spark, args.folder)
    if isinstance(job, vehicles.VehicleTotals) and args.archive:
        job.seed(clean(_read_archive(spark, args.archive)))
    _run_or_replay_job(job, args)


def _run_preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a job's transformed stream, such as its running counts, without writing any tables."""
    job = STREAM_JOBS[args.job](spark, new_scratch_path(spark, "job"))
    messages = (
        stream_capture(spark, args.capture)
        if args.capture
        else _read_message_stream(job, args)
    )
    trigger = {"availableNow": True} if args.capture else {"processingTime": args.every}
    await_termination(
        console_writer(job.transform(messages), job.output_mode)
        .trigger(**trigger)
        .start()
    )


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a streaming job no longer needs, for a retention job to remove."""
    for folder in STREAM_JOBS[args.job](spark, args.folder).expired_folders():
        print(folder)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the metrics report for the full archive."""
    logger.info(
        "wrote %s",
        history.write_history_report(_read_archive(spark, args.archive), args.output),
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the cleaned and enriched archive into a table partitioned by date."""
    history.load_history(_read_archive(spark, args.archive), args.table, args.dates)


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate position messages and quarantine those missing a required field."""
    intake.validate_messages(read_capture(spark, args.capture), args.output)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert captured position messages into a copy of the tracking table."""
    tracking_df = _read_tracking_table(spark, args.table)
    messages = read_capture(spark, args.capture)
    tracking.merge_messages(tracking_df, messages, args.output)


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a deduplicated copy of the tracking table with recomputed derived columns."""
    tracking.repair_table(_read_tracking_table(spark, args.table), args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one message per event in a position service response log."""
    messages = intake.extract_response_messages(
        spark.read.schema(schema.API_RESPONSE_SCHEMA).parquet(args.log)
    )
    _create_destination_topic(spark, args).publish(messages, args.batch)


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fix formatting errors in quarantined messages and republish those previously dropped."""
    quarantined = intake.read_validation_result(spark, args.screened).quarantined
    intake.republish(
        quarantined, _create_destination_topic(spark, args), args.batch, args.screened
    )
