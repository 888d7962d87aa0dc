"""CLI entry point: ``ticktally run JOB`` for batch jobs, ``ticktally stream JOB`` for streaming.

A job's keyword-only parameters become its CLI options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticktally.operators.retention import RETENTION_HOURS, ReportHistory
from ticktally.plans import (
    counters,
    feeds,
    gauges,
    histograms,
    hooks,
    latency,
    learning,
    loads,
    registry,
    reporting,
    streams,
    text,
    topic,
)
from ticktally.session import build_session
from ticktally.sinks.files import write_table
from ticktally.sources.lines import read_capture_files, read_lines, read_socket_lines
from ticktally.sources.storage import Folder
from ticktally.sources.tables import SCHEMAS, read_table, stream_table
from ticktally.streaming import (
    counts,
    hosts,
    ingest,
    readings,
    registrations,
    relay,
    reporter,
    windowed,
)
from ticktally.streaming.run import StreamRun

_PLAN_MODULES = (
    counters,
    feeds,
    gauges,
    histograms,
    hooks,
    latency,
    learning,
    loads,
    registry,
    reporting,
    streams,
    text,
    topic,
)

TABLE_JOBS = {
    name: job
    for module in _PLAN_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
}

STREAM_JOBS = {
    "word_count_job": counts.count_words,
    "email_count_job": counts.count_addresses,
    "parallel_email_count_job": counts.count_addresses_in_parallel,
    "email_meter_job": counts.meter_rejects,
    "token_histogram_job": counts.route_tokens,
    "stream_word_totals": counts.keep_word_totals,
    "approx_frequent_words": counts.find_frequent_words,
    "windowed_word_count_job": windowed.count_words_in_windows,
    "windowed_histogram_job": windowed.watch_windows,
    "stream_event_time_counts": windowed.count_words_by_sender_time,
    "wall_clock_window_counts": windowed.count_words_by_wall_clock,
    "stream_feed_sessions": windowed.cut_feed_sessions,
    "stream_counter_totals": readings.keep_counter_totals,
    "stream_meter_rates": readings.keep_meter_rates,
    "stream_gauge_latest": readings.keep_gauge_readings,
    "stream_histogram_summary": readings.keep_histograms,
    "stream_running_sample_sum": readings.append_running_sums,
    "stream_window_fold": streams.fold_samples,
    "stream_live_series": registrations.keep_live_series,
    "stream_first_sample": registrations.match_first_samples,
    "host_load_job": hosts.keep_host_loads,
    "metric_reporter_job": reporter.report_metrics,
    "publish_to_broker": reporter.publish_metrics,
    "topic_relay_job": relay.relay_reports,
    "report_ingest": ingest.ingest_reports,
    "latest_report_upsert": ingest.keep_latest_reports,
}

_PRINTING_JOBS = (
    counts.count_words,
    counts.count_addresses,
    counts.count_addresses_in_parallel,
    counts.meter_rejects,
    counts.route_tokens,
    windowed.count_words_in_windows,
)

# Source table for each streaming job input parameter, split into streaming and static reads.
_STREAMING_INPUT_TABLES = {
    "lines": "text_lines",
    "lifecycle": "metric_lifecycle",
    "samples": "metric_samples",
    "gauges": "gauge_samples",
    "messages": "topic_messages",
}
_STATIC_INPUT_TABLES = {"series": "metric_series", "configs": "reporter_configs"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, validating the arguments before starting Spark."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.execute(SparkSession.getActiveSession() or build_session(), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticktally", description="Text counts and metric reports."
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = command_parsers.add_parser(
        "run", help="run a job over stored tables; its rows go to OUTPUT/result"
    )
    job_parsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(TABLE_JOBS.items()):
        job_parser = _add_job_parser(job_parsers, name, job)
        job_parser.set_defaults(execute=_run_table_job, setting=None)
        if "settings" in inspect.signature(job).parameters:
            _add_setting_argument(
                job_parser, "a reporter setting, in place of the example route"
            )

    stream_parser = command_parsers.add_parser(
        "stream", help="run or resume a streaming job"
    )
    job_parsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in STREAM_JOBS.items():
        job_parser = _add_job_parser(job_parsers, name, job)
        job_parser.set_defaults(execute=_run_stream_job, console=False)
        job_parser.add_argument(
            "--interval",
            type=float,
            help="seconds between batches; without it, end with the input",
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most input files in one batch"
        )
        parameters = inspect.signature(job).parameters
        if "lines" in parameters:
            # Raw text has no sender timestamp to use as event time.
            needs_table = job is windowed.count_words_by_sender_time
            job_parser.add_argument(
                "--format",
                choices=["tables"] if needs_table else ["tables", "text", "socket"],
                default="tables",
                help="whether SOURCE is a folder of tables, a folder of text files or host:port",
            )
        if job in _PRINTING_JOBS:
            job_parser.add_argument(
                "--console", action="store_true", help="show the records here too"
            )
        if "settings" in parameters:
            _add_setting_argument(
                job_parser,
                "a reporter setting; bootstrap.servers is needed",
                required=True,
            )
            job_parser.add_argument(
                "--console", action="store_true", help="print instead of sending"
            )
        if "configs" in parameters:
            _add_setting_argument(
                job_parser,
                "a setting of the one reporter to run, without reporter_configs",
            )
            job_parser.add_argument(
                "--reporter-id",
                type=int,
                default=1,
                help="the id of that reporter; default: 1",
            )

    captures_parser = _add_job_parser(
        command_parsers, "captures", text.store_capture_lines
    )
    captures_parser.add_argument(
        "--new-only", action="store_true", help="append files not read before"
    )
    captures_parser.set_defaults(execute=_store_captures)

    age_parser = command_parsers.add_parser(
        "age", help="age a report history; list the folders it has outgrown"
    )
    age_parser.add_argument(
        "--table", required=True, type=_location, help="the stored history"
    )
    age_parser.add_argument(
        "--hour", required=True, type=_instant, help="the first hour to leave whole"
    )
    age_parser.add_argument("--retention-hours", type=int, default=RETENTION_HOURS)
    age_parser.set_defaults(execute=_age_history)
    return parser


def _add_setting_argument(
    parser: argparse.ArgumentParser, help_text: str, required: bool = False
) -> None:
    parser.add_argument(
        "--setting",
        action="append",
        type=_setting,
        required=required,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_job_parser(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    parser.add_argument(
        "--source", required=True, type=_location, help="where the input is"
    )
    parser.add_argument(
        "--output", required=True, type=_location, help="the job's own folder"
    )
    for option in _get_job_options(job):
        option_type = (typing.get_args(option.annotation) or [option.annotation])[0]
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_instant if option_type is datetime else option_type,
            default=option.default,
            help=f"default: {option.default}",
        )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_option_values(args: argparse.Namespace) -> dict:
    return {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }


def _location(value: str) -> str:
    if not value.strip():
        raise argparse.ArgumentTypeError("a location must not be empty")
    return value


def _setting(value: str) -> tuple[str, str]:
    key, separator, setting_value = value.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError("a setting must have the form KEY=VALUE")
    return key, setting_value


def _instant(value: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(value)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _get_option_values(args)
    if "output" in inspect.signature(args.job).parameters:
        options["output"] = args.output
    if args.setting:
        options["settings"] = dict(args.setting)
    write_table(args.job(spark, args.source, **options), f"{args.output}/result")


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = inspect.signature(args.job).parameters
    input_names = [
        name
        for name in parameters
        if name in _STREAMING_INPUT_TABLES | _STATIC_INPUT_TABLES
    ]
    inputs = {name: _open_input(spark, name, args) for name in input_names}
    if "settings" in parameters:
        inputs["settings"] = dict(args.setting)
    with _handle_stop_signals() as stop_event:
        run = StreamRun(
            args.output, args.interval, lambda query: stop_event.is_set(), args.console
        )
        args.job(**inputs, run=run, **_get_option_values(args))
    if stop_event.is_set() and run.ends_with_input:
        raise SystemExit(
            "stopped before the end of the input; run the same command to resume"
        )


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_event = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in stop_signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _open_input(spark: SparkSession, name: str, args: argparse.Namespace) -> DataFrame:
    if name == "configs" and args.setting:
        configs = [(args.reporter_id, dict(args.setting))]
        return spark.createDataFrame(configs, SCHEMAS[_STATIC_INPUT_TABLES[name]])
    if name in _STATIC_INPUT_TABLES:
        return read_table(spark, args.source, _STATIC_INPUT_TABLES[name])
    if name == "lines" and args.format == "socket":
        return read_socket_lines(spark, args.source)
    if name == "lines" and args.format == "text":
        return read_lines(
            spark, args.source, streaming=True, files_per_batch=args.files_per_batch
        )
    return stream_table(
        spark, args.source, _STREAMING_INPUT_TABLES[name], args.files_per_batch
    )


def _store_captures(spark: SparkSession, args: argparse.Namespace) -> None:
    args.job(
        read_capture_files(spark, args.source, streaming=args.new_only), args.output
    )


def _age_history(spark: SparkSession, args: argparse.Namespace) -> None:
    if not Folder(spark, args.table).has("commits"):
        raise FileNotFoundError(f"{args.table} holds no report history")
    for folder in ReportHistory(spark, args.table).age(args.hour, args.retention_hours):
        print(folder)
