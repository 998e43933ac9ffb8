"""Command-line interface to run or preview streams, publish historical data and run built-in jobs."""

import argparse
import difflib
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from vitalsieve.maintenance.publishing import (
    build_history_messages,
    prepare_history,
    publish_in_order,
)
from vitalsieve.operators.cleaning import clean_messages
from vitalsieve.operators.packing import unpack_messages
from vitalsieve.plans.catalog import build_job_catalog
from vitalsieve.schema import BROKER_RECORD_SCHEMA
from vitalsieve.session import build_session
from vitalsieve.settings import SettingsError, load_settings
from vitalsieve.sources.history import read_export_files
from vitalsieve.sources.stores import CheckpointMismatchError, write_table
from vitalsieve.streaming.catalog import STREAM_JOB_SPECS
from vitalsieve.streaming.cleaner import StatisticsScope, cleaner_job
from vitalsieve.streaming.dashboard import dashboard_job
from vitalsieve.streaming.job import StreamJob
from vitalsieve.streaming.landing import preview_job
from vitalsieve.workspace import resolve_output_folder

_USAGE_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    CheckpointMismatchError,
    SettingsError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except _USAGE_ERRORS as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _clean(options: argparse.Namespace) -> None:
    """Clean a message stream and write it to one or more sinks."""
    settings = load_settings(options.settings)
    cleaner_config = settings.cleaner()
    spark = build_session("vitalsieve clean", settings.spark)
    _run_streaming_job(
        cleaner_job(spark, cleaner_config), settings.interval, options.drain
    )


def _dashboard(options: argparse.Namespace) -> None:
    """Clean a message stream, write it to a sink and maintain a table of daily aggregates."""
    settings = load_settings(options.settings)
    settings.require("source", "sinks", "dashboard", "checkpoint")
    if len(settings.sinks) > 1 or settings.scope is not StatisticsScope.MESSAGE:
        raise SettingsError(
            "the dashboard needs exactly one sink and the scope of a message"
        )
    spark = build_session("vitalsieve dashboard", settings.spark)
    records, [sink] = (
        settings.source.read_stream(spark, BROKER_RECORD_SCHEMA),
        settings.sinks,
    )
    job = dashboard_job(
        records, sink, settings.dashboard, settings.checkpoint, settings.rules
    )
    _run_streaming_job(job, settings.interval, options.drain)


def _follow(options: argparse.Namespace) -> None:
    """Run the named streaming job on the source configured in a settings file."""
    settings = load_settings(options.settings)
    job_spec = STREAM_JOB_SPECS[options.job]
    settings.require("source")
    spark = build_session(f"vitalsieve {options.job}", settings.spark)
    job = job_spec.build(
        settings.source.read_stream(spark, job_spec.source_schema), options.output_dir
    )
    _run_streaming_job(job, settings.interval, options.drain)


def _preview(options: argparse.Namespace) -> None:
    """Print each micro-batch of the cleaner's source without modifying its checkpoint or sinks."""
    settings = load_settings(options.settings)
    settings.require("source")
    spark = build_session("vitalsieve preview", settings.spark)
    records = settings.source.read_stream(spark, BROKER_RECORD_SCHEMA)
    if options.raw:
        readings = unpack_messages(records, settings.rules.screening)
    else:
        readings = clean_messages(records, settings.rules)
    _run_streaming_job(
        preview_job(readings, resolve_output_folder(spark)),
        settings.interval,
        options.drain,
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish a CSV export of historical readings as hourly messages, in chronological order."""
    settings = load_settings(options.settings)
    settings.require("sinks")
    spark = build_session("vitalsieve publish", settings.spark)
    records = build_history_messages(
        prepare_history(read_export_files(spark, options.export))
    )
    publish_in_order(records, settings.sinks, options.partitions)
    print("Published.")


def _jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in build_job_catalog().items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory and show the first rows of its result."""
    job = build_job_catalog()[options.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    if options.output_dir and not writes_tables:
        raise SettingsError(f"{options.job} writes no tables of its own; use --save")
    spark = build_session(f"vitalsieve {options.job}")
    if writes_tables:
        output_dir = resolve_output_folder(spark, options.output_dir)
        result = job(spark, options.data_dir, output_dir=output_dir)
        print(f"The job's tables are in {output_dir}")
    else:
        result = job(spark, options.data_dir)
    if options.save:
        result = write_table(result, options.save)
    result.show()


def _run_streaming_job(job: StreamJob, interval: str, drain: bool) -> None:
    if drain:
        job.drain()
        print("Caught up.")
    else:
        job.start(interval).awaitTermination()


def _validate_job_name(name: str) -> str:
    if name not in build_job_catalog():
        [closest_match] = difflib.get_close_matches(
            name, build_job_catalog(), n=1, cutoff=0
        )
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; did you mean {closest_match}?"
        )
    return name


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number, at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    clean = add_command("clean", _clean)
    follow = add_command("follow", _follow)
    preview = add_command("preview", _preview)
    follow.add_argument(
        "job", choices=STREAM_JOB_SPECS, metavar="job", help=", ".join(STREAM_JOB_SPECS)
    )
    for stream_parser in (clean, follow, preview, add_command("dashboard", _dashboard)):
        stream_parser.add_argument(
            "settings", help="a TOML file with the source, sinks and rules"
        )
        stream_parser.add_argument(
            "--drain", action="store_true", help="stop once caught up"
        )
    follow.add_argument(
        "output_dir", help="where the job keeps its tables and checkpoint"
    )
    preview.add_argument(
        "--raw", action="store_true", help="show readings before cleaning"
    )

    publish = add_command("publish", _publish)
    publish.add_argument("export", help="a CSV file, or a folder of them")
    publish.add_argument("settings", help="a TOML file whose sinks take the messages")
    publish.add_argument(
        "--partitions", type=_count, default=1, help="of a broker's topic"
    )

    add_command("jobs", _jobs)
    run = add_command("run", _run)
    run.add_argument("job", type=_validate_job_name, help="see the jobs command")
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--output-dir", help="where the job keeps its tables and checkpoint"
    )
    run.add_argument(
        "--save", metavar="PATH", help="also write the result as a new table"
    )
    return parser
