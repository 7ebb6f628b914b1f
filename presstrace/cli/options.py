"""The commands' options, and the settings that follow from them."""

import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from presstrace.cli import commands
from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.jobs.batch import OUTPUT_NAMES
from presstrace.jobs.compaction import ROWS_PER_FILE
from presstrace.plans.catalog import QUERIES


def build_parser() -> ArgumentParser:
    """The parser of all commands. It leaves the function to call in ``command``."""
    root = ArgumentParser(
        prog="presstrace", description="Spark jobs for robot sensor readings."
    )
    listed = root.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = listed.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.add_argument("--spark-log-level", default="WARN", metavar="LEVEL")
        added.set_defaults(command=action)
        for add_options in groups:
            add_options(added)
        return added

    run = command(
        commands.run, _settings_options, _load_options, _alert_options, _result_options
    )
    run.add_argument(
        "--replace",
        action="store_true",
        help="replace the input's runs instead of appending",
    )
    run.add_argument(
        "--late",
        metavar="PATH",
        help="late readings: process only their runs, with the source's rows",
    )
    run.add_argument(
        "--only",
        nargs="+",
        choices=OUTPUT_NAMES,
        default=OUTPUT_NAMES,
        help="the outputs to write",
    )
    run.add_argument(
        "--diagnostics",
        action="store_true",
        help="also report field coverage and missing values",
    )

    impact = command(commands.impact, _settings_options, _result_options)
    impact.add_argument(
        "--late",
        required=True,
        metavar="PATH",
        help="the readings that came after the source",
    )

    deliveries = command(
        commands.deliveries,
        _settings_options,
        _load_options,
        _alert_options,
        _result_options,
    )
    deliveries.add_argument(
        "--log", required=True, metavar="PATH", help="where the log is kept"
    )

    ingest = command(commands.ingest, _settings_options)
    ingest.add_argument("kind", choices=["messages", "csv"])
    ingest.add_argument(
        "--folder",
        required=True,
        help="a new folder for the readings and the quarantine",
    )

    command(commands.quality, _settings_options, _alert_options, _result_options)
    command(commands.profile, _settings_options, _result_options).add_argument(
        "report", choices=commands.PROFILES
    )
    command(commands.bin_width, _settings_options)

    sql = command(commands.sql, _settings_options, _result_options)
    sql.add_argument("text")
    sql.add_argument(
        "--merge-schema", action="store_true", help="read the columns of all files"
    )
    sql.add_argument(
        "--runs", type=int, nargs="+", metavar="ID", help="open only these runs"
    )

    reconcile = command(commands.reconcile, _settings_options, _result_options)
    reconcile.add_argument(
        "--repair",
        action="store_true",
        help="first compute them anew from the stored features",
    )
    command(commands.dedup, _settings_options).add_argument(
        "--into", required=True, help="a folder for the copies"
    )
    compact = command(commands.compact, _settings_options)
    compact.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, metavar="N"
    )

    upsert = command(commands.upsert, _settings_options)
    upsert.add_argument("--table", required=True, metavar="PATH")
    upsert.add_argument(
        "--load", required=True, help="a name for this input; each is merged only once"
    )

    train = command(commands.train, _settings_options)
    train.add_argument(
        "--inspections",
        required=True,
        metavar="PATH",
        help="the verdicts on finished runs",
    )
    train.add_argument(
        "--model", required=True, metavar="PATH", help="a new folder for the model"
    )
    predict = command(commands.predict, _settings_options, _result_options)
    predict.add_argument(
        "--model", required=True, metavar="PATH", help="the folder that train wrote"
    )

    command(commands.stream, _settings_options, _alert_options, _stream_options)
    command(commands.report, _result_options, _report_options)
    return root


def load_settings(args: Namespace) -> Config:
    """The settings file, if any, overridden by the options."""
    if "config" not in args:
        return DEFAULT_CONFIG
    config = Config.from_toml(args.config) if args.config else DEFAULT_CONFIG
    if args.output:
        config = config.stored_in(args.output)
    given = {
        "source_path": args.source,
        "source_format": args.format,
        "quarantine_path": args.quarantine,
        "robots": args.robots and tuple(args.robots),
        "fields": args.fields and tuple(args.fields),
        "bin_width": (
            None
            if args.bin_width_ms is None
            else timedelta(milliseconds=args.bin_width_ms)
        ),
    }
    return replace(
        config, **{name: value for name, value in given.items() if value is not None}
    )


def _settings_options(command: ArgumentParser) -> None:
    group = command.add_argument_group("settings")
    group.add_argument(
        "--config",
        metavar="FILE",
        help="a TOML file of settings, which the other options override",
    )
    group.add_argument("--source", metavar="PATH", help="the raw input")
    group.add_argument("--format", help="its format, as Spark names it")
    group.add_argument(
        "--output", metavar="PATH", help="the folder that holds derived and statistics"
    )
    group.add_argument(
        "--quarantine", metavar="PATH", help="where to keep dropped readings"
    )
    group.add_argument("--robots", type=int, nargs="+", metavar="ID")
    group.add_argument("--fields", nargs="+", metavar="NAME")
    group.add_argument("--bin-width-ms", type=float, metavar="MS")


def _load_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--load", help="a name for this input, which makes the job safe to start again"
    )


def _alert_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--alert",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="called with a message and a row count",
    )


def _result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    command.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet instead"
    )


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument("job", choices=commands.STREAM_JOBS)
    command.add_argument(
        "--folder", required=True, help="where the job keeps its tables and checkpoint"
    )
    command.add_argument(
        "--every",
        help="a trigger interval such as '30 seconds'; without it, catch up and stop",
    )
    command.add_argument("--files", type=int, help="the most files per batch")
    command.add_argument(
        "--assignments", metavar="PATH", help="the table of force limits, for overloads"
    )
    parts = command.add_argument_group(
        "parts", "How statistics and features file their rows; fixed at the start."
    )
    parts.add_argument(
        "--period-minutes",
        type=int,
        default=24 * 60,
        metavar="N",
        help="the time in one part",
    )
    parts.add_argument(
        "--buckets", type=int, default=16, metavar="N", help="parts per period"
    )
    parts.add_argument(
        "--key-buckets",
        type=int,
        default=1024,
        metavar="N",
        help="parts of the summaries by run",
    )


def _report_options(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--tables",
        required=True,
        metavar="PATH",
        help="the folder that holds TABLE.parquet",
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
