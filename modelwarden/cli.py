"""Command-line interface: `python -m modelwarden JOB --data FOLDER [--output FOLDER] [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame

from modelwarden.plans import (
    alarms,
    batch_table,
    features,
    ingest,
    lifecycle,
    monitoring,
    profiles,
    promotion,
    quality,
    scoring,
    shifts,
    splits,
    training,
)
from modelwarden.session import build_session
from modelwarden.settings import InvalidSetting, Settings
from modelwarden.sources.tables import TABLE_WILDCARD, Inputs, MissingInput, Source
from modelwarden.sources.workspace import (
    resolve_output_folder,
    scratch_scope,
    write_table,
)
from modelwarden.streaming import live_monitoring, live_retraining, live_scoring

_MODULES = (
    *(ingest, profiles, features, splits, training, scoring, monitoring, lifecycle),
    *(quality, batch_table, shifts, alarms, promotion),
    *(live_scoring, live_monitoring, live_retraining),
)
_COMMON = ("spark", "data", "output_dir", "settings")

# A job is a public function whose first two parameters are `spark` and `data` (the input location).
JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if tuple(inspect.signature(job).parameters)[:2] == _COMMON[:2]
}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    doc = inspect.getdoc(job)
    parameters = inspect.signature(job).parameters
    parser = subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )
    repeatable = {"type": _pair, "action": "append", "default": []}
    parser.add_argument(
        "--data", help="folder that holds the input tables under their names"
    )
    parser.add_argument(
        "--table",
        metavar="NAME=LOCATION",
        help="a table that lies elsewhere",
        **repeatable,
    )
    parser.add_argument(
        "--own-table",
        metavar="NAME=LOCATION",
        help="a table with its own features",
        **repeatable,
    )
    parser.add_argument(
        "--rename",
        metavar="OLD=NEW",
        help="a column's name in such a table",
        **repeatable,
    )
    parser.add_argument("--output", help="folder for the job's tables and its `result`")

    for parameter in (parameters[name] for name in parameters if name not in _COMMON):
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=arg_type,
            default=parameter.default,
            help="(%(default)s)",
        )
    for setting in fields(Settings) if "settings" in parameters else ():
        help_text = f"{setting.metadata['meaning']} (%(default)s)"
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if setting.type is bool
            else {"type": setting.type}
        )
        parser.add_argument(
            _to_cli_flag(setting.name),
            default=setting.default,
            help=help_text,
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "modelwarden", description="Train, monitor and replace fraud models on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOB_REGISTRY.items():
        _add_job_parser(subparsers, name, job)
    return parser


def _resolve_inputs(args: argparse.Namespace) -> Inputs:
    custom_sources = {
        name: Source(location, dict(args.rename)) for name, location in args.own_table
    }
    return (
        ({TABLE_WILDCARD: args.data} if args.data else {})
        | dict(args.table)
        | custom_sources
    )


def _run_job(args: argparse.Namespace) -> None:
    job, opts = JOB_REGISTRY[args.job], vars(args)
    settings = Settings(
        **{
            setting.name: opts[setting.name]
            for setting in fields(Settings)
            if setting.name in opts
        }
    )
    spark = build_session()
    output_dir = resolve_output_folder(spark, args.output, args.job)
    job_args = opts | {
        "spark": spark,
        "data": _resolve_inputs(args),
        "output_dir": output_dir,
        "settings": settings,
    }
    with scratch_scope(spark):
        result_df = job(
            **{name: job_args[name] for name in inspect.signature(job).parameters}
        )
        write_table(result_df, f"{output_dir}/result").show(truncate=60)
    print(f"The result and the job's tables are in {output_dir}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("modelwarden").setLevel(logging.INFO)
    try:
        _run_job(args)
    except (InvalidSetting, MissingInput) as exc:
        parser.error(str(exc))
