"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from swingwatch.catalog import Job, all_jobs
from swingwatch.plans.volume.extracts import open_snapshot
from swingwatch.session import build_session
from swingwatch.sources.stored import publish
from swingwatch.sources.tables import FolderSource, JdbcSource, Source

_ARG_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, write its result to the output directory and show the first rows."""
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job = options["job"]
    kwargs = _build_kwargs(job, options)
    spark = build_session()
    result_df = job(spark, _resolve_source(spark, options), **kwargs)
    if "output" not in kwargs:
        result_df = publish(result_df, options["output"])
    result_df.show()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("swingwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help="the folder of the input tables")
        source_group.add_argument(
            "--jdbc", type=Path, help="a JSON file with the fields of a JdbcSource"
        )
        source_group.add_argument(
            "--snapshot", help="the output folder of warehouse_snapshot"
        )
        subparser.add_argument(
            "--source-format", help="the format of the tables, if not parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        _add_options(subparser, job)
    return parser


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option per optional parameter, expanding dataclasses into one option per field."""
    for parameter in _get_optional_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        default = date.today() if parameter.name == "run_date" else parameter.default
        option_kwargs = {"default": default, "help": "default: %(default)s"}
        if dataclasses.is_dataclass(default):
            _add_options(parser, type(default))
        elif annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **option_kwargs
            )
        elif not callable(default) and parameter.name != "output":
            value_type, *_ = typing.get_args(annotation) or [annotation]
            nargs = "*" if typing.get_origin(annotation) is Sequence else None
            parser.add_argument(
                flag, type=_ARG_CONVERTERS[value_type], nargs=nargs, **option_kwargs
            )


def _build_kwargs(function: Job | type, options: dict) -> dict:
    kwargs = {}
    for parameter in _get_optional_parameters(function):
        if dataclasses.is_dataclass(config_cls := type(parameter.default)):
            kwargs[parameter.name] = config_cls(**_build_kwargs(config_cls, options))
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _resolve_source(spark: SparkSession, options: dict) -> Source:
    if options["snapshot"]:
        return open_snapshot(spark, options["snapshot"])
    if options["jdbc"]:
        return JdbcSource(**json.loads(options["jdbc"].read_text()))
    if options["source_format"]:
        return FolderSource(options["source"], options["source_format"])
    return options["source"]
