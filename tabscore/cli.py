"""Command-line interface for running :mod:`tabscore.plans` jobs with given input and output locations."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from tabscore.plans import (
    audits,
    classifiers,
    compact,
    deliveries,
    experiments,
    learned_features,
    own_tables,
    pipelines,
    predictions,
    preparation,
    profiles,
    rescoring,
    scores,
    screening,
    streams,
    table_searches,
    tuning,
)
from tabscore.session import build_session
from tabscore.sources.sinks import write_table

JOB_MODULES = (
    deliveries,
    profiles,
    preparation,
    screening,
    learned_features,
    classifiers,
    tuning,
    predictions,
    rescoring,
    pipelines,
    audits,
    compact,
    own_tables,
    table_searches,
    scores,
    experiments,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``(spark, data)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
        and function.__annotations__["return"] == "DataFrame"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and write its result to ``<output>/result``, or print it if no output is given."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    options = {"output_dir": args.output} if "output_dir" in parameters else {}
    for path, text in args.set:
        name, *fields = path.split(".")
        if name not in list(parameters)[2:]:
            parser.error(
                f"{args.job} has no option {name}; it has {list(parameters)[2:]}"
            )
        options[name] = _replace_nested(
            options.get(name, parameters[name].default), fields, _parse_value(text)
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabscore").setLevel(logging.INFO)
    result = job(build_session(args.master), args.data or dict(args.table), **options)
    if args.output:
        write_table(result, args.output, "result")
    else:
        result.show(args.rows, truncate=False)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<32} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "tabscore",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", metavar="FOLDER", help="folder that holds TABLE.parquet or TABLE.csv"
    )
    source.add_argument(
        "--table",
        action="append",
        type=_pair,
        metavar="TABLE=LOCATION",
        help="one input table",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="folder for the result and the job's other files",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_pair,
        metavar="OPTION=VALUE",
        help="a job option as JSON or plain text, such as seed=7 or settings.one_hot.trees=80",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to show when there is no output folder",
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _replace_nested(current: object, fields: Sequence[str], value: object) -> object:
    """Return a copy of ``current`` with ``value`` set at a nested path of dataclass fields and mapping keys."""
    if not fields:
        return value
    first, *rest = fields
    if is_dataclass(current):
        return replace(
            current, **{first: _replace_nested(getattr(current, first), rest, value)}
        )
    entries = dict(current or {})
    return {**entries, first: _replace_nested(entries.get(first), rest, value)}
